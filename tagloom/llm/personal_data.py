"""Finds and removes personal data, and the terms that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern and
checked (number ranges, digit counts, the Luhn sum). Removing them isn't
always enough: a name that comes with one phone number in text after text
still tells whose number it was. So the corpus is asked how much each term of
a document says about each of these values in it: the pointwise mutual information of
value and term as a share of the information that the value itself carries. At
1 the term identifies the value. Terms above the disclosure threshold are
removed from the documents that hold the value.

All steps are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import let, stored, whole_text, with_new_text
from tagloom.operators.joins import bounded_broadcast

# Kinds in their order at equal positions. Possessive repeats and the look-behinds only spare
# the matcher retries that can't succeed, so very long runs of one character take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Long texts are handled in pieces, as finding a place in a text takes longer the further on it is. A piece ends
# where no value and no word can go on: after a space that follows a letter, or a sign that occurs in neither.
PIECE = r"(?s).{1,4000}.*?(?:[^\p{L}\p{N}_.%+@()\x20-]|(?<=\p{L})\x20|\z)"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

DISCLOSURE = 0.8     # share of a value's information that a term may not reach
MIN_CONTEXTS = 3     # different surroundings of the value in which the term must meet it; copies count once
CONTEXT_CHARS = 64   # how far a value's surroundings reach; terms count wherever they stand in the document
TERM = r"(?<![\p{L}\p{N}_])\p{L}+(?![\p{L}\p{N}_])"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str | Column, order: int, kind: str) -> Column:
    """Every match of ``pattern`` as (start, order, stop, kind, value); offsets are code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def located(found: Column) -> Column:
        def spans(gaps: Column) -> Column:
            # stops[i + 1] is where match i ends.
            stops = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.array(F.lit(0)), lambda done, i: F.concat(
                done, F.array(F.element_at(done, -1) + F.length(F.get(gaps, i)) + F.length(F.get(found, i)))))
            return let(stops, lambda stop: F.transform(found, lambda value, i: F.struct(
                (F.get(stop, i + 1) - F.length(value)).alias("start"), F.lit(order).alias("order"),
                F.get(stop, i + 1).alias("stop"), F.lit(kind).alias("kind"), value.alias("value"))))
        return F.when(F.size(found) > 0, let(F.split(text, pattern), spans))
    return F.coalesce(let(F.regexp_extract_all(text, pattern, F.lit(0)), located), F.array().cast(SPANS))


SPANS = "array<struct<start: int, order: int, stop: int, kind: string, value: string>>"


def in_pieces(text: Column, use: Callable[[Column, Column], Column]) -> Column:
    """The arrays that ``use(piece, start)`` gives for the pieces of a text, joined."""
    def of(pieces: Column) -> Column:
        starts = F.aggregate(pieces, F.array(F.lit(0)), lambda done, piece: F.concat(
            done, F.array(F.element_at(done, -1) + F.length(piece))))
        return let(starts, lambda start: F.flatten(F.transform(pieces, lambda piece, i: use(piece, F.get(start, i)))))
    return let(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), of)


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda x: F.struct((x["start"] + by).alias("start"), x["order"].alias("order"),
                                                 (x["stop"] + by).alias("stop"), x["kind"].alias("kind"), x["value"].alias("value")))


def _spans_of_piece(text: Column) -> Column:
    def of(order: int, kind: str) -> Column:
        return F.filter(matches(text, PATTERNS[kind], order, kind), lambda x: _valid(kind, x["value"]))
    return F.sort_array(F.concat(*[of(order, kind) for order, kind in enumerate(PATTERNS)]))


def personal_spans(text: Column) -> Column:
    """All valid matches of the four kinds, by start and then kind."""
    return in_pieces(text, lambda piece, start: _moved(_spans_of_piece(piece), start))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _nearby_terms(text: Column, start: Column, stop: Column) -> Column:
    """The different terms close to a value; words cut by the edge of its surroundings don't count."""
    before = F.regexp_replace(F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1,
                                          F.least(start, F.lit(CONTEXT_CHARS))), r"^\S+", "")
    after = F.regexp_replace(F.substring(text, stop + 1, F.lit(CONTEXT_CHARS)), r"\S+$", "")
    return _terms(F.concat_ws(" ", before, after))


def _places(text: Column) -> Column:
    """(value, near) for every personal value of a text: its kind and text, and the terms close to it."""
    def of(piece: Column, start: Column) -> Column:
        ahead = F.least(start, F.lit(CONTEXT_CHARS))
        around = F.substring(text, start - ahead + 1, F.length(piece) + 2 * CONTEXT_CHARS)
        return let(around, lambda wide: F.transform(_spans_of_piece(piece), lambda x: F.struct(
            F.concat_ws(":", x["kind"], x["value"]).alias("value"),
            _nearby_terms(wide, x["start"] + ahead, x["stop"] + ahead).alias("near"))))
    return in_pieces(text, of)


def _by_value(places: Column) -> Column:
    """Places sorted by value, then as they stand in the text, with ``once``: 1 for the first of each value, else 0."""
    ordered = F.sort_array(F.transform(places, lambda x, i: F.struct(x["value"].alias("value"), i.alias("at"), x["near"].alias("near"))))
    return let(ordered, lambda every: F.transform(every, lambda x, i: F.struct(
        x["value"].alias("value"), x["near"].alias("near"),
        (~x["value"].eqNullSafe(F.get(every, i - 1)["value"])).cast("int").alias("once"))))


def telling_terms(docs: DataFrame, disclosure: float = DISCLOSURE, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """(doc_id, text_hash, terms): for each document the terms that give away a value it holds.

    Every term of a document meets the value in its first surroundings there,
    and terms near its other places meet it there too.
    """
    total = docs.count()
    held = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), whole_text().alias("text"))
                  .withColumn("places", _places(F.col("text"))).where(F.size("places") > 0)
                  .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", _terms(F.col("text")).alias("terms"),
                          _by_value(F.col("places")).alias("places")), "values-held")
    places = held.select("row", F.inline("places"))
    common = (places.groupBy("value").agg(F.sum("once").alias("n_value"), F.count_distinct(F.xxhash64("near")).alias("contexts"))
              .where(F.col("contexts") >= min_contexts).select("value", "n_value"))
    common = stored(common, "values-common")
    found = places.join(bounded_broadcast(common), "value").withColumn("context", F.xxhash64("near"))
    met = ["value", "n_value", "context", "once"]
    meetings = (found.where("once = 1").join(held.select("row", "terms"), "row").select(*met, F.explode("terms").alias("term"))
                .unionByName(found.where("once = 0").select(*met, F.explode("near").alias("term"))))
    # Meetings are counted before they are shuffled, by surroundings first, so copies send one row.
    pairs = (meetings.groupBy("value", "n_value", "term", "context").agg(F.sum("once").alias("once"))
             .groupBy("value", "n_value", "term").agg(F.sum("once").alias("n_both"), F.count(F.lit(1)).alias("contexts"))
             .where(F.col("contexts") >= min_contexts))
    pairs = stored(pairs, "terms-met")
    candidates = bounded_broadcast(pairs.select("term").distinct())
    in_documents = (docs.select(F.explode(_terms(whole_text())).alias("term"))
        .join(candidates, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    shared = F.log(total * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    own = F.log(F.lit(float(max(total, 1))) / F.col("n_value"))
    telling = pairs.join(in_documents, "term").where((own > 0) & (shared >= disclosure * own)).select("value", "term")
    return (held.select("doc_id", "text_hash", F.explode("places.value").alias("value")).distinct().join(telling, "value")
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("term")).alias("terms")))


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE,
                       min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """(row, base, spans): each row of ``docs`` as a struct, its personal data, and that with its telling terms.

    Null texts count as empty and have no spans. A value is judged over all
    documents that hold it, repeated rows included. An empty table gives an
    empty result.
    """
    telling = bounded_broadcast(telling_terms(docs, disclosure, min_contexts)
                                .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"),
                         personal_spans(whole_text()).alias("base"))
    joined = packed.join(telling, (F.col("hash") == F.col("_hash"))
                         & F.col("row.doc_id").eqNullSafe(F.col("_id")), "left")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?iu:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    terms = F.when(F.col("terms").isNotNull(), in_pieces(
        whole_text(F.col("row.text")), lambda piece, start: _moved(matches(piece, pattern, len(PATTERNS), "term"), start)))
    return joined.select("row", "base", F.when(terms.isNull(), F.col("base"))
                         .otherwise(F.sort_array(F.concat("base", terms))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def _masked(text: Column, spans: Column) -> Column:
    """The text with every value replaced by its kind in brackets, and telling terms by [term]."""
    def of(ordered: Column) -> Column:
        # done[i] is how far the spans before i reach; a span inside an earlier one adds nothing.
        reach = F.aggregate(ordered, F.array(F.lit(0)), lambda done, x: F.concat(
            done, F.array(F.greatest(F.element_at(done, -1), x["stop"]))))
        return let(reach, lambda done: F.concat(F.array_join(F.transform(ordered, lambda x, i: F.when(
            x["start"] >= F.get(done, i), F.concat(F.substring(text, F.get(done, i) + 1, x["start"] - F.get(done, i)),
                                                   F.lit("["), x["kind"], F.lit("]"))).otherwise("")), ""),
            F.substring(text, F.element_at(done, -1) + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(let(spans, of))


def masked(text: Column, spans: Column) -> Column:
    """``_masked`` piece by piece; no span reaches from one into another."""
    def of(piece: Column, start: Column) -> Column:
        own = F.filter(spans, lambda x: (x["start"] >= start) & (x["start"] < start + F.length(piece)))
        return F.array(_masked(piece, _moved(own, -start)))
    return F.array_join(in_pieces(text, of), "")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and telling terms masked in the text, all other columns as they were.

    Null texts stay null, and an empty table gives an empty result.
    """
    found = find_personal_data(docs)
    text = F.when(F.size("spans") > 0, masked(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return with_new_text(found, text, docs)
