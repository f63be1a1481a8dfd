"""Document fingerprints from the words that matter, after the I-Match method.

Very common words say little about a document, and very rare ones are often
typing errors. The lexicon holds the words between: those in a chosen band of
inverse document frequency over the whole corpus. A document's fingerprint
hashes its different lexicon words in sorted order. One such hash changes with
a single word, so several random parts of the lexicon are hashed, each on its
own: an edit spares the parts it doesn't touch. How many parts the lexicon is
split into follows the number of lexicon words in the document, at two
neighbouring levels, so that an edit which shifts the number a little still
leaves a level in common. For long documents these levels are a sample of the
words, which tells how large an edit is. One more level has all their words,
so no change of a lexicon word goes unseen.

All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.text import let, stored, whole_text, words

SLOTS = 1 << 24            # the lexicon is kept as one bit for each hash slot
WORD_BITS = 64
MOST_FREQUENT = 0.10       # share of documents; more common words are left out
LEAST_FREQUENT = 0.00002   # with at least LEAST_DOCUMENTS; rarer words are left out
LEAST_DOCUMENTS = 2
PARTS = 32                 # random lexicon parts that are hashed at each level
WHOLE_LEVEL = 5            # the level with just these parts, 2 to its power


def _hashes(text: Column) -> Column:
    """The different words of a text, as 64-bit hashes."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)))


def _slot(word: Column) -> Column:
    return word.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def lexicon(texts: DataFrame, most: float = MOST_FREQUENT, least: float = LEAST_FREQUENT) -> DataFrame:
    """One row, ``bits``: which hash slots hold lexicon words, as 64-bit masks in slot order.

    ``texts`` has a column ``text``. Each word is counted on its own, however
    large the vocabulary. The most frequent word of a slot decides for it, so
    no very common word gets in beside a lexicon word. A document has a bounded
    number of words, so only a bounded number of them can reach the least share
    of documents: the slots don't fill up as the corpus grows. The result has
    the same size for every corpus, two megabytes.
    """
    total = texts.count()
    counts = (texts.select(F.explode(_hashes(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= max(LEAST_DOCUMENTS, least * total)))
    band = (counts.groupBy(_slot(F.col("word")).alias("slot")).agg(F.max("n").alias("n"))
            .where(F.col("n") <= max(LEAST_DOCUMENTS, most * total)))
    masks = band.select(F.expr(f"slot div {WORD_BITS}").cast("long").alias("at"),
                        F.expr(f"shiftleft(1L, cast(slot % {WORD_BITS} as int))").alias("mask"))
    every = texts.sparkSession.range(SLOTS // WORD_BITS).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("mask"))
    dense = masks.unionByName(every).groupBy("at").agg(F.bit_or("mask").alias("mask"))
    return dense.agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "mask"))), lambda x: x["mask"]).alias("bits"))


def fingerprint(text: Column, bits: Column) -> Column:
    """The fingerprint of a text: ``level:hash,hash,...`` at two or three levels, joined by semicolons.

    The hashes of the first level together cover all lexicon words of the text.
    A part without words of the document has an empty hash. A text without
    lexicon words has ``=`` and a hash of all its words. Equal texts have
    equal fingerprints.
    """
    def level(word: Column, number: Column) -> Column:
        parts = F.call_function("shiftleft", F.lit(1).cast("long"), number)

        def hashes(chosen: Column) -> Column:
            return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: let(
                F.filter(chosen, lambda x: x["part"] == part), lambda own: F.when(F.size(own) > 0, F.substring(F.hex(
                    F.xxhash64(own)), -8, 8)).otherwise(""))), ",")
        placed = F.transform(word, lambda w: F.struct(F.pmod(F.xxhash64(w, number), parts).alias("part"), w.alias("word")))
        return F.concat_ws(":", number, let(F.filter(placed, lambda x: x["part"] < PARTS), hashes))

    def known(masks: Column) -> Column:
        return F.filter(_hashes(text), lambda word: F.call_function(
            "getbit", F.get(masks, F.shiftright(_slot(word), 6)), _slot(word).bitwiseAND(F.lit(63))) == 1)

    def of(word: Column) -> Column:
        number = F.floor(F.log2(F.size(word).cast("double"))).cast("int")
        return F.when(F.size(word) == 0, F.concat(F.lit("="), F.hex(F.xxhash64(F.array_join(words(F.lower(text)), " "))))) \
            .otherwise(let(number, lambda k: F.concat_ws(
                ";", F.when(k > WHOLE_LEVEL, level(word, F.lit(WHOLE_LEVEL))), level(word, k), level(word, k + 1))))
    return let(F.sort_array(let(bits, known)), of)


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: the share of equal hashes among the parts either document has words in, at their best common level.

    The first level, which covers all words, weighs as much as one more hash. So only equal fingerprints give 1.
    """
    def level(a: Column, b: Column) -> Column:
        both = F.arrays_zip(F.split(F.split(a, ":")[1], ",").alias("a"), F.split(F.split(b, ":")[1], ",").alias("b"))
        return let(F.filter(both, lambda x: (x["a"] != "") | (x["b"] != "")), lambda used: F.when(
            F.size(used) > 0, F.size(F.filter(used, lambda x: x["a"] == x["b"])) / F.size(used)).otherwise(0.0))

    def common(a: Column, b: Column) -> Column:
        scores = F.flatten(F.transform(a, lambda x: F.transform(F.filter(
            b, lambda y: F.split(x, ":")[0] == F.split(y, ":")[0]), lambda y: level(x, y))))
        first = F.when(F.split(a[0], ":")[0] == F.split(b[0], ":")[0], level(a[0], b[0])).otherwise(0.0)
        return (PARTS * F.coalesce(F.array_max(scores), F.lit(0.0)) + first) / (PARTS + 1)
    return (F.when(one == other, F.lit(1.0))
            .when(one.startswith("=") | other.startswith("="), F.lit(0.0))
            .otherwise(let(F.split(one, ";"), lambda a: let(F.split(other, ";"), lambda b: common(a, b)))))


def with_fingerprint(texts: DataFrame, text: str, name: str, bits: Column) -> DataFrame:
    """``texts`` with the fingerprint of column ``text``; ``bits`` is the lexicon as a scalar subquery."""
    # A column of its own, since functions over arrays can't hold a subquery. Spark merges both steps into one.
    return texts.withColumn("_bits", bits).withColumn(name, fingerprint(F.col(text), F.col("_bits"))).drop("_bits")


def with_next_text(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text, fingerprint) with next_text and next_fingerprint of the next row by doc_id.

    The row after the last is the first. No step orders all rows in one place:
    they are dealt into ranges of doc_id, as many as a shuffle has partitions,
    and the row that opens a range also goes to the range before. Null doc_ids
    come first, and rows with equal ids follow the hash of their text.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    opening = stored(texts.select(key.alias("key")).repartitionByRange(ranges, "key")
                     .groupBy(F.spark_partition_id().alias("range")).agg(F.min("key").alias("key"))
                     .agg(F.sort_array(F.collect_list("key")).alias("keys")), "opening-ids").scalar()
    halves = F.lit([1 << i for i in reversed(range(ranges.bit_length()))])

    def dealt(first: Column) -> Column:
        # Number of opening ids at or below the key, less one.
        own = F.aggregate(halves, F.lit(0), lambda at, half: F.when(
            F.coalesce(F.get(first, at + half - 1) <= F.col("_key"), F.lit(False)), at + half).otherwise(at))
        return let(own, lambda n: F.concat(
            F.array(F.struct((n - 1).alias("range"), F.lit(0).alias("lent"))),
            F.when(F.get(first, n - 1) == F.col("_key"), F.array(F.struct(
                F.when(n == 1, F.size(first) - 1).otherwise(n - 2).alias("range"),
                F.when(n == 1, 2).otherwise(1).alias("lent")))).otherwise(F.array())))
    order = Window.partitionBy("range").orderBy("turn", "_key", F.xxhash64("text"))
    following = F.lead(F.struct("text", "fingerprint")).over(order)
    return (texts.withColumn("_key", key).withColumn("_opening", opening)
            .withColumn("_to", let(F.col("_opening"), dealt)).drop("_opening").withColumn("_to", F.explode("_to"))
            .select("doc_id", "text", "fingerprint", "_key", "_to.range", "_to.lent")
            .withColumn("turn", F.when(F.col("lent") == 2, 1).otherwise(0))
            .withColumn("next", following).where("lent = 0")
            .select("doc_id", "text", "fingerprint", F.col("next.text").alias("next_text"),
                    F.col("next.fingerprint").alias("next_fingerprint")))


def edited(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as much of the start of another, or all of it."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(following, F.lit(1), quarter))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text, fingerprint) of every document. Null texts count as empty, repeated rows give repeated results."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    return with_fingerprint(texts, "text", "fingerprint", stored(lexicon(texts), "lexicon").scalar())


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each document against itself with a new last quarter, and against the next one.

    Null texts count as empty. Repeated rows are each other's next document. A
    single row follows itself, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    bits = stored(lexicon(texts), "lexicon").scalar()
    pairs = with_next_text(with_fingerprint(texts, "text", "fingerprint", bits)).withColumn(
        "edited", edited(F.col("text"), F.col("next_text")))
    return with_fingerprint(pairs, "edited", "edited_fingerprint", bits).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
