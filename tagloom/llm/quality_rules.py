"""Quality rules whose thresholds follow the corpus.

Fixed cut-offs suit one language or site and fail on the next. Here every
document gets a few structure ratios, and each ratio's usual range is learnt
per language and source from quantile sketches. A sketch counts values in
logarithmic bins, so a quantile is right within a few percent, sketches merge
by adding counts, and a run always gives the same thresholds. Documents far
outside the usual range of their own language and source are rejected.

All steps are built-in expressions. Counts meet the small table of thresholds,
and texts only the digests of those that are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.text import let, stored, whole_text, words
from tagloom.operators.joins import bounded_broadcast

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios with adaptive upper thresholds, and the least distance from the upper quartile that counts
# as far: where nearly all documents have the same value, quartiles alone would reject harmless ones.
MARGINS = {"symbols_per_word": 0.1, "dup_line_share": 0.35, "repeat_share": 0.2, "mean_word_chars": 3.0}
SPREAD = 3.0          # quartile ranges beyond the upper quartile
BIN_GROWTH = 1.04     # neighbouring bins differ by 4 percent
SMALLEST = 1e-4       # values below share the lowest bin
TYPICAL = 10          # documents of its language that each source's sketch is merged with


def repeated_window_words(word: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text."""
    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.filter(
            s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))))
        return let(F.sort_array(F.transform(starts, lambda x: x["i"])), lambda p: F.aggregate(
            F.transform(p, lambda v, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - v, F.lit(width)))),
            F.lit(0), lambda total, x: total + x))

    def of(w: Column) -> Column:
        # The last, shorter windows hash like no full window, so they never count as repeats.
        grams = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))
        return F.when(F.size(w) > width, let(grams, lambda g: F.when(
            F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))).otherwise(0)
    return let(word, of).cast("long")


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the structure counts of each whole text."""
    text = whole_text()
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.select(*keep, text.alias("_text"))
           .withColumn("_words", words(F.col("_text"))).withColumn("_lines", lines))
    return out.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        repeated_window_words(F.col("_words")).alias("n_repeat_words"))


def ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / n,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / n,
            "mean_word_chars": F.col("word_chars") / n}


def base_failed(min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def sketches(measured: DataFrame) -> DataFrame:
    """(lang, source, ratio, bin, n): counts per logarithmic bin; adding the counts merges sketches."""
    bins = [F.struct(F.lit(name).alias("ratio"),
                     F.floor(F.log(F.greatest(value, F.lit(SMALLEST))) / F.log(F.lit(BIN_GROWTH))).alias("bin"))
            for name, value in ratios().items()]
    return (measured.where(~base_failed()).select("lang", "source", F.explode(F.array(*bins)).alias("x"))
            .groupBy("lang", "source", "x.ratio", "x.bin").agg(F.count(F.lit(1)).alias("n")))


def _running(sketch: DataFrame, by: list[str]) -> DataFrame:
    """The merged sketch of each group, with the count up to each bin and the group's total."""
    group = Window.partitionBy(*by, "ratio")
    return (sketch.groupBy(*by, "ratio", "bin").agg(F.sum("n").alias("n"))
            .withColumn("below", F.sum("n").over(group.orderBy("bin"))).withColumn("total", F.sum("n").over(group)))


def _typical(sketch: DataFrame, by: list[str]) -> DataFrame:
    """A sketch of ``TYPICAL`` documents for each group, at evenly spaced quantiles of it."""
    def up_to(count: Column) -> Column:
        return F.floor(TYPICAL * count / F.col("total") + 0.5)
    n = up_to(F.col("below")) - up_to(F.col("below") - F.col("n"))
    return _running(sketch, by).select(*by, "ratio", "bin", n.alias("n")).where("n > 0")


def thresholds(sketch: DataFrame) -> DataFrame:
    """(lang, source, one threshold per ratio).

    Each source's sketch is merged with typical documents of its language, and
    each language's with those of the whole corpus. They decide where a source
    has next to no documents of its own, and fade as it grows.
    """
    langs = sketch.select("lang").distinct().crossJoin(F.broadcast(_typical(sketch, [])))
    of_lang = _typical(sketch.select("lang", "ratio", "bin", "n").unionByName(langs), ["lang"])
    of_lang = bounded_broadcast(of_lang.withColumnRenamed("lang", "_lang"))
    added = (sketch.select("lang", "source").distinct().join(of_lang, F.col("lang").eqNullSafe(F.col("_lang")))
             .drop("_lang"))
    value = F.pow(F.lit(BIN_GROWTH), F.col("bin") + 0.5)
    quartiles = (_running(sketch.unionByName(added), ["lang", "source"]).groupBy("lang", "source", "ratio").agg(
        F.min(F.when(F.col("below") >= 0.25 * F.col("total"), value)).alias("low"),
        F.min(F.when(F.col("below") >= 0.75 * F.col("total"), value)).alias("high")))
    spread = SPREAD * (F.col("high") - F.col("low"))
    return quartiles.groupBy("lang", "source").agg(*[
        F.max(F.when(F.col("ratio") == name, F.col("high") + F.greatest(spread, F.lit(margin)))).alias(f"max_{name}")
        for name, margin in MARGINS.items()])


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with base_failed and kept.

    A document is kept if it passes the base rules and none of its ratios
    exceeds the threshold of its language and source. Null languages and
    sources are groups of their own.
    """
    limits = bounded_broadcast(limits.withColumnRenamed("lang", "_lang").withColumnRenamed("source", "_source"))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    far = F.lit(False)
    for name, value in ratios().items():
        far = far | F.coalesce(value > F.col(f"max_{name}"), F.lit(False))
    return (joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~far)
            .drop("_lang", "_source", *[f"max_{name}" for name in MARGINS]))


def verdicts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document, lang and source among them, with its counts, base_failed and kept."""
    measured = stored(measure(docs, keep), "quality-counts")
    return judge(measured, thresholds(stored(sketches(measured), "quality-sketches")))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its structure counts, base_failed and kept.

    Null and empty texts have no words and fail the base rules. Repeated rows
    give repeated results. An empty table gives an empty result.
    """
    return verdicts(docs, ["doc_id", "lang", "source"])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with all their columns.

    Equal texts of one language and source share a verdict, so only the digests
    of rejected texts are stored, once each, and no text is measured twice or
    copied. Null and empty texts go, repeated rows stay or go together, and an
    empty table gives an empty result.
    """
    def digest(text: Column) -> Column:
        return F.unhex(F.md5(whole_text(text)))
    judged = verdicts(docs.select(digest(docs["text"]).alias("digest"), "text", "lang", "source"), ["digest", "lang", "source"])
    rejected = stored(judged.where(~F.col("kept")).select("digest", "lang", "source").distinct(), "quality-rejected")
    return docs.join(rejected, (digest(docs["text"]) == rejected["digest"]) & docs["lang"].eqNullSafe(rejected["lang"])
                     & docs["source"].eqNullSafe(rejected["source"]), "left_anti")
