"""Hand-typed phone numbers matched to known ones, despite separators and one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.sources.tables import Tables


def _shortened(text: str) -> Column:
    """A text with each of its characters left out in turn, and the place of that character."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("rest")))


def match_numbers(typed: DataFrame, known: DataFrame) -> DataFrame:
    """(digits, edits, candidates, matched): for each text ``digits``, the nearest texts ``number``.

    ``edits`` is 0 for an equal number, else 1 if one replaced, missing or
    extra character explains the difference, else null. ``candidates`` counts
    the numbers that near. ``matched`` is the number if there is just one.

    No pairs are compared. Two texts with one difference become equal when the
    character at fault is left out, so both sides meet by what is left.
    """
    known = known.select("number").where(F.col("number").isNotNull()).distinct()
    typed = typed.select("digits").where(F.col("digits").isNotNull()).distinct()
    equal = typed.join(known.select(F.col("number").alias("digits")), "digits").select("digits", F.lit(True).alias("equal"))
    longest = known.agg(F.coalesce(F.max(F.length("number")), F.lit(0))).first()[0]
    unmatched = typed.join(equal, "digits", "left_anti").where(F.length("digits") <= longest + 1)

    # Place 0 stands for the whole text: it meets texts with one character more or less.
    def pieces(df: DataFrame, text: str) -> DataFrame:
        left_out = F.when(F.length(text) > 0, _shortened(text)).otherwise(F.array().cast("array<struct<place:int,rest:string>>"))
        return df.select(text, F.explode(left_out).alias("p")).select(text, "p.place", "p.rest")
    typed_pieces, known_pieces = pieces(unmatched, "digits"), pieces(known, "number")
    replaced = typed_pieces.join(known_pieces, ["place", "rest"]).select("digits", "number")
    extra = typed_pieces.join(known.select("number", F.col("number").alias("rest")), "rest").select("digits", "number")
    missing = known_pieces.join(unmatched.select("digits", F.col("digits").alias("rest")), "rest").select("digits", "number")
    near = (replaced.unionByName(extra).unionByName(missing).distinct().groupBy("digits")
            .agg(F.count(F.lit(1)).alias("candidates"), F.min("number").alias("number")))
    is_equal = F.coalesce("equal", F.lit(False))
    return (typed.join(equal, "digits", "left").join(near, "digits", "left").select(
        "digits", F.when(is_equal, 0).when(F.col("candidates") > 0, 1).alias("edits"),
        F.when(is_equal, 1).otherwise(F.coalesce("candidates", F.lit(0))).cast("long").alias("candidates"),
        F.when(is_equal, F.col("digits")).when(F.col("candidates") == 1, F.col("number")).alias("matched")))


def preorder_phone_match(t: Tables) -> DataFrame:
    """Every phone of the pre-order sheets as typed, with the known customer's phone that it stands for."""
    typed = (t.preorder_sheets.where(F.col("phone").isNotNull()).select("phone").distinct()
             .withColumn("digits", F.regexp_replace("phone", "[^0-9]", "")))
    found = match_numbers(typed, t.phones.select(F.col("phone").alias("number")))
    return typed.join(found, "digits").select("phone", "digits", "edits", "candidates",
                                              F.col("matched").alias("matched_phone"))
