"""Groups of documents with the same text.

Texts count as equal if they differ in nothing but the length and kind of
white space between words. Rows meet by a 128-bit hash of the text, and within
a hash by the text itself, byte by byte, so a collision never joins two texts.
Copies are combined before the shuffle: of a text that fills a third of the
table, each task sends one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import SPACE, whole_text


def content_hash(text: Column) -> Column:
    """A 128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def plain_text(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(whole_text(text), SPACE, " ")


def duplicate_groups(docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``keep_id`` is the smallest doc_id with the row's text, ``group_size`` the
    number of rows with it, and ``text_sha256`` the digest of the text with its
    white space evened out. Null texts count as empty, and empty texts are
    equal. Rows without a doc_id are kept only if no row with their text has
    one; repeated rows count each and are all kept if one of them is. For
    exactly one row per text see ``keep_first``. An empty table gives an empty
    result.
    """
    texts = docs.select("doc_id", plain_text(F.col("text")).alias("text")).withColumn("hash", hash_of(F.col("text")))
    copies = (texts.groupBy("hash", "text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1)
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(copies, ["hash", "text_sha256"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per text: the one with the smallest doc_id, rows without one last.

    The row keeps all its columns and its text as it was. Null texts count as
    empty. An empty table gives an empty result.
    """
    text = plain_text(F.col("text"))
    rows = docs.select(content_hash(text).alias("hash"), text.alias("plain"), F.struct(*docs.columns).alias("row"))
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"))
    return rows.groupBy("hash", "plain").agg(F.min_by("row", order).alias("row")).select("row.*")
