"""Prepares a corpus for training: from raw documents to packed sequences, in five stages.

Each stage gets all that the one before kept, as a table in the cluster's
shared folder, so a lost executor never costs more than the running stage.
Tables that a stage needs only on its way are removed once its result is there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagloom.llm import packing, personal_data, quality_rules, repeated_passages, simhash
from tagloom.llm.queries import BYTE_END, BYTE_TOKENIZER, documents
from tagloom.llm.text import stored_result


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that occur in an earlier document."""
    return repeated_passages.clean_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data and the terms that give it away."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences."""
    return packing.pack(docs, packing.default_tokenizer(BYTE_TOKENIZER), BYTE_END)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored_result(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
