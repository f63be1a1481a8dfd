"""Jobs over a folder of corpus tables: one function per operator, taking (spark, folder).

Every job runs over a whole table (``documents`` unless it says otherwise) and
over whole texts. The tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import (byte_bpe, exact_duplicates, lexicon_fingerprint, packing, personal_data, quality_model,
                         quality_rules, repeated_passages, simhash, suffix_dedup, token_store, whitening)
from tagloom.llm.packing import default_tokenizer
from tagloom.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END = 0
RANKS = "byte_bpe_multi_50k.tiktoken"
GOOD_SCORE = 0.3   # documents scored at least this count as good


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compressed token ids, reads them back and gives each one's place and checksum."""
    path = scratch_path(spark, "token-store")
    token_store.write_token_store(documents(spark, folder), path, default_tokenizer(WORD_TOKENIZER), WORD_END)
    return (token_store.read_token_store(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in long strings that occur elsewhere too, and a digest of what is left."""
    return suffix_dedup.remove_repeated_substrings(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents by byte-level BPE, decodes the ids, and gives digests of both."""
    ranks = default_tokenizer(RANKS)
    return byte_bpe.encode(documents(spark, folder), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of each document: counts by kind, and the places of it and of the terms that give it away."""
    found = personal_data.find_personal_data(documents(spark, folder))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[personal_data.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS],
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model that never saw the labels of a fifth of them."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = quality_model.train(docs, labels.where(~held_out))
    scored = quality_model.score(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and the next document's are."""
    return lexicon_fingerprint.edit_report(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest doc_id of its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Structure counts of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences and gives the place and checksum of every piece."""
    pieces = packing.pack(documents(spark, folder), default_tokenizer(BYTE_TOKENIZER), BYTE_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur earlier, and where those stood."""
    return repeated_passages.remove_repeats(documents(spark, folder)).select(
        F.col("row.doc_id").alias("doc_id"), "cleaned.text", "cleaned.removed", "cleaned.n_removed_chars")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each text, how many rows have the text, and a digest of it."""
    return exact_duplicates.duplicate_groups(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of the table ``embeddings`` along the leading components of all different ones, a row for each."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(x).cast("double") for x in (model.explained if model else [])])
    return (whitening.whiten(vectors, model)
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"),
                    F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).cast("double").alias("explained"),
                    F.lit(model.identity_error if model else None).cast("double").alias("identity_error")))
