"""Tokenised documents as compact binary shards with fast access to single documents.

The ids of each document are compressed on their own with zstandard, so one
document can be read without its neighbours. Short documents would compress
badly alone; a dictionary trained on id arrays of the corpus makes up for it.
A store is a folder with two Parquet tables:

* ``dictionary``: the shared dictionary and its SHA-256.
* ``shards``: rows of a few megabytes. ``frames`` holds the compressed
  documents end to end, and ``doc_ids``, ``n_tokens`` and ``offsets`` say where
  each one lies. ``dictionary_sha256`` names the dictionary that reads them.

Documents lie in ascending doc_id order over all shards.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.text import whole_text
from tagloom.llm.token_ids import word_encoder
from tagloom.operators.joins import bounded_broadcast

DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCUMENTS = 2_000   # about as many documents give blocks to train the dictionary on
SAMPLE_BLOCKS = 4_000      # at most as many blocks reach the driver; they only affect the compression
BLOCK_IDS = 1_024
SHARD_BYTES = 4 << 20
ENCODED_TEXTS = 512

SHARDS = ("part int, shard int, id_bytes int, dictionary_sha256 string, doc_ids array<long>, "
          "n_tokens array<long>, offsets array<long>, frames binary")


def _packed(ids: bytes, end: int, kind: str) -> np.ndarray:
    return np.append(np.frombuffer(ids, "<u4"), end).astype(kind)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> bytes:
    """A dictionary from a bounded sample of serialised id arrays; empty if there is nothing to learn from."""
    step = max(1, docs.count() // SAMPLE_DOCUMENTS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(step)) == 0)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = [ids[at:at + BLOCK_IDS].tobytes()
                    for ids in (_packed(x, end_id, kind) for x in encoder.encode(batch.column(0).to_pylist()))
                    for at in range(0, len(ids), BLOCK_IDS)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["block"])

    found = (sample.select(whole_text().alias("text")).mapInArrow(blocks, "block binary")
             .orderBy(F.xxhash64("block"), "block").limit(SAMPLE_BLOCKS).collect())
    samples = [bytes(row.block) for row in found]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:  # too few or too uniform samples: they serve as the dictionary themselves
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of every whole text, each closed by ``end_id``, into the new folder ``path``.

    Null texts count as empty and hold the end id alone. Rows that repeat a
    doc_id are all kept, ordered by the hash of their text. Null doc_ids come
    first. An empty table gives a store without documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    size = max(word_encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    dictionary = train_dictionary(docs, tokenizer, end_id, kind)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, dictionary binary") \
        .write.parquet(os.path.join(path, "dictionary"))

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("id_bytes", pa.int32()),
                        ("dictionary_sha256", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        squeeze = zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(dictionary), level=3)
        part, shard = TaskContext.get().partitionId(), 0
        docs_in, counts, offsets, frames, filled = [], [], [], [], 0

        def done() -> pa.RecordBatch:
            row = (part, shard, int(kind[-1]), digest, docs_in, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_TEXTS):
                part_of = batch.slice(at, ENCODED_TEXTS)
                for doc_id, ids in zip(part_of.column(0).to_pylist(), encoder.encode(part_of.column(1).to_pylist())):
                    values = _packed(ids, end_id, kind)
                    frame = squeeze.compress(values.tobytes())
                    docs_in.append(doc_id)
                    counts.append(len(values))
                    offsets.append(filled)
                    frames.append(frame)
                    filled += len(frame)
                    if filled >= SHARD_BYTES:
                        yield done()
                        shard += 1
                        docs_in, counts, offsets, frames, filled = [], [], [], [], 0
        if docs_in:
            yield done()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(shards, SHARDS).write.option("compression", "none").parquet(os.path.join(path, "shards")))


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, or of ``doc_ids`` only.

    ``start`` counts the ids of all documents before it. ``ids`` holds
    little-endian 32-bit integers. For single documents, shards without them
    aren't decoded, and of the others only the documents asked for.
    """
    dictionaries = {r.sha256: bytes(r.dictionary)
                    for r in spark.read.parquet(os.path.join(path, "dictionary")).collect()}
    shards = spark.read.schema(SHARDS).parquet(os.path.join(path, "shards"))
    # One row per shard: a running sum within each part, and one over the parts' totals.
    sizes = shards.select("part", "shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("shard")) - F.col("n")
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    starts = (sizes.select("part", "shard", before.alias("before")).join(earlier, "part")
              .select("part", "shard", (F.col("before") + F.col("earlier")).alias("first")))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>")))

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(v)) for k, v in dictionaries.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                first, width, name, docs, counts, offsets, frames = (batch.column(i)[row] for i in range(7))
                data, kind, read = frames.as_buffer(), f"<u{width.as_py()}", readers[name.as_py()]
                counts, offsets = counts.values.to_numpy(), offsets.values.to_numpy()
                begins = first.as_py() + np.cumsum(counts) - counts
                ends = np.append(offsets[1:], data.size)
                out = [(doc, int(begins[i]), int(counts[i]), np.frombuffer(
                    read.decompress(data[int(offsets[i]):int(ends[i])]), kind).astype("<u4").tobytes())
                    for i, doc in enumerate(docs.as_py()) if wanted is None or doc in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return (shards.join(bounded_broadcast(starts), ["part", "shard"])
            .select("first", "id_bytes", "dictionary_sha256", "doc_ids", "n_tokens", "offsets", "frames")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
