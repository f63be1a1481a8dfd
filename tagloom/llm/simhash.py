"""Near-duplicate documents by SimHash.

Each document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form a group.

Candidates come from a ring of ``max_bits + 1`` segments of the fingerprint.
If two fingerprints differ in at most ``max_bits`` bits, then from some
segment on every chain of consecutive segments stays within its proportional
share of the differences: none in the first segment, at most one in the first
two, at most two in the first three, and so on. That makes a precise key: the
first segment is equal, and since the next segments hold at most one and two
differences, one half of the second and one third of the third are equal too.
Fingerprints that share a key are tested chain by chain, and the last chain is
the full ring, the whole distance.

Equal fingerprints are merged before the search. Within one key only a
spanning tree of the links is emitted, so large groups of copies never make
all their pairs. Keys with very many fingerprints are dealt out block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import stored, whole_text
from tagloom.operators.components import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
BLOCK = 8192  # fingerprints of one key that one group compares


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint: bit b is 1 if more than half of the shingles' XXH64 (seed 42) have bit b.

    Upper-case A-Z count as lower case. A text with fewer words than a shingle
    is one shingle; a text without words gets 0.
    """
    word = text.encode("utf-8", "surrogatepass").lower().split()
    if not word:
        return 0
    data = b" ".join(word)
    ends = np.cumsum(np.fromiter(map(len, word), np.int64, len(word)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(word))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(starts[:len(word) - k + 1].tolist(),
                                                              ends[k - 1:].tolist())), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column, as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="uint64").astype("int64")
    return of(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ring's ``max_bits + 1`` segments."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _key_plan(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(start segment, bit ranges that must be equal) for every key of a fingerprint."""
    ring, out = segments(max_bits), []
    for start in range(len(ring)):
        choices = []
        for j in range(min(3, len(ring))):
            first, width = ring[(start + j) % len(ring)]
            parts = (j + 1) * max_bits // len(ring) + 1
            cuts = [round(i * width / parts) for i in range(parts + 1)]
            choices.append([(first + a, b - a) for a, b in zip(cuts, cuts[1:])])
        out += [(start, list(ranges)) for ranges in product(*choices)]
    return out


def _keys(fp: Column, max_bits: int) -> Column:
    def bits(first: int, width: int) -> Column:
        return F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << width) - 1))

    plan, keys = _key_plan(max_bits), []
    widest = max(sum(width for _, width in ranges) for _, ranges in plan)
    for number, (start, ranges) in enumerate(plan):
        # The number stands above the widest bit string, so no two numbers share a key.
        key = F.lit(number << (widest - sum(width for _, width in ranges))).cast("long")
        for first, width in ranges:
            key = F.shiftleft(key, width).bitwiseOR(bits(first, width))
        keys.append(F.struct(key.alias("key"), F.lit(start).alias("start")))
    return F.array(*keys)


def _chains(max_bits: int) -> list[list[tuple[np.uint64, int]]]:
    """For each start: the bits of every chain and the differences it may hold."""
    ring, out = segments(max_bits), []
    for start in range(len(ring)):
        mask, chain = 0, []
        for j in range(len(ring)):
            first, width = ring[(start + j) % len(ring)]
            mask |= ((1 << width) - 1) << first
            chain.append((np.uint64(mask), (j + 1) * max_bits // len(ring)))
        out.append(chain)
    return out


def _linked(one: np.uint64, others: np.ndarray, chain: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Which of ``others`` pass every chain from this start; the last chain is the whole distance."""
    differ, index = others ^ one, np.arange(len(others))
    for mask, budget in chain:
        index = index[np.bitwise_count(differ[index] & mask) <= budget]
    return index


def _spanning_links(fps: np.ndarray, chain: list[tuple[np.uint64, int]]) -> list[tuple[int, int]]:
    """Links that connect exactly what all links among ``fps`` connect."""
    links, left = [], fps
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _linked(one, left, chain)
            if len(near):
                found = left[near]
                links += [(one, x) for x in found]
                reached.extend(found)
                left = np.delete(left, near)
    return links


def links_between(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all fingerprints (distinct, column ``fp``) within ``max_bits`` bits."""
    chains = _chains(max_bits)
    keyed = fps.select("fp", F.explode(_keys(F.col("fp"), max_bits)).alias("k")).select("fp", "k.*")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    # Spark sizes the keys by the fingerprints' table, which has a small part of their rows, and would broadcast them.
    dealt = (keyed.join(shared.hint("merge"), "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("key", "start", "fp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of(group: np.ndarray, fp: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.any(group[1:] != group[:-1], axis=1)) + 1
            links = []
            for a, b in zip(np.concatenate(([0], edges)), np.concatenate((edges, [len(fp)]))):
                if b - a > 1:
                    links += _spanning_links(fp[a:b], chains[start[a]])
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        held = None  # the last group of a batch may go on in the next
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in ("key", "low", "high", "fp", "start")]
            rows = np.column_stack(cols)
            rows = rows if held is None else np.concatenate((held, rows))
            cut = np.flatnonzero(np.any(rows[:, :3] != rows[-1, :3], axis=1))
            cut = cut[-1] + 1 if len(cut) else 0
            held = rows[cut:]
            if cut:
                yield of(rows[:cut, :3], rows[:cut, 3].copy().view(np.uint64), rows[:cut, 4])
        if held is not None:
            yield of(held[:, :3], held[:, 3].copy().view(np.uint64), held[:, 4])

    return (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(search, "a long, b long"))


def _rooted(prints: DataFrame, rank: Column, max_bits: int) -> DataFrame:
    """(fp, first, root): each different fingerprint, its smallest ``rank``, and its group's smallest fingerprint."""
    distinct = stored(prints.groupBy("fp").agg(F.min(rank).alias("first")), "simhash-distinct")
    roots = component_roots(links_between(distinct, max_bits)).withColumnRenamed("node", "fp")
    return distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id): every document, its fingerprint and its group's smallest doc_id.

    Null texts count as empty. Texts without words have fingerprint 0 and are
    linked like any other. A repeated row gives a repeated result. A null
    doc_id is never a group's id unless all of the group are null. An empty
    table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint(whole_text(), shingle_words).alias("fp")), "simhash")
    rooted = _rooted(prints, F.col("doc_id"), max_bits)
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(first, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest doc_id stays, and among equal ids the one with
    the smallest text hash. Null ids rank last. Only the texts make documents
    duplicates: rows that share a doc_id, or have none, each count on their own.
    Null texts count as empty, and an empty table gives an empty result.
    """
    prints = docs.select("doc_id", F.xxhash64("text").alias("hash"), fingerprint(whole_text(), shingle_words).alias("fp"))
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "hash")
    kept = (_rooted(prints, rank, max_bits).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("_kept"), F.col("first.hash").alias("_kept_hash")))
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    same = (F.col("_hash") == F.col("_kept_hash")) & F.col("_id").eqNullSafe(F.col("_kept"))
    # Rows with equal id and text are left together; any one of them stays.
    return packed.join(kept, same, "left_semi").groupBy("_id", "_hash").agg(F.any_value("row").alias("row")).select("row.*")
