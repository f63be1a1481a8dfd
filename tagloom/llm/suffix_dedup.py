"""Removes long byte strings that occur more than once in a corpus, exactly and wherever they start.

A suffix array finds all repeats of a text, but not of a corpus too large for
one machine. So hashing first narrows the search to places that can repeat:

1. Every start of a ``LENGTH``-byte string is tied to an anchor: among the
   next ``REACH`` positions, the one whose following bytes hash lowest. Equal
   strings have equal anchors. Neighbouring starts mostly share one, and so
   form a run. All strings of a run hold the ``CORE`` bytes from the anchor on,
   so only runs whose core occurs elsewhere matter.
2. If all runs around a core have the same surroundings, all their strings
   repeat, and there's nothing to sort. This settles the inside of copies.
3. What remains are the edges of repeats. Each different run is cut into slices
   of up to ``STEP`` starts. Slices whose common bytes occur elsewhere are
   written with these as one symbol, and a suffix array over many slices
   brings equal strings together.

A core that very many different runs share is dealt out in blocks; the strings
of its blocks are then compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.suffix_array import suffix_array
from tagloom.llm.text import stored, whole_text

LENGTH = 200
REACH = 100
CORE = LENGTH - REACH + 1
STEP = 25                 # string starts that are sorted around the same common bytes
GRAM = 16                 # bytes hashed at each position to choose anchors; a power of two
BLOCK_RUNS = 2_000        # different runs of one core that one suffix array holds at least
ARRAY_SYMBOLS = 200_000
BROADCAST_RANGES = 2_000_000
SEGMENT = 1 << 19         # positions handled at once in very long texts

DOCUMENT = ["doc_id", "text_hash"]
EDGE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of the ``GRAM`` bytes from each position on."""
    h = data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    factor, step = 0xD6E8FEB86659FD93, 1
    while step < GRAM:
        h = h[:-step] * np.uint64(factor) + h[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(starts, stops, anchors) of the runs of string starts; stops are exclusive."""
    low = np.uint64((1 << 20) - 1)
    for begin in range(0, len(text) - LENGTH + 1, SEGMENT):
        part = np.frombuffer(text, np.uint8, min(SEGMENT + LENGTH - 1, len(text) - begin), begin)
        h = _hashes(part)
        least = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # of equal hashes the leftmost counts
        step = 1
        while 2 * step <= REACH:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        if REACH > step:
            least = np.minimum(least[:step - REACH], least[REACH - step:])
        anchor = (least[:len(part) - LENGTH + 1] & low).astype(np.int64)
        cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        starts = np.concatenate(([0], cuts))
        yield starts + begin, np.concatenate((cuts, [len(anchor)])) + begin, anchor[starts] + begin


def _signed(values: Iterator[int], n: int) -> np.ndarray:
    return np.fromiter(values, np.uint64, n).view(np.int64)


def corpus_runs(texts: DataFrame) -> DataFrame:
    """One row per run: its document, bounds and anchor, and 64-bit digests of its core and of all its bytes."""
    digest = xxhash.xxh3_64_intdigest

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text in zip(*(batch.column(i) for i in range(3))):
                data = text.as_buffer().to_pybytes()
                for starts, stops, anchors in runs(data):
                    n = len(starts)
                    core = _signed((digest(data[a:a + CORE]) for a in anchors.tolist()), n)
                    whole = _signed((digest(data[a:b + LENGTH - 1])
                                     for a, b in zip(starts.tolist(), stops.tolist())), n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id.as_py()] * n, pa.int64()), pa.array([text_hash.as_py()] * n, pa.int64()),
                         pa.array(starts, pa.int64()), pa.array(stops, pa.int64()), pa.array(anchors, pa.int64()),
                         pa.array(core), pa.array(whole)],
                        ["doc_id", "text_hash", "start", "stop", "anchor", "core", "whole"])
    return texts.mapInArrow(of, "doc_id long, text_hash long, start long, stop long, anchor long, core long, whole long")


def _join_ranges(texts: DataFrame, ranges: DataFrame, name: str, how: str) -> DataFrame:
    """Joins per-document lists to the texts; they are broadcast only if all lists together are short."""
    ranges = stored(ranges, "ranges").withColumnsRenamed({c: f"_{c}" for c in DOCUMENT})
    total = ranges.agg(F.sum(F.size(name))).first()[0] or 0
    return texts.join(F.broadcast(ranges) if total <= BROADCAST_RANGES else ranges,
                      F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), how)


def _slices(rows: list[tuple]) -> Iterator[tuple[int, int, int, int, int]]:
    """(symbol, run, first, end, at): the slices of runs that can hold repeats, by offsets into the run's bytes.

    A slice has the string starts from ``first`` to ``end``. All its strings
    hold the ``LENGTH - STEP + 1`` bytes from ``at`` on, and ``symbol``
    stands for these. Slices are cut by distance to the anchor, so equal
    strings lie in slices with equal common bytes. A slice whose common bytes
    occur only once is left out, unless its core has more blocks.
    """
    common: dict[bytes, list[tuple[int, int, int, int]]] = {}
    for number, (_, _, _, _, _, start, anchor, stop, data) in enumerate(rows):
        first, n = 0, stop - start
        while first < n:
            at = (anchor - start - first) % STEP + first  # the last start that a whole slice would have
            end = min(at + 1, n)
            common.setdefault(data[at:at + LENGTH - STEP + 1], []).append((number, first, end, at))
            first = end
    return ((symbol, *place) for symbol, places in enumerate(common.values(), 256)
            if len(places) > 1 or rows[places[0][0]][2] for place in places)


def _repeats(rows: list[tuple]) -> pa.RecordBatch:
    """Ranges of repeated string starts by one suffix array, and a digest for each start if its core has more blocks."""
    text: list[int] = []
    places, begins, sizes = [], [], []
    for symbol, number, first, end, at in _slices(rows):
        data = rows[number][8]
        places.append((number, first))
        begins.append(len(text))
        sizes.append(end - first)
        text += data[first:at]
        text.append(symbol)
        text += data[at + LENGTH - STEP + 1:end + LENGTH - 1]
        text.append(-1)
    out = []
    if text:
        begin = np.array(begins)
        change = np.zeros(len(text) + 1, np.int8)
        change[begin], change[begin + sizes] = 1, -1
        is_start = np.cumsum(change, dtype=np.int8) > 0
        order = np.array(suffix_array([*text, -2]))
        order = order[is_start[order]]
        # A string is STEP symbols long, with its common bytes as one of them.
        strings = np.lib.stride_tricks.sliding_window_view(np.array(text, np.int32), STEP)[order]
        equal = np.concatenate(([False], (strings[1:] == strings[:-1]).all(axis=1), [False]))
        found = np.sort(order[equal[1:] | equal[:-1]])
        cuts = np.flatnonzero(np.diff(found) != 1) + 1
        if len(found):
            low, high = found[np.concatenate(([0], cuts))], found[np.concatenate((cuts - 1, [-1]))]
            piece = np.searchsorted(begin, low, "right") - 1
            for i, skip, n in zip(piece.tolist(), (low - begin[piece]).tolist(), (high - low + 1).tolist()):
                number, first = places[i]
                _, _, _, doc_id, text_hash, start = rows[number][:6]
                out.append((doc_id, text_hash, start + first + skip, start + first + skip + n, None))
    for _, _, split, doc_id, text_hash, start, _, stop, data in rows:
        if split:
            out += [(doc_id, text_hash, start + i, start + i + 1, xxhash.xxh3_128_digest(data[i:i + LENGTH]))
                    for i in range(stop - start)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, EDGE_TYPES)],
                                      ["doc_id", "text_hash", "start", "stop", "digest"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated string starts among runs that come sorted by core and block; digests where a core has more blocks.

    A suffix array ends where a core or block does, once it is large enough.
    """
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
            if size > ARRAY_SYMBOLS and row[:2] != rows[-1][:2]:
                yield _repeats(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[8]) - CORE + 2
    if rows:
        yield _repeats(rows)


def repeated_starts(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, stop): ranges of starts whose ``LENGTH``-byte string also starts elsewhere."""
    found = stored(corpus_runs(texts), "runs")
    cores = (found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
             .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")))
    shared = stored(found.join(cores, "core"), "shared-runs")
    place = F.struct(*DOCUMENT, "start", "anchor", "stop")
    kinds = stored(shared.where("mixed").groupBy("core", "whole")
                   .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")), "run-kinds")
    copies = shared.where("mixed").join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    settled = shared.where("not mixed").unionByName(copies).select(*DOCUMENT, "start", "stop")

    blocks = (kinds.groupBy("core").agg(F.ceil(F.count(F.lit(1)) / BLOCK_RUNS).alias("blocks")).where("blocks > 1"))
    dealt = (kinds.join(blocks, "core", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("whole"), F.col("blocks"))))
    wanted = dealt.groupBy("at.doc_id", "at.text_hash").agg(F.collect_list(F.struct(
        "core", "block", (F.col("blocks") > 1).alias("split"), "at.start", "at.anchor", "at.stop")).alias("runs"))
    data = (_join_ranges(texts, wanted, "runs", "inner")
            .select("doc_id", "text_hash", "data", F.explode("runs").alias("r"))
            .select("r.core", "r.block", "r.split", "doc_id", "text_hash", "r.start", "r.anchor", "r.stop",
                    F.substring("data", (F.col("r.start") + 1).cast("int"),
                                (F.col("r.stop") - F.col("r.start") + LENGTH - 1).cast("int")).alias("bytes")))
    edges = stored(data.repartition("core", "block").sortWithinPartitions("core", "block")
                   .mapInArrow(_edges, "doc_id long, text_hash long, start long, stop long, digest binary"), "edges")
    across = edges.where("digest is not null")
    repeated = across.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    return (settled.unionByName(edges.where("digest is null").drop("digest"))
            .unionByName(across.join(repeated, "digest", "left_semi").drop("digest")))


def covered(starts: Column) -> Column:
    """Joins ranges of string starts into the maximal byte ranges that their strings cover."""
    @F.pandas_udf("array<struct<start: long, stop: long>>")
    def of(lists: pd.Series) -> pd.Series:
        out = []
        for found in lists:
            spans: list[list[int]] = []
            for a, b in sorted((x["start"], x["stop"] + LENGTH - 1) for x in found):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], b)
                else:
                    spans.append([a, b])
            out.append([{"start": a, "stop": b} for a, b in spans])
        return pd.Series(out)
    return of(starts)


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, removed, kept) of every document.

    Texts are taken as UTF-8 bytes, null as empty. A byte goes if a string of
    ``LENGTH`` bytes that also starts anywhere else covers it, in the same
    document or another; repeated rows are each other's copies. ``removed`` has
    the maximal removed ranges, ``kept`` the remaining bytes. An empty table
    gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                        whole_text().cast("binary").alias("data"))
    spans = (repeated_starts(texts).groupBy(*DOCUMENT)
             .agg(F.collect_list(F.struct("start", "stop")).alias("starts"))
             .select(*DOCUMENT, covered(F.col("starts")).alias("removed")))

    @F.pandas_udf("binary")
    def rest(data: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(data, removed):
            at, kept = 0, []
            for span in spans if spans is not None else ():
                kept.append(text[at:span["start"]])
                at = span["stop"]
            out.append(b"".join([*kept, text[at:]]))
        return pd.Series(out)

    joined = _join_ranges(texts, spans, "removed", "left").withColumn("kept", rest("data", "removed"))
    n_bytes = F.length("data").cast("long")
    return joined.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
                         F.coalesce("removed", F.array().cast("array<struct<start: long, stop: long>>")).alias("removed"),
                         "kept")
