"""Removes passages that repeat earlier text, by hashing lines, the clauses in them, and short runs of words.

A text is cut into units: lines, and within a line its clauses. A passage
pasted into running text seldom starts and ends with a clause, so runs of
``RUN_WORDS`` words are units too. Where they start depends only on the words
there: of any ``NEAR_STARTS`` places in a row, the one with the smallest hash
is a start. So two copies of a passage have the same runs, whatever stands
around them, and at most ``NEAR_STARTS - 1`` words at either end are in none.

Each unit is normalised (lower case, single spaces) and hashed. Over the whole
corpus, the first occurrence of a digest, by document id and position, stays.
Any other occurrence is a repeat. Repeats are removed where they cover at
least ``min_words`` words in a row: short stock phrases stay, whole passages
go. In scripts without spaces between words, each character counts as a word.
The removed stretches are kept as offsets into the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import stored, whole_text, with_new_text

MIN_WORDS = 25

# A unit ends after a line break, or after punctuation that white space follows.
UNIT = re.compile(r"[^\n.!?,;:]*(?:[.!?,;:]+(?![\s.!?,;:])[^\n.!?,;:]*)*(?:[.!?,;:]+[^\S\n]*\n?|\n|\Z)")

LAST_ID = 2**63 - 1  # the last rank of rows without a doc_id

RUN_WORDS = 13
NEAR_STARTS = 12

# What a character is: 0 white space, 1 part of a word, 2 a word of its own (South-East Asian, Tibetan, kana, Han).
KIND = np.ones(0x110000, np.uint8)
KIND[[c for c in range(0x3001) if chr(c).isspace()]] = 0
for _first, _last in ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3001, 0x312F), (0x31F0, 0x31FF),
                      (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)):
    KIND[_first:_last + 1] = 2


def _code(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _places(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of every word."""
    kind = KIND[code]
    word, edge = kind > 0, np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:] & kind[:-1], 1, out=edge[1:-1])
    return np.flatnonzero(word & edge[:-1]), np.flatnonzero(word & edge[1:]) + 1


def _hashes(code: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word's characters and the space after it."""
    mixed = code * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    return np.add.reduceat(mixed, starts)


def _over_near(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of every ``NEAR_STARTS`` values in a row."""
    width = 1
    while width < NEAR_STARTS:
        step = min(width, NEAR_STARTS - width)
        values, width = pick(values[:-step], values[step:]), width + step
    return values


def _run_starts(hashes: np.ndarray) -> np.ndarray:
    """The words that start a run: of any ``NEAR_STARTS`` in a row the smallest, and its equals."""
    pair = (hashes[:-1] * np.uint64(3) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    pair = (pair ^ (pair >> np.uint64(32)))[:len(hashes) - RUN_WORDS + 1]
    smallest = np.pad(_over_near(np.minimum, pair), NEAR_STARTS - 1)
    return np.flatnonzero(_over_near(np.maximum, smallest) == pair)


def units(text: str) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """(bounds, units): where each word's stretch of text starts and the last ends, and (first word, end, digest) of each unit.

    Bounds are code points. A clause's first word has the clause's start as
    its bound, so clauses leave no gaps.
    """
    digest = xxhash.xxh3_64_intdigest
    ends, digests = [0], []
    for found in UNIT.finditer(text):
        word = found.group().lower().split()
        if word:
            ends.append(found.end())
            digests.append(digest(" ".join(word).encode("utf-8")) - 2**63)
    bounds = np.append(_places(_code(text))[0], 0)
    at = np.searchsorted(bounds[:-1], ends)
    bounds[at] = ends
    at = at.tolist()
    out = list(zip(at[:-1], at[1:], digests))
    if len(bounds) > RUN_WORDS + NEAR_STARTS - 1:
        plain = " ".join(text.lower().split()) + " "
        code = _code(plain)
        starts, stops = _places(code)
        first = _run_starts(_hashes(code, starts))
        out += [(i, i + RUN_WORDS, digest(plain[a:b].encode("utf-8")) - 2**63) for i, a, b in zip(
            first.tolist(), starts[first].tolist(), stops[first + RUN_WORDS - 1].tolist())]
    return bounds, out


def _rank() -> Column:
    """The doc_id; rows without one follow in the order of their text hash, in the last 2**61 numbers."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID) - F.shiftrightunsigned(F.xxhash64("text"), 3))


def corpus_units(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): the different units of every whole text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                own = [{unit[2] for unit in units(text)[1]} for text in part.column(1).to_pylist()]
                ids = np.repeat(part.column(0).to_numpy(), [len(x) for x in own])
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(
                    [digest for x in own for digest in x], pa.int64())], ["doc_id", "digest"])
    return docs.select(_rank().alias("doc_id"),
                       whole_text().alias("text")).mapInArrow(cut, "doc_id long, digest long")


def repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, digests): for each document the units that an earlier document has too."""
    found = stored(corpus_units(docs), "units")
    first = (found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("digest", "first"))
    return (found.join(first, "digest").where(F.col("doc_id") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("digest").alias("digests")))


def repeated_stretches(text: str, earlier: set[int], min_words: int) -> list[tuple[int, int]]:
    """Start and end of each stretch of at least ``min_words`` words that repeats earlier text or this text's own."""
    bounds, found = units(text)
    if not earlier and len({digest for _, _, digest in found}) == len(found):
        return []
    repeated = np.zeros(len(bounds) + 1, bool)
    first: dict[int, int] = {}
    for a, b, digest in sorted(found):
        # Within a text, a unit only repeats one that ended before it.
        if digest in earlier or first.setdefault(digest, b) <= a:
            repeated[a + 1:b + 1] = True
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2)
    return [(int(bounds[a]), int(bounds[b])) for a, b in edges if b - a >= min_words]


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, cleaned): each row of ``docs`` as a struct, and its text without repeated passages.

    ``cleaned`` has text, removed (original start and end of each removed
    stretch) and n_removed_chars. Null texts count as empty. Rows that repeat a
    doc_id count as one document and lose nothing to each other. Rows without a
    doc_id rank last, and each different text among them is a document. An
    empty table gives an empty result.
    """
    @F.pandas_udf("text string, removed array<struct<start: int, stop: int>>, n_removed_chars long")
    def clean(texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digests in zip(texts, earlier):
            spans = repeated_stretches(text, set() if digests is None else set(digests.tolist()), min_words)
            kept, at = [], 0
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            rows.append(("".join([*kept, text[at:]]), [{"start": a, "stop": b} for a, b in spans],
                         sum(b - a for a, b in spans)))
        return pd.DataFrame(rows, columns=["text", "removed", "n_removed_chars"])

    packed = docs.select(F.struct("*").alias("row"), _rank().alias("_id"))
    joined = packed.join(repeats(docs).withColumnRenamed("doc_id", "_id"), "_id", "left")
    return joined.select("row", clean(whole_text(F.col("row.text")), F.col("digests")).alias("cleaned"))


def clean_documents(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages, all other columns as they were."""
    cleaned = remove_repeats(docs, min_words)
    text = F.when(F.col("cleaned.n_removed_chars") > 0, F.col("cleaned.text")).otherwise(F.col("row.text"))
    return with_new_text(cleaned, text, docs)
