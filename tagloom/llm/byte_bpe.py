"""Byte-level BPE by replaying the merges over a whole vocabulary of words at once.

The usual encoder walks through each word and looks for its best merge. Here,
the different words of many documents lie side by side, and an inverted index
leads from each merge to all places where its pair stands. The merges run in
rank order. Each one is applied at all its places together, and only the pairs
next to them are looked up again. Words met before come from a cache.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import whole_text

# Each match is encoded on its own: contractions, letters, digits, other signs, white space.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BATCH_CHARS = 1_000_000  # bounds the lists of words and the merge tables over them
CACHED_WORDS = 400_000
NO_MERGE = np.iinfo(np.int64).max


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes many words at once; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {ranks[t[:i]] * self.width + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        # A token that can join a neighbour at a lower rank than its own must be merged one place
        # per word at a time, since that join comes before the word's next place.
        self.single = {part for p, rank in pairs.items() for part in divmod(p, self.width) if rank < part}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE) if len(self.pairs) \
            else np.full(len(pair), NO_MERGE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word as little-endian 32-bit integers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        token = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = -1
        before[ends - sizes] = -1
        alive = np.ones(n, bool)
        best = np.full(n, NO_MERGE)  # rank of the merge of each place with the next
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[at >= 0]
            following = after[at]
            has = following >= 0
            best[at] = NO_MERGE
            at, following = at[has], following[has]
            rank = self._rank(token[at], token[following])
            best[at] = rank
            at, rank = at[rank < NO_MERGE], rank[rank < NO_MERGE]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if b > a:
                    r = int(rank[a])
                    if r not in places:
                        places[r] = []
                        heapq.heappush(queue, r)
                    places[r].append(at[a:b])

        index(np.arange(n))
        while queue:
            rank = heapq.heappop(queue)
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            at = at[alive[at] & (best[at] == rank)]
            if not len(at):
                continue
            if rank in self.single:
                first = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
                if not first.all():
                    places[rank] = [at[~first]]
                    heapq.heappush(queue, rank)
                at = at[first]
            else:
                # In a run like aaaa the pairs overlap: take every other one from the left.
                joined = np.concatenate(([False], at[1:] == after[at[:-1]]))
                if joined.any():
                    start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                    at = at[(np.arange(len(at)) - start) % 2 == 0]
            gone = after[at]
            token[at] = rank
            alive[gone] = False
            after[at] = after[gone]
            linked = after[at] >= 0
            before[after[at][linked]] = at[linked]
            index(np.unique(np.concatenate((at, before[at]))))
        data = token[alive].astype("<u4").tobytes()
        cuts = (4 * np.cumsum(np.add.reduceat(alive, ends - sizes, dtype=np.int64))).tolist() if len(words) else []
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]


class TextEncoder:
    """Encodes whole texts and keeps the words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.replay, self.split, self.known = MergeReplay(ranks), regex.compile(pattern), {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.split.findall(text) for text in texts]
        needed = set().union(*cut)
        new = needed.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = needed
        rest, ranks = [], self.replay.ranks
        for word in new:
            data = word.encode("utf-8")
            if data in ranks:
                self.known[word] = ranks[data].to_bytes(4, "little")
            else:
                rest.append((word, data))
        if rest:
            self.known.update(zip((w for w, _ in rest), self.replay.encode([d for _, d in rest])))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> TextEncoder:
    with open(path, encoding="ascii") as lines:
        return TextEncoder(read_ranks(lines), pattern)


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, bytes]:
    """The bytes of each id. Decoding needs nothing else of the encoder."""
    with open(path, encoding="ascii") as lines:
        return {rank: token for token, rank in read_ranks(lines).items()}


def batches_of(texts: list[str], most_chars: int) -> Iterator[slice]:
    """Consecutive slices of at most ``most_chars`` characters, or of one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def encode(docs: DataFrame, ranks: str, pattern: str = WORD) -> DataFrame:
    """(doc_id, ids): the ids of each whole text as little-endian 32-bit integers.

    ``ranks`` is the path of a rank file that every executor can read. Null
    texts count as empty and have no ids. Repeated rows give repeated results,
    an empty table an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in batches_of(texts, BATCH_CHARS):
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(part.start, part.stop - part.start),
                     pa.array(encoder.encode(texts[part]), pa.binary())], ["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, ids binary")


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that a column of ids stands for, null for null."""
    @F.arrow_udf("binary")
    def of(column: pa.Array) -> pa.Array:
        token = _tokens(ranks)
        return pa.array([None if x is None else b"".join(map(token.__getitem__, np.frombuffer(x, "<u4").tolist()))
                         for x in column.to_pylist()], pa.binary())
    return of(ids)
