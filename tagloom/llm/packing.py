"""Packs tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open sequences. A document's full
sequences leave at once; its remainder goes to the open sequence that it fills
best. If none has room, the fullest one is topped up with the head of the
remainder and leaves. What is open at the end of a partition is joined into
full sequences and less than one remainder, and the remainders of many
partitions are joined in a last step. The end of that is cut at powers of two,
lengths that need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import stored, whole_text
from tagloom.llm.token_ids import word_encoder

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 64
MERGED_PARTITIONS = 256   # partitions whose remainders one task joins, each under one sequence long
ENCODED_TEXTS = 512

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, leftover boolean")
ID = 4  # bytes of an id

# (doc_id, start in the document, ids, tokens of the document)
Piece = tuple[int | None, int, bytes, int]


def cut(pieces: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` tokens of some pieces, and the rest."""
    head: list[Piece] = []
    for at, (doc, start, ids, total) in enumerate(pieces):
        n = len(ids) // ID
        if n >= size:
            head.append((doc, start, ids[:size * ID], total))
            rest = [(doc, start + size, ids[size * ID:], total)] if n > size else []
            return head, rest + pieces[at + 1:]
        head.append(pieces[at])
        size -= n
    return head, []


def tokens(pieces: list[Piece]) -> int:
    return sum(len(p[2]) for p in pieces) // ID


class Packer:
    """Best-fit packing with a bounded number of open sequences."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.open: list[tuple[int, list[Piece]]] = []  # (room left, pieces)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places a document's piece and gives the sequences that are thereby done."""
        doc, start, ids, total = piece
        full = len(ids) // ID // self.size * self.size
        for at in range(0, full, self.size):
            yield [(doc, start + at, ids[at * ID:(at + self.size) * ID], total)]
        rest = [(doc, start + full, ids[full * ID:], total)] if len(ids) > full * ID else []
        while rest:
            need = tokens(rest)
            fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= need]
            if fits:
                room, i = min(fits)
                placed = self.open[i][1] + rest
                if room == need:
                    del self.open[i]
                    yield placed
                else:
                    self.open[i] = (room - need, placed)
                return
            if len(self.open) < self.most_open:
                self.open.append((self.size - need, rest))
                return
            room, i = min((room, i) for i, (room, _) in enumerate(self.open))
            head, rest = cut(rest, room)
            yield self.open.pop(i)[1] + head

    def close(self) -> tuple[list[list[Piece]], list[Piece]]:
        """Joins what is open into full sequences and a remainder shorter than one."""
        rest = [p for _, pieces in sorted(self.open, key=lambda x: x[0]) for p in pieces]
        self.open, full = [], []
        while tokens(rest) >= self.size:
            head, rest = cut(rest, self.size)
            full.append(head)
        return full, rest


def _rows(sequence: list[Piece], sequence_id: int, leftover: bool) -> list[tuple]:
    rows, offset = [], 0
    for doc, start, ids, total in sequence:
        rows.append((doc, start, len(ids) // ID, ids, total, sequence_id, offset, leftover))
        offset += len(ids) // ID
    return rows


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS,
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizers file that every executor can
    read. ``end_id`` closes each document. ``ids`` holds little-endian 32-bit
    integers. Null texts count as empty and give the end id alone. Repeated
    rows are packed as often as they occur. An empty table gives no pieces.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("leftover", pa.bool_())])
    end = end_id.to_bytes(ID, "little")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder = Packer(size, most_open), word_encoder(tokenizer)
        sequence_id, rows = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_TEXTS):
                part = batch.slice(at, ENCODED_TEXTS)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    for done in packer.add((doc, 0, ids + end, len(ids) // ID + 1)):
                        rows += _rows(done, sequence_id, False)
                        sequence_id += 1
                if rows:
                    yield batch_of(rows)
                    rows = []
        full, rest = packer.close()
        for done in full:
            rows += _rows(done, sequence_id, False)
            sequence_id += 1
        rows += _rows(rest, sequence_id, True)
        if rows:
            yield batch_of(rows)

    def join_leftovers(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["sequence_id", "offset"])
        missing = pieces["doc_id"].isna()
        rest: list[Piece] = [(None if m else int(d), int(s), i, int(t)) for d, m, s, i, t in zip(
            pieces["doc_id"], missing, pieces["start"], pieces["ids"], pieces["doc_tokens"])]
        sequence_id, rows = (key[0] + (1 << 30)) << 32, []
        while rest:
            n = tokens(rest)
            head, rest = cut(rest, size if n >= size else 1 << (n.bit_length() - 1))
            rows += _rows(head, sequence_id, False)
            sequence_id += 1
        out = pd.DataFrame(rows, columns=schema.names)
        return out.astype({"doc_id": "Int64"})

    first = stored(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
                   .mapInArrow(pack_partition, PIECES), "packed")
    group = F.expr(f"shiftright(sequence_id, 32) div {MERGED_PARTITIONS}")
    joined = first.where("leftover").groupBy(group.alias("part")).applyInPandas(join_leftovers, PIECES)
    return first.where("not leftover").unionByName(joined).drop("leftover")


def default_tokenizer(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
