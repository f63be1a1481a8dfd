"""Whitened embeddings from exact integer statistics.

Vectors are put on a grid, so sums and cross-products are whole numbers and
don't depend on the order or the partition in which rows are added. A block of
rows is stored bit by bit: every dimension is shifted to start at 0, and each
of its bits becomes a plane with one bit per row, packed into 64-bit words. A
cross-product is then a weighted count of the bits that two planes share. The
covariance is centred in whole numbers before it becomes floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import stored

STEPS = 64             # grid steps per unit
LARGEST = 2.0 ** 47    # entries this many steps from 0 or more count as not finite
BLOCK_BYTES = 2 ** 25
COMPONENTS = 16


def moments(block: np.ndarray) -> np.ndarray:
    """Exact cross-products of the columns of (1, block), as Python integers.

    So the first entry is the number of rows, and the first row holds the sums.
    """
    rows, dims = block.shape
    low = block.min(axis=0)
    shifted = np.column_stack((np.ones(rows, np.uint64), (block - low).astype(np.uint64)))
    # Every column has a plane at least, so that each has a place in the sums below.
    bits = [max(int(top).bit_length(), 1) for top in shifted.max(axis=0)]
    starts = np.cumsum([0, *bits])
    planes = np.zeros((starts[-1], -(-rows // 64) * 8), np.uint8)
    for d, n in enumerate(bits):
        for bit in range(n):
            plane = (shifted[:, d] >> np.uint64(bit)) & np.uint64(1)
            planes[starts[d] + bit, :-(-rows // 8)] = np.packbits(plane.astype(np.uint8))
    words = planes.view(np.uint64)
    whole = np.int64 if max(bits) <= 20 else object  # up to 20 bits, no sum passes 63
    weight = np.array([1 << bit for n in bits for bit in range(n)], whole)
    found = np.zeros((dims + 1, dims + 1), whole)
    for d, n in enumerate(bits):
        for at in range(starts[d], starts[d] + n):
            shared = np.bitwise_count(words[starts[d]:] & words[at]).sum(axis=1, dtype=np.int64)
            found[d, d:] += weight[at] * np.add.reduceat(weight[starts[d]:] * shared, starts[d:-1] - starts[d])
    found = found.astype(object)
    found += np.triu(found, 1).T
    # Undo the shift: what was taken off a column comes back as so many times the column of ones.
    found[1:] += np.outer(low.astype(object), found[0])
    found[:, 1:] += np.outer(found[:, 0], low.astype(object))
    return found


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), "<i8").reshape(-1, width)


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): each usable vector in grid steps, rounded down, as little-endian 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            steps = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
            good = np.abs(steps) < LARGEST  # false for NaN, which stands for null as well
            ends = np.cumsum(sizes)
            kept = (sizes > 0) & (np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~good], minlength=len(sizes)) == 0)
            data = np.where(good, steps, 0).astype("<i8").tobytes()
            cut = [data[8 * (e - n):8 * e] for e, n in zip(ends[kept].tolist(), sizes[kept].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), pa.array(cut, pa.binary())],
                                             ["id", "x"])
    kind = vectors.schema[id_col].dataType.simpleString()
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .mapInArrow(run, f"id {kind}, x binary"))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of columns and vector length: the exact cross-products of a whole partition."""
    totals: dict[int, np.ndarray] = {}
    waiting: dict[int, list[bytes]] = {}

    def flush(width: int) -> None:
        found = moments(np.frombuffer(b"".join(waiting.pop(width)), "<i8").reshape(-1, width))
        totals[width] = totals[width] + found if width in totals else found

    for batch in batches:
        for x in batch.column(0).to_pylist():
            block = waiting.setdefault(len(x) // 8, [])
            block.append(x)
            if len(block) * len(x) >= BLOCK_BYTES:
                flush(len(x) // 8)
    for width in list(waiting):
        flush(width)
    for width, found in totals.items():
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([width] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(v) for v in found[i, j]], pa.decimal128(38, 0))], ["width", "i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: how many different vectors, their sums, and the leading components."""

    n: int
    sums: list[int]
    directions: np.ndarray     # a row per component, scaled to unit variance; NaN where there is no variance
    explained: list[float | None]
    identity_error: float | None


def solve(products: np.ndarray, components: int) -> Whitening:
    """The whitening that follows from the exact cross-products of (1, vectors)."""
    n, sums = products[0, 0], products[0, 1:]
    centred = n * products[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors.T[::-1][:components]
    trace = float(np.trace(covariance))
    varies = values > trace * len(covariance) * np.finfo(float).eps
    directions = np.full(vectors.shape, np.nan)
    directions[varies] = vectors[varies] / np.sqrt(values[varies])[:, None]
    white = directions[varies]
    error = np.abs(white @ covariance @ white.T - np.eye(len(white))).max() if len(white) else None
    return Whitening(n, sums.tolist(), directions, [max(float(v), 0.0) / trace if trace else None for v in values],
                     None if error is None else float(error))


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
        components: int = COMPONENTS) -> Whitening | None:
    """Learns the leading components from every different vector, each counted once.

    Only cross-products reach the driver, one number per pair of dimensions.
    Rows that ``whiten`` leaves out are left out here too. If the vectors
    differ in length, the length that most of them have counts. A table
    without usable vectors gives None.
    """
    totals = stored(on_grid(vectors, id_col, vector_col).select("x").distinct()
                    .mapInArrow(_add_up, "width int, i int, j int, total decimal(38,0)")
                    .groupBy("width", "i", "j").agg(F.sum("total").alias("total")), "cross-products")
    most = totals.where("i = 0 and j = 0").orderBy(F.desc("total"), F.desc("width")).first()
    if most is None:
        return None
    products = np.zeros((most.width + 1, most.width + 1), object)
    for r in totals.where(F.col("width") == most.width).collect():
        products[r.i, r.j] = products[r.j, r.i] = int(r.total)
    return solve(products, components)


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(id, deviation, whitened): each usable vector seen from the mean, along the model's components.

    ``whitened`` has one entry per component, in units of its standard
    deviation, and null for a component without variance. ``deviation`` is the
    exact squared distance of n times the vector, in grid steps, from the sums
    of all n different vectors, or null where that doesn't fit a long. Left out
    are null and empty vectors, those with null, infinite or NaN entries or
    entries of 2^41 and more, and those whose length isn't the model's.
    Repeated rows and rows with a null id stay.
    """
    points = on_grid(vectors, id_col, vector_col)
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, count = len(model.sums), len(model.directions)
    # Measured from the whole number next to the mean, all differences are small and exact.
    centre = [round(s / model.n) for s in model.sums]
    rest = np.array([s - model.n * c for s, c in zip(model.sums, centre)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width) - np.array(centre, np.int64)
            apart = x * float(model.n) - rest
            fits = (apart * apart).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            exact = np.where(fits[:, None], x, 0) * np.int64(model.n) - rest
            white = (x - rest / model.n) @ model.directions.T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((exact * exact).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * count,
                                          pa.array(white.ravel(), from_pandas=True))],
                ["id", "deviation", "whitened"])
    return points.where(F.length("x") == 8 * width).mapInArrow(run, schema)
