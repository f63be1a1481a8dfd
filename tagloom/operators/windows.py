"""Per-key selections: the latest row, the most frequent values, day gaps.

"Latest per key" is written as an aggregate (``min_by`` over an ordering
struct) rather than ``row_number`` over a window, because an aggregate is
combined map-side: a key that holds a third of all rows still reaches the
shuffle as one partial row per task, while a window would sort all of that
key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row that is smallest by ``order``.

    ``order`` is a list of ascending sort expressions (use an age, a rank or a
    negated value for "latest first"); ties beyond it must be broken by the
    caller, e.g. with a unique row id, so the choice never depends on row order.
    """
    keys = list(keys)
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in payload])


def top_k_frequent(df: DataFrame, keys: Sequence[str], value: str, k: int,
                   count_col: str = "_n") -> DataFrame:
    """The ``k`` most frequent non-null values per key, ties to the smaller value.

    Rows are counted per (key, value) first, so the window only ranks distinct
    values; ``row_number() <= k`` is planned as a group limit.
    """
    keys = list(keys)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_col)))
    w = Window.partitionBy(*keys).orderBy(F.col(count_col).desc(), F.col(value).asc())
    return (counted.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k).drop("_rn"))


def mean_gap_days(df: DataFrame, keys: Sequence[str], date_col: str, out: str = "gap_days") -> DataFrame:
    """Mean days between consecutive distinct dates per key; null with fewer than two dates.

    The consecutive differences of sorted dates add up to last minus first, so
    the mean needs no sort: (max - min) / (distinct dates - 1). Also returns the
    number of distinct dates as ``dates``.
    """
    keys = list(keys)
    return (df.where(F.col(date_col).isNotNull())
            .groupBy(*keys)
            .agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"),
                 F.count_distinct(date_col).alias("dates"))
            .select(*keys, "dates",
                    F.when(F.col("dates") >= 2,
                           F.datediff("_last", "_first") / (F.col("dates") - F.lit(1))).alias(out)))


def horizon_labels(age: Column, windows: Sequence[tuple[str, int]]) -> Column:
    """Array of the labels of every trailing window that contains ``age`` (0 <= age <= days)."""
    return F.filter(
        F.array(*[F.when((age >= 0) & (age <= F.lit(days)), F.lit(label)) for label, days in windows]),
        lambda x: x.isNotNull())
