"""Exact order statistics without a single-task global sort.

A global ``percent_rank`` or ``percentile`` puts every row, or every distinct
value, into one task. Here values are first counted per distinct value (a
distributed aggregate), then mapped to a bounded number of ordered buckets
computed from the value itself. Bucket totals (at most ``MAX_BUCKETS`` rows)
give each bucket's starting offset; the running count inside each bucket is a
window partitioned by bucket. The result is, for every distinct value, the
number of rows strictly below it, from which exact ranks and exact, linearly
interpolated quantiles follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per power of two. Buckets are (sign, binary exponent, top mantissa bits).
MANTISSA_STEPS = 256
_EXP_SHIFT = 1100  # doubles have binary exponents in [-1074, 1023]
MAX_BUCKETS = 2 * (2048 + _EXP_SHIFT) * 2 * MANTISSA_STEPS + 1


def monotone_bucket(v: Column) -> Column:
    """A long that never decreases as ``v`` increases, with a bounded number of values.

    Zero maps to 0, positive values to positive buckets by binary exponent and
    the first mantissa bits, negative values to the mirror image.
    """
    a = F.abs(v.cast("double"))
    e = F.floor(F.log2(a))
    sub = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(MANTISSA_STEPS))
    sub = F.least(F.greatest(sub, F.lit(-1)), F.lit(MANTISSA_STEPS))
    mag = F.lit(1) + (e + F.lit(_EXP_SHIFT)) * F.lit(2 * MANTISSA_STEPS) + sub + F.lit(1)
    return (F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0))).cast("long")


def value_cdf(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct non-null value of ``col`` (within each group of ``by``):
    ``cnt`` rows equal to it and ``below`` rows strictly below it, plus the group size ``n``.
    """
    by = list(by)
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(*by, col).agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("_bucket", monotone_bucket(F.col(col))))
    # One row per non-empty bucket: bounded by MAX_BUCKETS per group.
    totals = counts.groupBy(*by, "_bucket").agg(F.sum("cnt").alias("_bucket_rows"))
    w_off = Window.partitionBy(*by).orderBy("_bucket") if by else Window.orderBy("_bucket")
    offsets = (totals
               .withColumn("_offset", F.sum("_bucket_rows").over(w_off) - F.col("_bucket_rows"))
               .withColumn("n", F.sum("_bucket_rows").over(
                   (Window.partitionBy(*by) if by else Window.partitionBy()).rowsBetween(
                       Window.unboundedPreceding, Window.unboundedFollowing)))
               .select(*by, "_bucket", "_offset", "n"))
    w_in = Window.partitionBy(*by, "_bucket").orderBy(col)
    # The window below needs the counts dealt by bucket anyway, so this join adds no shuffle of them.
    return (counts.join(offsets, [*by, "_bucket"])
            .withColumn("below", F.col("_offset") + F.sum("cnt").over(w_in) - F.col("cnt"))
            .select(*by, col, "cnt", "below", "n"))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of ``col``, linearly interpolated between order statistics.

    The value at fraction q sits at 0-based position ``q * (n - 1)``; 1, 2, 2, 10
    give 1.75 at 0.25 and 4 at 0.75. One row per group of ``by`` (one row if
    ``by`` is empty), with a double column per name; nulls are skipped.
    """
    cdf = value_cdf(df, col, by)
    v = F.col(col).cast("double")
    aggs = []
    for q, name in zip(qs, names):
        pos = F.lit(float(q)) * (F.col("n") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)

        def at(rank: Column) -> Column:
            return F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("cnt")), v))

        aggs += [at(lo).alias(f"_{name}_lo"), at(hi).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_frac")]
    out = cdf.groupBy(*by).agg(*aggs)
    return out.select(*by, *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
        for n in names])


def average_rank_fraction(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "rank_pct") -> DataFrame:
    """Adds ``(rows below + (rows equal + 1) / 2) / n`` per row, within groups of ``by``.

    This is the average rank of tied values divided by the non-null count, so
    1, 2, 2, 10 give 0.25, 0.625, 0.625, 1; a null value gives null. It is not
    ``percent_rank`` or ``cume_dist``.
    """
    by = list(by)
    cdf = value_cdf(df, col, by).select(
        *by, col, ((F.col("below") + (F.col("cnt") + F.lit(1)) / F.lit(2)) / F.col("n")).alias(out))
    return df.join(cdf, [*by, col], "left")
