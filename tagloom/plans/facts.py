"""Money facts of the trailing year: valid car orders and settled workshop visits.

Workshop lines are the largest table and one loaner plate can carry a large
share of them, so lines are shuffled once by *visit* (dealer, department,
plate, first 10 characters of the order number) rather than by plate. That one
exchange serves the duplicate removal (exact copies share a row id), the
per-day sums and the per-visit reductions; per-plate totals then aggregate
visit rows, which are combined map-side before their own small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.functions.columns import age_days
from tagloom.sources.tables import Tables, recent_dates

VISIT = ("plate", "dealer", "dept", "visit_no")


def valid_orders(t: Tables, s: Settings, days: int | None = None) -> DataFrame:
    """Car orders with a valid sale status dated within the trailing window, with ``age``."""
    days = s.history_days if days is None else days
    return (t.car_orders
            .where(recent_dates("event_date", s.as_of, days))
            .where(F.col("status").isin(*s.valid_sale_statuses))
            .withColumn("age", age_days("event_date", s.as_of)))


def recent_lines(t: Tables, s: Settings, settled_only: bool = True, days: int | None = None) -> DataFrame:
    """Workshop lines within the trailing window (settled only by default), with ``visit_no`` and ``age``.

    Copies of export rows are still present; see ``visit_days``.
    """
    days = s.history_days if days is None else days
    lines = t.workshop_lines.where(recent_dates("event_date", s.as_of, days))
    if settled_only:
        lines = lines.where(F.col("status") == F.lit(s.settled_line_status))
    return (lines.where(F.col("plate").isNotNull())
            .withColumn("visit_no", F.substring("order_no", 1, 10))
            .withColumn("age", age_days("event_date", s.as_of)))


def visit_days(lines: DataFrame) -> DataFrame:
    """One row per visit and day, with exact copies of lines removed.

    Columns: the visit key, ``event_date``, ``age``, ``amount`` (sum, nulls
    skipped, null if all null), ``lines`` (distinct line count),
    ``first_row_id`` (lowest row id that day) and ``first_odometer`` (odometer of
    that line). Lines are hash-partitioned once by visit; both aggregations run
    on that partitioning.
    """
    one_per_line = (lines.repartition(*VISIT)
                    .groupBy(*VISIT, "event_date", "age", "row_id")
                    .agg(F.first("amount", ignorenulls=True).alias("amount"),
                         F.first("odometer", ignorenulls=True).alias("odometer")))
    return (one_per_line.groupBy(*VISIT, "event_date", "age")
            .agg(F.sum("amount").alias("amount"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min("row_id").alias("first_row_id"),
                 F.min_by("odometer", "row_id").alias("first_odometer")))


def visits(days_: DataFrame) -> DataFrame:
    """One row per visit: total amount, line count, and its lowest-row-id line's date and odometer."""
    return (days_.groupBy(*VISIT)
            .agg(F.sum("amount").alias("amount"),
                 F.sum("lines").alias("lines"),
                 F.min("first_row_id").alias("first_row_id"),
                 F.min_by(F.struct("event_date", "first_odometer"), "first_row_id").alias("_first"))
            .select(*VISIT, "amount", "lines", "first_row_id",
                    F.col("_first.event_date").alias("event_date"),
                    F.col("_first.first_odometer").alias("odometer")))


def plate_keys(t: Tables) -> DataFrame:
    """(plate, phone_key) of every vehicle with an owner key."""
    return t.derived("plate_keys", lambda: t.vehicles.where(F.col("plate").isNotNull() & F.col("phone_key").isNotNull())
                     .select("plate", "phone_key").dropDuplicates(["plate"]))


def settled_visit_days(t: Tables, s: Settings, days: int | None = None) -> DataFrame:
    """Visit-days of settled lines in the trailing window, shared by every job of one set of tables."""
    days = s.history_days if days is None else days
    return t.derived(("settled_visit_days", s, days), lambda: visit_days(recent_lines(t, s, True, days)))


def key_year_totals(t: Tables, s: Settings, windows: tuple = (("365d", 365),)) -> DataFrame:
    """Per phone key and window: spend ``m`` and frequency ``f`` over orders and workshop visits.

    m = valid order amounts + settled line amounts (nulls as 0); f = valid
    orders + distinct visits with a settled line in the window. One pass
    computes every window with conditional sums; returns (phone_key, window,
    m, f) for every window of each key with a fact in the longest window.
    """
    longest = max(d for _, d in windows)
    vd = settled_visit_days(t, s, longest)
    orders = valid_orders(t, s, longest)
    age = F.col("age")
    per_visit = vd.groupBy(*VISIT).agg(*[
        agg for i, (_, days) in enumerate(windows) for agg in (
            F.sum(F.when(age <= days, F.col("amount"))).alias(f"a{i}"),
            F.max(F.when(age <= days, F.lit(1))).alias(f"v{i}"))])
    svc = per_visit.groupBy("plate").agg(*[
        agg for i in range(len(windows)) for agg in (
            F.coalesce(F.sum(f"a{i}"), F.lit(0)).alias(f"m{i}"), F.count(f"v{i}").alias(f"f{i}"))])
    sal = orders.groupBy("plate").agg(*[
        agg for i, (_, days) in enumerate(windows) for agg in (
            F.coalesce(F.sum(F.when(age <= days, F.col("amount"))), F.lit(0)).alias(f"m{i}"),
            F.count(F.when(age <= days, F.lit(1))).alias(f"f{i}"))])
    per_key = (svc.unionByName(sal).join(plate_keys(t), "plate").groupBy("phone_key")
               .agg(*[agg for i in range(len(windows)) for agg in (
                   F.sum(f"m{i}").cast("long").alias(f"m{i}"), F.sum(f"f{i}").cast("long").alias(f"f{i}"))]))
    return per_key.select("phone_key", F.inline(F.array(*[
        F.struct(F.lit(label).alias("window"), F.col(f"m{i}").alias("m"), F.col(f"f{i}").alias("f"))
        for i, (label, _) in enumerate(windows)])))
