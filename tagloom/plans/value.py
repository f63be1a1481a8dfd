"""Customer value grades from one year of spend.

``annual_value`` gives every person with a phone key the key's yearly spend
``m`` and frequency ``f`` (zero when idle). Contribution, loyalty and value
class compare them with population quartiles, computed exactly (see
``tagloom.operators.distribution``) and inlined into the grading expression as
a scalar subquery, so the population statistic is computed once and never
collected by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.functions.columns import first_match
from tagloom.operators.distribution import exact_quantiles
from tagloom.plans import facts
from tagloom.plans.identity import owners
from tagloom.sources.tables import Tables


def annual_value(t: Tables, s: Settings) -> DataFrame:
    """(person_id, phone_key, m, f) for every person with a non-null phone key.

    Totals are per phone key and then attached to each person holding it, so
    people sharing a phone each get the key's full totals (not multiplied).
    """
    def build():
        totals = facts.key_year_totals(t, s).select("phone_key", "m", "f")
        return (owners(t).join(totals, "phone_key", "left")
                .select("person_id", "phone_key",
                        F.coalesce("m", F.lit(0)).cast("long").alias("m"),
                        F.coalesce("f", F.lit(0)).cast("long").alias("f")))
    return t.derived(("annual_value", s), build)


def annual_quartiles(av: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row (per group of ``by``): exact 25th and 75th percentiles of m and of f over the annual-value rows.

    m and f are stacked as (metric, value) rows so one distribution pass serves both.
    """
    stacked = av.select(*by, F.inline(F.array(
        F.struct(F.lit("m").alias("metric"), F.col("m").alias("v")),
        F.struct(F.lit("f").alias("metric"), F.col("f").alias("v")))))
    q = exact_quantiles(stacked, "v", (0.25, 0.75), ("p25", "p75"), by=[*by, "metric"])

    def pick(metric: str, col: str):
        return F.max(F.when(F.col("metric") == metric, F.col(col)))

    return q.groupBy(*by).agg(pick("m", "p25").alias("p25_m"), pick("m", "p75").alias("p75_m"),
                            pick("f", "p25").alias("p25_f"), pick("f", "p75").alias("p75_f"))


def annual_value_quartiles_approx(t: Tables, s: Settings, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of m and f: each within 1/accuracy of the exact rank, one of the values.

    ``percentile_approx`` keeps a bounded sketch per task, so this stays cheap
    at any scale; use it for frequent monitoring, not for grading.
    """
    av = annual_value(t, s)
    return av.agg(
        F.percentile_approx("m", [0.25, 0.75], accuracy).alias("_m"),
        F.percentile_approx("f", [0.25, 0.75], accuracy).alias("_f"),
    ).select(F.col("_m")[0].cast("double").alias("p25_m"), F.col("_m")[1].cast("double").alias("p75_m"),
             F.col("_f")[0].cast("double").alias("p25_f"), F.col("_f")[1].cast("double").alias("p75_f"))


def _with_quartiles(av: DataFrame) -> DataFrame:
    q = annual_quartiles(av).select(F.struct("p25_m", "p75_m", "p25_f", "p75_f")).scalar()
    return av.withColumns({"p25_m": q["p25_m"], "p75_m": q["p75_m"], "p25_f": q["p25_f"], "p75_f": q["p75_f"]})


def contribution_level(m, p25, p75):
    return first_match([(m == 0, "zero"), (m < p25, "low"), (m < p75, "mid")], "high")


def loyalty_level(m, f, p25, p75, f25, f75):
    return first_match([
        (f == 0, "zero"),
        (m == 0, "low"),
        ((m < p25) & (f < f25), "lower"),
        ((m < p25) & (f < f75), "mid"),
        ((m < p75) & (f < f75), "upper"),
    ], "high")


def value_class_code(m, f):
    """Mean ticket m/f against frequency f on the twelve-cell grid; null when f = 0 or the ticket < 0."""
    ticket = F.try_divide(m.cast("double"), f.cast("double"))
    col = F.when(f <= 1, 0).when(f <= 3, 1).otherwise(2)

    def pick(a, b, c):
        return F.when(col == 0, F.lit(a)).when(col == 1, F.lit(b)).otherwise(F.lit(c))

    return (F.when((f <= 0) | f.isNull() | ticket.isNull() | (ticket < 0), F.lit(None).cast("string"))
            .when(ticket == 0, pick("O1", "O2", "O3"))
            .when(ticket <= 6000, pick("E", "D2", "C3"))
            .when(ticket <= 10000, pick("D1", "C2", "B2"))
            .otherwise(pick("C1", "B1", "A")))


def _graded(av: DataFrame, *ids: str) -> DataFrame:
    """``ids``, m, f and the three grades of annual-value rows that carry their population's quartiles."""
    m, f = F.col("m"), F.col("f")
    return av.select(
        *ids, "m", "f",
        contribution_level(m, F.col("p25_m"), F.col("p75_m")).alias("contribution"),
        loyalty_level(m, f, F.col("p25_m"), F.col("p75_m"), F.col("p25_f"), F.col("p75_f")).alias("loyalty"),
        value_class_code(m, f).alias("value_class"))


def grades(t: Tables, s: Settings) -> DataFrame:
    """Per person with a phone key: contribution, loyalty and value class (null when f = 0)."""
    return t.derived(("grades", s), lambda: _graded(_with_quartiles(annual_value(t, s)), "person_id", "phone_key"))


def month_ends(last: dt.date, count: int = 12) -> list[dt.date]:
    """The latest ``count`` month-ends up to and including ``last``, in ascending order."""
    day, days = (last + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1), []
    for _ in range(count):
        days.append(day)
        day = day.replace(day=1) - dt.timedelta(days=1)
    return days[::-1]


def grade_history(t: Tables, s: Settings, months: int = 12) -> DataFrame:
    """(as_of, person_id, m, f, contribution, loyalty, value_class) at each of the last month-ends up to the run date.

    Each month-end has its own one-year window and quartiles. The facts are
    read once: a visit-day is counted for every month-end whose window holds
    it. Grouping by month-end and visit keeps the partitioning by visit, so
    only sums per plate are shuffled once for each month-end.
    """
    ends = month_ends(s.as_of, months)
    span = s.with_as_of(ends[-1])
    days = s.history_days + (ends[-1] - ends[0]).days
    all_ends = F.array(*[F.lit(d) for d in ends])
    covering = F.explode(F.filter(all_ends, lambda d: F.datediff(d, F.col("event_date")).between(0, s.history_days)))
    service = (facts.settled_visit_days(t, span, days).withColumn("as_of", covering)
               .groupBy("as_of", *facts.VISIT).agg(F.sum("amount").alias("amount"))
               .groupBy("as_of", "plate").agg(F.sum("amount").alias("m"), F.count(F.lit(1)).alias("f")))
    sales = (facts.valid_orders(t, span, days).withColumn("as_of", covering)
             .groupBy("as_of", "plate").agg(F.sum("amount").alias("m"), F.count(F.lit(1)).alias("f")))
    totals = (service.unionByName(sales).join(facts.plate_keys(t), "plate")
              .groupBy("as_of", "phone_key").agg(F.sum("m").alias("m"), F.sum("f").alias("f")))
    av = (owners(t).withColumn("as_of", F.explode(all_ends)).join(totals, ["as_of", "phone_key"], "left")
          .select("as_of", "person_id", F.coalesce("m", F.lit(0)).cast("long").alias("m"),
                  F.coalesce("f", F.lit(0)).cast("long").alias("f")))
    # One row of quartiles for each month-end.
    return _graded(av.join(F.broadcast(annual_quartiles(av, ("as_of",))), "as_of"), "as_of", "person_id")


def _tag(df: DataFrame, name: str, col: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull())
            .select("person_id", F.lit(name).alias("tag_name"), F.col(col).alias("tag_value")))


def profile_contribution(t: Tables, s: Settings) -> DataFrame:
    """grade.contribution: zero, low, mid or high against the quartiles of m."""
    return _tag(grades(t, s), "grade.contribution", "contribution")


def profile_loyalty(t: Tables, s: Settings) -> DataFrame:
    """grade.loyalty: zero, low, lower, mid, upper or high from m and f against their quartiles."""
    return _tag(grades(t, s), "grade.loyalty", "loyalty")


def profile_value_class(t: Tables, s: Settings) -> DataFrame:
    """grade.value_class: the twelve-cell grid of mean ticket against frequency."""
    return _tag(grades(t, s), "grade.value_class", "value_class")


def workshop_visits(t: Tables, s: Settings) -> DataFrame:
    """(plate, visits, lines): distinct settled visits and lines per plate in the trailing year."""
    per_visit = facts.visits(facts.settled_visit_days(t, s))
    return (per_visit.groupBy("plate")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("lines").cast("long").alias("lines")))
