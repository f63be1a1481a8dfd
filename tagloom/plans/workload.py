"""Expected workshop visits per site for the next weeks, so that sites can plan staff."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.operators.reuse import Reuse
from tagloom.plans.facts import VISIT
from tagloom.sources.tables import Tables

WEEKS = 13        # weeks forecast, and as many past ones to test on
MEMORY = 0.97     # weight of a week's visits against those of the next week
YEAR = 52
log = logging.getLogger(__name__)


def weekly_visits(t: Tables, s: Settings) -> DataFrame:
    """(dealer, dept, week, visits): settled visits by the week of their first day. Week 0 ends on the run date."""
    first_days = (t.workshop_lines.where((F.col("status") == s.settled_line_status) & F.col("dealer").isNotNull()
                                         & F.col("dept").isNotNull() & (F.col("event_date") <= F.lit(s.as_of)))
                  .withColumn("visit_no", F.substring("order_no", 1, 10))
                  .groupBy(*VISIT).agg(F.min("event_date").alias("day")))
    return (first_days.groupBy("dealer", "dept", (-F.floor(F.datediff(F.lit(s.as_of), "day") / 7)).cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("visits")))


def _level(origin: int) -> Column:
    """Weighted mean of a site's weekly visits up to week ``origin``, from its first week on."""
    known = F.col("week") <= origin
    weighted = F.sum(F.when(known, F.col("visits") * F.pow(F.lit(MEMORY), origin - F.col("week"))).otherwise(0.0))
    weights = (1 - F.pow(F.lit(MEMORY), origin - F.min("week") + 1)) / (1 - MEMORY)
    return F.when(F.min("week") <= origin, weighted / weights)


def season(totals: dict[int, int], week: int) -> float:
    """How busy a week of the year is: its five weeks a year ago, or two, against the whole year around them."""
    found = []
    for past in (week - YEAR, week - 2 * YEAR):
        year = range(past - YEAR // 2, past + YEAR // 2)
        around = sum(totals.get(w, 0) for w in year) / YEAR
        if around and min(totals) <= year[0]:
            found.append(sum(totals.get(w, 0) for w in range(past - 2, past + 3)) / 5 / around)
    return sum(found) / len(found) if found else 1.0


def workshop_load_forecast(t: Tables, s: Settings) -> DataFrame:
    """(dealer, dept, week_end, visits, forecast) for ``WEEKS`` past and as many coming weeks of every site.

    A forecast is the site's own level, which follows recent weeks, times the
    season, which all sites share. Past weeks are forecast from what was known
    before them, so they test the method: its error is logged beside that of
    taking the visits of 52 weeks earlier.

    Sites are summed up to one row per week before anything else. Only the
    weekly totals of all sites together come to the driver.
    """
    weekly = Reuse()(weekly_visits(t, s))
    totals = {r.week: r.visits for r in weekly.groupBy("week").agg(F.sum("visits").alias("visits")).collect()}
    past, coming = range(1 - WEEKS, 1), range(1, WEEKS + 1)
    levels = weekly.groupBy("dealer", "dept").agg(_level(-WEEKS).alias("before"), _level(0).alias("now"))
    weeks = F.array(*[F.struct(F.lit(w).alias("week"), F.lit(season(totals, w) if totals else 1.0).alias("season"))
                      for w in (*past, *coming)])
    rows = levels.where(F.col("before").isNotNull()).select("dealer", "dept", "before", "now", F.inline(weeks))
    known = weekly.select("dealer", "dept", "week", "visits")
    last_year = known.select("dealer", "dept", (F.col("week") + YEAR).alias("week"), F.col("visits").alias("last_year"))
    site_week = ["dealer", "dept", "week"]
    found = Reuse()(rows.join(known, site_week, "left").join(last_year, site_week, "left").select(
        "dealer", "dept", F.date_add(F.lit(s.as_of), 7 * F.col("week")).alias("week_end"),
        F.when(F.col("week") <= 0, F.coalesce("visits", F.lit(0))).alias("visits"),
        (F.when(F.col("week") <= 0, F.col("before")).otherwise(F.col("now")) * F.col("season")).alias("forecast"),
        F.coalesce("last_year", F.lit(0)).alias("last_year")))
    error, naive = forecast_errors(found)
    if error is not None:
        log.warning("visits a site and week, root mean squared error: forecast %.3f, last year's %.3f", error, naive)
    return found.drop("last_year")


def forecast_errors(found: DataFrame) -> tuple[float | None, float | None]:
    """Root mean squared error over the past weeks, of the forecast and of last year's visits."""
    return tuple(found.where(F.col("visits").isNotNull()).agg(*[
        F.sqrt(F.avg(F.pow(F.col(c) - F.col("visits"), 2))) for c in ("forecast", "last_year")]).first())
