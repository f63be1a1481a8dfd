"""Distance that vehicles have really driven, despite mistyped odometers and replaced dashboards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagloom.config import Settings
from tagloom.plans.facts import VISIT
from tagloom.sources.tables import Tables


def without_errors(readings: np.ndarray) -> np.ndarray:
    """Takes out readings that lie outside their neighbours' range while the neighbours themselves don't fall.

    All such errors go at once, and the rest is looked at again until none is
    left. The first and last reading stay.
    """
    while len(readings) > 2:
        before, at, after = readings[:-2], readings[1:-1], readings[2:]
        wrong = (after >= before) & ((at < before) | (at > after))
        if not wrong.any():
            break
        readings = readings[np.concatenate(([True], ~wrong, [True]))]
    return readings


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("errors", "resets", "distance")]))
def driven(series: pd.Series) -> pd.DataFrame:
    """Errors, resets and distance of each array of readings in date order."""
    out = []
    for readings in series:
        kept = without_errors(np.asarray(readings, np.int64))
        steps = np.diff(kept)
        out.append((len(readings) - len(kept), int((steps < 0).sum()), int(steps[steps > 0].sum())))
    return pd.DataFrame(out, columns=["errors", "resets", "distance"])


def _first_line(*columns: str) -> Column:
    return F.min_by(F.struct(*columns), "row_id").alias("first")


def vehicle_mileage(t: Tables, s: Settings) -> DataFrame:
    """(plate, readings, errors, resets, distance) of every plate with an odometer reading up to the run date.

    Each settled visit counts with its first line, each day with its highest
    reading. A reading lower than the one before, once errors are gone, is a
    reset and adds no distance. Visits and days are aggregates combined
    map-side, so a loaner car with a large share of all lines reaches the last
    step as one reading a day.
    """
    lines = t.workshop_lines.where((F.col("status") == s.settled_line_status) & F.col("plate").isNotNull()
                                   & (F.col("event_date") <= F.lit(s.as_of)))
    visits = (lines.withColumn("visit_no", F.substring("order_no", 1, 10)).groupBy(*VISIT)
              .agg(_first_line("event_date", "odometer")))
    days = (visits.where(F.col("first.odometer").isNotNull()).groupBy("plate", F.col("first.event_date").alias("day"))
            .agg(F.max("first.odometer").alias("odometer")))
    series = days.groupBy("plate").agg(F.sort_array(F.collect_list(F.struct("day", "odometer"))).alias("series"))
    found = series.select("plate", F.size("series").cast("long").alias("readings"),
                          driven(F.col("series.odometer")).alias("found"))
    return found.select("plate", "readings", "found.*")
