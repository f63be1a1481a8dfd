"""Visits to the website: runs of a visitor's page views without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.sources.tables import Tables

PAUSE_MINUTES = 30


def web_sessions(t: Tables) -> DataFrame:
    """(visitor_id, started_at, ended_at, views, phone_key): one row per session.

    A pause of more than ``PAUSE_MINUTES`` ends a session; midnight doesn't.
    Views without visitor or time are left out, views sent twice count twice.

    Views of one visitor in the same half hour always belong together, so they
    are summed up first, combined map-side. Only these sums are put in order:
    at most 48 a day, however many views a showroom kiosk has.
    """
    at = F.col("viewed_at")
    slots = (t.page_views.where(F.col("visitor_id").isNotNull() & at.isNotNull())
             .groupBy("visitor_id", F.to_date(at).alias("day"),
                      F.floor((60 * F.hour(at) + F.minute(at)) / PAUSE_MINUTES).alias("slot"))
             .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("views")))
    order = Window.partitionBy("visitor_id").orderBy("started_at")
    pause = F.col("started_at") - F.lag("ended_at").over(order)
    first = F.coalesce(pause > F.make_dt_interval(mins=F.lit(PAUSE_MINUTES)), F.lit(False)).cast("int")
    sessions = (slots.withColumn("first", first).withColumn("session", F.sum("first").over(order))
                .groupBy("visitor_id", "session")
                .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                     F.sum("views").alias("views")))
    keys = t.visitor_keys.groupBy("visitor_id").agg(F.min("phone_key").alias("phone_key"))
    return sessions.join(keys, "visitor_id", "left").select("visitor_id", "started_at", "ended_at", "views", "phone_key")
