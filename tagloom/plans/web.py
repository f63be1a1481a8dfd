"""Browsing tags from the website's log: device types, favourite weekdays and hours.

A page view belongs to everyone who holds its visitor's phone key. Views are
counted per visitor before the visitor is looked up, so a showroom kiosk with a
large share of the log is a few rows in the join. Times are UTC without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.functions.columns import decode
from tagloom.plans.keyed import to_people
from tagloom.sources.tables import Tables

# Localised (Traditional Chinese) names of the days of the week, Monday to Sunday.
WEEKDAY_NAMES = {
    "Monday": "星期一",
    "Tuesday": "星期二",
    "Wednesday": "星期三",
    "Thursday": "星期四",
    "Friday": "星期五",
    "Saturday": "星期六",
    "Sunday": "星期日",
}
# How many of the most frequent weekdays and hour slots are kept per person.
TOP_K = 3


def hour_slot(ts: Column) -> Column:
    """The one-hour slot of a time as text, ``00:00-01:00`` to ``23:00-24:00``; null for a null time."""
    h = F.hour(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d:00-%02d:00", h, h + F.lit(1)))


def _counts(t: Tables, s: Settings, values: dict[str, Column]) -> DataFrame:
    """(phone_key, tag_name, tag_value, n): views up to the run date per key and value, from one pass over the log."""
    pairs = F.array(*[F.struct(F.lit(name).alias("tag_name"), value.alias("tag_value"))
                      for name, value in values.items()])
    per_visitor = (t.page_views
                   .where(F.col("visitor_id").isNotNull() & (F.to_date("viewed_at") <= F.lit(s.as_of)))
                   .select("visitor_id", F.inline(pairs)).where(F.col("tag_value").isNotNull())
                   .groupBy("visitor_id", "tag_name", "tag_value").agg(F.count(F.lit(1)).alias("n")))
    keys = t.visitor_keys.where(F.col("phone_key").isNotNull()).select("visitor_id", "phone_key").distinct()
    return (per_visitor.join(keys, "visitor_id").groupBy("phone_key", "tag_name", "tag_value")
            .agg(F.sum("n").alias("n")))


def _values(*names: str) -> dict[str, Column]:
    every = {"web.device": F.col("device"),
             "web.top_weekday": decode(F.date_format("viewed_at", "EEEE"), WEEKDAY_NAMES),
             "web.top_hour": hour_slot(F.col("viewed_at"))}
    return {name: every[name] for name in names}


def _tags(t: Tables, s: Settings, *names: str) -> DataFrame:
    """Every device of a key, and its TOP_K most frequent weekdays and hours, ties to the smaller label."""
    ranked = Window.partitionBy("phone_key", "tag_name").orderBy(F.col("n").desc(), "tag_value")
    top = (_counts(t, s, _values(*names)).withColumn("_place", F.row_number().over(ranked))
           .where((F.col("tag_name") == "web.device") | (F.col("_place") <= TOP_K)))
    return to_people(top.select("phone_key", "tag_name", "tag_value"), t)


def web_devices(t: Tables, s: Settings) -> DataFrame:
    """web.device: every device type a person's phone key browsed with, as logged."""
    return _tags(t, s, "web.device")


def web_top_weekdays(t: Tables, s: Settings) -> DataFrame:
    """web.top_weekday: the three weekdays (localised names) with the most views per person."""
    return _tags(t, s, "web.top_weekday")


def web_top_hours(t: Tables, s: Settings) -> DataFrame:
    """web.top_hour: the three one-hour slots with the most views per person."""
    return _tags(t, s, "web.top_hour")


def web_tags(t: Tables, s: Settings) -> DataFrame:
    """All web tag rows per person."""
    return _tags(t, s, "web.device", "web.top_weekday", "web.top_hour")
