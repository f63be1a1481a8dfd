"""The last contact before each car order, to see what leads to orders and how long it takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.plans.facts import plate_keys
from tagloom.sources.tables import Tables

# On one day, a lead comes before a test drive and a test drive before a case.
SOURCES = ("lead", "test_drive", "case")


def order_last_contact(t: Tables, s: Settings) -> DataFrame:
    """Every valid car order with its phone key's latest contact on or before the order's date.

    One row per order: row_id, phone_key, event_date, and of the contact
    contact_id, source, channel, campaign and days_before, null if there is
    none. Orders and contacts of any date count.

    Contacts are reduced to one per key and day, and orders to their days,
    before both are put in order. So the ordering holds two rows per day at
    most, also for a phone with a third of all contacts.
    """
    orders = (t.car_orders.where(F.col("status").isin(*s.valid_sale_statuses) & F.col("event_date").isNotNull())
              .select("row_id", "plate", "event_date").join(plate_keys(t), "plate", "left"))
    rank = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    contact = F.struct(F.col("row_id").alias("contact_id"), "source", "channel", "campaign", "day")
    contacts = (t.crm_contacts.where(F.col("source").isin(*SOURCES) & F.col("phone_key").isNotNull()
                                     & F.col("event_ts").isNotNull())
                .withColumn("day", F.to_date("event_ts"))
                .groupBy("phone_key", "day").agg(F.min_by(contact, F.struct(rank, "row_id")).alias("contact")))
    days = (orders.where(F.col("phone_key").isNotNull()).select("phone_key", F.col("event_date").alias("day")).distinct()
            .withColumn("contact", F.lit(None).cast(contacts.schema["contact"].dataType)))
    so_far = Window.partitionBy("phone_key").orderBy("day", F.col("contact").isNull())
    last = (contacts.unionByName(days).withColumn("last", F.last("contact", ignorenulls=True).over(so_far))
            .where(F.col("contact").isNull() & F.col("last").isNotNull())
            .select("phone_key", F.col("day").alias("event_date"), "last"))
    return orders.join(last, ["phone_key", "event_date"], "left").select(
        "row_id", "phone_key", "event_date", "last.contact_id", "last.source", "last.channel", "last.campaign",
        F.datediff("event_date", "last.day").alias("days_before"))
