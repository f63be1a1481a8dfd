"""How well campaigns convert: who took part, and who took a test drive or ordered a car soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.plans import campaign, facts
from tagloom.sources.tables import Tables


def _days_per_key(events: DataFrame, name: str) -> DataFrame:
    """One row per phone key with the set of its event days, at most one entry for each calendar day."""
    return events.where(F.col("day").isNotNull()).groupBy("phone_key").agg(F.collect_set("day").alias(name))


def taken_part(t: Tables) -> DataFrame:
    """(phone_key, campaign, day, is_online): participations of any date, once per customer, campaign, day and channel.

    A lead that names a campaign counts as offline participation, a messenger
    tag that names an activity as an online one.
    """
    offline = (campaign.all_participations(t.crm_contacts)
               .select("phone_key", "campaign", F.to_date("event_ts").alias("day"), F.lit(False).alias("is_online")))
    tags = t.messenger_tags.where(F.col("tag_name").isNotNull() & F.col("tagged_at").isNotNull())
    online = (campaign.activity_tags(t, tags)
              .select("messenger_id", F.col("tag_name").alias("campaign"), F.to_date("tagged_at").alias("day"))
              .distinct().join(campaign.messenger_keys(t), "messenger_id")
              .select("phone_key", "campaign", "day", F.lit(True).alias("is_online")))
    return offline.unionByName(online).where(F.col("day").isNotNull()).distinct()


def order_days(t: Tables, s: Settings) -> DataFrame:
    """(phone_key, day) of every valid car order, of any date."""
    return (t.car_orders.where(F.col("status").isin(*s.valid_sale_statuses))
            .join(facts.plate_keys(t), "plate").select("phone_key", F.col("event_date").alias("day")))


def campaign_conversion_report(t: Tables, s: Settings, days: int = 90) -> DataFrame:
    """Per campaign, different customers (phone keys): reached, offline, online, test_drives and orders.

    A lead that names a campaign counts as offline participation, a messenger
    tag that names an activity as an online one, both of any date. A test
    drive or valid car order counts for a campaign if it lies 0 to ``days``
    days after one of the customer's participations.

    Participations are reduced to one row per customer, campaign and day
    before they meet the customer's event days, one row per customer. So a
    phone with a large share of all contacts makes no pairs, and adaptive
    execution can split its rows.
    """
    drives = (t.crm_contacts.where((F.col("source") == "test_drive") & F.col("phone_key").isNotNull())
              .select("phone_key", F.to_date("event_ts").alias("day")))

    def soon_after(event_days: str):
        return F.coalesce(F.exists(event_days, lambda d: F.datediff(d, F.col("day")).between(0, days)), F.lit(False))

    per_customer = (taken_part(t).join(_days_per_key(drives, "drive_days"), "phone_key", "left")
                    .join(_days_per_key(order_days(t, s), "order_days"), "phone_key", "left")
                    .groupBy("campaign", "phone_key")
                    .agg(F.bool_or(~F.col("is_online")).alias("offline"), F.bool_or("is_online").alias("online"),
                         F.bool_or(soon_after("drive_days")).alias("drove"),
                         F.bool_or(soon_after("order_days")).alias("ordered")))
    return per_customer.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("reached"), F.count_if("offline").alias("offline"),
        F.count_if("online").alias("online"), F.count_if("drove").alias("test_drives"),
        F.count_if("ordered").alias("orders"))
