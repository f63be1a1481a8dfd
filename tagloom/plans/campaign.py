"""Campaign tags: which campaigns people attended, how recently and how often.

A participation is a lead of the trailing year that names a campaign; its
type is "offline". Online participations come from a messenger feed of tags
(``online_participations``); that feed has ended, so the scheduled run counts
offline ones only. Everything is computed per phone key and attached to the
key's holders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.functions.columns import age_days, int_text
from tagloom.operators.joins import attach_owners, bounded_broadcast
from tagloom.operators.windows import horizon_labels, latest_per_key, top_k_frequent
from tagloom.plans.identity import owners
from tagloom.plans.keyed import name_col, to_people
from tagloom.sources.tables import Tables, recent_timestamps

OFFLINE = "offline"
ONLINE = "online"
# A messenger tag whose name contains this word ("activity") counts even when it is not listed.
ACTIVITY_WORD = "活動"


def participations(t: Tables, s: Settings, contacts: DataFrame | None = None) -> DataFrame:
    """Per participation: row_id, phone_key, campaign, type, event_date, age (0..history days)."""
    if contacts is None:
        return t.derived(("participations", s), lambda: _participations(t.crm_contacts, s))
    return _participations(contacts, s)


def all_participations(contacts: DataFrame) -> DataFrame:
    """Leads of any date that name a campaign and have a phone key."""
    return contacts.where((F.col("source") == "lead") & F.col("phone_key").isNotNull() & F.col("campaign").isNotNull())


def _participations(c: DataFrame, s: Settings) -> DataFrame:
    return (all_participations(c.where(recent_timestamps("event_ts", s.as_of, s.history_days)))
            .select("row_id", "phone_key", "campaign", F.lit(OFFLINE).alias("type"),
                    F.to_date("event_ts").alias("event_date"),
                    age_days("event_ts", s.as_of).alias("age")))


def campaign_events(t: Tables, s: Settings) -> DataFrame:
    """One row per participation and person holding its phone key."""
    return (attach_owners(participations(t, s), owners(t))
            .select("row_id", "person_id", "campaign", "type", "event_date", "age"))


def _latest_tags(p: DataFrame) -> DataFrame:
    # Latest day first; on the same day an offline participation comes before an online one.
    type_rank = F.when(F.col("type") == OFFLINE, F.lit(0)).otherwise(F.lit(1))
    latest = latest_per_key(p, ["phone_key"], [F.col("age"), type_rank, F.col("row_id")], ["type", "age"])
    return latest.select("phone_key", F.inline(F.array(
        F.struct(F.lit("campaign_latest.type").alias("tag_name"), F.col("type").alias("tag_value")),
        F.struct(F.lit("campaign_latest.days_since").alias("tag_name"), int_text("age").alias("tag_value")))))


def _by_horizon(p: DataFrame, s: Settings) -> DataFrame:
    return p.withColumn("h", F.explode(horizon_labels(F.col("age"), s.campaign_windows)))


def _top_type_tags(p: DataFrame, s: Settings) -> DataFrame:
    top = top_k_frequent(_by_horizon(p, s), ["phone_key", "h"], "type", 1)
    return top.select("phone_key", name_col("campaign", F.col("h"), "top_type").alias("tag_name"),
                      F.col("type").alias("tag_value"))


def _count_tags(p: DataFrame, s: Settings, t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Counts per key and horizon; the longest horizon also reports 0 for every held key without any."""
    counts = _by_horizon(p, s).groupBy("phone_key", "h").agg(F.count(F.lit(1)).alias("n"))
    year = s.campaign_windows[-1][0]
    held = owners(t).select("phone_key").distinct()
    if keys is not None:
        held = held.join(keys, "phone_key", "left_semi")
    zeros = (held.join(counts.where(F.col("h") == year).select("phone_key"), "phone_key", "left_anti")
             .select("phone_key", F.lit(year).alias("h"), F.lit(0).cast("long").alias("n")))
    return counts.unionByName(zeros).select(
        "phone_key", name_col("campaign", F.col("h"), "count").alias("tag_name"), int_text("n").alias("tag_value"))


def campaign_latest(t: Tables, s: Settings) -> DataFrame:
    """campaign_latest.type and campaign_latest.days_since of each key's latest participation."""
    return to_people(_latest_tags(participations(t, s)), t)


def campaign_top_type(t: Tables, s: Settings) -> DataFrame:
    """campaign_C.top_type: the most frequent participation type per horizon, ties to the smaller value."""
    return to_people(_top_type_tags(participations(t, s), s), t)


def campaign_count(t: Tables, s: Settings) -> DataFrame:
    """campaign_C.count per horizon; the yearly count is '0' for every person with a key and none."""
    return to_people(_count_tags(participations(t, s), s, t), t)


def campaign_tags(t: Tables, s: Settings, contacts: DataFrame | None = None,
                  keys: DataFrame | None = None, online: DataFrame | None = None) -> DataFrame:
    """All campaign tag rows per person: latest, top type and counts, in one pass over participations.

    With ``keys`` (a one-column frame of phone keys) only those keys are computed. With ``online``
    (rows of ``online_participations``) online participations count alongside the offline ones.
    """
    p = participations(t, s, contacts)
    if online is not None:
        p = p.unionByName(online.select(F.lit(None).cast("long").alias("row_id"), "phone_key", "campaign",
                                        "type", "event_date", "age"))
    if keys is not None:
        p = p.join(keys, "phone_key", "left_semi")
    key_tags = _latest_tags(p).unionByName(_top_type_tags(p, s)).unionByName(_count_tags(p, s, t, keys))
    return to_people(key_tags, t)


def changed_keys(t: Tables, since: dt.datetime) -> DataFrame:
    """Phone keys of CRM rows loaded after ``since``."""
    return (t.crm_contacts.where((F.col("loaded_at") > F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
                                 & F.col("phone_key").isNotNull())
            .select("phone_key").distinct())


def activity_tags(t: Tables, tags: DataFrame) -> DataFrame:
    """The messenger tags whose name is a listed activity or contains ACTIVITY_WORD.

    The activity list is a hand-kept side list, broadcast only below the size bound.
    """
    listed = (t.activities.where(F.col("activity").isNotNull())
              .select(F.col("activity").alias("tag_name")).distinct()
              .withColumn("_listed", F.lit(True)))
    tags = tags.join(bounded_broadcast(listed), "tag_name", "left")
    return (tags.where(F.coalesce(F.col("_listed"), F.lit(False)) | F.col("tag_name").contains(ACTIVITY_WORD))
            .drop("_listed"))


def messenger_keys(t: Tables) -> DataFrame:
    """(messenger_id, phone_key) of the web accounts that have both."""
    return (t.web_accounts.where(F.col("messenger_id").isNotNull() & F.col("phone_key").isNotNull())
            .select("messenger_id", "phone_key").distinct())


def online_participations(t: Tables, s: Settings) -> DataFrame:
    """Per online participation: phone_key, messenger_id, campaign, type, event_date, age.

    A messenger tag (messenger_id, tag_id, tag_name, tagged_at) counts when it
    lies in the trailing year and its name is a listed activity or contains
    ACTIVITY_WORD. A user's tag counts once per day and name. It is attached
    to the phone keys of the web accounts that carry the messenger id.

    The once-per-day step is an aggregate, so a user with a third of all tags
    is combined map-side before the shuffle.
    """
    tags = (t.messenger_tags
            .where(recent_timestamps("tagged_at", s.as_of, s.history_days)
                   & F.col("tag_name").isNotNull() & F.col("messenger_id").isNotNull())
            .select("messenger_id", "tag_name", "tagged_at"))
    once = (activity_tags(t, tags).groupBy("messenger_id", F.to_date("tagged_at").alias("event_date"), "tag_name")
            .agg(F.max("tagged_at").alias("tagged_at")))
    return once.join(messenger_keys(t), "messenger_id").select(
        "phone_key", "messenger_id", F.col("tag_name").alias("campaign"), F.lit(ONLINE).alias("type"),
        "event_date", age_days("tagged_at", s.as_of).alias("age"))


def campaign_online_events(t: Tables, s: Settings) -> DataFrame:
    """One row per online participation and person holding its phone key."""
    return (attach_owners(online_participations(t, s), owners(t))
            .select("person_id", "messenger_id", "campaign", "type", "event_date", "age"))


def campaign_tags_with_online(t: Tables, s: Settings) -> DataFrame:
    """Campaign tags over offline leads and online messenger participations together."""
    return campaign_tags(t, s, online=online_participations(t, s))
