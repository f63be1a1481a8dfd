"""Contact tags: how people reached the brand through leads, test drives and support cases.

Contacts of the trailing year are labelled with every horizon they fall in
(the key's single latest contact, 90 days, 365 days). Categorical tags are one
pass over those labelled rows emitting (key, tag, value) pairs, made distinct
per key before they are attached to people. Each tag drops only its own
missing values, so an unknown model never hides a contact's city or weekday.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.config import LATEST, Settings
from tagloom.functions.columns import age_days, int_text, is_weekend, present, weekday_name
from tagloom.operators.joins import attach_owners, lookup
from tagloom.operators.windows import horizon_labels, latest_per_key, top_k_frequent
from tagloom.plans.identity import owners
from tagloom.plans.keyed import name_col, to_people
from tagloom.sources.tables import Tables, recent_timestamps

# Order in which a same-day tie picks the latest contact.
SOURCE_ORDER = {"lead": 0, "test_drive": 1, "case": 2}

CONTACT_COLUMNS = ("row_id", "phone_key", "source", "type", "item", "dealer", "dept", "model_code",
                   "channel", "category", "event_date", "age")


def contacts(t: Tables, s: Settings) -> DataFrame:
    """Contacts of the trailing year with a phone key, conformed to one shape.

    type: 'new car' for leads and test drives, 'support' for cases. item:
    'lead', 'test drive' or the case category. Only leads keep a channel and
    cases have no site.
    """
    return t.derived(("contacts", s), lambda: _contacts(t, s))


def _contacts(t: Tables, s: Settings) -> DataFrame:
    src = F.col("source")
    is_case = src == "case"
    return (t.crm_contacts
            .where(recent_timestamps("event_ts", s.as_of, s.history_days))
            .where(F.col("phone_key").isNotNull())
            .select(
                "row_id", "phone_key", "source",
                F.when(src.isin("lead", "test_drive"), F.lit("new car"))
                 .when(is_case, F.lit("support")).alias("type"),
                F.when(src == "lead", F.lit("lead")).when(src == "test_drive", F.lit("test drive"))
                 .when(is_case, F.col("category")).alias("item"),
                F.when(~is_case, F.col("dealer")).alias("dealer"),
                F.when(~is_case, F.col("dept")).alias("dept"),
                "model_code",
                F.when(src == "lead", F.col("channel")).alias("channel"),
                F.when(is_case, F.col("category")).alias("category"),
                F.to_date("event_ts").alias("event_date"),
                age_days("event_ts", s.as_of).alias("age")))


def _source_rank() -> Column:
    out = F.lit(len(SOURCE_ORDER))
    for name, rank in sorted(SOURCE_ORDER.items(), key=lambda kv: -kv[1]):
        out = F.when(F.col("source") == name, F.lit(rank)).otherwise(out)
    return out


def latest_contacts(c: DataFrame) -> DataFrame:
    """Each key's single latest contact: latest date, then lead, test drive, case, then lowest row_id."""
    payload = [x for x in CONTACT_COLUMNS if x != "phone_key"]
    return latest_per_key(c, ["phone_key"], [F.col("age"), _source_rank(), F.col("row_id")], payload)


def by_horizon(c: DataFrame, s: Settings) -> DataFrame:
    """Contacts with a horizon label ``h``: once per trailing window they fall in, plus the latest."""
    windows = c.withColumn("h", F.explode(horizon_labels(F.col("age"), s.contact_windows)))
    latest = latest_contacts(c).withColumn("h", F.lit(LATEST))
    return windows.unionByName(latest.select(*windows.columns))


def contact_events(t: Tables, s: Settings) -> DataFrame:
    """One row per contact and person holding its key, with type, item, age and the latest flag."""
    c = contacts(t, s)
    latest = latest_contacts(c).select("phone_key", "row_id", F.lit(True).alias("is_latest"))
    rows = (c.join(latest, ["phone_key", "row_id"], "left")
            .withColumn("is_latest", F.coalesce("is_latest", F.lit(False))))
    return (attach_owners(rows, owners(t))
            .select("row_id", "person_id", "source", "type", "item", "dealer", "dept", "model_code",
                    "channel", "event_date", "age", "is_latest"))


def _pairs(df: DataFrame, items: dict[str, Column], prefix: str = "contact") -> DataFrame:
    arr = F.array(*[F.struct(F.lit(k).alias("item"), v.cast("string").alias("value")) for k, v in items.items()])
    return (df.select("phone_key", "h", F.inline(arr))
            .where(present(F.col("value")))
            .select("phone_key", name_col(prefix, F.col("h"), "").alias("_n"), "item", "value")
            .select("phone_key", F.concat("_n", "item").alias("tag_name"), F.col("value").alias("tag_value")))


def _with_lookups(hc: DataFrame, t: Tables, want_model: bool, want_city: bool) -> DataFrame:
    if want_model:
        hc = lookup(hc, t.car_models.select("model_code", "model", "energy", "body", "seats"), ["model_code"])
    if want_city:
        hc = lookup(hc, t.dealer_sites.select("dealer", "dept", F.col("city").alias("site_city")),
                    ["dealer", "dept"])
    return hc


CATEGORICAL = {
    "need": ("brand", "type", "item"),
    "model": ("model", "energy", "body", "seats"),
    "city": ("city",),
    "weekday": ("weekday",),
    "channel": ("channel",),
}


def categorical_key_tags(t: Tables, s: Settings, items: tuple[str, ...], hc: DataFrame | None = None) -> DataFrame:
    """(phone_key, tag_name, tag_value) for the requested categorical items over all horizons."""
    hc = by_horizon(contacts(t, s), s) if hc is None else hc
    want_model = any(i in items for i in ("model", "energy", "body", "seats"))
    hc = _with_lookups(hc, t, want_model, "city" in items)
    exprs = {
        "brand": F.lit(s.brand),
        "type": F.col("type"),
        "item": F.col("item"),
        "model": F.col("model") if want_model else None,
        "energy": F.col("energy") if want_model else None,
        "body": F.col("body") if want_model else None,
        "seats": F.col("seats") if want_model else None,
        "city": F.col("site_city") if "city" in items else None,
        "weekday": weekday_name("event_date"),
        "channel": F.col("channel"),
    }
    return _pairs(hc, {i: exprs[i] for i in items})


def case_topic_key_tags(t: Tables, s: Settings, c: DataFrame | None = None) -> DataFrame:
    """Latest case topic, and the three most frequent topics per trailing window."""
    c = contacts(t, s) if c is None else c
    cases = c.where(F.col("source") == "case")
    latest = latest_per_key(cases, ["phone_key"], [F.col("age"), F.col("row_id")], ["category"])
    latest_tags = latest.select("phone_key", F.lit(f"contact_{LATEST}.case_topic").alias("tag_name"),
                                F.col("category").alias("tag_value"))
    windows = cases.withColumn("h", F.explode(horizon_labels(F.col("age"), s.contact_windows)))
    top = top_k_frequent(windows, ["phone_key", "h"], "category", 3)
    top_tags = top.select("phone_key", name_col("contact", F.col("h"), "case_topic").alias("tag_name"),
                          F.col("category").alias("tag_value"))
    return latest_tags.unionByName(top_tags).where(present(F.col("tag_value")))


def case_count_key_tags(t: Tables, s: Settings, c: DataFrame | None = None) -> DataFrame:
    """Number of cases per trailing window; zero gives no row."""
    c = contacts(t, s) if c is None else c
    windows = (c.where(F.col("source") == "case")
               .withColumn("h", F.explode(horizon_labels(F.col("age"), s.contact_windows))))
    return (windows.groupBy("phone_key", "h").agg(F.count(F.lit(1)).alias("n"))
            .select("phone_key", name_col("contact", F.col("h"), "case_count").alias("tag_name"),
                    int_text("n").alias("tag_value")))


def recency_key_tags(t: Tables, s: Settings, c: DataFrame | None = None) -> DataFrame:
    """Days since each key's latest contact."""
    c = contacts(t, s) if c is None else c
    return (c.groupBy("phone_key").agg(F.min("age").alias("age"))
            .select("phone_key", F.lit(f"contact_{LATEST}.days_since").alias("tag_name"),
                    int_text("age").alias("tag_value")))


def habit_key_tags(t: Tables, s: Settings, c: DataFrame | None = None) -> DataFrame:
    """'weekend' if the weekend share of contacts is strictly above the threshold, else 'weekday'."""
    c = contacts(t, s) if c is None else c
    windows = c.withColumn("h", F.explode(horizon_labels(F.col("age"), s.contact_windows)))
    share = (windows.groupBy("phone_key", "h")
             .agg(F.count_if(is_weekend("event_date")).alias("we"), F.count(F.lit(1)).alias("n")))
    return share.select("phone_key", name_col("contact", F.col("h"), "habit").alias("tag_name"),
                        F.when(F.col("we") > F.lit(Decimal(str(s.weekend_share))) * F.col("n"), F.lit("weekend"))
                         .otherwise(F.lit("weekday")).alias("tag_value"))


def contact_need(t, s): return to_people(categorical_key_tags(t, s, CATEGORICAL["need"]), t)
def contact_model(t, s): return to_people(categorical_key_tags(t, s, CATEGORICAL["model"]), t)
def contact_city(t, s): return to_people(categorical_key_tags(t, s, CATEGORICAL["city"]), t)
def contact_weekday(t, s): return to_people(categorical_key_tags(t, s, CATEGORICAL["weekday"]), t)
def contact_channel(t, s): return to_people(categorical_key_tags(t, s, CATEGORICAL["channel"]), t)
def contact_case_topics(t, s): return to_people(case_topic_key_tags(t, s), t)
def contact_case_count(t, s): return to_people(case_count_key_tags(t, s), t)
def contact_recency(t, s): return to_people(recency_key_tags(t, s), t)
def contact_weekend_habit(t, s): return to_people(habit_key_tags(t, s), t)


def contact_tags(t: Tables, s: Settings) -> DataFrame:
    """All contact tag rows per person, sharing one read of the contacts."""
    c = contacts(t, s)
    hc = by_horizon(c, s)
    items = tuple(i for group in CATEGORICAL.values() for i in group)
    key_tags = (categorical_key_tags(t, s, items, hc)
                .unionByName(case_topic_key_tags(t, s, c))
                .unionByName(case_count_key_tags(t, s, c))
                .unionByName(recency_key_tags(t, s, c))
                .unionByName(habit_key_tags(t, s, c)))
    return to_people(key_tags, t)
