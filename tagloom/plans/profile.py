"""Profile tags: who a person is, what they own, how they drive and when they may buy again.

Person-level tags read the people table alone. Vehicle tags group vehicles by
owner phone key; workshop-based tags reduce lines to visits first. Grades come
from ``tagloom.plans.value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.functions.columns import (age_days, decode, fixed, int_text, nan_to_null, right_closed_band,
                                       years_at_most, years_hundredths, years_text)
from tagloom.operators.reshape import to_long
from tagloom.operators.windows import mean_gap_days
from tagloom.plans import facts, value
from tagloom.plans.identity import owners
from tagloom.plans.keyed import to_people
from tagloom.sources.tables import Tables, recent_timestamps

YES, NO, FORMER = "yes", "no", "former"
# Flag codes of owner and driver.
FLAG_LABELS = {1: YES, 0: NO, -1: FORMER}
# Registration channel codes.
CHANNEL_LABELS = {1: "offline", 2: "online"}
# Lead status codes (exact, case-sensitive).
LEAD_STATUS_LABELS = {"D": "lost or stale", "C": "converted", "N": "undefined", "Y": "known lead"}
GENDER_LABELS = {1: "male", 2: "female"}
# Age bands: up to 20, five-year right-closed bands to 65, then over 65.
AGE_BAND_EDGES = (20, 25, 30, 35, 40, 45, 50, 55, 60, 65)
MILESTONES = {
    "milestone.registered": "registered_at",
    "milestone.first_lead": "first_lead_at",
    "milestone.last_lead": "last_lead_at",
    "milestone.first_test_drive": "first_test_drive_at",
    "milestone.last_test_drive": "last_test_drive_at",
    "milestone.first_purchase": "first_purchase_at",
    "milestone.last_purchase": "last_purchase_at",
    "milestone.first_delivery": "first_delivery_at",
    "milestone.last_delivery": "last_delivery_at",
}


def _yes_no(cond) -> F.Column:
    return F.when(cond, F.lit(YES)).otherwise(F.lit(NO))


def membership_columns(s: Settings) -> dict:
    """SSO id, member, owner, driver, has car, messenger, registration channel and lead status."""
    return {
        "member.sso_id": F.when(F.col("is_sso_member") == 1, F.col("sso_id")),
        "member.is_member": _yes_no(F.coalesce(F.col("member_type") == 1, F.lit(False))),
        "member.lead_status": decode("lead_status", LEAD_STATUS_LABELS),
        "member.is_owner": decode("is_owner", FLAG_LABELS),
        "member.is_driver": decode("is_driver", FLAG_LABELS),
        "member.has_messenger": _yes_no(F.coalesce(
            F.col("messenger_id").isNotNull() & (F.col("messenger_id") != ""), F.lit(False))),
        "member.channel": decode("channel", CHANNEL_LABELS),
        "member.has_car": _yes_no(F.coalesce(F.col("is_owner") == 1, F.lit(False))),
    }


def _age_band(days) -> F.Column:
    rules = F.when(years_at_most(days, AGE_BAND_EDGES[0]), F.lit(f"up to {AGE_BAND_EDGES[0]}"))
    for lo, hi in zip(AGE_BAND_EDGES, AGE_BAND_EDGES[1:]):
        rules = rules.when(years_at_most(days, hi), F.lit(f"{lo + 1}-{hi}"))
    return F.when(days.isNotNull(), rules.otherwise(F.lit(f"over {AGE_BAND_EDGES[-1]}")))


def demographic_columns(s: Settings) -> dict:
    """Age in years (two decimals), age band, gender, city and district as stored."""
    days = age_days("birthday", s.as_of)
    return {
        "person.age": F.when(days.isNotNull(), years_text(days)),
        "person.age_band": _age_band(days),
        "person.gender": decode("gender", GENDER_LABELS),
        "person.city": F.col("city"),
        "person.district": F.col("district"),
    }


def milestone_columns(s: Settings) -> dict:
    """Registration and first/last lead, test drive, purchase and delivery times, as stored."""
    return {name: F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") for name, c in MILESTONES.items()}


def location_columns(s: Settings) -> dict:
    """Looked-up home longitude and latitude (six decimals) and workshop distance (one decimal)."""
    return {
        "location.longitude": fixed(nan_to_null("longitude"), 6),
        "location.latitude": fixed(nan_to_null("latitude"), 6),
        "location.workshop_km": fixed(nan_to_null("workshop_km"), 1),
    }


def person_tags(t: Tables, s: Settings, *groups) -> DataFrame:
    """Tags read from the people table alone, for the given column groups, in one scan."""
    cols = {}
    for g in groups:
        cols.update(g(s))
    return to_long(t.people, ["person_id"], cols, s.unknown_values)


def profile_membership(t: Tables, s: Settings) -> DataFrame:
    return person_tags(t, s, membership_columns)


def profile_demographics(t: Tables, s: Settings) -> DataFrame:
    return person_tags(t, s, demographic_columns)


def profile_milestones(t: Tables, s: Settings) -> DataFrame:
    return person_tags(t, s, milestone_columns)


def profile_location(t: Tables, s: Settings) -> DataFrame:
    return person_tags(t, s, location_columns)


def _vehicles_by_key(t: Tables) -> DataFrame:
    return t.derived("vehicles_by_key", lambda: t.vehicles.where(
        F.col("phone_key").isNotNull() & F.col("plate").isNotNull()).dropDuplicates(["plate"]))


def vehicle_flag_key_tags(t: Tables, s: Settings) -> DataFrame:
    as_of = F.lit(s.as_of)
    v = _vehicles_by_key(t)
    return to_long(v, ["phone_key"], {
        "vehicle.warranty_expired": _yes_no(F.coalesce(F.col("warranty_ends") <= as_of, F.lit(False))),
        "vehicle.insurance_expired": _yes_no(F.coalesce(F.col("insurance_ends") <= as_of, F.lit(False))),
        "vehicle.has_points": _yes_no(F.coalesce(F.col("points") >= F.lit(s.points_threshold), F.lit(False))),
        "vehicle.points_expired": F.when(F.col("points_end").isNotNull(),
                                         _yes_no(F.col("points_end") <= as_of)),
    }, s.unknown_values)


def profile_vehicle_flags(t: Tables, s: Settings) -> DataFrame:
    """Per owned vehicle: warranty and insurance expired, has points, points expired."""
    return to_people(vehicle_flag_key_tags(t, s), t)


def fleet_key_tags(t: Tables, s: Settings) -> DataFrame:
    v = _vehicles_by_key(t)
    counts = v.groupBy("phone_key").agg(F.count(F.lit(1)).alias("n"))
    count_tags = to_long(counts, ["phone_key"], {
        "vehicle.count": int_text("n"),
        "vehicle.repeat_buyer": _yes_no(F.col("n") > 1),
    })
    ages = (v.where(F.col("delivered_on").isNotNull())
            .select("phone_key", F.lit("vehicle.age").alias("tag_name"),
                    years_text(age_days("delivered_on", s.as_of)).alias("tag_value")))
    return count_tags.unionByName(ages)


def profile_fleet(t: Tables, s: Settings) -> DataFrame:
    """Vehicle count, repeat-buyer flag and each vehicle's age in years, for owners."""
    return to_people(fleet_key_tags(t, s), t)


def service_recency_key_tags(t: Tables, s: Settings) -> DataFrame:
    lines = facts.recent_lines(t, s, settled_only=False)
    per_plate = lines.groupBy("plate").agg(F.min("age").alias("age"))
    return (per_plate.join(facts.plate_keys(t), "plate").groupBy("phone_key").agg(F.min("age").alias("age"))
            .select("phone_key", F.lit("vehicle.days_since_service").alias("tag_name"),
                    int_text("age").alias("tag_value")))


def profile_service_recency(t: Tables, s: Settings) -> DataFrame:
    """Days since the latest workshop line of the year on any owned vehicle, any status."""
    return to_people(service_recency_key_tags(t, s), t)


def plate_daily_distance(t: Tables, s: Settings) -> DataFrame:
    """(plate, km_per_day): odometer range over date range across the plate's settled visits of the year."""
    v = facts.visits(facts.settled_visit_days(t, s))
    span = v.groupBy("plate").agg(
        F.min("odometer").alias("o0"), F.max("odometer").alias("o1"),
        F.min("event_date").alias("d0"), F.max("event_date").alias("d1"))
    return span.select("plate", F.try_divide((F.col("o1") - F.col("o0")).cast("double"),
                                             F.datediff("d1", "d0").cast("double")).alias("km_per_day"))


def usage_key_tags(t: Tables, s: Settings) -> DataFrame:
    per_plate = plate_daily_distance(t, s).where(F.col("km_per_day").isNotNull())
    per_key = per_plate.join(facts.plate_keys(t), "plate").groupBy("phone_key").agg(
        F.avg("km_per_day").alias("km"))
    return per_key.select("phone_key", F.lit("vehicle.daily_distance").alias("tag_name"),
                          fixed(F.col("km"), 2).alias("tag_value"))


def profile_usage(t: Tables, s: Settings) -> DataFrame:
    """Average daily distance per person over their vehicles' settled visits of the year."""
    return to_people(usage_key_tags(t, s), t)


def profile_usage_recent(t: Tables, s: Settings) -> DataFrame:
    """(plate, km_per_day): mean daily distance between consecutive visits among each plate's last three."""
    from pyspark.sql import Window
    v = facts.visits(facts.settled_visit_days(t, s))
    w = Window.partitionBy("plate").orderBy(F.col("event_date").desc(), F.col("first_row_id").asc())
    last3 = v.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
    w2 = Window.partitionBy("plate").orderBy(F.col("_rn").desc())
    pairs = (last3.withColumn("_po", F.lag("odometer").over(w2)).withColumn("_pd", F.lag("event_date").over(w2))
             .withColumn("_days", F.datediff("event_date", "_pd"))
             .where(F.col("_po").isNotNull() & F.col("odometer").isNotNull() & (F.col("_days") != 0)))
    return pairs.groupBy("plate").agg(
        F.avg((F.col("odometer") - F.col("_po")) / F.col("_days")).alias("km_per_day"))


def _own_gaps(t: Tables, s: Settings, excluded: DataFrame | None) -> DataFrame:
    """Per person with a phone key: value_class, own mean gap between delivery dates and number of those dates."""
    vehicles = _vehicles_by_key(t)
    if excluded is not None:
        vehicles = vehicles.join(excluded.select("phone_key"), "phone_key", "left_anti")
    own = mean_gap_days(vehicles, ["phone_key"], "delivered_on").select("phone_key", "dates", "gap_days")
    people_own = owners(t).join(own, "phone_key", "left")
    classes = value.grades(t, s).select("person_id", "value_class")
    return people_own.join(classes, "person_id", "left")


def _class_gaps(rows: DataFrame) -> DataFrame:
    """Per value class: owners with an own gap, and their mean gap, each owner counted once per delivery date."""
    return (rows.where(F.col("value_class").isNotNull() & F.col("gap_days").isNotNull())
            .groupBy("value_class")
            .agg(F.count(F.lit(1)).alias("owners"),
                 (F.sum(F.col("gap_days") * F.col("dates")) / F.sum("dates")).alias("mean_gap_days")))


def repurchase_gap_by_class(t: Tables, s: Settings, excluded: DataFrame | None = None) -> DataFrame:
    """(value_class, owners, mean_gap_days) over people with at least two delivery dates.

    ``excluded`` lists phone keys of companies and dealers, as in ``repurchase_gap``.
    """
    return _class_gaps(_own_gaps(t, s, excluded))


def repurchase_gap(t: Tables, s: Settings, excluded: DataFrame | None = None) -> DataFrame:
    """(person_id, gap_days): own mean gap between delivery dates, else their value class's mean.

    ``excluded`` lists phone keys (column ``phone_key``) of companies and dealers: their cars give
    no gap, neither to them nor to the mean of their class.
    """
    rows = _own_gaps(t, s, excluded)
    class_gap = _class_gaps(rows).select("value_class", F.col("mean_gap_days").alias("class_gap"))
    return (rows.join(F.broadcast(class_gap), "value_class", "left")
            .select("person_id", "phone_key", F.coalesce("gap_days", "class_gap").alias("gap_days"))
            .where(F.col("gap_days").isNotNull()))


def profile_repurchase_gap(t: Tables, s: Settings, excluded: DataFrame | None = None) -> DataFrame:
    return repurchase_gap(t, s, excluded).select("person_id", "gap_days")


def maturity(t: Tables, s: Settings) -> DataFrame:
    """(person_id, score, level): newest car's age against the repurchase gap."""
    newest = _vehicles_by_key(t).groupBy("phone_key").agg(F.max("delivered_on").alias("newest"))
    age = (years_hundredths(age_days("newest", s.as_of)).cast("double") / F.lit(100.0))
    gap = repurchase_gap(t, s)
    # As a decimal, so that a tie such as 28.75 isn't a little less and rounds up.
    exact = F.try_divide(F.lit(100.0) * F.col("age_years"), F.col("gap_days") / F.lit(365.25)).cast("decimal(30,9)")
    score = F.round(exact, 1).cast("double")
    scored = (gap.join(newest.select("phone_key", age.alias("age_years")), "phone_key")
              .select("person_id", score.alias("score")).where(F.col("score").isNotNull()))
    level = F.when(F.col("score") <= 80, "low").when(F.col("score") <= 120, "mid").otherwise("high")
    return scored.withColumn("level", level)


def profile_maturity(t: Tables, s: Settings) -> DataFrame:
    """grade.maturity (one decimal) and grade.maturity_level: low, mid or high."""
    m = maturity(t, s)
    return to_long(m, ["person_id"], {
        "grade.maturity": fixed(F.col("score"), 1),
        "grade.maturity_level": F.col("level"),
    })


def test_drive_key_tags(t: Tables, s: Settings) -> DataFrame:
    drives = (t.crm_contacts.where(recent_timestamps("event_ts", s.as_of, s.test_drive_days))
              .where((F.col("source") == "test_drive") & F.col("phone_key").isNotNull())
              .select("phone_key", age_days("event_ts", s.as_of).alias("age")))
    per_key = drives.groupBy("phone_key").agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("age"))
    held = owners(t).select("phone_key").distinct()
    return (held.join(per_key, "phone_key", "left")
            .select("phone_key", F.inline(F.array(
                F.struct(F.lit("test_drive.count").alias("tag_name"),
                         int_text(F.coalesce("n", F.lit(0))).alias("tag_value")),
                F.struct(F.lit("test_drive.days_since").alias("tag_name"), int_text("age").alias("tag_value"))))))


def profile_test_drives(t: Tables, s: Settings) -> DataFrame:
    """test_drive.count in the 360-day window ('0' if none) and test_drive.days_since."""
    return to_people(test_drive_key_tags(t, s), t)


def profile_tags(t: Tables, s: Settings) -> DataFrame:
    """Every profile tag row per person: people columns in one scan, key-level vehicle and
    test-drive tags attached to people once, then grades, maturity and pre-order tags."""
    from tagloom.plans import preorder
    people_level = person_tags(t, s, membership_columns, demographic_columns, milestone_columns, location_columns)
    key_level = (vehicle_flag_key_tags(t, s).unionByName(fleet_key_tags(t, s))
                 .unionByName(service_recency_key_tags(t, s)).unionByName(usage_key_tags(t, s))
                 .unionByName(test_drive_key_tags(t, s)))
    return (people_level.unionByName(to_people(key_level, t)).unionByName(profile_grade_tags(t, s))
            .unionByName(profile_maturity(t, s)).unionByName(preorder.preorder_status(t, s))
            .unionByName(preorder.preorder_heat(t, s)))


def profile_grade_tags(t: Tables, s: Settings) -> DataFrame:
    """Contribution, loyalty and value class tag rows from one grading pass."""
    g = value.grades(t, s)
    return to_long(g, ["person_id"], {
        "grade.contribution": F.col("contribution"),
        "grade.loyalty": F.col("loyalty"),
        "grade.value_class": F.col("value_class"),
    })
