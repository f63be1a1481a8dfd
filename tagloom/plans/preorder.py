"""Pre-order tags: who holds a pre-ordered unit, and how engaged and active they are.

Sheets are keyed by the plain phone number as typed (compared as stored
text). A holder is a phone with net units > 0 on some project. Engagement and
activity come from the web accounts of the holder's phone key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.functions.columns import age_days, decode, present
from tagloom.operators.joins import bounded_broadcast
from tagloom.plans.identity import person_keys
from tagloom.sources.tables import Tables

ENGAGEMENT = {3: "H", 0: "L"}
# Heat codes from hottest to coldest.
HEAT_ORDER = ("EHVH", "EMVH", "EHVM", "EMVM", "ELVH", "ELVM", "EHVL", "EMVL", "ELVL", "EHVN", "EMVN", "ELVN")
# Activity weights and age multipliers of collectible events.
CLAIM_WEIGHT, REVEAL_WEIGHT = 3.0, 2.0
DECAY = ((90, 1.5), (180, 1.0))
OLD_MULTIPLIER = 0.5


def net_units(t: Tables, s: Settings) -> DataFrame:
    """(phone, project, ordered, cancelled, net) for every pair with a paid order."""
    return t.derived(("net_units", s), lambda: _net_units(t, s))


def _net_units(t: Tables, s: Settings) -> DataFrame:
    sheets = t.preorder_sheets.where(F.col("phone").isNotNull())
    unit = F.lit(s.preorder_unit_price)
    orders = (sheets.where((F.col("sheet") == "order") & (F.col("status") == s.paid_preorder_status))
              .groupBy("phone", "project")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_amount")))
    orders = orders.select("phone", "project", (F.col("_amount") / unit).cast("long").alias("ordered"))
    cancels = (sheets.where(F.col("sheet") == "cancel")
               .groupBy("phone", "project")
               .agg(F.sum((F.col("amount") / unit).cast("long")).alias("cancelled")))
    return (orders.join(cancels, ["phone", "project"], "left")
            .select("phone", "project", "ordered", F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"))
            .withColumn("net", F.col("ordered") - F.col("cancelled")))


def phone_status(t: Tables, s: Settings) -> DataFrame:
    """(phone, holder, ever_ordered) per phone with a paid order."""
    return t.derived(("phone_status", s), lambda: net_units(t, s).groupBy("phone").agg(
        F.bool_or(F.col("net") > 0).alias("holder"), F.bool_or(F.col("ordered") >= 1).alias("ever_ordered")))


def preorder_totals(t: Tables, s: Settings) -> DataFrame:
    """One row: units ordered, distinct buyers and distinct holders (zeros when nothing was paid)."""
    n = net_units(t, s)
    per_phone = n.groupBy("phone").agg(F.sum("ordered").alias("units"), F.max("net").alias("best"))
    return per_phone.agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("best") > 0).alias("holders"))


def holders(t: Tables, s: Settings) -> DataFrame:
    """(person_id, phone_key) of every person whose plain phone holds net units."""
    def build():
        held = phone_status(t, s).where("holder").select("phone")
        return person_keys(t).where(F.col("phone").isNotNull()).join(held, "phone").select("person_id", "phone_key")
    return t.derived(("holders", s), build)


def preorder_status(t: Tables, s: Settings) -> DataFrame:
    """preorder.status per person with a phone: yes (holding), former (ordered, none held) or no."""
    ps = phone_status(t, s)
    people = person_keys(t).where(F.col("phone").isNotNull()).select("person_id", "phone")
    return (people.join(ps, "phone", "left")
            .select("person_id", F.lit("preorder.status").alias("tag_name"),
                    F.when(F.coalesce("holder", F.lit(False)), F.lit("yes"))
                     .when(F.coalesce("ever_ordered", F.lit(False)), F.lit("former"))
                     .otherwise(F.lit("no")).alias("tag_value")))


def _holder_accounts(t: Tables, s: Settings) -> DataFrame:
    accounts = t.web_accounts.where(F.col("phone_key").isNotNull())
    return t.derived(("holder_accounts", s),
                     lambda: holders(t, s).join(accounts, "phone_key", "left"))


def engagement(t: Tables, s: Settings) -> DataFrame:
    """(person_id, engagement): H with all of messenger id, birthday and city on an account, L with none."""
    filled = (present(F.col("messenger_id"), [""]).cast("int") + F.col("birthday").isNotNull().cast("int")
              + present(F.col("city"), [""]).cast("int"))
    best = (_holder_accounts(t, s).groupBy("person_id")
            .agg(F.coalesce(F.max(F.when(F.col("member_id").isNotNull(), filled)), F.lit(0)).alias("n")))
    return best.select("person_id", F.coalesce(decode("n", ENGAGEMENT), F.lit("M")).alias("engagement"))


def _multiplier(age) -> F.Column:
    out = F.when((age < 0) | age.isNull(), F.lit(None).cast("double"))
    for days, mult in DECAY:
        out = out.when(age <= days, F.lit(mult))
    return out.otherwise(F.lit(OLD_MULTIPLIER))


def _collectible_points(t: Tables, s: Settings) -> DataFrame:
    """(person_id, pts) per claim and reveal of a holder's collectibles, decayed by the event's age."""
    acc = _holder_accounts(t, s).where(F.col("uuid").isNotNull()).select("person_id", "uuid")
    tokens = (t.collectibles.join(acc, "uuid")
              .dropDuplicates(["person_id", "token_id"]))
    events = tokens.select("person_id", F.inline(F.array(
        F.struct(F.lit(CLAIM_WEIGHT).alias("w"), F.col("claimed_on").alias("d")),
        F.struct(F.lit(REVEAL_WEIGHT).alias("w"),
                 F.when(F.col("revealed_on") != F.lit(s.reveal_placeholder), F.col("revealed_on")).alias("d")))))
    return events.select("person_id", (F.col("w") * _multiplier(age_days("d", s.as_of))).alias("pts"))


def activity_score(t: Tables, s: Settings) -> DataFrame:
    """(person_id, score): time-decayed claims (weight 3) and reveals (weight 2) of collectibles."""
    per_person = _collectible_points(t, s).groupBy("person_id").agg(F.sum("pts").alias("score"))
    return holders(t, s).select("person_id").distinct().join(per_person, "person_id", "left")


def _message_points(t: Tables, s: Settings) -> DataFrame:
    """(person_id, pts) per listed messenger activity that a holder was tagged with, once per person and tag.

    Weight and date come from the activity list, so tagging someone late or
    again changes nothing. Of a name listed twice, the larger weight counts.
    """
    listed = (t.activities.where(F.col("activity").isNotNull() & F.col("weight").isNotNull())
              .groupBy("activity").agg(F.max(F.struct("weight", "held_on")).alias("_a"))
              .select(F.col("activity").alias("tag_name"), F.col("_a.weight").cast("double").alias("w"), "_a.held_on"))
    tags = (t.messenger_tags.where(F.col("messenger_id").isNotNull())
            .select("messenger_id", "tag_id", "tag_name").distinct()
            .join(bounded_broadcast(listed), "tag_name"))
    acc = (_holder_accounts(t, s).where(F.col("messenger_id").isNotNull())
           .select("person_id", "messenger_id").distinct())
    once = acc.join(tags, "messenger_id").select("person_id", "tag_id", "tag_name", "w", "held_on").distinct()
    return once.select("person_id", (F.col("w") * _multiplier(age_days("held_on", s.as_of))).alias("pts"))


def message_score(t: Tables, s: Settings) -> DataFrame:
    """(person_id, collectible_score, message_score, score) per holder.

    ``score`` adds decayed listed messenger activities to the collectible
    score; each part, and the total, is null for a holder without such events.
    """
    pts = (_collectible_points(t, s).select("person_id", "pts", F.lit(None).cast("double").alias("mpts"))
           .unionByName(_message_points(t, s)
                        .select("person_id", F.lit(None).cast("double").alias("pts"), F.col("pts").alias("mpts"))))
    per_person = pts.groupBy("person_id").agg(
        F.sum("pts").alias("collectible_score"), F.sum("mpts").alias("message_score"))
    total = F.when(F.col("collectible_score").isNull() & F.col("message_score").isNull(), F.lit(None)) \
        .otherwise(F.coalesce("collectible_score", F.lit(0.0)) + F.coalesce("message_score", F.lit(0.0)))
    return (holders(t, s).select("person_id").distinct().join(per_person, "person_id", "left")
            .select("person_id", "collectible_score", "message_score", total.alias("score")))


def heat(t: Tables, s: Settings) -> DataFrame:
    """(person_id, heat): E + engagement + V + activity level (H > 10, M > 5, L >= 0, N null)."""
    sc = F.col("score")
    level = F.when(sc.isNull(), "N").when(sc > 10, "H").when(sc > 5, "M").otherwise("L")
    return (engagement(t, s).join(activity_score(t, s), "person_id", "left")
            .select("person_id", F.concat(F.lit("E"), F.col("engagement"), F.lit("V"), level).alias("heat")))


def preorder_heat(t: Tables, s: Settings) -> DataFrame:
    return heat(t, s).select("person_id", F.lit("preorder.heat").alias("tag_name"), F.col("heat").alias("tag_value"))


def preorder_heat_rank(t: Tables, s: Settings) -> DataFrame:
    """(person_id, heat, rank): the heat code's place from hottest (1) to coldest (12)."""
    ranks = {code: i + 1 for i, code in enumerate(HEAT_ORDER)}
    return heat(t, s).select("person_id", "heat", decode("heat", ranks).cast("int").alias("rank"))
