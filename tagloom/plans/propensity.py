"""Each person's chance of ordering a car within the next year, learned from the year before the run date.

The model sees what was known one year before the run date and learns who
ordered since. About a fifth of the phone keys are held out of the training
to measure it. The same model then reads what is known at the run date.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.operators.reuse import Reuse
from tagloom.plans import facts
from tagloom.plans.identity import owners
from tagloom.sources.tables import Tables

YEAR = 365
HELD_OUT_OF = 5  # one phone key in so many is held out
CAR_AGE_YEARS = (1, 2, 3, 4, 5, 7)  # lower ends of the age bands of the newest car
log = logging.getLogger(__name__)


def _sales(t: Tables, s: Settings) -> DataFrame:
    return (t.car_orders.where(F.col("status").isin(*s.valid_sale_statuses) & F.col("event_date").isNotNull())
            .join(facts.plate_keys(t), "plate").select("phone_key", F.col("event_date").alias("day")))


def known_at(t: Tables, s: Settings, day: dt.date) -> DataFrame:
    """Per phone key with any event up to ``day``: what those events say. Later events change nothing."""
    def events(kind: str, df: DataFrame) -> DataFrame:
        return df.select("phone_key", F.lit(kind).alias("kind"), "day")

    contacts = (t.crm_contacts.where(F.col("phone_key").isNotNull() & F.col("source").isNotNull())
                .select("phone_key", F.col("source").alias("kind"), F.to_date("event_ts").alias("day")))
    cars = t.vehicles.where(F.col("phone_key").isNotNull()).select("phone_key", F.col("delivered_on").alias("day"))
    visits = (t.workshop_lines.where(F.col("status") == s.settled_line_status)
              .groupBy("plate", F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
              .join(facts.plate_keys(t), "plate"))
    everything = (events("order", _sales(t, s)).unionByName(events("car", cars))
                  .unionByName(events("visit", visits)).unionByName(contacts))
    age = F.datediff(F.lit(day), F.col("day"))
    sums = []
    for kind in ("order", "car", "visit", "lead", "test_drive", "case"):
        of = F.col("kind") == kind
        sums += [F.count_if(of).alias(f"{kind}_count"), F.count_if(of & (age <= YEAR)).alias(f"{kind}_year"),
                 F.min(F.when(of, age)).alias(f"{kind}_age")]
    return everything.where(F.col("day") <= F.lit(day)).groupBy("phone_key").agg(*sums)


def _features() -> dict[str, Column]:
    """Numbers for the model; a key without events has zeros."""
    out = {}
    for kind in ("order", "car", "visit", "lead", "test_drive", "case"):
        out[f"{kind}_any"] = F.log1p(F.coalesce(f"{kind}_count", F.lit(0)))
        out[f"{kind}_recent"] = F.log1p(F.coalesce(f"{kind}_year", F.lit(0)))
        out[f"{kind}_fresh"] = F.coalesce(F.exp(-F.col(f"{kind}_age") / F.lit(180.0)), F.lit(0.0))
    for years in CAR_AGE_YEARS:
        out[f"car_from_{years}"] = F.coalesce((F.col("car_age") >= years * YEAR).cast("double"), F.lit(0.0))
    return out


def _with_vector(people: DataFrame, known: DataFrame, name: str) -> DataFrame:
    features = _features()
    rows = people.join(known, "phone_key", "left").select(
        *people.columns, *[c.cast("double").alias(n) for n, c in features.items()])
    return (VectorAssembler(inputCols=list(features), outputCol=name).transform(rows)
            .select(*people.columns, name))


def purchase_propensity(t: Tables, s: Settings) -> DataFrame:
    """(person_id, ordered, held_out, past_probability, next_probability) per person with a phone key.

    ``ordered`` says whether the key's cars got a valid order in the year up
    to the run date. ``past_probability`` is the chance of that by what was
    known a year earlier, ``next_probability`` the chance of an order in the
    year to come. If the training people all ordered or none did, nothing can
    be learned, and everyone gets their smoothed share.
    """
    cutoff = s.as_of - dt.timedelta(days=YEAR)
    ordered = (_sales(t, s).where((F.col("day") > F.lit(cutoff)) & (F.col("day") <= F.lit(s.as_of)))
               .select("phone_key").distinct().withColumn("ordered", F.lit(True)))
    people = (owners(t).join(ordered, "phone_key", "left")
              .select("person_id", "phone_key", F.coalesce("ordered", F.lit(False)).alias("ordered"),
                      (F.pmod(F.crc32("phone_key"), F.lit(HELD_OUT_OF)) == 0).alias("held_out")))
    # Counts, fit, test and result all start from here, so it is worked out once.
    people = Reuse()(_with_vector(people, known_at(t, s, cutoff), "past"))
    training = people.where(~F.col("held_out")).select(F.col("ordered").cast("double").alias("label"), "past")
    n, k = training.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < k < n:
        model = LogisticRegression(featuresCol="past", maxIter=50, regParam=0.001).fit(training)

        def with_chance(rows: DataFrame, vector: str, name: str) -> DataFrame:
            scored = model.setFeaturesCol(vector).transform(rows)
            return scored.select(*rows.columns, vector_to_array("probability")[1].alias(name))
    else:
        def with_chance(rows: DataFrame, vector: str, name: str) -> DataFrame:
            return rows.withColumn(name, F.lit((k + 1) / (n + 2)))

    past = with_chance(people, "past", "past_probability")
    test = log_losses(past, (k + 1) / (n + 2)).first()
    log.warning("held-out people: %s, log loss: %s, log loss of the constant share: %s", *test)
    return (with_chance(_with_vector(past, known_at(t, s, s.as_of), "next"), "next", "next_probability")
            .select("person_id", "ordered", "held_out", "past_probability", "next_probability"))


def log_losses(scored: DataFrame, share: float) -> DataFrame:
    """One row over the held-out people: their number, the model's log loss and that of the constant ``share``."""
    def loss(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-15)), F.lit(1e-15))
        return F.avg(-F.log(F.when(F.col("ordered"), p).otherwise(F.lit(1.0) - p)))

    return scored.where("held_out").agg(F.count(F.lit(1)).alias("people"),
                                        loss(F.col("past_probability")).alias("log_loss"),
                                        loss(F.lit(share)).alias("constant_log_loss"))
