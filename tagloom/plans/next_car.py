"""How long owners wait for their next car, counting those who still wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.operators.joins import lookup
from tagloom.sources.tables import Tables

MONTH_DAYS = 30


def waits(t: Tables, s: Settings) -> DataFrame:
    """(model, month, ended, n): waits by the model they began with and their length in whole months.

    Each delivery starts a wait that ends with the same phone key's next later
    delivery day, or is still open on the run date. A key's deliveries are
    counted per day before the days are put in order, so a company with many
    cars is a few rows.
    """
    days = (t.vehicles.where(F.col("phone_key").isNotNull() & (F.col("delivered_on") <= F.lit(s.as_of)))
            .groupBy("phone_key", "delivered_on", "model_code").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("phone_key", "delivered_on").agg(F.collect_list(F.struct("model_code", "n")).alias("cars"))
            .withColumn("next", F.lead("delivered_on").over(Window.partitionBy("phone_key").orderBy("delivered_on"))))
    length = F.datediff(F.coalesce("next", F.lit(s.as_of)), F.col("delivered_on"))
    per_code = (days.select(F.floor(length / MONTH_DAYS).cast("int").alias("month"),
                            F.col("next").isNotNull().alias("ended"), F.inline("cars"))
                .groupBy("model_code", "month", "ended").agg(F.sum("n").alias("n")))
    return (lookup(per_code, t.car_models.select("model_code", "model"), ["model_code"], "inner")
            .where(F.col("model").isNotNull()).groupBy("model", "month", "ended").agg(F.sum("n").alias("n")))


def time_to_next_car(t: Tables, s: Settings) -> DataFrame:
    """(model, month, waiting, bought, share) for each month up to the model's longest wait.

    ``waiting`` counts waits at least that long, ``bought`` those that ended in
    that month. ``share`` is the estimated part of owners with another car by
    then (Kaplan-Meier), so open waits count for as long as they are known.
    """
    by_month = waits(t, s).groupBy("model", "month").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("ended"), F.col("n")).otherwise(0)).alias("bought"))
    every = (by_month.groupBy("model").agg(F.max("month").alias("last"))
             .select("model", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month")))
    months = Window.partitionBy("model").orderBy("month")
    filled = (every.join(by_month, ["model", "month"], "left").fillna(0, ["n", "bought"])
              .withColumn("waiting", F.sum("n").over(months.rowsBetween(0, Window.unboundedFollowing))))
    stayed = F.product(1 - F.col("bought") / F.col("waiting")).over(months)
    return filled.select("model", "month", "waiting", "bought", (1 - stayed).alias("share"))
