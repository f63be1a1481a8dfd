"""Data quality: fact rows whose model code or dealer site is missing from the reference lists.

Each check is an anti-join of a fact table against a small reference list
(broadcast when its size is proven small), followed by a count per missing
value. Null codes and site pairs with a null part are not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.joins import bounded_broadcast
from tagloom.sources.tables import Tables


def _model_misses(facts: DataFrame, source: str, models: DataFrame) -> DataFrame:
    return (facts.where(F.col("model_code").isNotNull()).select("model_code")
            .join(models, "model_code", "left_anti")
            .groupBy("model_code").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), F.lit("model").alias("lookup"),
                    F.col("model_code").alias("missing"), "rows"))


def _site_misses(facts: DataFrame, source: str, sites: DataFrame) -> DataFrame:
    return (facts.where(F.col("dealer").isNotNull() & F.col("dept").isNotNull()).select("dealer", "dept")
            .join(sites, ["dealer", "dept"], "left_anti")
            .groupBy("dealer", "dept").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), F.lit("site").alias("lookup"),
                    F.concat_ws("/", "dealer", "dept").alias("missing"), "rows"))


def lookup_miss_report(t: Tables) -> DataFrame:
    """(source, lookup, missing, rows): unmatched model codes and dealer sites per fact table."""
    models = bounded_broadcast(t.car_models.where(F.col("model_code").isNotNull())
                               .select("model_code").distinct())
    sites = bounded_broadcast(t.dealer_sites.where(F.col("dealer").isNotNull() & F.col("dept").isNotNull())
                              .select("dealer", "dept").distinct())
    parts = [
        _model_misses(t.car_orders, "car_orders", models),
        _model_misses(t.crm_contacts, "crm_contacts", models),
        _model_misses(t.vehicles, "vehicles", models),
        _site_misses(t.car_orders, "car_orders", sites),
        _site_misses(t.workshop_lines, "workshop_lines", sites),
        _site_misses(t.crm_contacts, "crm_contacts", sites),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
