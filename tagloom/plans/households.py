"""Households: people linked by a shared phone key or a shared messenger id, over any number of steps.

Each person is linked to the smallest person_id that shares one of their
values, never to all others, so a value that a third of all people share adds
one link per person. Households are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.components import component_roots
from tagloom.plans.identity import person_keys
from tagloom.sources.tables import Tables


def memberships(t: Tables) -> DataFrame:
    """(person_id, link): one row per person and shared value (phone key or messenger id)."""
    keys = (person_keys(t).where(F.col("phone_key").isNotNull())
            .select("person_id", F.concat(F.lit("k:"), "phone_key").alias("link")))
    messengers = (t.people.where(F.col("messenger_id").isNotNull() & (F.col("messenger_id") != ""))
                  .select("person_id", F.concat(F.lit("m:"), "messenger_id").alias("link")))
    return keys.unionByName(messengers).distinct()


def shared_phone_households(t: Tables) -> DataFrame:
    """(person_id, household_id, size): household is the smallest person_id of the component."""
    members = memberships(t)
    first = members.groupBy("link").agg(F.min("person_id").alias("first"))
    roots = component_roots(members.join(first, "link").select("person_id", "first"))
    labels = (t.people.select("person_id").distinct()
              .join(roots.withColumnRenamed("node", "person_id"), "person_id", "left")
              .select("person_id", F.coalesce("root", "person_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select("person_id", F.col("label").alias("household_id"), F.col("size").cast("long").alias("size")))
