"""Reports on the tags that people get: changes between two run dates, and coverage of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.sources.tables import Tables


def tag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(person_id, tag_name, tag_value, change): tags that only one side has, ``removed`` or ``added``.

    Repeated rows count once. Both sides go through one grouping, so nothing is
    joined. A person's tags travel side by side, which packs them well.
    """
    tag = ("person_id", "tag_name", "tag_value")
    both = (before.select(*tag, F.lit(False).alias("is_new"))
            .unionByName(after.select(*tag, F.lit(True).alias("is_new")))).repartition("person_id")
    return (both.groupBy(*tag).agg(F.bool_and("is_new").alias("added"), F.bool_or("is_new").alias("kept"))
            .where(F.col("added") | ~F.col("kept"))
            .select(*tag, F.when(F.col("added"), "added").otherwise("removed").alias("change")))


def tag_coverage(tags: DataFrame, t: Tables, s: Settings) -> DataFrame:
    """Per (family, tag_name) that is given or listed: listed, persons, distinct_values, top_value and share.

    ``tags`` holds (person_id, family, tag_name, tag_value), repeats allowed.
    A tag is listed if the catalogue has an active row of the brand. The top
    value is the one most people carry, ties to the smaller in code-point
    order. ``share`` is the part of all people.

    The tags are shuffled once, by person. Each then counts for its value and,
    with ``any_value`` set, for its name.
    """
    name = ["family", "tag_name"]
    counted = F.array(F.struct(F.lit(False).alias("any_value"), "tag_value"),
                      F.struct(F.lit(True).alias("any_value"), F.lit(None).cast("string").alias("tag_value")))
    carried = (tags.select("person_id", *name, "tag_value").repartition("person_id")
               .select("person_id", *name, F.inline(counted)).distinct()
               .groupBy(*name, "any_value", "tag_value").agg(F.count(F.lit(1)).alias("n")))
    one_value = ~F.col("any_value")
    values = carried.groupBy(*name).agg(
        F.count_if(one_value).alias("distinct_values"),
        F.min(F.when(one_value, F.struct((-F.col("n")).alias("order"), "tag_value")))["tag_value"].alias("top_value"),
        F.max(F.when(F.col("any_value"), F.col("n"))).alias("persons"))
    listed = (t.tag_catalogue.where((F.col("brand") == s.brand) & F.col("retired_at").isNull())
              .select(*name, F.lit(True).alias("listed")).distinct())
    people = t.people.agg(F.count(F.lit(1))).scalar()
    none = F.lit(0).cast("long")
    found = F.coalesce("persons", none)
    return (values.join(listed, name, "full")
            .select(*name, F.coalesce("listed", F.lit(False)).alias("listed"), found.alias("persons"),
                    F.coalesce("distinct_values", none).alias("distinct_values"), "top_value",
                    F.coalesce(F.try_divide(found, people), F.lit(0.0)).alias("share")))
