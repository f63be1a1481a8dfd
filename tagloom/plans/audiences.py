"""Mailing lists from tags, and estimates of how many people carry two tags at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.joins import bounded_broadcast
from tagloom.plans.identity import person_keys
from tagloom.session import scratch_path
from tagloom.sources.tables import Tables

Tag = tuple[str, str]  # name and value
SKETCH_BITS = 14       # 2^14 registers: a standard error of 0.8 percent


@dataclass(frozen=True)
class Audience:
    """People who carry every required tag and none of the forbidden ones."""

    name: str
    required: tuple[Tag, ...] = ()
    forbidden: tuple[Tag, ...] = ()


def campaign_audiences(t: Tables, tags: DataFrame, audiences: Sequence[Audience]) -> DataFrame:
    """(audience, phone_key, person_id): whom to contact for each audience, once per phone.

    ``tags`` has (person_id, tag_name, tag_value), repeats allowed. Values
    compare exactly, and a person may carry several values of a tag. Of the
    people in an audience who share a phone, the smallest person_id stands for
    it. People without a phone key are left out.
    """
    named = sorted({tag for a in audiences for tag in (*a.required, *a.forbidden)})
    number = {tag: i for i, tag in enumerate(named)}
    wanted = t.spark.createDataFrame([(*tag, i) for tag, i in number.items()], "tag_name string, tag_value string, tag int")
    carried = (tags.join(F.broadcast(wanted), ["tag_name", "tag_value"]).groupBy("person_id")
               .agg(F.collect_set("tag").alias("carried")))

    def of(listed: Sequence[Tag]) -> F.Column:
        return F.array(*[F.lit(number[tag]) for tag in listed]).cast("array<int>")
    has = F.coalesce("carried", F.array().cast("array<int>"))
    belongs = [F.when((F.size(F.array_except(of(a.required), has)) == 0) & ~F.arrays_overlap(of(a.forbidden), has), F.lit(a.name))
               for a in audiences]
    people = person_keys(t).where(F.col("phone_key").isNotNull()).select("person_id", "phone_key")
    return (people.join(carried, "person_id", "left")
            .select("person_id", "phone_key", F.explode(F.array_compact(F.array(*belongs).cast("array<string>"))).alias("audience"))
            .groupBy("audience", "phone_key").agg(F.min("person_id").alias("person_id")))


def tag_overlap(t: Tables, tags: DataFrame, min_share: float = 0.05) -> DataFrame:
    """(name_a, value_a, name_b, value_b, persons_a, persons_b, persons_both) for every pair of common tags.

    A tag is common if at least ``min_share`` of all people carry it. How many
    carry one is exact. How many carry both is estimated from sketches of their
    ids: one more pass over the tags serves all pairs, and no person is compared
    with another. Only common tags get a sketch, and repeats don't change it.
    Six standard errors are 5 percent of the people who carry either.

    There are at most (tags a person carries) / ``min_share`` common tags, so
    pairing them doesn't grow with the number of people.
    """
    tag = ["tag_name", "tag_value"]
    people = t.people.agg(F.count(F.lit(1))).first()[0]
    counts = (tags.select("person_id", *tag).repartition("person_id").distinct().groupBy(*tag)
              .agg(F.count(F.lit(1)).alias("persons")).where(F.col("persons") >= min_share * people))
    path = scratch_path(t.spark, "common-tags")
    counts.write.parquet(path)
    common = (tags.join(bounded_broadcast(t.spark.read.schema(counts.schema).parquet(path)), tag).groupBy(*tag, "persons")
              .agg(F.hll_sketch_agg("person_id", SKETCH_BITS).alias("sketch")))

    def side(x: str) -> DataFrame:
        return common.select(F.struct("tag_name", "tag_value").alias(x), F.col("persons").alias(f"persons_{x}"),
                             F.col("sketch").alias(f"sketch_{x}"))
    pairs = side("a").join(bounded_broadcast(side("b")), F.col("a") < F.col("b"))
    either = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    both = F.col("persons_a") + F.col("persons_b") - either
    return pairs.select(
        F.col("a.tag_name").alias("name_a"), F.col("a.tag_value").alias("value_a"), F.col("b.tag_name").alias("name_b"),
        F.col("b.tag_value").alias("value_b"), "persons_a", "persons_b",
        F.greatest(F.lit(0), F.least(both, "persons_a", "persons_b")).cast("long").alias("persons_both"))
