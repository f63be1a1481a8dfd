"""Tag rows computed per phone key, then given to the people holding the key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import present
from tagloom.operators.joins import attach_owners
from tagloom.plans.identity import owners
from tagloom.sources.tables import Tables


def to_people(key_tags: DataFrame, t: Tables, distinct: bool = True) -> DataFrame:
    """(phone_key, tag_name, tag_value) -> (person_id, tag_name, tag_value).

    Rows are made distinct per key before the join, so a key shared by many
    facts carries one row per distinct value into the shuffle. The shuffle that
    gathers a key's different tags serves the join too, and keeps them side by
    side, so that the long keys take little room.
    """
    kt = key_tags.select("phone_key", "tag_name", "tag_value").where(present(F.col("tag_value")))
    if not distinct:
        return attach_owners(kt, owners(t)).select("person_id", "tag_name", "tag_value")
    per_key = (kt.where(F.col("phone_key").isNotNull()).groupBy("phone_key")
               .agg(F.collect_set(F.struct("tag_name", "tag_value")).alias("tags")))
    return attach_owners(per_key, owners(t)).select("person_id", F.inline("tags"))


def name_col(prefix: str, horizon: str | F.Column, item: str) -> F.Column:
    """``<prefix>_<horizon>.<item>`` for a literal or computed horizon label."""
    h = F.lit(horizon) if isinstance(horizon, str) else horizon
    return F.concat(F.lit(f"{prefix}_"), h, F.lit(f".{item}"))
