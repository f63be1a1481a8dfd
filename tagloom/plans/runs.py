"""Family runs: every tag of one family per person, in the long tag layout, published to the tag store.

A run unions the family's tag rows, removes null, empty and unknown values and
repeats, names each tag's group and item, looks up its ``tag_id`` in the
catalogue (active rows of the brand and family; null if unlisted), gives one
row per web account of the person (or one row without), stamps the run time
and job name, and replaces its prefixes in the tag store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.operators.joins import bounded_broadcast
from tagloom.operators.reshape import clean, split_name, stamp
from tagloom.operators.reuse import Reuse
from tagloom.plans import campaign, contact, profile, spend, web
from tagloom.plans.identity import person_accounts
from tagloom.schemas import TAG_ROWS
from tagloom.sinks.tag_store import TagStore
from tagloom.sources.tables import Tables


FAMILIES: dict[str, Callable[[Tables, Settings], DataFrame]] = {
    "profile": profile.profile_tags,
    "spend": spend.spend_tags,
    "contact": contact.contact_tags,
    "campaign": campaign.campaign_tags,
    "web": web.web_tags,
}
# The families of the regular run.
SCHEDULED = ("profile", "spend", "contact", "campaign")


def default_run_ts(s: Settings) -> dt.datetime:
    """Run time used when none is given: midnight after the run date, so reruns stamp the same rows."""
    return dt.datetime.combine(s.as_of + dt.timedelta(days=1), dt.time())


def account_rows(t: Tables, s: Settings, family: str, tags: DataFrame) -> DataFrame:
    """(person_id, tag_name, tag_value, tag_id, member_id): different tags with catalogue ids and web accounts.

    The tag rows are shuffled once, by person: that one partitioning serves both
    the de-duplication and the join to the person's web accounts. Rows are
    already distinct per key before they reach people, so little is lost by not
    combining duplicates before this shuffle, and no person holds many rows.
    """
    tags = (clean(tags.select("person_id", "tag_name", "tag_value"), s.unknown_values)
            .repartition("person_id").distinct())
    cat = (t.tag_catalogue
           .where((F.col("brand") == s.brand) & (F.col("family") == family) & F.col("retired_at").isNull())
           .groupBy("tag_name").agg(F.min("tag_id").alias("tag_id")))
    return tags.join(bounded_broadcast(cat), "tag_name", "left").join(person_accounts(t), "person_id")


def long_rows(rows: DataFrame, s: Settings, family: str, run_ts: dt.datetime, job: str) -> DataFrame:
    """``account_rows`` in the long tag layout, with the name's parts and the audit columns."""
    rows = stamp(split_name(rows.withColumn("family", F.lit(family)), s.separator), run_ts, job)
    return rows.select(*[f.name for f in TAG_ROWS.fields])


def publish_rows(t: Tables, s: Settings, family: str, tags: DataFrame, run_ts: dt.datetime,
                 job: str) -> DataFrame:
    """Long tag rows of ``family`` with catalogue ids, web accounts and audit columns."""
    return long_rows(account_rows(t, s, family, tags), s, family, run_ts, job)


def family_rows(t: Tables, s: Settings, family: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = default_run_ts(s) if run_ts is None else run_ts
    return publish_rows(t, s, family, FAMILIES[family](t, s), run_ts, f"{family}_tag_run")


def store_given_tags(t: Tables, s: Settings, path: str, families: tuple[str, ...] = SCHEDULED) -> DataFrame:
    """Writes the tags that people get from ``families`` to the new folder ``path``, without publishing them.

    Returns (person_id, tag_name, tag_value, family). The families run one
    after another, so each one's shared intermediates are removed before the
    next. Who holds which phone key is worked out once for all of them.
    """
    with Reuse(keep=False) as common:
        t = t.scoped(common)
        for family in families:
            with Reuse(keep=False) as reuse:
                tags = clean(FAMILIES[family](t.scoped(reuse), s), s.unknown_values)
                tags.select("person_id", "tag_name", "tag_value").write.parquet(f"{path}/family={family}")
    return t.spark.read.schema("person_id long, tag_name string, tag_value string, family string").parquet(path)


def run_family(t: Tables, s: Settings, family: str, store: TagStore,
               run_ts: dt.datetime | None = None) -> None:
    """Computes one family and replaces its prefixes in ``store``.

    Shared intermediates are written once to the shared folder and removed after the write.
    Columns that follow from others are added after the store's shuffle, which so carries short rows.
    """
    run_ts = default_run_ts(s) if run_ts is None else run_ts
    with Reuse(keep=False) as reuse:
        t = t.scoped(reuse)
        store.replace(account_rows(t, s, family, FAMILIES[family](t, s)),
                      lambda rows: long_rows(rows, s, family, run_ts, f"{family}_tag_run"))


class FamilyRunError(RuntimeError):
    def __init__(self, failures: dict[str, BaseException]):
        self.failures = failures
        super().__init__("family runs failed: " + ", ".join(f"{k}: {v}" for k, v in failures.items()))


def run_all_families(t: Tables, s: Settings, store: TagStore, run_ts: dt.datetime | None = None,
                     families: tuple[str, ...] = SCHEDULED) -> None:
    """Runs every family for one as_of and run_ts. A failed family leaves its prefixes as they were;
    the others are still published, and the failures are raised together at the end."""
    run_ts = default_run_ts(s) if run_ts is None else run_ts
    failed = {}
    with Reuse(keep=False) as common:
        t = t.scoped(common)
        for fam in families:
            try:
                run_family(t, s, fam, store, run_ts)
            except Exception as e:  # every family is attempted; failures are reported together
                failed[fam] = e
    if failed:
        raise FamilyRunError(failed)
