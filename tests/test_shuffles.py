"""Jobs over all tags shuffle every tag row once, with a person's or a key's tags side by side."""

import re

from helpers import tables
from tagloom.config import DEFAULT
from tagloom.operators.reuse import Reuse
from tagloom.plans import audiences, identity, keyed, tag_reports

TAGS = "person_id long, family string, tag_name string, tag_value string"


def shuffle_keys(df):
    """The columns by which the plan of ``df`` deals out rows, one entry for each shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?|, \d+$", "", keys) for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]


def test_tags_of_a_phone_key_are_gathered_by_the_key_alone(spark):
    t = tables(spark, people=[{"person_id": 1, "pii_token": "a"}], phones=[{"pii_token": "a", "phone_key": "K"}])
    given = keyed.to_people(spark.createDataFrame([("K", "x", "1"), ("K", "x", "1"), ("K", "x", "2"), (None, "x", "3")],
                                                  "phone_key string, tag_name string, tag_value string"), t)
    assert "phone_key" in shuffle_keys(given)
    assert not [keys for keys in shuffle_keys(given) if "tag_value" in keys]
    assert sorted(map(tuple, given.collect())) == [(1, "x", "1"), (1, "x", "2")]


def test_families_share_who_holds_which_key(spark):
    t = tables(spark, people=[{"person_id": 1, "pii_token": "a"}])
    with Reuse(keep=False) as common, Reuse(keep=False) as one, Reuse(keep=False) as other:
        outer = t.scoped(common)
        assert identity.owners(outer.scoped(one)) is identity.owners(outer.scoped(other))
        assert identity.person_accounts(outer.scoped(one)).columns == ["person_id", "member_id"]


def test_changes_are_found_person_by_person(spark):
    tags = spark.createDataFrame([(1, "f", "x", "1")], TAGS)
    assert shuffle_keys(tag_reports.tag_changes(tags, tags)) == ["person_id"]


def test_coverage_shuffles_tag_rows_once(spark):
    tags = spark.createDataFrame([(1, "f", "x", "1"), (1, "f", "x", "2"), (1, "f", "x", "2"), (2, "f", "x", "2")], TAGS)
    report = tag_reports.tag_coverage(tags, tables(spark, people=[{"person_id": i} for i in range(4)]), DEFAULT)
    assert [keys for keys in shuffle_keys(report) if "person_id" in keys] == ["person_id"]
    assert [tuple(r) for r in report.collect()] == [("f", "x", False, 2, 2, "2", 0.5)]


def test_overlap_sketches_only_common_tags(spark):
    tags = spark.createDataFrame([(i, "f", "x", v) for i in range(40) for v in ("a", "b", str(i))], TAGS)
    pairs = audiences.tag_overlap(tables(spark, people=[{"person_id": i} for i in range(40)]), tags)
    assert not [keys for keys in shuffle_keys(pairs) if "person_id" in keys]
    assert [tuple(r) for r in pairs.collect()] == [("x", "a", "x", "b", 40, 40, 40)]
