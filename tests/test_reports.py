"""Conversion, history, change and coverage reports, and the purchase model (all rows made up for the test)."""

import datetime as dt
import os

import oracle
import pytest
from helpers import AS_OF, ago, d, tables, ts
from tagloom import queries
from tagloom.config import DEFAULT
from tagloom.plans import conversion, profile, propensity, tag_reports, value
from tagloom.plans import sql as reference_sql


def test_conversion_counts_customers_once_and_only_soon_after_taking_part(spark):
    def contact(i, source, key, day, campaign=None):
        return {"row_id": i, "source": source, "phone_key": key, "event_ts": day and ts(f"{day} 10:00"), "campaign": campaign}

    t = tables(
        spark,
        crm_contacts=[contact(1, "lead", "A", "2020-01-01", "Fair"), contact(2, "lead", "A", "2020-01-01", "Fair"),
                      contact(3, "lead", "B", "2020-01-01", "Fair"), contact(4, "lead", None, "2020-01-01", "Fair"),
                      contact(5, "lead", "C", None, "Fair"), contact(6, "test_drive", "A", "2020-03-31"),
                      contact(7, "test_drive", "B", "2020-04-01"), contact(8, "test_drive", "A", "2019-12-31")],
        messenger_tags=[{"messenger_id": "m", "tag_id": "x", "tag_name": "Fair", "tagged_at": ts("2021-05-01 09:00")},
                        {"messenger_id": "m", "tag_id": "y", "tag_name": "menu", "tagged_at": ts("2021-05-01 09:00")}],
        activities=[{"activity": "Fair", "weight": 1}],
        web_accounts=[{"member_id": str(i), "uuid": str(i), "messenger_id": "m", "phone_key": k}
                      for i, k in enumerate(["A", "D", None])],
        vehicles=[{"plate": "P", "phone_key": "D"}],
        car_orders=[{"row_id": 1, "plate": "P", "status": "ordered", "event_date": d("2021-05-01")},
                    {"row_id": 2, "plate": "P", "status": "quoted", "event_date": d("2021-05-01")}])
    rows = [tuple(r) for r in conversion.campaign_conversion_report(t, DEFAULT).collect()]
    # The 90th day after 1 January 2020 is 31 March.
    assert rows == [("Fair", 3, 2, 2, 1, 1)]


def test_month_ends():
    assert value.month_ends(d("2026-03-31"), 3) == [d("2026-01-31"), d("2026-02-28"), d("2026-03-31")]
    assert value.month_ends(d("2026-03-30"), 2) == [d("2026-01-31"), d("2026-02-28")]
    assert len(value.month_ends(AS_OF)) == 12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grade_history_equals_the_grades_of_each_month_end(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    history = oracle.rows_of_spark(queries.grade_history(spark, folder))
    con = oracle.duck(folder)
    for end in value.month_ends(AS_OF):
        sql = {n: reference_sql.load(n).replace("2026-06-30", str(end))
               for n in ("annual_value", "profile_contribution", "profile_loyalty", "profile_value_class")}
        want = oracle.rows_of_sql(con, f"""
            SELECT DATE '{end}' AS as_of, a.person_id, m, f, c.tag_value AS contribution, l.tag_value AS loyalty,
                   v.tag_value AS value_class
            FROM ({sql["annual_value"]}) a LEFT JOIN ({sql["profile_contribution"]}) c USING (person_id)
            LEFT JOIN ({sql["profile_loyalty"]}) l USING (person_id)
            LEFT JOIN ({sql["profile_value_class"]}) v USING (person_id)""",
            ["as_of", "person_id", "m", "f", "contribution", "loyalty", "value_class"])
        got = type(want)({r: n for r, n in history.items() if r[0] == end})
        assert got == want, oracle.diff(got, want)


def test_gap_by_class_weighs_by_delivery_dates_and_leaves_out_excluded_keys(spark):
    deliveries = {"A": [0, 100], "B": [0, 300, 600], "X": [0, 1]}
    t = tables(spark,
               people=[{"person_id": i, "pii_token": k} for i, k in enumerate(deliveries)],
               phones=[{"pii_token": k, "phone_key": k} for k in deliveries],
               vehicles=[{"plate": f"{k}{n}", "phone_key": k, "delivered_on": ago(1000 - n)}
                         for k, days in deliveries.items() for n in days],
               car_orders=[{"row_id": i, "plate": f"{k}0", "status": "ordered", "event_date": ago(5), "amount": 9000}
                           for i, k in enumerate(deliveries)])
    excluded = spark.createDataFrame([("X",)], "phone_key string")
    assert [tuple(r) for r in profile.repurchase_gap_by_class(t, DEFAULT, excluded).collect()] == [("D1", 2, 220.0)]
    assert profile.repurchase_gap_by_class(t, DEFAULT).first()["owners"] == 3


def test_tag_changes(spark):
    def of(*rows):
        return spark.createDataFrame(list(rows), "person_id long, tag_name string, tag_value string")

    before = of((1, "a", "x"), (1, "a", "x"), (1, "b", "old"), (2, "c", "gone"))
    after = of((1, "a", "x"), (1, "b", "new"), (3, "c", "come"), (3, "c", "come"))
    changes = {tuple(r) for r in tag_reports.tag_changes(before, after).collect()}
    assert changes == {(1, "b", "old", "removed"), (1, "b", "new", "added"), (2, "c", "gone", "removed"),
                       (3, "c", "come", "added")}
    assert tag_reports.tag_changes(after, after).count() == 0


def test_purchase_chances_ignore_later_events(spark):
    n = 60
    keys = [f"K{i}" for i in range(n)]

    def made(extra_orders=(), extra_contacts=()):
        return tables(
            spark, people=[{"person_id": i, "pii_token": k} for i, k in enumerate(keys)],
            phones=[{"pii_token": k, "phone_key": k} for k in keys],
            vehicles=[{"plate": k, "phone_key": k, "delivered_on": ago(800 + i)} for i, k in enumerate(keys)],
            car_orders=[{"row_id": i, "plate": k, "status": "ordered", "event_date": ago(30)}
                        for i, k in enumerate(keys) if i % 3 == 0] + list(extra_orders),
            crm_contacts=[{"row_id": i, "source": "lead", "phone_key": k, "event_ts": ts(f"{ago(400)} 08:00")}
                          for i, k in enumerate(keys) if i % 3 == 0] + list(extra_contacts))

    plain = {r["person_id"]: r for r in propensity.purchase_propensity(made(), DEFAULT).collect()}
    later = made([{"row_id": 900, "plate": "K0", "status": "ordered", "event_date": ago(10)},
                  {"row_id": 901, "plate": "K1", "status": "ordered", "event_date": AS_OF + dt.timedelta(days=3)}],
                 [{"row_id": 902, "source": "lead", "phone_key": "K1", "event_ts": ts(f"{ago(100)} 08:00")}])
    changed = {r["person_id"]: r for r in propensity.purchase_propensity(later, DEFAULT).collect()}
    assert len(plain) == len(changed) == n
    for i, r in plain.items():
        assert r["ordered"] == changed[i]["ordered"] == (i % 3 == 0)
        assert 0 <= r["next_probability"] <= 1
        assert r["past_probability"] == pytest.approx(changed[i]["past_probability"], abs=1e-9)
    assert plain[3]["past_probability"] > 0.5 > plain[4]["past_probability"]


def test_purchase_chances_without_anything_to_learn(spark):
    t = tables(spark, people=[{"person_id": 1, "pii_token": "a"}], phones=[{"pii_token": "a", "phone_key": "K"}])
    row = propensity.purchase_propensity(t, DEFAULT).first()
    assert 0 < row["past_probability"] == row["next_probability"] < 1
    assert propensity.purchase_propensity(tables(spark), DEFAULT).count() == 0
