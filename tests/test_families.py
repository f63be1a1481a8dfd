"""Hand-worked cases of the tag families on small tables built here (all values made up for the test)."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from helpers import AS_OF, ago, tables, ts
from tagloom.config import DEFAULT
from tagloom.plans import campaign, contact, preorder, profile, spend, value


def tags(df):
    return sorted((r["person_id"], r["tag_name"], r["tag_value"]) for r in df.collect())


def at(days_ago: int, hour: int = 10) -> dt.datetime:
    return dt.datetime.combine(ago(days_ago), dt.time(hour))


def people(*ids):
    return [{"person_id": i, "pii_token": f"t{i}"} for i in ids]


def phones(*pairs):
    return [{"pii_token": f"t{i}", "phone_key": k, "phone": p} for i, k, p in pairs]


def test_shared_phone_totals_are_not_multiplied(spark):
    t = tables(spark, people=people(1, 2), phones=phones((1, "K", "0900000001"), (2, "K", "0900000001")),
               vehicles=[{"plate": "P1", "phone_key": "K"}],
               car_orders=[{"row_id": 1, "plate": "P1", "status": "delivered", "event_date": ago(10), "amount": 100,
                            "loaded_at": at(9)}])
    got = sorted((r["person_id"], r["m"], r["f"]) for r in value.annual_value(t, DEFAULT).collect())
    assert got == [(1, 100, 1), (2, 100, 1)]


def test_idle_key_gets_zero_and_null_key_gets_nothing(spark):
    t = tables(spark, people=people(1, 2, 3), phones=phones((1, "K", "0900000001"), (2, None, None)))
    got = sorted((r["person_id"], r["m"], r["f"]) for r in value.annual_value(t, DEFAULT).collect())
    assert got == [(1, 0, 0)]


@pytest.mark.parametrize("m,f,want", [(0, 0, "zero"), (0, 1, "low"), (50, 1, "lower"), (50, 2, "mid"),
                                      (100, 4, "upper"), (50, 5, "high"), (500, 1, "high")])
def test_loyalty_rules(spark, m, f, want):
    df = spark.createDataFrame([(m, f)], "m long, f long")
    got = df.select(value.loyalty_level(F.col("m"), F.col("f"), F.lit(100.0), F.lit(500.0), F.lit(2.0),
                                        F.lit(5.0)).alias("x")).first()["x"]
    assert got == want


@pytest.mark.parametrize("m,want", [(0, "zero"), (10, "low"), (20, "mid"), (50, "mid"), (60, "high"), (80, "high")])
def test_contribution_rules(spark, m, want):
    df = spark.createDataFrame([(m,)], "m long")
    assert df.select(value.contribution_level(F.col("m"), F.lit(20.0), F.lit(60.0)).alias("x")).first()["x"] == want


@pytest.mark.parametrize("m,f,want", [(0, 0, None), (0, 1, "O1"), (6000, 1, "E"), (12002, 2, "C2"),
                                      (40004, 4, "A"), (-5, 1, None), (9000, 3, "D2"), (30000, 3, "C2"),
                                      (30003, 3, "B1")])
def test_value_class_grid(spark, m, f, want):
    df = spark.createDataFrame([(m, f)], "m long, f long")
    assert df.select(value.value_class_code(F.col("m"), F.col("f")).alias("x")).first()["x"] == want


def test_repurchase_gap_falls_back_to_class_mean(spark):
    # Three owners in one value class (one sale each of the same amount): A gap 100, B gaps 200 and 400, C one car.
    base = dt.date(2015, 1, 1)
    veh = [
        {"plate": "A1", "phone_key": "KA", "delivered_on": base},
        {"plate": "A2", "phone_key": "KA", "delivered_on": base + dt.timedelta(100)},
        {"plate": "B1", "phone_key": "KB", "delivered_on": base},
        {"plate": "B2", "phone_key": "KB", "delivered_on": base + dt.timedelta(200)},
        {"plate": "B3", "phone_key": "KB", "delivered_on": base + dt.timedelta(600)},
        {"plate": "C1", "phone_key": "KC", "delivered_on": base},
    ]
    orders = [{"row_id": i, "plate": p, "status": "delivered", "event_date": ago(5), "amount": 500,
               "loaded_at": at(5)} for i, p in enumerate(["A1", "B1", "C1"])]
    t = tables(spark, people=people(1, 2, 3),
               phones=phones((1, "KA", "0900000001"), (2, "KB", "0900000002"), (3, "KC", "0900000003")),
               vehicles=veh, car_orders=orders)
    got = {r["person_id"]: r["gap_days"] for r in profile.profile_repurchase_gap(t, DEFAULT).collect()}
    assert got == {1: 100.0, 2: 300.0, 3: 220.0}


def test_maturity_rounds_ties_up_and_excluded_keys_give_no_gap(spark):
    # A has two deliveries 1461 days apart, the last 420 days ago: 1.15 years, so 28.75 percent of the gap.
    t = tables(spark, people=people(1, 2), phones=phones((1, "A", "0900000001"), (2, "B", "0900000002")),
               vehicles=[{"plate": f"P{i}", "phone_key": k, "delivered_on": ago(d)} for i, (k, d) in enumerate(
                   [("A", 420), ("A", 420 + 1461), ("B", 10), ("B", 110)])])
    got = {r["tag_name"]: r["tag_value"] for r in profile.profile_maturity(t, DEFAULT).where("person_id = 1").collect()}
    assert got == {"grade.maturity": "28.8", "grade.maturity_level": "low"}
    excluded = spark.createDataFrame([("B",)], "phone_key string")
    assert {r["person_id"] for r in profile.profile_repurchase_gap(t, DEFAULT, excluded).collect()} == {1}


def test_other_settings_on_the_same_tables_give_other_results(spark):
    t = tables(spark, people=people(1), phones=phones((1, "A", "0900000001")), vehicles=[{"plate": "P", "phone_key": "A"}],
               car_orders=[{"row_id": 1, "plate": "P", "status": "ordered", "event_date": ago(5), "amount": 700}])
    strict = replace(DEFAULT, valid_sale_statuses=("delivered",))
    assert [value.annual_value(t, s).first()["m"] for s in (DEFAULT, strict)] == [700, 0]


def test_weekend_habit_needs_strictly_more_than_sixty_percent(spark):
    # 2026-06-27 is a Saturday; 2026-06-28 a Sunday; 2026-06-29 a Monday.
    sat, sun, mon = dt.datetime(2026, 6, 27, 9), dt.datetime(2026, 6, 28, 9), dt.datetime(2026, 6, 29, 9)
    rows = [(1, "A", sat), (2, "A", sun), (3, "A", sat), (4, "A", mon), (5, "A", mon),
            (6, "B", sat), (7, "B", sun), (8, "B", mon)]
    t = tables(spark, people=people(1, 2), phones=phones((1, "A", "0900000001"), (2, "B", "0900000002")),
               crm_contacts=[{"row_id": r, "source": "lead", "phone_key": k, "event_ts": e, "loaded_at": e}
                             for r, k, e in rows])
    got = {(r["person_id"], r["tag_name"]): r["tag_value"] for r in contact.contact_weekend_habit(t, DEFAULT).collect()}
    assert got[(1, "contact_90d.habit")] == "weekday"
    assert got[(2, "contact_90d.habit")] == "weekend"


def test_campaign_count_reports_yearly_zero_only(spark):
    t = tables(spark, people=people(1), phones=phones((1, "K", "0900000001")))
    assert tags(campaign.campaign_count(t, DEFAULT)) == [(1, "campaign_365d.count", "0")]


def test_campaign_latest_and_counts(spark):
    rows = [{"row_id": 10, "source": "lead", "phone_key": "K", "campaign": "春季試駕", "event_ts": at(100),
             "loaded_at": at(99)},
            {"row_id": 11, "source": "lead", "phone_key": "K", "campaign": "X", "event_ts": at(20),
             "loaded_at": at(20)},
            {"row_id": 12, "source": "lead", "phone_key": "K", "campaign": None, "event_ts": at(1), "loaded_at": at(1)},
            {"row_id": 13, "source": "lead", "phone_key": "K", "campaign": "future", "event_ts": at(-3),
             "loaded_at": at(1)}]
    t = tables(spark, people=people(1, 2), phones=phones((1, "K", "0900000001"), (2, "K", "0900000001")),
               crm_contacts=rows)
    got = tags(campaign.campaign_tags(t, DEFAULT))
    want = sorted([(p, n, v) for p in (1, 2) for n, v in [
        ("campaign_latest.type", "offline"), ("campaign_latest.days_since", "20"),
        ("campaign_90d.count", "1"), ("campaign_180d.count", "2"), ("campaign_365d.count", "2"),
        ("campaign_90d.top_type", "offline"), ("campaign_180d.top_type", "offline"),
        ("campaign_365d.top_type", "offline")]])
    assert got == want


def test_preorder_units_and_heat(spark):
    sheets = [
        {"sheet": "order", "wave": 1, "phone": "0900000001", "project": "P1", "amount": 1500, "status": "paid",
         "submitted_at": at(50)},
        {"sheet": "order", "wave": 2, "phone": "0900000001", "project": "P1", "amount": 1500, "status": "paid",
         "submitted_at": at(40)},
        {"sheet": "cancel", "phone": "0900000001", "project": "P1", "amount": 1500, "submitted_at": at(30)},
        {"sheet": "cancel", "phone": "0900000001", "project": "P1", "amount": 1500, "submitted_at": at(20)},
        {"sheet": "order", "wave": 1, "phone": "0900000002", "project": "P2", "amount": 1000, "status": "paid",
         "submitted_at": at(50)},
        {"sheet": "cancel", "phone": "0900000002", "project": "P2", "amount": 1000, "submitted_at": at(20)},
    ]
    t = tables(spark, people=people(1, 2, 3),
               phones=phones((1, "K1", "0900000001"), (2, "K2", "0900000002"), (3, "K3", "0900000003")),
               preorder_sheets=sheets,
               web_accounts=[{"member_id": "W1", "uuid": "U1", "messenger_id": "L1", "phone_key": "K1",
                              "birthday": dt.date(1990, 1, 1), "city": "Mistbay", "created_at": at(500)}],
               collectibles=[{"token_id": 1, "uuid": "U1", "claimed_on": ago(91), "revealed_on": ago(90)}])
    units = sorted((r["phone"], r["ordered"], r["cancelled"], r["net"]) for r in preorder.net_units(t, DEFAULT).collect())
    assert units == [("0900000001", 3, 2, 1), ("0900000002", 1, 1, 0)]
    assert tags(preorder.preorder_heat(t, DEFAULT)) == [(1, "preorder.heat", "EHVM")]
    assert tags(preorder.preorder_status(t, DEFAULT)) == [
        (1, "preorder.status", "yes"), (2, "preorder.status", "former"), (3, "preorder.status", "no")]


def test_spend_latest_prefers_sale_on_same_day(spark):
    t = tables(spark, people=people(1), phones=phones((1, "K", "0900000001")),
               vehicles=[{"plate": "P", "phone_key": "K", "exterior": "珍珠白"}],
               car_orders=[{"row_id": 5, "plate": "P", "status": "ordered", "event_date": ago(3), "amount": 900,
                            "payment": "card", "loaded_at": at(3)}],
               workshop_lines=[{"row_id": 1, "plate": "P", "dealer": "D", "dept": "S", "order_no": "A00000000101",
                                "status": "settled", "event_date": ago(3), "amount": 2500, "loaded_at": at(3)}])
    got = tags(spend.spend_latest(t, DEFAULT))
    assert got == [(1, "spend_latest.amount", "900.00")]
    payment = tags(spend.spend_payment(t, DEFAULT))
    assert (1, "spend_latest.payment", "card") in payment
