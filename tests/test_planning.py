"""Attribution, load forecast, audiences, tag overlap, erasure and unanswered leads (all rows made up for the test)."""

import datetime as dt
import random
import uuid

import numpy as np
import pytest
from helpers import ago, frame, tables, ts
from tagloom.config import DEFAULT
from tagloom.plans import attribution, audiences, erasure, workload
from tagloom.plans.audiences import Audience
from tagloom.session import scratch_path
from tagloom.streaming import campaign_counts, unanswered_leads


def test_losses_equal_the_chance_without_each_campaign():
    rng = np.random.default_rng(3)
    n = 5
    moves, starts, orders, nothing = rng.integers(0, 9, (n, n)), rng.integers(1, 9, n), rng.integers(0, 5, n), rng.integers(1, 9, n)
    chance, loss = attribution.losses(moves, starts, orders, nothing)
    total = moves.sum(axis=1) + orders + nothing

    def without(c):
        step, first, end = moves / total[:, None], starts / starts.sum(), orders / total
        if c is not None:
            step[:, c] = first[c] = 0  # whoever would come to c is lost
        return first @ np.linalg.solve(np.eye(n) - step, end)
    assert chance == pytest.approx(without(None))
    assert loss == pytest.approx([1 - without(c) / chance for c in range(n)])


def test_attribution_cuts_journeys_at_orders(spark):
    def lead(i, key, day, campaign):
        return {"row_id": i, "source": "lead", "phone_key": key, "event_ts": ts(f"2026-01-{day:02d} 10:00"), "campaign": campaign}

    rows = [("A", 1, "x"), ("A", 1, "x"), ("A", 2, "y"), ("A", 9, "x"), ("B", 5, "y"), ("C", 4, "x")]
    t = tables(spark, crm_contacts=[lead(i, *r) for i, r in enumerate(rows)],
               vehicles=[{"plate": k, "phone_key": k} for k in "ABC"],
               car_orders=[{"row_id": i, "plate": k, "status": "ordered", "event_date": ts(f"2026-01-{d:02d} 00:00").date()}
                           for i, (k, d) in enumerate([("A", 2), ("C", 4), ("B", 4)])])
    # Journeys: A x-y-order, A x-nothing, B y-nothing, C x-order. Of three steps from x one leads to y, one to an order.
    got = {r.campaign: tuple(r)[1:] for r in attribution.campaign_attribution(t, DEFAULT).collect()}
    p = 3 / 4 * (1 / 3 + 1 / 3 * 1 / 2) + 1 / 4 * 1 / 2
    loss = {"x": 1 - 1 / 8 / p, "y": 1 - 3 / 4 * 1 / 3 / p}
    for c, journeys in (("x", 3), ("y", 2)):
        share = loss[c] / sum(loss.values())
        assert got[c] == pytest.approx((journeys, loss[c], share, 2 * share))
    none = attribution.campaign_attribution(t.with_frames(car_orders=frame(spark, "car_orders", [])), DEFAULT).collect()
    assert sorted(map(tuple, none)) == [("x", 2, None, None, None), ("y", 2, None, None, None)]
    assert attribution.campaign_attribution(tables(spark), DEFAULT).count() == 0


def test_forecast_knows_only_what_came_before(spark):
    rng = random.Random(5)
    lines = [{"row_id": i, "plate": f"P{i}", "dealer": d, "dept": "E", "order_no": f"{i:010d}01", "status": "settled",
              "event_date": ago(rng.randint(0, 1_200))} for i, d in enumerate(rng.choices("abbb", k=6_000))]

    def forecast(rows):
        return {(r.dealer, r.week_end): (r.visits, r.forecast)
                for r in workload.workshop_load_forecast(tables(spark, workshop_lines=rows), DEFAULT).collect()}
    whole = forecast(lines)
    assert len(whole) == 2 * 26 and min(e for _, e in whole) == ago(84) and max(e for _, e in whole) == ago(-91)
    counted = {key: 0 for key, (visits, _) in whole.items() if visits is not None}
    for line in lines:
        key = (line["dealer"], line["event_date"] + dt.timedelta(days=(ago(0) - line["event_date"]).days % 7))
        if key in counted:
            counted[key] += 1
    assert counted == {key: whole[key][0] for key in counted} and len(counted) == 26
    assert all(f == pytest.approx(6_000 * {"a": 1, "b": 3}[d] / 4 * 7 / 1_200, rel=0.4) for (d, _), (_, f) in whole.items())
    # Later lines, also of a visit that began before, change the count but not the forecast of past weeks.
    future = {**lines[0], "row_id": 9_000_000, "plate": "new", "event_date": ago(-1)}
    more = [line for line in lines if line["event_date"] < ago(90)] + [{**lines[0], "row_id": 9_000_001, "plate": "x", "event_date": ago(3)}]
    assert {k: whole[k][1] for k in counted} == pytest.approx({k: v[1] for k, v in forecast(more).items() if k in counted})
    assert {k: v[1] for k, v in forecast([*lines, future]).items()} == pytest.approx({k: v[1] for k, v in whole.items()})
    assert forecast([]) == {} == forecast([{**lines[0], "event_date": ago(10)}])


def test_audiences_need_all_required_tags_and_no_forbidden_one(spark):
    keys = {1: "A", 2: "A", 3: "B", 4: "C", 5: None}
    t = tables(spark, people=[{"person_id": i, "pii_token": str(i)} for i in keys],
               phones=[{"pii_token": str(i), "phone_key": k} for i, k in keys.items()])
    tags = spark.createDataFrame([(2, "a", "1"), (2, "b", "1"), (3, "a", "1"), (3, "a", "2"), (3, "a", "1"), (3, "b", "1"), (5, "a", "1")],
                                 "person_id long, tag_name string, tag_value string")
    lists = [Audience("both", (("a", "1"), ("b", "1"))), Audience("one", (("a", "1"),), (("a", "2"),)),
             Audience("not b", (), (("b", "1"),)), Audience("all"), Audience("nobody", (("a", "3"),))]
    got = sorted(tuple(r) for r in audiences.campaign_audiences(t, tags, lists).collect())
    assert got == [("all", "A", 1), ("all", "B", 3), ("all", "C", 4), ("both", "A", 2), ("both", "B", 3),
                   ("not b", "A", 1), ("not b", "C", 4), ("one", "A", 2)]
    assert audiences.campaign_audiences(t, tags, []).count() == 0


def test_tag_overlap_stays_within_its_error(spark):
    rng, n = random.Random(6), 20_000
    carried = {("n", v): set(rng.sample(range(n), size)) for v, size in (("big", 12_000), ("half", 9_000), ("rare", 900), ("Few", 1_100))}
    carried["m", "alone"] = set(range(n)) - carried["n", "big"]
    rows = [(i, *tag) for tag, people in carried.items() for i in people]
    tags = spark.createDataFrame(rows + rows[:500], "person_id long, tag_name string, tag_value string")
    t = tables(spark).with_frames(people=spark.range(n).withColumnRenamed("id", "person_id"))
    common = sorted(tag for tag, people in carried.items() if len(people) >= 0.05 * n)
    got = {(tuple(r[:2]), tuple(r[2:4])): tuple(r[4:]) for r in audiences.tag_overlap(t, tags).collect()}
    assert set(got) == {(a, b) for a in common for b in common if a < b} and len(common) == 4
    for (a, b), (persons_a, persons_b, both) in got.items():
        assert (persons_a, persons_b) == (len(carried[a]), len(carried[b]))
        assert 0 <= both and abs(both - len(carried[a] & carried[b])) <= 0.05 * len(carried[a] | carried[b])


def test_unanswered_leads_follow_late_rows_over_restarts(spark):
    root, table = scratch_path(spark, "test-leads"), f"leads_{uuid.uuid4().hex}"

    def contact(i, source, event, loaded, key="A"):
        return {"row_id": i, "source": source, "phone_key": key, "dealer": "D", "event_ts": event and ts(f"2026-{event} 20:00"),
                "loaded_at": ts(f"2026-{loaded} 01:00")}

    def arrive(*rows):
        frame(spark, "crm_contacts", list(rows)).coalesce(1).write.mode("append").parquet(f"{root}/source")
        unanswered_leads.run(spark, campaign_counts.read_stream(spark, f"{root}/source", 1), f"{root}/store", f"{root}/checkpoint", table)
        return sorted(r.row_id for r in spark.table(table).collect())

    assert arrive(contact(1, "lead", "01-01", "01-02"), contact(2, "lead", "01-01", "01-02"), contact(3, "lead", "01-05", "01-05", "B"),
                  contact(4, "lead", None, "01-02"), contact(5, "lead", "01-01", "01-02", None)) == []
    assert arrive(contact(6, "case", "01-15", "01-15")) == []
    assert arrive(contact(7, "case", None, "01-16", None)) == [1, 2]  # the clock alone makes leads due
    assert arrive(contact(8, "test_drive", "01-17", "01-20", "B"), contact(9, "lead", "01-02", "01-20", "B")) == [1, 2, 9]
    assert arrive(contact(10, "test_drive", "01-15", "02-20")) == [9]
    assert spark.table(table).columns == ["row_id", "phone_key", "dealer", "dept", "model_code", "event_date"]
