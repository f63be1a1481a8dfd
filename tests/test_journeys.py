"""Contacts before orders, web sessions, mistyped phones, waits for the next car and mileage (all rows made up for the test)."""

import os
import random

import numpy as np
import pytest
from helpers import ago, tables, ts
from tagloom import queries
from tagloom.config import DEFAULT
from tagloom.plans import last_contact, mileage, next_car, phone_match, sessions


def test_last_contact_before_an_order(spark):
    def contact(i, source, day, key="A", campaign=None):
        return {"row_id": i, "source": source, "phone_key": key, "event_ts": day and ts(f"{day} 23:59"), "campaign": campaign}

    t = tables(
        spark, vehicles=[{"plate": "P", "phone_key": "A"}, {"plate": "Q", "phone_key": None}],
        car_orders=[{"row_id": i, "plate": plate, "status": status, "event_date": ts(f"{day} 00:00").date()}
                    for i, plate, status, day in ((1, "P", "ordered", "2026-03-05"), (2, "P", "settled", "2026-03-01"),
                                                  (3, "P", "quoted", "2026-03-05"), (4, "Q", "ordered", "2026-03-05"),
                                                  (5, "P", "ordered", "2026-02-01"), (6, None, "ordered", "2030-01-01"),
                                                  (7, "P", "ordered", "2026-03-05"))],
        crm_contacts=[contact(10, "case", "2026-03-01"), contact(11, "test_drive", "2026-03-01"), contact(13, "lead", "2026-03-01"),
                      contact(12, "lead", "2026-03-01", campaign="Fair"), contact(14, "lead", "2026-03-06"),
                      contact(15, "visit", "2026-03-04"), contact(16, "lead", None), contact(17, "lead", "2026-03-04", None)])
    got = {r.row_id: (r.phone_key, r.contact_id, r.source, r.campaign, r.days_before)
           for r in last_contact.order_last_contact(t, DEFAULT).collect()}
    assert got == {1: ("A", 12, "lead", "Fair", 4), 7: ("A", 12, "lead", "Fair", 4), 2: ("A", 12, "lead", "Fair", 0),
                   4: (None,) * 5, 5: ("A", None, None, None, None), 6: (None,) * 5}


def test_sessions_end_after_a_pause_of_more_than_half_an_hour(spark):
    times = ["2026-01-01 23:40:00", "2026-01-02 00:10:00", "2026-01-02 00:10:00", "2026-01-02 00:40:00.000001",
             "2026-01-02 00:59:59", "2026-01-02 01:00:00", None]
    t = tables(spark, page_views=[{"view_id": i, "visitor_id": v, "viewed_at": at and ts(at)}
                                  for i, (v, at) in enumerate([*(("v", x) for x in times), ("w", times[0]), (None, times[0])])],
               visitor_keys=[{"visitor_id": "v", "phone_key": "A"}])
    got = sorted(tuple(r) for r in sessions.web_sessions(t).collect())
    assert got == [("v", ts(times[0]), ts(times[1]), 3, "A"), ("v", ts(times[3]), ts(times[5]), 3, "A"),
                   ("w", ts(times[0]), ts(times[0]), 1, None)]


def test_typed_phones_find_numbers_one_error_away(spark):
    known = ["0912345678", "0912345679", "0955555555", "12", "0", "0-1"]
    typed = {" 0912-345-678 ": (0, 1, "0912345678"), "912345678": (1, 1, "0912345678"), "0912345670": (1, 2, None),
             "09555555555": (1, 1, "0955555555"), "9055555555": (None, 0, None), "none": (1, 1, "0"), "01": (1, 2, None),
             "21": (None, 0, None), "1" * 5_000: (None, 0, None)}
    t = tables(spark, phones=[{"pii_token": str(i), "phone": p} for i, p in enumerate([*known, None, known[0]])],
               preorder_sheets=[{"sheet": "order", "phone": p} for p in [*typed, None, "21"]])
    got = {r.phone: (r.edits, r.candidates, r.matched_phone) for r in phone_match.preorder_phone_match(t).collect()}
    assert got == typed


def test_numbers_match_as_by_comparing_all_pairs(spark):
    rng = random.Random(1)
    typed, known = ({"".join(rng.choices("012", k=rng.randint(0, 5))) for _ in range(80)} for _ in range(2))

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and short in {long[:i] + long[i + 1:] for i in range(len(long))}
    want = {}
    for a in typed:
        near = [a] if a in known else [b for b in known if one_edit(a, b)]
        want[a] = (0 if a in known else 1 if near else None, len(near), near[0] if len(near) == 1 else None)
    found = phone_match.match_numbers(spark.createDataFrame([(a,) for a in typed], "digits string"),
                                      spark.createDataFrame([(b,) for b in known], "number string"))
    assert {r.digits: (r.edits, r.candidates, r.matched) for r in found.collect()} == want


def test_waits_for_the_next_car(spark):
    cars = [("A", 100, "m"), ("A", 60, "x"), ("B", 40, "m"), ("C", 200, "m"), ("C", 130, None), ("C", -5, "m"), (None, 50, "m")]
    t = tables(spark, vehicles=[{"plate": str(i), "phone_key": k, "delivered_on": ago(days), "model_code": code}
                                for i, (k, days, code) in enumerate(cars)],
               car_models=[{"model_code": "m", "model": "Model M"}])
    got = [tuple(r) for r in next_car.time_to_next_car(t, DEFAULT).orderBy("month").collect()]
    # The waits for "m": 1 month, ended; 1 month, open; 2 months, ended by a car without a model.
    assert got == [("Model M", 0, 3, 0, 0.0), ("Model M", 1, 3, 1, pytest.approx(1 / 3)), ("Model M", 2, 1, 1, 1.0)]


def plain_mileage(readings):
    kept = list(readings)
    while True:
        wrong = [i for i in range(1, len(kept) - 1) if kept[i + 1] >= kept[i - 1]
                 and not kept[i - 1] <= kept[i] <= kept[i + 1]]
        if not wrong:
            break
        kept = [x for i, x in enumerate(kept) if i not in wrong]
    steps = [b - a for a, b in zip(kept, kept[1:])]
    return len(readings), len(readings) - len(kept), sum(x < 0 for x in steps), sum(x for x in steps if x > 0)


def test_mileage_survives_typing_errors_and_resets(spark):
    rng = random.Random(2)
    series = {"P": [100, 900, 9000, 1000, 50, 250], "Q": [7], **{
        f"R{i}": [rng.randint(0, 9) for _ in range(rng.randint(1, 12))] for i in range(40)}}
    lines = [{"row_id": 1000 * n + 10 * i, "plate": plate, "dealer": "D", "dept": "E", "order_no": f"{plate:>4}{i:06d}01",
              "status": "settled", "event_date": ago(500 - i), "odometer": odometer}
             for n, (plate, readings) in enumerate(series.items()) for i, odometer in enumerate(readings)]
    more = [{**lines[0], "row_id": 5_000_000, "odometer": 999_999}, {**lines[0]},  # a later line of a visit, and a copy
            {**lines[1], "row_id": 5_000_001, "order_no": "other     01", "odometer": 800},  # a lower one on the same day
            {**lines[2], "row_id": 5_000_002, "order_no": "open      01", "status": "open"},
            {**lines[2], "row_id": 5_000_003, "order_no": "future    01", "event_date": ago(-3)}]
    got = {r.plate: tuple(r)[1:] for r in mileage.vehicle_mileage(tables(spark, workshop_lines=lines + more), DEFAULT).collect()}
    assert got["P"] == (6, 1, 1, 1100)
    assert got == {plate: plain_mileage(readings) for plate, readings in series.items()}
    assert mileage.without_errors(np.array([], np.int64)).size == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mileage_of_whole_tables(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    import oracle
    rows = oracle.duck(folder).execute("""
        SELECT plate, list(odometer ORDER BY day) FROM (
            SELECT plate, event_date AS day, max(odometer) AS odometer FROM (
                SELECT * FROM workshop_lines WHERE status = 'settled' AND event_date <= DATE '2026-06-30' AND plate IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY dealer, dept, plate, substr(order_no, 1, 10) ORDER BY row_id) = 1) v
            WHERE odometer IS NOT NULL GROUP BY plate, event_date) d GROUP BY plate""").fetchall()
    got = {r.plate: tuple(r)[1:] for r in queries.vehicle_mileage(spark, folder).collect()}
    assert got == {plate: plain_mileage(readings) for plate, readings in rows}
