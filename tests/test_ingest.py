"""Pre-order sheets split into valid and quarantined rows (made-up phone numbers)."""

import datetime as dt

from helpers import frame
from tagloom.sources import ingest
from tagloom.sources.ingest import ingest_preorder_sheets, split_sheets
from tagloom.sources.tables import CSV_OPTIONS

T = dt.datetime(2026, 1, 1)


def test_first_failing_rule_is_the_reason(spark):
    rows = [
        {"sheet": "order", "wave": 1, "phone": "0912345678", "project": "P1", "amount": 500, "submitted_at": T},
        {"sheet": "cancel", "wave": None, "phone": "0912345678", "project": "P1", "amount": 500, "submitted_at": T},
        {"sheet": "Order", "wave": 1, "phone": "0912345678", "project": "P1", "amount": 500, "submitted_at": T},
        {"sheet": "order", "wave": 1, "phone": "0912-345-678", "project": None, "amount": 500, "submitted_at": T},
        {"sheet": "order", "wave": 1, "phone": "912345678", "project": "P1", "amount": 500, "submitted_at": T},
        {"sheet": "order", "wave": 1, "phone": "０９１２３４５６７８", "project": "P1", "amount": 500, "submitted_at": T},
        {"sheet": "order", "wave": 1, "phone": "0912345678", "project": None, "amount": 500, "submitted_at": T},
        {"sheet": "order", "wave": 1, "phone": "0912345678", "project": "P1", "amount": 0, "submitted_at": T},
        {"sheet": "order", "wave": None, "phone": "0912345678", "project": "P1", "amount": 500, "submitted_at": T},
        {"sheet": "order", "wave": 1, "phone": None, "project": "P1", "amount": 500, "submitted_at": T},
        {"sheet": "order", "wave": 1, "phone": "0912345678", "project": "P1", "amount": 500, "submitted_at": T},
    ]
    valid, bad = split_sheets(frame(spark, "preorder_sheets", rows))
    assert valid.count() == 3
    assert sorted(r["reason"] for r in bad.collect()) == sorted(
        ["sheet", "phone", "phone", "phone", "project", "amount", "wave", "phone"])
    assert valid.count() + bad.count() == len(rows)


def test_a_phone_with_a_line_break_is_quarantined(spark, tmp_path):
    row = {"sheet": "order", "wave": 1, "project": "P1", "amount": 500, "submitted_at": T}
    sheets = frame(spark, "preorder_sheets", [row | {"phone": p} for p in ("0912345678", "0912345678\n")])
    sheets.write.parquet(str(tmp_path / "in"))
    staged = ingest_preorder_sheets(spark, *(str(tmp_path / x) for x in ("in", "staging", "quarantine")))
    assert [r["phone"] for r in staged.collect()] == ["0912345678"]
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == ["phone"]


def test_side_lists_survive_their_csv_export(spark, tmp_path):
    odd = ["007", " spaced ", "a,b", 'say "hi"', "two\nlines", "two\r\nlines", "back\\slash", '\\"', "全角", "", None, '"', "#"]
    rows = [{"activity": x, "weight": i, "held_on": None} for i, x in enumerate(odd)]
    sheets = [{"sheet": "order", "phone": x, "project": "P1", "submitted_at": dt.datetime(2026, 3, 29, 2, 30, 0, 5)}
              for x in odd + odd]
    made = {"activities": frame(spark, "activities", rows), "preorder_sheets": frame(spark, "preorder_sheets", sheets),
            "car_models": frame(spark, "car_models", [])}
    sources = {name: f"{tmp_path}/{name}.csv" for name in made}
    for name, df in made.items():
        df.write.options(**CSV_OPTIONS).csv(sources[name])
    report = {(r["list_name"], r["column_name"]): tuple(r)[2:] for r in
              ingest.ingest_side_lists(spark, sources, f"{tmp_path}/staging").collect()}
    for name, df in made.items():
        loaded = spark.read.parquet(f"{tmp_path}/staging/{name}")
        assert loaded.schema == df.schema
        assert sorted(map(repr, loaded.collect())) == sorted(map(repr, df.collect()))
    n = len(odd)
    length = sum(len(x) for x in odd if x)
    assert report["activities", "activity"] == (n, n - 1, n - 1, length)
    assert report["preorder_sheets", "phone"] == (2 * n, 2 * n - 2, n - 1, 2 * length)
    assert report["preorder_sheets", "submitted_at"] == (2 * n, 2 * n, 1, None)
    assert report["car_models", "model"] == (0, 0, 0, 0)
