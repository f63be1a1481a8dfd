"""Operators on small rows: order statistics, latest and top-k selection, horizons, bands, years."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tagloom.functions.columns import right_closed_band, years_at_most, years_hundredths, visit_key
from tagloom.operators.distribution import average_rank_fraction, exact_quantiles, monotone_bucket
from tagloom.operators.windows import horizon_labels, latest_per_key, mean_gap_days, top_k_frequent


def test_quartiles_interpolate_between_order_statistics(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (10,), (None,)], "v long")
    row = exact_quantiles(df, "v", (0.25, 0.75), ("p25", "p75")).first()
    assert (row["p25"], row["p75"]) == (1.75, 4.0)


def test_quartiles_match_numpy_on_random_values(spark):
    rng = random.Random(7)
    for size in (1, 2, 5, 97, 500):
        vals = [rng.choice([0, 0, 0, rng.randint(-50, 50), rng.randint(0, 10**7)]) for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in vals], "v long")
        got = exact_quantiles(df, "v", (0.25, 0.5, 0.75), ("a", "b", "c")).first()
        want = np.percentile(vals, [25, 50, 75], method="linear")
        assert all(math.isclose(got[k], w, rel_tol=1e-12, abs_tol=1e-9) for k, w in zip("abc", want))


def test_quartiles_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5), ("b", 7), ("b", 9)], "g string, v long")
    got = {r["g"]: r["p"] for r in exact_quantiles(df, "v", (0.5,), ("p",), by=["g"]).collect()}
    assert got == {"a": 2.0, "b": 7.0}


def test_average_rank_fraction_matches_hand_case(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 10), (5, None)], "id int, v long")
    got = {r["id"]: r["rank_pct"] for r in average_rank_fraction(df, "v").collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}


def test_average_rank_fraction_matches_pandas(spark):
    rng = random.Random(3)
    vals = [rng.choice([rng.randint(-5, 5), rng.randint(0, 10**6), 0]) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(vals)), "id int, v long")
    got = {r["id"]: r["rank_pct"] for r in average_rank_fraction(df, "v").collect()}
    want = pd.Series(vals).rank(method="average") / len(vals)
    assert all(math.isclose(got[i], want[i]) for i in range(len(vals)))


def test_bucket_never_decreases(spark):
    rng = random.Random(11)
    vals = sorted({rng.choice([rng.uniform(-1e9, 1e9), rng.randint(-10, 10), 2.0 ** rng.randint(-30, 60)])
                   for _ in range(3000)} | {0.0, 1.0, 2.0, 3.0, 4.0, -1.0, -2.0})
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    buckets = [r["b"] for r in df.select(monotone_bucket(F.col("v")).alias("b"), "v").orderBy("v").collect()]
    assert all(a <= b for a, b in zip(buckets, buckets[1:]))


def test_top_three_ties_to_smaller_value(spark):
    df = spark.createDataFrame([("k", v) for v in ["a", "a", "d", "c", "b", None]], "k string, v string")
    got = sorted(r["v"] for r in top_k_frequent(df, ["k"], "v", 3).collect())
    assert got == ["a", "b", "c"]


def test_latest_per_key_breaks_ties_by_order_columns(spark):
    df = spark.createDataFrame([("k", 0, 5, "x"), ("k", 0, 3, "y"), ("k", 1, 1, "z"), ("j", 2, 9, "w")],
                               "k string, age int, row_id long, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], [F.col("age"), F.col("row_id")], ["v"]).collect()}
    assert got == {"k": "y", "j": "w"}


def test_mean_gap_over_distinct_dates(spark):
    import datetime as dt
    base = dt.date(2020, 1, 1)
    rows = [("a", base), ("a", base + dt.timedelta(100)),
            ("b", base), ("b", base + dt.timedelta(200)), ("b", base + dt.timedelta(600)), ("b", base),
            ("c", base)]
    df = spark.createDataFrame(rows, "k string, d date")
    got = {r["k"]: r["gap_days"] for r in mean_gap_days(df, ["k"], "d").collect()}
    assert got == {"a": 100.0, "b": 300.0, "c": None}


def test_horizons_are_inclusive_whole_days(spark):
    df = spark.createDataFrame([(a,) for a in (-1, 0, 90, 91, 365, 366, None)], "age int")
    rows = df.select("age", horizon_labels(F.col("age"), (("90d", 90), ("365d", 365))).alias("h")).collect()
    got = {r["age"]: r["h"] for r in rows}
    assert got == {-1: [], 0: ["90d", "365d"], 90: ["90d", "365d"], 91: ["365d"], 365: ["365d"], 366: [],
                   None: []}


def test_amount_bands_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (0, 2000, 2001, 10000, 10001, None, -5)], "v long")
    band = right_closed_band(F.col("v"), (0, 2000, 4000, 6000, 8000, 10000),
                             ("0-2000", "2000-4000", "4000-6000", "6000-8000", "8000-10000"), ">10000")
    got = {r["v"]: r["b"] for r in df.select("v", band.alias("b")).collect()}
    assert got == {0: None, 2000: "0-2000", 2001: "2000-4000", 10000: "8000-10000", 10001: ">10000",
                   None: None, -5: None}


def test_years_round_half_up_exactly(spark):
    days = list(range(-800, 45000, 7)) + [7305, 7306, 23741, 23742]
    df = spark.createDataFrame([(x,) for x in days], "d int")
    got = {r["d"]: r["h"] for r in df.select("d", years_hundredths(F.col("d")).alias("h")).collect()}
    from fractions import Fraction
    for x in days:
        exact = Fraction(x * 400, 1461)
        want = math.floor(exact + Fraction(1, 2))
        assert got[x] == want, x


def test_age_band_edges(spark):
    # 20 years is 7305 days; 65 years is 23741.25 days
    df = spark.createDataFrame([(7305,), (7306,), (23741,), (23742,)], "d int")
    rows = df.select("d", years_at_most(F.col("d"), 20).alias("a"), years_at_most(F.col("d"), 65).alias("b")).collect()
    got = {r["d"]: (r["a"], r["b"]) for r in rows}
    assert got == {7305: (True, True), 7306: (False, True), 23741: (False, True), 23742: (False, False)}


def test_visits_count_first_ten_characters(spark):
    df = spark.createDataFrame([("D1", "S1", "P", "A00000000101"), ("D1", "S1", "P", "A00000000102"),
                                ("D1", "S1", "P", "A00000000201"), (None, "S1", "P", "A00000000201"),
                                (None, "S1", "P", "A00000000202")],
                               "dealer string, dept string, plate string, order_no string")
    n = df.select(visit_key().alias("v")).distinct().count()
    assert n == 3


def test_average_rank_fraction_per_group_matches_pandas(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["latest", "90d", "365d"]),
             rng.choice([None, 0.0, -1.5, 2.0 ** rng.randint(-20, 40), float(rng.randint(-3, 3)), 1e15]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "id int, h string, v double")
    got = {r["id"]: r["rank_pct"] for r in average_rank_fraction(df, "v", by=["h"]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "h", "v"])
    ranks = pdf.groupby("h")["v"].rank(method="average")
    counts = pdf.groupby("h")["v"].transform("count")
    want = dict(zip(pdf["id"], ranks / counts))
    for i, w in want.items():
        assert (got[i] is None) if pd.isna(w) else math.isclose(got[i], w, rel_tol=1e-12)
