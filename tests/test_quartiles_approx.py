"""The approximate quartiles of yearly spend and frequency stay within one percent of rank of the exact
ones and are always values of the list; checked against the exact list from the annual-value SQL."""

import math
import os

import pytest

import oracle
from tagloom import queries
from tagloom.plans import sql as reference_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_within_one_percent_of_rank(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = queries.annual_value_quartiles_approx(spark, folder).first()
    rows = oracle.duck(folder).execute(f"SELECT m, f FROM ({reference_sql.load('annual_value')}) q").fetchall()
    n = len(rows)
    for col, idx in (("m", 0), ("f", 1)):
        values = sorted(float(r[idx]) for r in rows)
        for q in (0.25, 0.75):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            v = got[f"p{int(q * 100)}_{col}"]
            assert values[lo - 1] <= v <= values[hi - 1], (col, q, v, values[lo - 1], values[hi - 1])
            assert v in values
