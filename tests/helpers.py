"""Building small input tables for tests."""

from __future__ import annotations

import datetime as dt

from tagloom import schemas
from tagloom.sources.tables import Tables


def frame(spark, name, rows):
    """A DataFrame with the declared schema of table ``name``; rows are dicts of the columns they set."""
    schema = schemas.TABLES[name]
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def tables(spark, **rows):
    """Tables made of the given rows; unnamed tables are empty."""
    return Tables(spark, None, frames={name: frame(spark, name, rows.get(name, [])) for name in schemas.TABLES})


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


AS_OF = dt.date(2026, 6, 30)


def ago(days: int) -> dt.date:
    return AS_OF - dt.timedelta(days=days)
