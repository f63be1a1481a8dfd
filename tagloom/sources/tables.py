"""Reading the input tables.

Every table is read with its declared schema (``tagloom.schemas``), so Parquet
scans only decode the columns a plan uses and filters on raw columns reach the
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tagloom import schemas


# Hand-kept lists hold commas, quotes and line breaks inside values, and spaces around them that must stay.
# A value that doesn't fit its type fails the load.
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# What the reader puts in for an unquoted empty value. Were it the empty text, a quoted one would be null as well.
CSV_NULL = "\0"


def scan_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table at ``path`` with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, nullValue=CSV_NULL).csv(path)
    return reader.format(fmt).load(path)


def scan_side_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a hand-kept side list exported as CSV (header row) or Parquet.

    Phones and ids are declared as text, so a leading zero is never lost.
    """
    fmt = "csv" if path.lower().endswith(".csv") else "parquet"
    return scan_table(spark, path, schema, fmt)


def recent_dates(date_col: str, as_of: dt.date, days: int) -> Column:
    """``0 <= days from date_col to as_of <= days`` on a raw DATE column.

    Written as a range on the column itself so it is pushed into the scan.
    """
    start = as_of - dt.timedelta(days=days)
    c = F.col(date_col)
    return (c >= F.lit(start)) & (c <= F.lit(as_of))


def recent_timestamps(ts_col: str, as_of: dt.date, days: int) -> Column:
    """Same window for a TIMESTAMP_NTZ column, judged by the date part.

    ``date(ts)`` lies in ``[as_of - days, as_of]`` exactly when ``ts`` lies in
    ``[as_of - days 00:00, as_of + 1 day 00:00)``; the range form is pushed down.
    """
    # Dates, not Python datetimes: those would be read in the clock zone of the machine that plans the job.
    start, end = as_of - dt.timedelta(days=days), as_of + dt.timedelta(days=1)
    c = F.col(ts_col)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


def scan_recent(spark: SparkSession, path: str, schema: StructType, date_col: str,
                as_of: dt.date, days: int) -> DataFrame:
    """Read only the rows of the last ``days`` days up to ``as_of``, filtered at the scan."""
    df = scan_table(spark, path, schema)
    is_ts = not isinstance(schema[date_col].dataType, DateType)
    cond = recent_timestamps(date_col, as_of, days) if is_ts else recent_dates(date_col, as_of, days)
    return df.where(cond)


class Tables:
    """The input tables of one folder, each read lazily with its declared schema.

    ``Tables(spark, "/data/crm")`` expects ``<name>.parquet`` (a file or a
    folder of parts) for each table in ``tagloom.schemas.TABLES``. ``frames``
    supplies ready DataFrames instead, for callers that already hold them.
    Tables are attributes: ``Tables(spark, base).people``.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None, reuse=None):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._frames = dict(frames or {})
        self._derived: dict[object, DataFrame] = {}
        self._reuse = reuse
        self._outer: Tables | None = None

    def scoped(self, reuse) -> "Tables":
        """A view of the same tables whose derived intermediates are persisted in ``reuse``.

        Within another scope, intermediates that serve every family stay with the outer one.
        """
        view = Tables(self.spark, self.base, self.fmt, self._frames, reuse)
        view._outer = self if self._reuse is not None else None
        return view

    def derived(self, key: object, build, common: bool = False) -> DataFrame:
        """One DataFrame per key for this set of tables, built on first use.

        Plans that share an intermediate (identity, visit-days, contacts) get
        the same DataFrame object, and inside a reuse scope it is persisted once.
        A ``common`` one, which no family or run date changes, is persisted in the outermost scope.
        """
        if common and self._outer is not None:
            return self._outer.derived(key, build, common)
        if key not in self._derived:
            df = build()
            self._derived[key] = self._reuse(df) if self._reuse is not None else df
        return self._derived[key]

    def path(self, name: str) -> str:
        if self.base is None:
            raise KeyError(f"table {name!r} was not supplied")
        return os.path.join(self.base, f"{name}.{self.fmt}")

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.path(name), schemas.TABLES[name], self.fmt)
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given DataFrames."""
        return Tables(self.spark, self.base, self.fmt, {**self._frames, **frames}, self._reuse)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self.read(name)
