"""Ingestion into staging tables: declared schemas, validation with quarantine, duplicate removal.

Both jobs write to a new folder they are given and never modify their inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagloom import schemas
from tagloom.config import Settings
from tagloom.sources.tables import recent_dates, scan_side_table, scan_table

# The lists that people keep by hand and export as CSV.
SIDE_LISTS = ("preorder_sheets", "collectibles", "activities", "car_models", "dealer_sites")


def sheet_rules() -> tuple[tuple[str, Column], ...]:
    """Validation rules of pre-order sheets, in the order they are checked; the
    first failing rule names the reason a row is quarantined."""
    return (
        ("sheet", F.coalesce(F.col("sheet").isin("order", "cancel"), F.lit(False))),
        ("phone", F.coalesce(F.col("phone").rlike(r"\A[0-9]{10}\z"), F.lit(False))),
        ("project", F.col("project").isNotNull()),
        ("amount", F.coalesce(F.col("amount") > 0, F.lit(False))),
        ("wave", (F.col("sheet") != "order") | F.col("wave").isNotNull()),
    )


def sheet_reason() -> Column:
    """The first rule a pre-order sheet row fails, or null for a valid row."""
    out = None
    for name, ok in sheet_rules():
        out = F.when(~ok, F.lit(name)) if out is None else out.when(~ok, F.lit(name))
    return out


def split_sheets(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with a ``reason``); together exactly the input."""
    tagged = sheets.withColumn("reason", sheet_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return valid, tagged.where(F.col("reason").isNotNull())


def ingest_preorder_sheets(spark: SparkSession, source: str, staging: str, quarantine: str,
                           fmt: str = "parquet") -> DataFrame:
    """Reads the sheets with a declared schema (phones as text), writes valid rows to ``staging`` and
    quarantined rows with their reason to ``quarantine``; returns the staged rows."""
    sheets = scan_table(spark, source, schemas.PREORDER_SHEETS, fmt)
    tagged = sheets.withColumn("reason", sheet_reason())
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(staging)
    return spark.read.schema(schemas.PREORDER_SHEETS).parquet(staging)


def recent_distinct_lines(lines: DataFrame, s: Settings, days: int) -> DataFrame:
    """Lines with 0 <= age <= days (filtered on the raw date column), each distinct row once."""
    return lines.where(recent_dates("event_date", s.as_of, days)).distinct()


def ingest_workshop_lines(spark: SparkSession, source: str, staging: str, s: Settings,
                          days: int | None = None) -> DataFrame:
    """Loads recent workshop lines with a declared schema, drops exact repeats and writes ``staging``."""
    days = s.history_days if days is None else days
    lines = scan_table(spark, source, schemas.WORKSHOP_LINES)
    recent_distinct_lines(lines, s, days).write.mode("errorifexists").parquet(staging)
    return spark.read.schema(schemas.WORKSHOP_LINES).parquet(staging)


def load_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, non-null values, different values, and characters of text (null for other types)."""
    columns = []
    for field in table.schema.fields:
        c = F.col(field.name)
        length = (F.coalesce(F.sum(F.length(c)), F.lit(0)) if isinstance(field.dataType, StringType)
                  else F.lit(None)).cast("long")
        columns.append(F.struct(F.lit(name).alias("list_name"), F.lit(field.name).alias("column_name"),
                                F.count(F.lit(1)).alias("rows"), F.count(c).alias("filled"),
                                F.count_distinct(c).alias("distinct_values"), length.alias("characters")))
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def ingest_side_lists(spark: SparkSession, sources: dict[str, str], staging: str) -> DataFrame:
    """Loads CSV exports into typed tables ``staging/<list>`` and reports what arrived in each column.

    ``sources`` maps a list's name to its CSV file or folder, whose name ends
    in ``.csv``. Phones and ids stay text, so no leading zero is lost.
    """
    reports = []
    for name, path in sources.items():
        schema, target = schemas.TABLES[name], f"{staging}/{name}"
        scan_side_table(spark, path, schema).write.mode("errorifexists").parquet(target)
        reports.append(load_report(spark.read.schema(schema).parquet(target), name))
    return reduce(DataFrame.unionByName, reports)
