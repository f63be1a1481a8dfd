"""Column expressions shared by the tag families.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: ColumnOrName, labels: dict) -> Column:
    """Code to label; any other code (and null) gives null."""
    c = _c(c)
    out = None
    for code, label in labels.items():
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return out if out is not None else F.lit(None).cast("string")


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """The value of the first rule whose condition holds, else ``default``."""
    out = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(default))
    return out


def age_days(c: ColumnOrName, as_of: dt.date) -> Column:
    """Days from a date (or the date part of a timestamp) to ``as_of``."""
    c = _c(c)
    return F.datediff(F.lit(as_of), F.to_date(c))


def years_hundredths(days: ColumnOrName) -> Column:
    """``days / 365.25`` rounded half up to two decimals, in hundredths of a year.

    Exact integer arithmetic: 100 * days / 365.25 = 400 * days / 1461, and a tie
    at .5 cannot occur because 1461 is odd.
    """
    d = _c(days).cast("long")
    return F.floor((F.lit(800) * d + F.lit(1461)) / F.lit(2922)).cast("long")


def years_text(days: ColumnOrName) -> Column:
    """Years as text with two decimals, e.g. ``'34.50'``."""
    return (years_hundredths(days).cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)").cast("string")


def years_at_most(days: ColumnOrName, years: int) -> Column:
    """``days / 365.25 <= years`` without floating point."""
    return F.lit(4) * _c(days).cast("long") <= F.lit(1461 * years)


def fixed(c: ColumnOrName, scale: int) -> Column:
    """A number rounded half up to ``scale`` decimals and shown with exactly that many."""
    c = _c(c)
    return F.round(c, scale).cast(f"decimal(38,{scale})").cast("string")


def money_text(c: ColumnOrName) -> Column:
    """A whole-unit amount shown with two decimals, e.g. ``'1500.00'``."""
    return _c(c).cast("decimal(20,2)").cast("string")


def int_text(c: ColumnOrName) -> Column:
    """An integer shown without decimals."""
    return _c(c).cast("long").cast("string")


def nan_to_null(c: ColumnOrName) -> Column:
    c = _c(c)
    return F.when(~F.isnan(c), c)


def weekday_name(c: ColumnOrName) -> Column:
    """English day name of a date or timestamp, no time-zone conversion."""
    return F.date_format(F.to_date(_c(c)), "EEEE")


def is_weekend(c: ColumnOrName) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(F.to_date(_c(c))).isin(1, 7)


def right_closed_band(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str],
                      above: str | None = None) -> Column:
    """Labels of right-closed bins ``(edges[i], edges[i+1]]``; outside gives null.

    ``above`` labels values over the last edge. Spark's ``width_bucket`` and
    ``Bucketizer`` are left-closed, hence the explicit chain.
    """
    c = _c(c)
    rules = [((c > F.lit(lo)) & (c <= F.lit(hi)), lab) for lo, hi, lab in zip(edges, edges[1:], labels)]
    if above is not None:
        rules.append((c > F.lit(edges[-1]), above))
    return first_match(rules)


def visit_key(plate: ColumnOrName = "plate") -> Column:
    """A workshop visit: dealer, department, plate and the first 10 characters of the order number.

    A struct keeps visits whose parts are null as values of their own.
    """
    return F.struct(F.col("dealer"), F.col("dept"), _c(plate).alias("plate"),
                    F.substring(F.col("order_no"), 1, 10).alias("visit_no"))


def present(c: ColumnOrName, unknown: Iterable[str] = ("", "未知")) -> Column:
    """True for a value that may become a tag: not null, not empty, not 'unknown'."""
    c = _c(c)
    return c.isNotNull() & ~c.isin(*list(unknown))
