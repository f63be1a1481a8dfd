"""Long tag rows: building, cleaning, naming and stamping them.

A tag row is ``(person_id, tag_name, tag_value)``; a multi-valued tag simply
has several rows. Families emit long rows directly instead of joining
multi-valued attributes side by side, so the cost is the sum of the value
counts, not their product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.config import UNKNOWN_VALUES
from tagloom.functions.columns import present

TAG_COLUMNS = ("person_id", "tag_name", "tag_value")


def to_long(df: DataFrame, ids: Sequence[str], tags: dict[str, Column] | Sequence[tuple[Column, Column]],
            unknown: Iterable[str] = UNKNOWN_VALUES) -> DataFrame:
    """Wide to long: one row per id and tag whose value is present.

    ``tags`` maps a tag name to a column, or is a list of (name column, value
    column) pairs when the name itself is computed (e.g. from a horizon label).
    Values are cast to text; null, empty and unknown values give no row.
    """
    pairs = ([(F.lit(k), v) for k, v in tags.items()] if isinstance(tags, dict) else list(tags))
    arr = F.array(*[F.struct(n.cast("string").alias("tag_name"), v.cast("string").alias("tag_value"))
                    for n, v in pairs])
    return (df.select(*ids, F.inline(arr))
            .where(present(F.col("tag_value"), unknown)))


def clean(tags: DataFrame, unknown: Iterable[str] = UNKNOWN_VALUES) -> DataFrame:
    """Drops tag rows whose value is null, empty or unknown."""
    return tags.where(present(F.col("tag_value"), unknown))


def split_name(tags: DataFrame, sep: str = ".") -> DataFrame:
    """Adds ``tag_group`` and ``tag_item``: the name before and after its first separator."""
    pos = F.instr(F.col("tag_name"), sep)
    return tags.withColumns({
        "tag_group": F.when(pos > 0, F.expr(f"substr(tag_name, 1, instr(tag_name, '{sep}') - 1)"))
                      .otherwise(F.col("tag_name")),
        "tag_item": F.when(pos > 0, F.expr(f"substr(tag_name, instr(tag_name, '{sep}') + {len(sep)})")),
    })


def stamp(tags: DataFrame, run_ts: dt.datetime, job: str) -> DataFrame:
    """Adds the audit columns: one run time for every row, read in the session's zone, and the producing job."""
    ts = F.lit(run_ts.isoformat(" ")).cast("timestamp")
    return tags.withColumns({"created_at": ts, "updated_at": ts, "created_by": F.lit(job)})


def horizon_name(prefix: str, horizon: Column, item: str, sep: str = ".") -> Column:
    """``<prefix>_<horizon><sep><item>``, e.g. ``spend_90d.model``."""
    return F.concat(F.lit(f"{prefix}_"), horizon, F.lit(f"{sep}{item}"))
