"""Joins shared by the families: lookups against small reference lists, and
attaching per-key results to the people who hold the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference lists (models, dealer sites, tag catalogue) are broadcast only
# when they are proven to hold at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join
    falls back to a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(facts: DataFrame, ref: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Left join of facts to a reference list on all ``keys``; a null key part matches nothing.

    The reference list is deduplicated on its keys first (its promise is one
    row per key, possibly repeated), so a lookup never multiplies facts.
    """
    keys = list(keys)
    ref = ref.dropna(subset=keys).dropDuplicates(keys)
    return facts.join(bounded_broadcast(ref), keys, how)


def attach_owners(by_key: DataFrame, owners: DataFrame, key: str = "phone_key") -> DataFrame:
    """Gives every person who holds a key that key's rows.

    Results are computed per key first and attached afterwards, so people who
    share a phone each get the key's full totals (never multiplied), and the
    shuffle carries reduced rows. A null key matches nobody.
    """
    return by_key.where(F.col(key).isNotNull()).join(owners, key, "inner")
