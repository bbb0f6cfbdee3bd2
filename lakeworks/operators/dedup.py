"""Deduplication: one row per key by an explicit arrival order.

A DataFrame has no row order, so "first" and "last" take the order as columns (load time, load
id, then tie-breakers). Both are aggregations, not windows: Spark combines them map-side, so a key
with millions of deliveries never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    # One struct with the order columns first: max/min over it picks the row with the greatest
    # (least) order tuple, and the other columns only break remaining ties, repeatably.
    ranked = [c for c in order if c not in keys]  # key columns are equal within a group
    rest = [c for c in df.columns if c not in keys and c not in ranked]
    row = F.struct(*[F.col(c) for c in (*ranked, *rest)])
    agg = F.max(row) if largest else F.min(row)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest `order` tuple per key (NULLs rank lowest)."""
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the least `order` tuple per key (NULLs rank lowest, so they win)."""
    return _pick(df, keys, order, largest=False)