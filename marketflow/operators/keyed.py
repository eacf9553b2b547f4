"""Keyed-store semantics on DataFrames: last write per key, and merges.

A keyed store keeps one row per key and a later write replaces it. Here a
write's rank is an explicit version ordering, so results never depend on
arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str | Column],
                   values: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    ``order`` compares left to right with NULL lowest; rows with a NULL
    key are not stored. The winner is
    ``max(struct(order..., values...))``, a plain aggregate that Spark
    pre-aggregates on the map side, so a key holding a third of all rows
    is reduced in every task before the shuffle.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(v) for v in values])
    best = rows
    for k in keys:
        best = best.where(F.col(k).isNotNull())
    return best.groupBy(*keys).agg(F.max(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def merge_keyed(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is not incoming, plus every incoming row.

    ``incoming`` must hold one row per key. Column sets must match by name.
    """
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))
