"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import written


def _smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest neighbour (or itself) of each ``node``."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low.select("node", F.least("node", "low").alias("low")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id reachable, of linked ids.

    ``links`` holds pairs ``a`` and ``b``. Alternates two steps until nothing
    changes: every node's larger neighbours are linked to its smallest one,
    then its smaller neighbours are. Chains shorten by about half each time,
    and a node's neighbours are never gathered, only reduced to a minimum.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    stars, before = written(pairs.distinct(), "links"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % (1 << 31))).first()
        if state == before:
            return stars.select("node", F.col("other").alias("component")).unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        down = (_smallest(both).where("other > node")
                .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        ends = F.explode(F.array(F.struct("node", "low"), F.struct(F.col("other").alias("node"), "low")))
        stars = written(_smallest(down).select(ends.alias("e")).select("e.node", F.col("e.low").alias("other"))
                        .where("node <> other").distinct(), "links")
