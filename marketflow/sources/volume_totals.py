"""Stored volume sums and counts, so that averages need no look at the whole history.

The table holds one row per symbol and month. An upsert into the bar table
touches few months; their rows are summed anew from the merged bars and
replace the old ones. Nothing is added to or taken from a stored sum, so a
merge that is repeated or interrupted leaves no trace in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bars as B

TOTALS_SCHEMA = "symbol STRING, volume_sum DOUBLE, volume_count BIGINT, month DATE"


def _month(bars: DataFrame) -> Column:
    """The month of a bar, by the partition column where there is one."""
    day = F.col("trade_day") if "trade_day" in bars.columns else B.utc_day("trading_date")
    return F.trunc(day, "month")


def update_volume_totals(bars: DataFrame, changed: DataFrame, path: str) -> None:
    """Bring the totals at ``path`` up to date after ``changed`` was merged into the table ``bars``.

    Only the months of the changed bars are read and written. With all bars
    as ``changed``, the table is built.
    """
    rows = bars.select("symbol", B.no_nan("volume").alias("volume"), _month(bars).alias("month"))
    if changed is not bars:
        rows = rows.join(changed.select(_month(changed).alias("month")).distinct(), "month", "left_semi")
    totals = rows.groupBy("symbol", "month").agg(F.sum("volume").alias("volume_sum"), F.count("volume").alias("volume_count"))
    (totals.hint("rebalance", F.col("month")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def average_volumes(spark: SparkSession, path: str) -> DataFrame:
    """Each symbol's mean volume over its whole history, NULL without any volume."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(path)
    return totals.groupBy("symbol").agg(
        F.try_divide(F.sum("volume_sum"), F.sum("volume_count")).alias("avg_volume"))
