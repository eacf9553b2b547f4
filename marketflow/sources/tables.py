"""Reading the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import BAR_COLUMNS, BAR_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def bar_table(spark: SparkSession, path: str) -> DataFrame:
    """The bar table at ``path``; keeps ``trade_day`` when it is partitioned by it."""
    df = spark.read.parquet(path)
    extra = ["trade_day"] if "trade_day" in df.columns else []
    return df.select(*BAR_COLUMNS, *extra)


def bar_table_scan(spark: SparkSession, path: str) -> DataFrame:
    """The seven bar columns of the table at ``path``, unchanged."""
    return spark.read.schema(BAR_SCHEMA).parquet(path).select(*BAR_COLUMNS)
