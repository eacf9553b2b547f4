"""The keyed bar table and the predicted-price table, stored as Parquet.

Bar table layout: Parquet partitioned by ``trade_day`` (the UTC day of
``trading_date``), rows sorted by symbol and newest date within a day.
Because the key ``(symbol, trading_date)`` falls in exactly one
``trade_day``, an upsert only reads and rewrites the days it touches:
stored rows of those days (found by a semi-join that dynamic partition
pruning turns into a partition filter) minus the incoming keys, plus the
incoming rows, written with dynamic partition overwrite. Other days' files
are never opened. A rerun with the same input writes the same rows.

One writer per table at a time is assumed; a failed run is repaired by
rerunning it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ..functions import bars as B
from ..operators.keyed import latest_per_key, merge_keyed
from ..schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, PREDICTION_COLUMNS, PREDICTION_SCHEMA


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _day_rows(bars: DataFrame) -> DataFrame:
    """Bars with ``trade_day``, gathered by day and sorted within each task.

    Adaptive execution sizes the tasks after the shuffle: small days share
    one, and a day above the advisory partition size is split among several,
    so a load of a single large day is not left to one writer.
    """
    return (bars.select(*BAR_COLUMNS, B.utc_day("trading_date").alias("trade_day"))
            .hint("rebalance", F.col("trade_day"))
            .sortWithinPartitions("trade_day", "symbol", F.col("trading_date").desc()))


# Lets a reader of one symbol skip the row groups without it.
SYMBOL_FILTER = {"parquet.bloom.filter.enabled#symbol": "true", "parquet.bloom.filter.expected.ndv#symbol": "20000"}


def _write_days(bars: DataFrame, path: str) -> None:
    """Write bars into their ``trade_day`` partitions, replacing only those days."""
    (_day_rows(bars).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**SYMBOL_FILTER).partitionBy("trade_day")
     .parquet(path))


def create_bar_table(spark: SparkSession, path: str, bars: DataFrame | None = None) -> None:
    """Create the bar table at ``path``, optionally seeded with ``bars``.

    Fails when a table already exists there. Seed rows with a NULL key are
    not stored; the seed must hold one row per key.
    """
    seed = bars if bars is not None else spark.createDataFrame([], BAR_SCHEMA)
    seed = seed.select(*BAR_COLUMNS).where(
        F.col("symbol").isNotNull() & F.col("trading_date").isNotNull())
    (_day_rows(seed).write.mode("errorifexists")
     .option("partitionOverwriteMode", "static")
     .options(**SYMBOL_FILTER).partitionBy("trade_day")
     .parquet(path))


TABLE_SCHEMA = StructType(BAR_SCHEMA.fields + [StructField("trade_day", DateType())])
PREDICTION_TABLE_SCHEMA = StructType(PREDICTION_SCHEMA.fields
                                     + [StructField("bucket", IntegerType())])


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """The bar table with its ``trade_day`` partition column."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def upsert_bars(spark: SparkSession, incoming: DataFrame, path: str,
                stored: DataFrame | None = None) -> None:
    """Merge ``incoming`` (one row per key) into the bar table at ``path``.

    Each incoming bar replaces the stored bar of its key; stored bars of
    other keys stay. Only the days that receive bars are rewritten.

    With ``stored``, bars are merged onto that table instead, and ``path``
    receives the changed days only; ``with_changed_days`` puts both together.
    """
    if stored is None and not _exists(spark, path):
        create_bar_table(spark, path)
    winners = incoming.select(*BAR_COLUMNS).where(
        F.col("symbol").isNotNull() & F.col("trading_date").isNotNull())
    before = read_bar_table(spark, path) if stored is None else stored
    _write_days(merge_keyed(stored_days(before, winners), winners, BAR_KEY), path)


def _with_day(bars: DataFrame) -> DataFrame:
    """Bars with ``trade_day``: the partition column, where there is one."""
    if "trade_day" in bars.columns:
        return bars
    return bars.withColumn("trade_day", B.utc_day("trading_date"))


def stored_days(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored bars of the days that ``bars`` fall on.

    A semi-join on ``trade_day``; in a partitioned table, dynamic partition
    pruning turns it into a partition filter, so other days are not read.
    """
    touched = bars.select(B.utc_day("trading_date").alias("trade_day")).distinct()
    return _with_day(stored).join(touched, "trade_day", "left_semi").select(*BAR_COLUMNS)


def with_changed_days(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """``stored`` with the days that ``changed`` holds taken from there."""
    days = changed.select("trade_day").distinct()
    rest = _with_day(stored).join(days, "trade_day", "left_anti")
    return rest.select(*BAR_COLUMNS).unionByName(changed.select(*BAR_COLUMNS))


# Symbol buckets of the predicted-price table.
PREDICTION_BUCKETS = 16


def _bucket() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(PREDICTION_BUCKETS)).cast("int")


def upsert_predictions(spark: SparkSession, rows: DataFrame, path: str,
                       version: str = "made_at") -> None:
    """Hold one prediction per symbol in the table at ``path``.

    Among incoming rows of a symbol the greatest ``version`` wins, then the
    greatest (high, low, open, close) with NULL lowest; an incoming row
    replaces the stored one. The table is partitioned by a hash bucket of
    the symbol and written with dynamic partition overwrite: only buckets
    that receive rows are rewritten, and each is swapped in only after the
    new files are complete, so a failed run leaves the old table readable.
    """
    winners = latest_per_key(rows, ["symbol"], [version, "high", "low", "open", "close"],
                             ["high", "low", "open", "close"]).withColumn("bucket", _bucket())
    touched = winners.select("bucket").distinct()
    if _exists(spark, path):
        stored = spark.read.schema(PREDICTION_TABLE_SCHEMA).parquet(path).join(
            touched, "bucket", "left_semi")
    else:
        stored = spark.createDataFrame([], PREDICTION_TABLE_SCHEMA)
    merged = merge_keyed(stored, winners.select(*stored.columns), ["symbol"])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (merged.repartition(n, "bucket").sortWithinPartitions("bucket", "symbol")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The predicted-price table: one row per symbol."""
    return spark.read.schema(PREDICTION_TABLE_SCHEMA).parquet(path).select(*PREDICTION_COLUMNS)


BAR_TABLE, PREDICTION_TABLE = "stock_data", "predicted_price"


def create_tables(spark: SparkSession, root: str, database: str = "market") -> None:
    """Register the bar table and the predicted-price table in the catalog.

    Both are Parquet tables under ``root``: ``stock_data`` partitioned by
    ``trade_day`` and ``predicted_price`` keyed by symbol. Existing tables
    are left as they are.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.{BAR_TABLE} (
        symbol STRING, trading_date TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE,
        close DOUBLE, volume DOUBLE, trade_day DATE)
        USING parquet PARTITIONED BY (trade_day) LOCATION '{root}/{BAR_TABLE}'""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.{PREDICTION_TABLE} (
        symbol STRING, high DOUBLE, low DOUBLE, open DOUBLE, close DOUBLE, bucket INT)
        USING parquet PARTITIONED BY (bucket) LOCATION '{root}/{PREDICTION_TABLE}'""")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def register_partitions(spark: SparkSession, name: str) -> None:
    """Show readers of the catalog table ``name`` what was written to its folder."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def upsert_bars_by_name(spark: SparkSession, incoming: DataFrame, name: str) -> None:
    """``upsert_bars`` into a catalog table; the bars are there for readers by name afterwards."""
    upsert_bars(spark, incoming, table_location(spark, name))
    register_partitions(spark, name)


def upsert_predictions_by_name(spark: SparkSession, rows: DataFrame, name: str) -> None:
    """``upsert_predictions`` into a catalog table."""
    upsert_predictions(spark, rows, table_location(spark, name))
    register_partitions(spark, name)


def table_columns(table: DataFrame, label: str, columns: list[str], key: list[str]) -> DataFrame:
    """One row per column of ``table``: its place, type and key position, all rows and those with a value."""
    types = dict(table.dtypes)
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in columns])
    lines = [F.struct(F.lit(label).alias("table_name"), F.lit(c).alias("column_name"),
                      F.lit(i).cast("int").alias("position"), F.lit(types[c]).alias("type"),
                      F.lit(key.index(c) + 1 if c in key else None).cast("int").alias("key_position"),
                      F.col("rows"), F.col(c).alias("filled")) for i, c in enumerate(columns, start=1)]
    return counts.select(F.inline(F.array(*lines)))
