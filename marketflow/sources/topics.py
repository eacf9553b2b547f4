"""Message topics: Kafka when brokers are given, else a Parquet topic folder.

A topic folder holds the columns of Spark's Kafka source (``key, value,
topic, partition, offset, timestamp, timestampType``) in one subfolder per
publish, ``<root>/<topic>/batch=<n>``, so reading it as a batch or as a file
stream gives the same rows a Kafka subscription would. Publishing appends
a new batch folder and never rewrites earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TOPIC_SCHEMA

# A folder topic has one partition per writing task. Offsets hold the publish
# number above bit 33 and the row's number within its task below, the low bits
# of Spark's monotonically increasing id. They increase but are not dense.
BATCH_SHIFT = 33


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def _next_batch(spark: SparkSession, folder: str) -> int:
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return 0
    numbers = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(jpath)
               if st.isDirectory() and st.getPath().getName().startswith("batch=")]
    return max(numbers) + 1 if numbers else 0


def topic_publish(messages: DataFrame, topic: str, *, servers: str | None = None,
                  root: str | None = None,
                  options: dict[str, str] | None = None) -> None:
    """Append every row's ``value`` (bytes or text) to ``topic`` as an unkeyed message.

    With ``servers`` this is Spark's Kafka sink; otherwise the topic is the
    folder ``<root>/<topic>``. Running twice publishes every value twice.
    """
    values = messages.select(F.lit(None).cast("binary").alias("key"),
                             F.col("value").cast("binary").alias("value"))
    if servers:
        writer = (values.write.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if not root:
        raise ValueError("give either servers or root")
    folder = f"{root.rstrip('/')}/{topic}"
    batch = _next_batch(messages.sparkSession, folder)
    rows = values.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch << BATCH_SHIFT).cast("long") + F.monotonically_increasing_id()
         .bitwiseAND(F.lit((1 << BATCH_SHIFT) - 1))).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).cast("int").alias("timestampType"))
    rows.write.mode("append").parquet(f"{folder}/batch={batch}")


def _folder_reader(reader, path: str, glob: str | None):
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", "true").schema(TOPIC_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, topic: str, *, servers: str | None = None,
               path: str | None = None, glob: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """A topic's messages as a batch DataFrame, from the earliest offset."""
    if servers:
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    return _folder_reader(spark.read, path, glob).select(*TOPIC_SCHEMA.fieldNames())


def subscribed_at(spark: SparkSession, subscription: str, since: Column) -> int:
    """When a subscription began, in microseconds: ``since`` the first time, the same moment ever after.

    ``subscription`` is the folder that remembers it, next to the stream's
    checkpoint.
    """
    if not path_exists(spark, f"{subscription}/_SUCCESS"):
        spark.range(1).select(F.unix_micros(since).alias("since")).write.mode("overwrite").parquet(subscription)
    return spark.read.parquet(subscription).first()["since"]


def topic_source(spark: SparkSession, topic: str, *, servers: str | None = None,
                 path: str | None = None, glob: str | None = None,
                 starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
                 subscription: str | None = None, since: Column | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a streaming DataFrame with the Kafka source's columns.

    Offline, ``path`` is a Parquet file with those columns or a folder of them
    (optionally filtered by ``glob``); every file present or added later is
    delivered once. A folder has no latest offset of its own: for
    ``starting_offsets="latest"`` it needs ``subscription``, a folder that keeps
    the moment of subscribing (``since``, by default now) over restarts, and
    delivers the messages sent from then on.
    """
    if servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    if starting_offsets != "earliest" and not (starting_offsets == "latest" and subscription):
        raise ValueError("a topic folder starts at the earliest offset, or at the latest with a subscription folder")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = _folder_reader(reader, path, glob).select(*TOPIC_SCHEMA.fieldNames())
    if starting_offsets == "latest":
        start = subscribed_at(spark, subscription, F.current_timestamp() if since is None else since)
        messages = messages.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start)))
    return messages
