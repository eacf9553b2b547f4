"""Streaming jobs: same rows as the batch transforms, exactly once across restarts."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketflow.functions.bars import utc_day
from marketflow.operators import messages as MSG
from marketflow.schemas import LANDING_HEADER, TOPIC_SCHEMA
from marketflow.sources import topics as TOP
from marketflow.sources.tables import read_table
from marketflow.streaming import landing as LAND
from marketflow.streaming import ticks as TICKS


def split_topic(spark, tables_dir, table, parts):
    """Copy a topic table into ``parts`` Parquet files, as segments arriving over time."""
    msgs = read_table(spark, tables_dir, table).select(*TOPIC_SCHEMA.fieldNames())
    bucket = F.pmod(F.col("offset"), F.lit(parts))
    staging = os.path.join(tempfile.mkdtemp(prefix="segments-"), "segments")
    msgs.withColumn("segment", bucket).write.partitionBy("segment").parquet(staging)
    return msgs, [os.path.join(staging, f"segment={i}") for i in range(parts)]


def publish_segment(spark, segment_dir, source_dir, n):
    spark.read.parquet(segment_dir).coalesce(1).write.parquet(os.path.join(source_dir, f"seg{n}"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_index_ticks_exactly_once_across_restarts(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    msgs, segments = split_topic(spark, tables, "tick_messages", 3)
    base = tempfile.mkdtemp(prefix="index-")
    source = os.path.join(base, "topic")
    out, ck = os.path.join(base, "index"), os.path.join(base, "ck")

    publish_segment(spark, segments[0], source, 0)
    stream = TOP.topic_source(spark, "ticks", path=source, max_files_per_trigger=1)
    run(TICKS.stream_index_ticks(stream, out, ck, available_now=True))
    first = TICKS.read_indexed_ticks(spark, out).count()
    assert first > 0

    for i in (1, 2):
        publish_segment(spark, segments[i], source, i)
    stream = TOP.topic_source(spark, "ticks", path=source, max_files_per_trigger=1)
    run(TICKS.stream_index_ticks(stream, out, ck, available_now=True))
    run(TICKS.stream_index_ticks(
        TOP.topic_source(spark, "ticks", path=source), out, ck, available_now=True))

    indexed = TICKS.read_indexed_ticks(spark, out)
    bad = TICKS.read_rejected_ticks(spark, out)
    raw = {(r["partition"], r["offset"]): r["line"]
           for r in MSG.decode_messages(msgs).collect()}
    assert all(raw[(r["partition"], r["offset"])] == r["line"] for r in bad.collect())
    keys = [(r["partition"], r["offset"]) for r in indexed.select("partition", "offset").collect()]
    keys += [(r["partition"], r["offset"]) for r in bad.select("partition", "offset").collect()]
    assert len(keys) == len(set(keys)) == msgs.count()

    batch_typed = MSG.type_ticks(MSG.split_tick_messages(msgs))
    expected = sorted(tuple(r) for r in batch_typed.where("is_valid").select(
        *TICKS.DOC_FIELDS).collect())
    assert sorted(tuple(r) for r in indexed.collect()) == expected


def test_replayed_micro_batch_replaces_its_output(spark, data_root):
    msgs = read_table(spark, os.path.join(data_root, "sf0.001"), "tick_messages")
    base = tempfile.mkdtemp(prefix="replay-")
    out = os.path.join(base, "index")
    TICKS.index_batch(msgs, 7, out)
    TICKS.index_batch(msgs, 7, out)
    total = TICKS.read_indexed_ticks(spark, out).count() + TICKS.read_rejected_ticks(spark, out).count()
    assert total == msgs.count()


def test_land_bars_restart_neither_loses_nor_repeats(spark, data_root):
    tables = os.path.join(data_root, "odd")
    msgs, segments = split_topic(spark, tables, "bar_messages", 2)
    base = tempfile.mkdtemp(prefix="land-")
    source, root, ck = (os.path.join(base, p) for p in ("topic", "landing", "ck"))
    for i, seg in enumerate(segments):
        publish_segment(spark, seg, source, i)
        stream = TOP.topic_source(spark, "bars", path=source)
        run(LAND.stream_land_bars(stream, root, ck, available_now=True))
    landed = LAND.read_landed(spark, root)
    expected = msgs.select(utc_day("timestamp").alias("ingest_day"),
                           F.col("value").cast("string").alias("line"))
    def key(r):
        return (r["ingest_day"], r["line"] is None, r["line"] or "")
    assert sorted(landed.collect(), key=key) == sorted(expected.collect(), key=key)
    for path in glob.glob(os.path.join(root, "**", "*.csv"), recursive=True):
        with open(path) as f:
            assert f.readline().rstrip("\n") == "Symbol, Open, High, Low, Close, Volume, Trading date"


def test_tail_in_memory_sink(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    stream = TOP.topic_source(spark, "ticks", path=tables, glob="tick_messages.parquet")
    query = TICKS.stream_tail(stream, parsed=True, sink="memory", available_now=True,
                              query_name="tick_tail_test")
    run(query)
    tail = spark.table("tick_tail_test")
    assert tail.columns == ["partition", "offset", *MSG.TICK_FIELDS]
    assert tail.count() == read_table(spark, tables, "tick_messages").count()


def test_landing_keeps_empty_null_and_quoted_messages(spark):
    import datetime as dt

    base = tempfile.mkdtemp(prefix="land-edge-")
    ts = dt.datetime(2025, 1, 6, 8, tzinfo=dt.timezone.utc)
    # Made-up topic rows: a bar, an empty value, a NULL value, and text with quotes.
    rows = [(None, b"AAA,1,2,0.5,1.5,10,2025-01-06", "t", 0, 0, ts, 0),
            (None, b"", "t", 0, 1, ts, 0), (None, None, "t", 0, 2, ts, 0),
            (None, b'say "hi", \\N?', "t", 0, 3, ts, 0)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(os.path.join(base, "topic"))
    stream = TOP.topic_source(spark, "bars", path=os.path.join(base, "topic"))
    run(LAND.stream_land_bars(stream, os.path.join(base, "landing"), os.path.join(base, "ck"),
                              available_now=True))
    lines = sorted((r["line"] for r in LAND.read_landed(spark, os.path.join(base, "landing"))
                    .collect()), key=lambda x: (x is None, x or ""))
    assert lines == ["", "AAA,1,2,0.5,1.5,10,2025-01-06", 'say "hi", \\N?', None]


def test_archived_values_read_back_exactly(spark):
    # Made-up messages that look like markers, headers or several lines.
    values = [None, "", " ", "\t", "N", "\\N", "\\", '""', '"a,b"', "a\nb", "a\r\nb", "a\r", "\x00", "\x01x",
              "+ %41 é\n", "a\\nb", " padded ", "AAA,1,2,1,2,5,2025-01-06", LANDING_HEADER, LANDING_HEADER]
    base = tempfile.mkdtemp(prefix="land-exact-")
    source, root, ck = (os.path.join(base, p) for p in ("topic", "landing", "ck"))
    TOP.topic_publish(spark.createDataFrame([(v,) for v in values], "value string"), "bars", root=source)
    run(LAND.stream_land_bars(TOP.topic_source(spark, "bars", path=source), root, ck, available_now=True))
    landed = [r.line for r in LAND.read_landed(spark, root).collect()]
    assert sorted(landed, key=repr) == sorted(values, key=repr)


def test_topic_folder_offsets_are_unique_over_publishes_and_tasks(spark):
    root = tempfile.mkdtemp(prefix="topic-offsets-")
    for _ in range(2):
        TOP.topic_publish(spark.range(0, 1000, 1, 50).selectExpr("CAST(id AS string) AS value"), "t", root=root)
    rows = TOP.read_topic(spark, "t", path=root)
    assert rows.count() == rows.select("partition", "offset").distinct().count() == 2000
    assert rows.selectExpr("max(offset) < (2L << 33)").first()[0]


def test_topic_folder_refuses_the_latest_offset(spark):
    with pytest.raises(ValueError):
        TOP.topic_source(spark, "t", path="unused", starting_offsets="latest")
