"""Tables that streams and repeated loads keep: any order, cut or restart gives the same rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from golden import golden_bars, utc
from marketflow.operators.messages import latest_message_bars, message_bars
from marketflow.plans import store, streams
from marketflow.schemas import BAR_COLUMNS, LANDING_HEADER, TOPIC_SCHEMA
from marketflow.sources import bar_store as S
from marketflow.sources import topics as TOP
from marketflow.sources import volume_totals as V
from marketflow.sources.landing import landing_lines
from marketflow.sources.tables import bar_table_scan, read_table
from marketflow.streaming import bars as BARS
from marketflow.streaming import board as BOARD
from marketflow.streaming import ticks as TICKS
from test_streams import publish_segment, run, split_topic


def rows(frame):
    # As text, so that NaN equals itself.
    return sorted(repr(tuple(row)) for row in frame.collect())


def test_streamed_bars_do_not_depend_on_order_or_restarts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    messages, segments = split_topic(spark, tables, "bar_messages", 3)
    stored = bar_table_scan(spark, os.path.join(tables, "bar_store.parquet"))
    expected = rows(store.bar_table_upsert(spark, tables))
    base = tempfile.mkdtemp(prefix="stream-bars-")
    source, out, checkpoint = (os.path.join(base, p) for p in ("topic", "table", "checkpoint"))
    for place, i in enumerate((2, 0, 1)):
        publish_segment(spark, segments[i], source, place)
        if place != 1:
            stream = TOP.topic_source(spark, "bars", path=source, max_files_per_trigger=1)
            run(BARS.stream_bar_table(stream, stored, out, checkpoint, available_now=True))
    assert rows(BARS.read_streamed_bars(spark, stored, out)) == expected
    # A batch that is tried again, as after a failure, changes nothing.
    BARS.merge_bar_batch(spark.read.schema(TOPIC_SCHEMA).parquet(os.path.join(source, "seg2")), 2, stored, out)
    assert rows(BARS.read_streamed_bars(spark, stored, out)) == expected
    rejected = spark.read.parquet(os.path.join(out, "rejects")).count()
    assert rejected == message_bars(messages).where("NOT is_bar").count()


def test_a_late_message_does_not_undo_a_newer_one(spark):
    out = tempfile.mkdtemp(prefix="late-bars-")
    stored = golden_bars(spark)

    def message(close, hour, offset):
        # Made-up revisions of one bar.
        return (None, f"AAA,1,2,1,{close},5,2025-01-06".encode(), "t", 0, offset, utc("2025-01-07", hour), 0)

    for batch, row in enumerate([message(7, 9, 5), message(6, 8, 4), message(8, 9, 6), message(9, 9, 2)]):
        BARS.merge_bar_batch(spark.createDataFrame([row], TOPIC_SCHEMA), batch, stored, out)
    table = BARS.read_streamed_bars(spark, stored, out)
    assert table.count() == stored.count()
    assert table.where("symbol = 'AAA' AND trading_date = '2025-01-06'").first()["close"] == 8


def test_the_archive_is_written_and_loaded_once(spark, data_root):
    tables = os.path.join(data_root, "odd")
    _, segments = split_topic(spark, tables, "bar_messages", 3)
    stored = bar_table_scan(spark, os.path.join(tables, "bar_store.parquet"))
    landed = read_table(spark, tables, "landed_lines")
    base = tempfile.mkdtemp(prefix="archive-")
    source = os.path.join(base, "topic")
    for place, i in enumerate((2, 0, 1)):
        publish_segment(spark, segments[i], source, place)
        topic = TOP.topic_source(spark, "bars", path=source, max_files_per_trigger=1)
        table = rows(streams.archive_and_load(spark, topic, stored, base, landed))
    assert table == rows(streams.archive_to_table(spark, tables))
    loads = os.listdir(os.path.join(base, "archive", "loads"))
    topic = TOP.topic_source(spark, "bars", path=source)
    assert rows(streams.archive_and_load(spark, topic, stored, base, landed)) == table
    assert os.listdir(os.path.join(base, "archive", "loads")) == loads and len(loads) == 3
    # Every message is one line under a header, also those that are no bars.
    lines = landing_lines(spark, os.path.join(base, "archive", "lines"))
    assert lines.where("line_no > 0").count() == read_table(spark, tables, "bar_messages").count()
    assert [r.line for r in lines.where("line_no = 0").select("line").distinct().collect()] == [LANDING_HEADER]
    bad = spark.read.parquet(os.path.join(base, "table", "rejects"))
    assert bad.where("line_no IS NULL OR path IS NULL").count() == 0 < bad.count()


def test_an_empty_topic_leaves_the_table_as_it_is(spark):
    out = tempfile.mkdtemp(prefix="no-bars-")
    BARS.merge_bar_batch(spark.createDataFrame([], TOPIC_SCHEMA), 0, golden_bars(spark), out)
    assert rows(BARS.read_streamed_bars(spark, golden_bars(spark), out)) == rows(golden_bars(spark))


def test_quote_board_counts_every_message_once_over_restarts(spark, data_root):
    messages, segments = split_topic(spark, os.path.join(data_root, "sf0.001"), "tick_messages", 3)
    since = messages.select(F.percentile_approx("timestamp", 0.5).alias("t")).first()["t"]
    base = tempfile.mkdtemp(prefix="board-")
    source, out, checkpoint, subscription = (os.path.join(base, p) for p in ("topic", "board", "ck", "since"))
    for place in range(3):
        publish_segment(spark, segments[2 - place], source, place)
        # Only the first start counts as the moment of subscribing.
        start = F.lit(since) if place == 0 else F.current_timestamp()
        stream = TOP.topic_source(spark, "ticks", path=source, starting_offsets="latest", subscription=subscription,
                                  since=start)
        run(BOARD.stream_quote_board(stream, out, checkpoint, available_now=True))
    expected = BOARD.quote_board(messages.where(F.col("timestamp") >= F.lit(since)))
    found = rows(BOARD.read_quote_board(spark, out))
    assert found == rows(expected) and found


def test_a_bar_is_there_by_name_right_after_its_upsert(spark):
    S.create_tables(spark, tempfile.mkdtemp(prefix="named-"), "market_named")
    name = f"market_named.{S.BAR_TABLE}"
    assert spark.table(name).isEmpty()
    for _ in range(2):
        S.upsert_bars_by_name(spark, golden_bars(spark), name)
        assert rows(spark.table(name).select(*BAR_COLUMNS)) == rows(golden_bars(spark))
    new = golden_bars(spark, [("NEW", "2025-02-03", 1, 2, 1, 2, 5)])
    S.upsert_bars_by_name(spark, new, name)
    assert spark.table(name).where("symbol = 'NEW' AND trade_day = '2025-02-03'").count() == 1
    assert spark.table(name).count() == golden_bars(spark).count() + 1


def test_creating_the_tables_again_gives_the_same_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    first = rows(store.create_tables(spark, tables))
    assert len(first) == 12 and rows(store.create_tables(spark, tables)) == first


def test_volume_totals_follow_the_table(spark):
    base = tempfile.mkdtemp(prefix="totals-")
    table, totals = os.path.join(base, "bars"), os.path.join(base, "totals")
    S.upsert_bars(spark, golden_bars(spark), table)
    V.update_volume_totals(*[S.read_bar_table(spark, table)] * 2, totals)
    old = {m: os.listdir(os.path.join(totals, m)) for m in os.listdir(totals) if m.startswith("month=")}
    # A replaced bar's old volume no longer counts, however often it is replaced.
    changed = golden_bars(spark, [("AAA", "2025-01-06", 1, 2, 1, 2, 50), ("BBB", "2025-01-07", 1, 2, 1, 2, float("nan"))])
    for _ in range(2):
        S.upsert_bars(spark, changed, table)
        V.update_volume_totals(S.read_bar_table(spark, table), changed, totals)
        expected = spark.read.parquet(table).groupBy("symbol").agg(F.avg(F.nanvl("volume", F.lit(None).cast("double"))))
        assert rows(V.average_volumes(spark, totals)) == rows(expected)
    for month, files in old.items():
        assert (os.listdir(os.path.join(totals, month)) == files) == (month != "month=2025-01-01")


def test_latest_message_bars_keep_their_place(spark, data_root):
    parsed = message_bars(read_table(spark, os.path.join(data_root, "odd"), "bar_messages"))
    kept = latest_message_bars(parsed, keep=["timestamp", "partition", "offset"])
    assert kept.join(parsed, ["symbol", "trading_date", "timestamp", "partition", "offset"], "left_anti").count() == 0


def test_a_reader_of_one_symbol_skips_row_groups(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="symbols-"), "bars")
    bars = spark.range(0, 40_000, numPartitions=1).select(
        F.format_string("S%05d", F.col("id") * 2).alias("symbol"), F.lit(utc("2025-01-06")).alias("trading_date"),
        *[F.rand(i).alias(c) for i, c in enumerate(BAR_COLUMNS[2:])])
    S.upsert_bars(spark, bars, table)
    # An odd number lies between the least and the greatest symbol, but is none of them.
    for symbol, scanned in (("S00011", 0), ("S00012", 40_000)):
        found = spark.read.parquet(table).where(F.col("symbol") == symbol)
        assert found.count() == (scanned > 0)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        leaves = plan.collectLeaves()
        rows = leaves.apply(0).metrics().apply("numOutputRows").value()
        assert (rows > 0) == (scanned > 0)


def test_small_batches_leave_few_files(spark, data_root):
    out = tempfile.mkdtemp(prefix="few-files-")
    TICKS.index_batch(read_table(spark, os.path.join(data_root, "sf0.001"), "tick_messages").repartition(40), 0, out)
    files = [f for _, _, names in os.walk(out) for f in names if f.startswith("part-")]
    assert len(files) == 2
