"""Streaming jobs over topic tables that are stored as a folder of several files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from golden import GOLDEN, bar_rows, golden_bars, utc
from marketflow.plans import streams
from marketflow.schemas import LANDING_HEADER, TOPIC_SCHEMA

# Made-up messages: a revised bar, a new one, and a line that is no bar.
BAR_LINES = ["AAA,1,3,0.5,2,10,2025-02-03", "AAA,1,3,0.5,2.5,20,2025-02-03", "NEW,5,6,4,5,7,2025-02-03", "no bar"]
# Made-up ticks, the last of them without a price.
TICK_LINES = ["AAA,10.5,100,0.5,0.25,10,11,True,10,09:15:00", "AAA,11.5,200,1.5,0.75,11,12,False,10,09:16:00",
              "BBB,20,300,0,0,19,21,True,20,09:15:30", "BBB,x,300,0,0,19,21,True,20,09:17:00"]


def messages(lines):
    return [(None, line.encode(), "t", 0, i, utc("2025-02-04", 9 + i), 0) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def tables(spark) -> str:
    """Tables whose topics have one file per message."""
    base = tempfile.mkdtemp(prefix="stored-topics-")
    for name, lines in (("bar_messages", BAR_LINES), ("tick_messages", TICK_LINES)):
        for row in messages(lines):
            spark.createDataFrame([row], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(
                os.path.join(base, f"{name}.parquet"))
    golden_bars(spark).write.parquet(os.path.join(base, "bar_store.parquet"))
    landed = [("landing/bars.1735891800", 0, LANDING_HEADER),
              ("landing/bars.1735891800", 1, "LND,1,2,1,2,5,2025-02-03")]
    spark.createDataFrame(landed, "path string, line_no int, line string").write.parquet(
        os.path.join(base, "landed_lines.parquet"))
    return base


def bar_table(*more):
    """The stored bars and the day that the bar topic brings."""
    new = [("AAA", "2025-02-03", 1, 3, 0.5, 2.5, 20), ("NEW", "2025-02-03", 5, 6, 4, 5, 7)]
    return values(bar_rows([*GOLDEN, *new, *more]))


def values(rows):
    """Rows in one order, times as UTC seconds."""
    return sorted(tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in row) for row in rows)


def test_archive_to_table_reads_every_file(spark, tables):
    found = values(streams.archive_to_table(spark, tables).collect())
    assert found == bar_table(("LND", "2025-02-03", 1, 2, 1, 2, 5))


def test_live_quote_board_reads_every_file(spark, tables):
    assert values(streams.live_quote_board(spark, tables).collect()) == values([
        ("AAA", 11.5, 1.5, 11.0, 12.0, "09:16:00", utc("2025-02-04", 10), 2, 300, 11.5, 10.5),
        ("BBB", 20.0, 0.0, 19.0, 21.0, "09:15:30", utc("2025-02-04", 11), 1, 300, 20.0, 20.0)])


def test_stream_bar_table_reads_every_file(spark, tables):
    assert values(streams.stream_bar_table(spark, tables).collect()) == bar_table()


def test_stream_index_ticks_reads_every_file(spark, tables):
    assert values(streams.stream_index_ticks(spark, tables).collect()) == [
        (0, 0, "AAA", 10.5, 100, 0.5, 0.25, 10.0, 11.0, True, 10.0, "09:15:00"),
        (0, 1, "AAA", 11.5, 200, 1.5, 0.75, 11.0, 12.0, False, 10.0, "09:16:00"),
        (0, 2, "BBB", 20.0, 300, 0.0, 0.0, 19.0, 21.0, True, 20.0, "09:15:30")]


def test_stream_land_bars_reads_every_file(spark, tables):
    found = values(streams.stream_land_bars(spark, tables).collect())
    assert found == sorted((dt.date(2025, 2, 4), line) for line in BAR_LINES)


def test_stream_tail_parsed_reads_every_file(spark, tables):
    found = values(streams.stream_tail_parsed(spark, tables).collect())
    assert found == [(0, i, *line.split(",")) for i, line in enumerate(TICK_LINES)]


def test_stream_tail_ticks_reads_every_file(spark, tables):
    assert values(streams.stream_tail_ticks(spark, tables).collect()) == [
        (0, i, line) for i, line in enumerate(TICK_LINES)]


def test_topic_source_reads_every_file(spark, tables):
    found = streams.topic_source(spark, tables).orderBy("offset").collect()
    assert values(found) == values(messages(TICK_LINES))
