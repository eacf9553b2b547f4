"""Keyed bar table: idempotent upserts that rewrite only the touched days."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN, golden_bars, utc
from marketflow.operators import keyed as K
from marketflow.plans import store as P
from marketflow.schemas import BAR_COLUMNS, BAR_SCHEMA, PREDICTION_COLUMNS
from marketflow.sources import bar_store as S
from marketflow.sources.landing import landing_lines
from marketflow.sources.tables import bar_table_scan


def day_files(table: str) -> dict[str, list[tuple[str, float]]]:
    out = {}
    for d in sorted(glob.glob(os.path.join(table, "trade_day=*"))):
        out[os.path.basename(d)] = sorted(
            (f, os.path.getmtime(f)) for f in glob.glob(os.path.join(d, "*.parquet")))
    return out


def rows(spark, table):
    return sorted(tuple(r) for r in bar_table_scan(spark, table).collect())


def test_upsert_is_idempotent_and_rewrites_only_touched_days(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="bars-"), "bar_table")
    S.upsert_bars(spark, golden_bars(spark), table)
    first = rows(spark, table)
    assert len(first) == 9
    S.upsert_bars(spark, golden_bars(spark), table)
    assert rows(spark, table) == first
    before = day_files(table)

    changed = [("AAA", "2025-01-06", 100, 120, 90, 115, 12345), ("FFF", "2025-01-06", 5, 6, 4, 5, 10)]
    S.upsert_bars(spark, golden_bars(spark, changed), table)
    after = rows(spark, table)
    assert len(after) == 10
    aaa = [r for r in after if r[0] == "AAA" and r[1].date().isoformat() == "2025-01-06"]
    assert aaa[0][2:] == (120.0, 90.0, 100.0, 115.0, 12345.0)
    now = day_files(table)
    assert now["trade_day=2025-01-06"] != before["trade_day=2025-01-06"]
    for day, files in before.items():
        if day != "trade_day=2025-01-06":
            assert now[day] == files, day


def test_a_load_writes_only_the_days_that_receive_bars(spark):
    stored = golden_bars(spark)
    changed = [("AAA", "2025-01-06", 100, 120, 90, 115, 12345), ("FFF", "2025-01-06", 5, 6, 4, 5, 10)]
    path = os.path.join(tempfile.mkdtemp(prefix="changed-"), "days")
    S.upsert_bars(spark, golden_bars(spark, changed), path, stored)
    assert list(day_files(path)) == ["trade_day=2025-01-06"]
    table = os.path.join(tempfile.mkdtemp(prefix="bars-"), "bar_table")
    S.upsert_bars(spark, stored, table)
    S.upsert_bars(spark, golden_bars(spark, changed), table)
    both = S.with_changed_days(stored, S.read_bar_table(spark, path))
    assert sorted(tuple(r) for r in both.collect()) == rows(spark, table)


def test_a_load_without_bars_changes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="changed-"), "days")
    S.upsert_bars(spark, golden_bars(spark).limit(0), path, golden_bars(spark))
    assert S.with_changed_days(golden_bars(spark), S.read_bar_table(spark, path)).count() == 9


def test_a_large_day_has_several_writers(spark):
    day = spark.range(0, 200_000, numPartitions=4).select(
        F.concat(F.lit("S"), F.col("id").cast("string")).alias("symbol"),
        F.lit(utc("2025-01-06")).alias("trading_date"),
        *[F.rand(i).alias(c) for i, c in enumerate(BAR_COLUMNS[2:])])
    table = os.path.join(tempfile.mkdtemp(prefix="bars-"), "bar_table")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2m")
    try:
        S.upsert_bars(spark, day, table)
    finally:
        spark.conf.set(size, before)
    assert len(day_files(table)["trade_day=2025-01-06"]) > 1
    assert bar_table_scan(spark, table).count() == 200_000


def test_null_keys_are_not_stored(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="bars-"), "bar_table")
    df = spark.createDataFrame([(None, utc("2025-01-06"), 1.0, 1.0, 1.0, 1.0, 1.0),
                                ("AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0)], BAR_SCHEMA)
    S.upsert_bars(spark, df, table)
    assert rows(spark, table) == []


def test_landing_load_picks_latest_flush_and_quarantines(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    table, rejects = os.path.join(base, "bar_table"), os.path.join(base, "rejects")
    header = "Symbol, Open, High, Low, Close, Volume, Trading date"
    # Made-up landing lines: a redelivery with a revised close, a bad line, a blank line.
    lines = spark.createDataFrame([
        ("landing/2025/1/6/bars.1000", 0, header),
        ("landing/2025/1/6/bars.1000", 1, "AAA,100.0,110.0,90.0,105.0,500,2025-01-06T00:00:00.000Z"),
        ("landing/2025/1/6/bars.1000", 2, "BBB,None,1,1,1,1,2025-01-06"),
        ("landing/2025/1/6/bars.1000", 3, ""),
        ("landing/2025/1/7/bars.2000", 0, header),
        ("landing/2025/1/7/bars.2000", 1, "AAA,100.0,110.0,90.0,107.0,500,2025-01-06T00:00:00.000Z"),
        ("landing/2025/1/7/bars.2000", 2, "CCC,1,2,0.5,1.5,nan,2025-01-06"),
    ], "path STRING, line_no INT, line STRING")
    P.load_landing_lines(spark, lines, table, rejects)
    got = {r["symbol"]: r for r in bar_table_scan(spark, table).collect()}
    assert set(got) == {"AAA", "CCC"}
    assert got["AAA"]["close"] == 107.0
    assert got["CCC"]["volume"] is None
    bad = spark.read.parquet(rejects).collect()
    assert [(r["path"], r["line_no"]) for r in bad] == [("landing/2025/1/6/bars.1000", 2)]
    P.load_landing_lines(spark, lines, table)
    assert len(bar_table_scan(spark, table).collect()) == 2


def test_landing_files_read_whole_at_any_depth(spark):
    root = tempfile.mkdtemp(prefix="landing-files-")
    header = "Symbol, Open, High, Low, Close, Volume, Trading date"
    for rel, body in [("2025/1/6/bars.1000", ["AAA,1,2,0.5,1.5,10,2025-01-06T00:00:00.000Z"]),
                      ("2025/1/7/bars.2000", ["BBB,1,2,0.5,1.5,10,2025-01-07", "CCC,x"])]:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join([header, *body]) + "\n")
    lines = landing_lines(spark, root).collect()
    assert sorted((os.path.basename(r["path"]), r["line_no"]) for r in lines) == [
        ("bars.1000", 0), ("bars.1000", 1), ("bars.2000", 0), ("bars.2000", 1), ("bars.2000", 2)]


def test_latest_per_key_ties_and_nulls(spark):
    t1, t2 = utc("2025-01-10", 13), utc("2025-01-11", 13)
    preds = spark.createDataFrame([
        ("AAA", 10.0, 9.0, 9.5, 9.8, t1), ("AAA", 11.0, 9.0, 9.5, 9.8, t2),
        ("AAA", None, 9.0, 9.5, 9.8, t2), ("AAA", 11.0, 9.0, 9.5, 9.8, t2),
        ("BBB", None, 1.0, 1.0, 1.0, t1),
    ], "symbol STRING, high DOUBLE, low DOUBLE, open DOUBLE, close DOUBLE, made_at TIMESTAMP")
    got = {r["symbol"]: r for r in K.latest_per_key(
        preds, ["symbol"], ["made_at", "high", "low", "open", "close"],
        ["high", "low", "open", "close", "made_at"]).collect()}
    assert got["AAA"]["high"] == 11.0 and got["BBB"]["high"] is None


def test_predicted_price_upsert_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pred-"), "predicted")
    t1 = utc("2025-01-10", 13)
    preds = spark.createDataFrame([("AAA", 10.0, 9.0, 9.5, 9.8, t1), ("BBB", None, 1.0, 1.0, 1.0, t1)],
                                  "symbol STRING, high DOUBLE, low DOUBLE, open DOUBLE, "
                                  "close DOUBLE, made_at TIMESTAMP")
    S.upsert_predictions(spark, preds, path)
    first = sorted(tuple(r) for r in S.read_predictions(spark, path).collect())
    S.upsert_predictions(spark, preds, path)
    again = sorted(tuple(r) for r in S.read_predictions(spark, path).collect())
    assert first == again and len(first) == 2
    newer = spark.createDataFrame([("AAA", 12.0, 9.0, 9.5, 9.8, utc("2025-01-11", 13)),
                                   ("CCC", 3.0, 1.0, 2.0, 2.5, t1)],
                                  "symbol STRING, high DOUBLE, low DOUBLE, open DOUBLE, "
                                  "close DOUBLE, made_at TIMESTAMP")
    S.upsert_predictions(spark, newer, path)
    got = {r["symbol"]: r["high"] for r in S.read_predictions(spark, path).collect()}
    assert got == {"AAA": 12.0, "BBB": None, "CCC": 3.0}
    assert list(S.read_predictions(spark, path).columns) == PREDICTION_COLUMNS


@pytest.mark.parametrize("job", [P.load_bars, P.bar_table_upsert, P.refresh_bars_from_responses])
def test_load_jobs_keep_keys_unique(spark, sf001, job):
    table = job(spark, sf001)
    assert table.count() == table.select("symbol", "trading_date").distinct().count()
    assert table.where(F.col("symbol").isNull() | F.col("trading_date").isNull()).count() == 0
    assert table.columns == BAR_COLUMNS


def test_golden_rows_have_unique_keys():
    assert len({(s, d) for s, d, *_ in GOLDEN}) == len(GOLDEN)


def test_create_tables_registers_both(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    S.create_tables(spark, root, database="market_test")
    S.create_tables(spark, root, database="market_test")
    names = {t.name for t in spark.catalog.listTables("market_test")}
    assert {"stock_data", "predicted_price"} <= names
    assert spark.table("market_test.stock_data").columns == [*BAR_COLUMNS, "trade_day"]
