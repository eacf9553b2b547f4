"""Physical plan shape: pushdown, pruning, top-k without a full sort, no Python on rows."""

from __future__ import annotations

import pytest

from marketflow.plans import messages, reports, store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", [reports.top_gainers, reports.statistic,
                                 reports.price_change_summary, reports.daily_extremes,
                                 reports.most_stable_stocks])
def test_day_filter_reaches_the_scan(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(trading_date), GreaterThanOrEqual(trading_date" in text
    assert "LessThan(trading_date" in text


def test_columns_are_pruned(spark, sf001):
    text = formatted(reports.price_change_summary(spark, sf001))
    assert "ReadSchema: struct<trading_date:timestamp,open:double,close:double>" in text


def test_day_top_k_is_take_ordered(spark, sf001):
    text = plan(reports.top_gainers(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "Exchange" not in text


def test_a_long_day_board_is_limited_in_every_task(spark, sf001):
    text = formatted(reports.top_gainers(spark, sf001, n=5000))
    assert "TakeOrderedAndProject" in text


def test_all_days_boards_limit_before_shuffle(spark, sf001):
    text = formatted(reports.leaders_history(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_unusual_volume_history_aggregates_before_join(spark, sf001):
    text = plan(reports.unusual_volume_history(spark, sf001))
    assert "HashAggregate" in text and "Join" in text
    assert "Window" not in text


@pytest.mark.parametrize("job", [reports.leaders_history, reports.period_trends_all_symbols,
                                 messages.type_ticks, messages.tick_documents,
                                 
                                 store.normalize_bars, store.latest_per_key])
def test_no_python_on_rows(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PythonUDF" not in text


def test_partial_aggregation_for_keyed_merge(spark, sf001):
    text = formatted(store.latest_per_key(spark, sf001))
    assert "partial_max" in text


def test_upsert_reads_only_touched_days(spark, sf001):
    import os
    import tempfile

    from marketflow.sources import bar_store as S
    from marketflow.sources.tables import bar_table_scan, read_table
    from marketflow.operators.landing import landing_bars

    table = os.path.join(tempfile.mkdtemp(prefix="plan-"), "bars")
    S.create_bar_table(spark, table, bar_table_scan(spark, f"{sf001}/bar_store.parquet"))
    incoming = landing_bars(read_table(spark, sf001, "landed_lines")).where("is_bar")
    text = formatted(S.stored_days(S.read_bar_table(spark, table), incoming))
    assert "PartitionFilters: [isnotnull(trade_day" in text
    assert "dynamicpruningexpression(trade_day" in text


def test_day_report_prunes_partitioned_table(spark, sf001):
    import datetime as dt
    import os
    import tempfile

    from marketflow.operators import reports as R
    from marketflow.sources import bar_store as S
    from marketflow.sources.tables import bar_table, bar_table_scan

    table = os.path.join(tempfile.mkdtemp(prefix="plan-"), "bars")
    S.create_bar_table(spark, table, bar_table_scan(spark, f"{sf001}/bar_store.parquet"))
    text = formatted(R.statistic(bar_table(spark, table), dt.date(2025, 1, 6)))
    assert "PartitionFilters: [isnotnull(trade_day" in text
    assert "(trade_day" in text and "= 2025-01-06)" in text
    assert "PushedFilters: [IsNotNull(trading_date), GreaterThanOrEqual(trading_date" in text


def test_daily_boards_limit_before_shuffle(spark, sf001):
    text = formatted(reports.statistic(spark, sf001))
    partial = text.index("row_number(), 10, Partial")
    assert "WindowGroupLimit" in text and partial > 0
    import re
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
