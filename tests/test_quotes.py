"""The fetch step calls the transport once per request and retries rate limits."""

from __future__ import annotations

import os
from marketflow.sources.quotes import fetch_responses


def flaky_transport(request: dict):
    # Made-up service: AAA is rate limited twice, BBB always, CCC fails to connect.
    symbol = request["symbol"]
    if symbol == "AAA":
        return (429, "{}") if request["attempt"] <= 2 else (200, '{"data":[]}')
    if symbol == "BBB":
        return 429, '{"error":"rate limit"}'
    if symbol == "CCC":
        raise ConnectionError("refused")
    return 200, '{"data":[{"open":1}]}'


def test_fetch_retries_and_records_attempts(spark):
    requests = spark.createDataFrame([("AAA", 0), ("BBB", 0), ("CCC", 0), ("DDD", 0)],
                                     "symbol STRING, page INT")
    out = {r["symbol"]: r for r in fetch_responses(requests, flaky_transport, max_attempts=5,
                                                   pause_seconds=0.0, concurrency=2).collect()}
    assert (out["AAA"]["status"], out["AAA"]["attempts"]) == (200, 3)
    assert (out["BBB"]["status"], out["BBB"]["attempts"]) == (429, 5)
    assert out["CCC"]["status"] is None and out["CCC"]["body"] is None
    assert (out["DDD"]["status"], out["DDD"]["attempts"]) == (200, 1)
    assert all(r["fetched_at"] is not None for r in out.values())


def test_daily_feed_tries_once(spark):
    requests = spark.createDataFrame([("BBB",)], "symbol STRING")
    row = fetch_responses(requests, flaky_transport, max_attempts=1, pause_seconds=0.0).first()
    assert (row["status"], row["attempts"]) == (429, 1)
