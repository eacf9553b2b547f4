"""Calling the quote service: one lookup per request row, on the executors.

The service itself is a caller-supplied ``transport``: a function taking
one request as a dict and returning ``(status, body)``, or raising on a
transport error. The calls run inside ``mapInArrow`` tasks, so they are
spread over the cluster, and ``concurrency`` (the number of partitions)
caps how many run at once against the service. Requests that the service
turned away for their rate are sent again in rounds: between two rounds the
job waits, and no task does. Every request yields exactly one row with its
final status, body and attempt count.
"""

from __future__ import annotations

import datetime as dt
import functools
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from ..session import written

Transport = Callable[[dict], tuple[int | None, str | None]]

RESULT_FIELDS = [StructField("status", IntegerType()), StructField("body", StringType()),
                 StructField("attempts", IntegerType()),
                 StructField("fetched_at", TimestampType())]
RATE_LIMITED = (429,)
INTRADAY_ATTEMPTS = 5


def call_once(requests: DataFrame, transport: Transport, attempt: int = 1) -> DataFrame:
    """The requests with ``status``, ``body``, ``attempts`` and ``fetched_at`` of one call each.

    The transport sees the request's columns and ``attempt``, counted from 1.
    """
    schema = StructType(requests.schema.fields + RESULT_FIELDS)

    # A closure travels to the executors by value.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        for batch in batches:
            answers = []
            for request in batch.to_pylist():
                try:
                    status, body = transport({**request, "attempt": attempt})
                except Exception:
                    status, body = None, None
                answers.append((status, body, attempt, dt.datetime.now(dt.timezone.utc)))
            new = [pa.array([answer[i] for answer in answers], types.field(field.name).type)
                   for i, field in enumerate(RESULT_FIELDS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

    return requests.mapInArrow(run, schema)


def fetch_responses(requests: DataFrame, transport: Transport, max_attempts: int = 1,
                    retry_on: tuple[int, ...] = RATE_LIMITED, pause_seconds: float = 60.0,
                    concurrency: int | None = None) -> DataFrame:
    """The requests with ``status``, ``body``, ``attempts`` and ``fetched_at`` added.

    The daily feed tries once (``max_attempts=1``); the intraday feed
    retries rate-limited calls up to five times. A transport error gives a
    NULL status. Answers are written as they come, so no call is repeated
    when they are read.
    """
    answers = []
    for attempt in range(1, max_attempts + 1):
        pending = requests.repartition(concurrency) if concurrency else requests
        answered = written(call_once(pending, transport, attempt), "quote-answers")
        again = F.coalesce(F.col("status").isin(*retry_on), F.lit(False)) & F.lit(attempt < max_attempts)
        answers.append(answered.where(~again))
        rejected = answered.where(again)
        if rejected.isEmpty():
            break
        time.sleep(pause_seconds)
        requests = rejected.select(*requests.columns)
    return functools.reduce(DataFrame.union, answers)


def recorded_reply(request: dict) -> tuple[int | None, str | None]:
    """A transport that replays a recording: the request's ``replies`` answer its attempts one by one.

    A call beyond the end of the recording fails to connect.
    """
    replies = request["replies"] or []
    if request["attempt"] > len(replies):
        raise ConnectionError("nothing recorded")
    reply = replies[request["attempt"] - 1]
    return reply["status"], reply["body"]


def read_symbol_list(spark, path: str) -> DataFrame:
    """The ticker list file as ``line_no, line`` rows (file order is not needed)."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                        F.col("value").alias("line"))
