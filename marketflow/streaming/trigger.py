"""When a stream runs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def started(writer: DataStreamWriter, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` once over what is there, every ``processing_time``, or as fast as it can."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
