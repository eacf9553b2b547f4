"""Document sink: one JSON document per row, appended, never updated.

By default documents are JSON lines in a folder. Any other Spark data
source that accepts one JSON text column can be named with ``fmt`` and
``options`` instead, for example a search-engine connector installed on
the cluster and told that its input is ready-made JSON; the write runs on
the executors either way, in bulk per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_documents(docs: DataFrame, target: str, fmt: str = "text",
                    options: dict[str, str] | None = None) -> None:
    """Append the ``doc`` column (JSON text) of ``docs`` to the sink at ``target``."""
    writer = docs.select("doc").write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """The documents of a JSON-lines sink folder, one ``doc`` row each."""
    return spark.read.text(target).withColumnRenamed("value", "doc")
