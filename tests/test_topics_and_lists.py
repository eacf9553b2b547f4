"""Folder topics are append-only; ticker list files read into symbols."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketflow.operators.responses import symbol_universe
from marketflow.sources import topics as TOP
from marketflow.sources.quotes import read_symbol_list
from marketflow.sources.tables import read_table


def test_publish_twice_appends_every_value_twice(spark, data_root):
    msgs = read_table(spark, os.path.join(data_root, "odd"), "bar_messages")
    root = tempfile.mkdtemp(prefix="topics-")
    TOP.topic_publish(msgs, "mirror", root=root)
    TOP.topic_publish(msgs, "mirror", root=root)
    out = TOP.read_topic(spark, "mirror", path=os.path.join(root, "mirror"))
    assert out.count() == 2 * msgs.count()
    assert out.select("partition", "offset").distinct().count() == out.count()
    assert out.where(F.col("key").isNotNull()).count() == 0
    want = msgs.groupBy("value").count().withColumn("count", F.col("count") * 2)
    got = out.groupBy("value").count()
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_symbol_list_file(spark):
    folder = tempfile.mkdtemp(prefix="symbols-")
    path = os.path.join(folder, "symbol_list.csv")
    # Made-up ticker list with a repeat, padding, a carriage return and the final empty line.
    with open(path, "w") as f:
        f.write("AAA\n BBB \nAAA\nCCC\r\nabc\n\n")
    symbols = sorted(r["symbol"] for r in symbol_universe(read_symbol_list(spark, path)).collect())
    assert symbols == ["AAA", "BBB", "CCC", "abc"]
