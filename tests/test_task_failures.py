"""Write jobs survive failed tasks: every task fails once and is retried.

Runs in its own process, because task retries need a ``local[n,retries]``
master and the shared test session cannot be restarted.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import os, sys, tempfile
    sys.path.insert(0, {root!r}); sys.path.insert(0, {tests!r})
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from golden import golden_bars
    from marketflow.schemas import BAR_SCHEMA, TOPIC_SCHEMA
    from marketflow.sources import bar_store as S
    from marketflow.sources.tables import bar_table_scan, read_table
    from marketflow.streaming import ticks as TICKS

    spark = (SparkSession.builder.master("local[2,4]")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    def fail_first_attempt(batches):
        # Simulates losing the task: the first attempt of every task dies.
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")
        yield from batches

    base = tempfile.mkdtemp(prefix="failures-")
    bars = golden_bars(spark).repartition(3).mapInPandas(fail_first_attempt, BAR_SCHEMA)
    S.upsert_bars(spark, bars, base + "/bars")
    S.upsert_bars(spark, bars, base + "/bars")
    stored = sorted(tuple(r) for r in bar_table_scan(spark, base + "/bars").collect())
    assert len(stored) == 9, stored
    assert stored == sorted(tuple(r) for r in bar_table_scan(spark, base + "/bars").collect())

    msgs = read_table(spark, os.path.join({data!r}, "sf0.001"), "tick_messages")
    flaky = msgs.repartition(3).mapInPandas(fail_first_attempt, TOPIC_SCHEMA)
    TICKS.index_batch(flaky, 0, base + "/index")
    total = (TICKS.read_indexed_ticks(spark, base + "/index").count()
             + TICKS.read_rejected_ticks(spark, base + "/index").count())
    assert total == msgs.count(), (total, msgs.count())
    print("SURVIVED")
''')


def test_write_jobs_survive_failed_tasks(tmp_path, data_root):
    tests = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(tests)
    script = tmp_path / "failures.py"
    script.write_text(SCRIPT.format(root=root, tests=tests, data=data_root))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([root, tests]))
    done = subprocess.run([sys.executable, str(script)], env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert "SURVIVED" in done.stdout
