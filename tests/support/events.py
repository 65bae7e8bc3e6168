"""Collect task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Log events to a new ``folder`` and yield a counter of task metrics, populated on exit.

    The counter holds the task count and the total rows shuffled, written and read.
    ``most_sent``, ``most_received`` and ``most_written`` are the per-task maximums of shuffle
    write, shuffle read and output rows. ``scan_memory`` is the highest peak execution memory, in
    bytes, among tasks that wrote their scanned rows directly to a shuffle.
    """
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    totals = Counter()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "log").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            shuffle_write_rows = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_read_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
            totals["most_sent"] = max(totals["most_sent"], shuffle_write_rows)
            totals["most_received"] = max(totals["most_received"], shuffle_read_rows)
            totals["tasks"] += 1
            totals["shuffled"] += shuffle_write_rows
            output_rows = metrics["Output Metrics"]["Records Written"]
            totals["most_written"] = max(totals["most_written"], output_rows)
            totals["written"] += output_rows
            input_rows = metrics["Input Metrics"]["Records Read"]
            totals["read"] += input_rows
            if shuffle_write_rows == input_rows > 1:
                totals["scan_memory"] = max(
                    totals["scan_memory"], metrics["Peak Execution Memory"]
                )
