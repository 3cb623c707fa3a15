"""Helpers for collecting Spark task metrics, such as input and shuffle row counts."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path


def collect_task_metrics(spark, action: Callable[[], object]) -> list[dict]:
    """Run ``action`` and return the metrics of each task, captured through a temporary event log."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Count the rows read from files and checkpoints during ``action``."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def count_rows_shuffled(spark, action: Callable[[], object]) -> int:
    """Count the shuffle records written during ``action``."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in collect_task_metrics(spark, action)
    )
