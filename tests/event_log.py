"""Collect per-task input, shuffle and output metrics from the Spark event log."""

import json
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_received: int
    rows_shuffled: int
    rows_written: int
    bytes_shuffled: int
    rows_read: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the tasks run inside the block."""
    tasks: list[Task] = []
    [path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    with path.open(errors="replace") as log:
        log.seek(0, os.SEEK_END)
        _flush_and_read_log(spark, log)
        yield tasks
        for line in _flush_and_read_log(spark, log).splitlines():
            if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                tasks.append(_parse_task(json.loads(line)))


def _flush_and_read_log(spark: SparkSession, log) -> str:
    """Run a marker job and read up to it. Events are logged in order, so none are missed."""
    marker, text = uuid.uuid4().hex, ""
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setJobDescription(None)
    while marker not in text:
        time.sleep(0.05)
        text += log.read()
    return text[: text.index(marker)]


def _parse_task(event: dict) -> Task:
    def get_metric(group: str, name: str) -> int:
        return event.get("Task Metrics", {}).get(group, {}).get(name, 0)

    return Task(
        event["Stage ID"],
        get_metric("Shuffle Read Metrics", "Total Records Read"),
        get_metric("Shuffle Write Metrics", "Shuffle Records Written"),
        get_metric("Output Metrics", "Records Written"),
        get_metric("Shuffle Write Metrics", "Shuffle Bytes Written"),
        get_metric("Input Metrics", "Records Read"),
    )
