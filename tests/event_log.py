"""Capture the Spark events emitted during a `with` block, using an event log in a temporary directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class RecordedEvents:
    """Spark events captured by `recorded`. Available only after the `with` block exits."""

    events: list[dict]

    def nodes(self) -> list[dict]:
        """Return the final plan nodes of every query, checkpoint and write. A reused exchange is counted once."""
        plans = {
            event["executionId"]: event["sparkPlanInfo"]
            for event in self.events
            if "sparkPlanInfo" in event
        }
        return [node for plan in plans.values() for node in iter_descendants(plan)]

    def shuffled_rows(self) -> int:
        metrics = (event.get("Task Metrics") for event in self.events)
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in metrics
            if task
        )

    def shuffled_bytes(self) -> int:
        metrics = (event.get("Task Metrics") for event in self.events)
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in metrics
            if task
        )

    def rows_read(self) -> int:
        metrics = (event.get("Task Metrics") for event in self.events)
        return sum(task["Input Metrics"]["Records Read"] for task in metrics if task)

    def rows_from(self, operator: str) -> list[int]:
        """Return the output row count of each plan node with the given operator name."""
        metrics = (
            metric
            for node in self.nodes()
            if node["nodeName"] == operator
            for metric in node["metrics"]
        )
        counts = {
            metric["accumulatorId"]: 0
            for metric in metrics
            if metric["name"] == "number of output rows"
        }
        for event in self.events:
            if event["Event"] == "SparkListenerTaskEnd":
                for update in event["Task Info"]["Accumulables"]:
                    if update["ID"] in counts:
                        counts[update["ID"]] += int(update["Update"])
        return list(counts.values())


def iter_descendants(node: dict) -> Iterator[dict]:
    yield node
    if node["nodeName"] != "ReusedExchange":
        for child in node["children"]:
            yield from iter_descendants(child)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[RecordedEvents]:
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield (recording := RecordedEvents())
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(encoding="utf-8") as log_file:
        recording.events = list(map(json.loads, log_file))
