"""Capture an action's query plans and task metrics from the Spark event log."""

import json
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Scale down Spark's thresholds so that small tables get the same query plans as large ones.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.files.minPartitionNum": "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


def force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def get_event_log_conf(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": "SparkListenerSQLAdaptiveExecutionUpdate",
    }


@dataclass(frozen=True)
class ExecutionMetrics:
    events: list[dict]

    @property
    def plans(self) -> str:
        """The physical plans of all queries, including intermediate writes."""
        return "\n".join(
            event.get("physicalPlanDescription", "") for event in self.events
        )

    @property
    def tables_scanned(self) -> list[str]:
        """The raw table name for each scan in the query plans."""
        starts = (
            event
            for event in self.events
            if event["Event"].endswith("SQLExecutionStart")
        )
        plans = "\n".join(event["physicalPlanDescription"] for event in starts)
        return re.findall(r"Location: .*/(\w+)\.parquet\]", plans)

    @property
    def rows_scanned(self) -> int:
        return sum(
            metrics["Input Metrics"]["Records Read"] for _, metrics in self._tasks()
        )

    @property
    def shuffled_rows(self) -> list[list[int]]:
        """The number of shuffle records read by each task, grouped by stage."""
        stages = defaultdict(list)
        for stage, metrics in self._tasks():
            stages[stage].append(metrics["Shuffle Read Metrics"]["Total Records Read"])
        return list(stages.values())

    @property
    def bytes_to_driver(self) -> list[int]:
        """The size of each task's result, which includes a few kilobytes of metrics."""
        return [metrics["Result Size"] for _, metrics in self._tasks()]

    def _tasks(self) -> list[tuple[int, dict]]:
        task_end_events = (event for event in self.events if "Task Metrics" in event)
        return [(event["Stage ID"], event["Task Metrics"]) for event in task_end_events]


def capture_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    offset = log_path.stat().st_size
    start_marker = _emit_log_marker(spark)
    action()
    end_marker = _emit_log_marker(spark)
    deadline, buffer = time.monotonic() + 60, b""
    with log_path.open("rb") as file:
        file.seek(offset)
        while end_marker not in buffer:
            assert time.monotonic() < deadline, "the event log fell behind"
            time.sleep(0.05)
            buffer += file.read()
    action_log = buffer.rpartition(start_marker)[2].partition(end_marker)[0]
    return ExecutionMetrics(
        [json.loads(line) for line in action_log.split(b"\n")[1:-1]]
    )


def _emit_log_marker(spark: SparkSession) -> bytes:
    marker = f"mark_{uuid.uuid4().hex}"
    spark.range(1).toDF(marker).collect()
    return marker.encode()
