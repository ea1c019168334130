"""Collect operator output row counts from Spark's event log for all jobs in a ``with`` block."""

import json
import re
from collections import Counter
from pathlib import Path


class Meter:
    """Context manager that writes a Spark event log to a new ``folder`` while active."""

    def __init__(self, spark, folder: Path) -> None:
        self._context = spark._jsc.sc()
        self._folder = folder
        jvm = spark._jvm
        conf = self._context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        self._log = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
        )
        self._operators: dict[int, str] = {}
        self._rows: Counter = Counter()
        self.shuffled_rows = 0

    def __enter__(self) -> "Meter":
        self._context.listenerBus().waitUntilEmpty()
        self._log.start()
        self._context.addSparkListener(self._log)
        return self

    def __exit__(self, *exc_info) -> None:
        self._context.listenerBus().waitUntilEmpty()
        self._context.removeSparkListener(self._log)
        self._log.stop()
        with (self._folder / "events").open(encoding="utf-8") as log_file:
            for event in map(json.loads, log_file):
                if "sparkPlanInfo" in event:
                    self._note(event["sparkPlanInfo"])
                self._rows.update(dict(event.get("accumUpdates", ())))
                for metric in event.get("Task Info", {}).get("Accumulables", ()):
                    if metric["Name"] == "number of output rows":
                        self._rows[metric["ID"]] += int(metric["Update"])
                    elif (
                        metric["Name"]
                        == "internal.metrics.shuffle.write.recordsWritten"
                    ):
                        self.shuffled_rows += int(metric["Update"])

    def rows_out(self, pattern: str) -> int:
        """Return the total output rows of operators whose description matches the regex."""
        accumulator_ids = (
            acc_id
            for acc_id, description in self._operators.items()
            if re.search(pattern, description)
        )
        return sum(self._rows[acc_id] for acc_id in accumulator_ids)

    def _note(self, node: dict) -> None:
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                self._operators[metric["accumulatorId"]] = node["simpleString"]
        for child in node["children"]:
            self._note(child)
