"""How long a stream's triggers take: a listener that stores one row for each."""

from __future__ import annotations

from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from motionlens.streaming.sources import write_batch

TRIGGER_SCHEMA = "started timestamp, input_rows long, users long, processing_ms long, total_ms long, on_time boolean"


class TriggerReport(StreamingQueryListener):
    """Stores one row per trigger of the stream named ``name`` at ``out``: when
    it started, the rows it read, the users whose window it updated, the time
    its batch and the whole trigger took, and whether that fits ``trigger_ms``.

    A trigger that runs again after a failure replaces its row.  Add the report
    to ``spark.streams`` before the stream starts; ``finished`` is set once
    everything up to the stream's end is stored.
    """

    def __init__(self, spark: SparkSession, name: str, out: str, trigger_ms: int = 5000):
        self.spark, self.name, self.out, self.trigger_ms = spark, name, out, trigger_ms
        self.stream, self.finished = None, Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.stream = event.id

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.name:
            return
        users = sum(state.numRowsUpdated for state in progress.stateOperators)
        total = progress.durationMs.get("triggerExecution", progress.batchDuration)
        started = datetime.fromisoformat(progress.timestamp)
        row = (started, progress.numInputRows, users, progress.durationMs.get("addBatch", 0), total, total <= self.trigger_ms)
        write_batch(self.spark.createDataFrame([row], TRIGGER_SCHEMA).coalesce(1), self.out, progress.batchId)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.id == self.stream:
            self.finished.set()


def trigger_report(spark: SparkSession, out: str) -> DataFrame:
    """The stored rows, one per ``batch_id``."""
    return spark.read.schema(f"{TRIGGER_SCHEMA}, batch_id long").parquet(out)
