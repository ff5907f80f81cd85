"""Sliding sums and sessions of a stream, each written once, when it closes.

What is still open lies in a table of committed batches, not in the memory of
the executors, and each micro-batch is worked on as a batch query.  So a
micro-batch may hold everything that has landed, with far more windows or
sessions than fit in memory.

The watermark is the newest event time so far less the ``lateness``.  What
would belong to a window or session that it has passed is late and not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timecols import epoch_us
from tidepool.operators.windows import session_totals, sliding_sum
from tidepool.sources.batches import CommittedBatches
from tidepool.streaming.delivery import interval_ms


class _Closing:
    """``foreachBatch`` writer of (key, value, ts) rows; ``records`` counts those that it was given."""

    def __init__(self, spark: SparkSession, path: str, lateness: str):
        self.open = CommittedBatches(spark, f"{path.rstrip('/')}/open")
        self.lateness_us = interval_ms(lateness) * 1000
        self.records = 0

    def _watermarks(self, batch: DataFrame, kept: DataFrame | None, newest: str) -> tuple[int | None, int]:
        """The watermark before and after ``batch``.  What is ``kept`` open always has the newest time of earlier batches."""
        before = None if kept is None else kept.agg(F.max(epoch_us(newest))).first()[0]
        records, last = batch.agg(F.count(F.lit(1)), F.max(epoch_us("ts"))).first()
        self.records += records
        times = [us - self.lateness_us for us in (before, last) if us is not None]
        return (None if before is None else before - self.lateness_us), max(times, default=0)


class ClosingSlidingSums(_Closing):
    """Sums of ``value`` per key over sliding windows."""

    def __init__(self, spark: SparkSession, path: str, lateness: str, size_ms: int, slide_ms: int):
        super().__init__(spark, path, lateness)
        self.sums = CommittedBatches(spark, f"{path.rstrip('/')}/sums")
        self.size_ms, self.slide_ms = size_ms, slide_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kept = self.open.before(batch_id)
        before, after = self._watermarks(batch, kept, "ts")
        rows = batch.select("key", "value", "ts")
        rows = rows if kept is None else rows.unionByName(kept)
        end = epoch_us("window_end")
        closed = end <= after if before is None else (end > before) & (end <= after)
        self.open.write(rows.where(epoch_us("ts") > after - self.size_ms * 1000), batch_id)
        self.sums.write(sliding_sum(rows, "key", "value", "ts", self.size_ms, self.slide_ms).where(closed), batch_id)

    def table(self) -> DataFrame:
        return self.sums.read().drop("batch")


class ClosingSessions(_Closing):
    """Sessions of a key's rows at most ``gap_ms`` apart, with the sum of ``value``."""

    def __init__(self, spark: SparkSession, path: str, lateness: str, gap_ms: int, bucket_ms: int = 60_000):
        super().__init__(spark, path, lateness)
        self.gap_ms, self.bucket_ms = gap_ms, bucket_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        gap_us = self.gap_ms * 1000
        kept = self.open.before(batch_id)
        kept = kept if kept is None else kept.where(~F.col("closed"))
        before, after = self._watermarks(batch, kept, "last_ts")
        rows = batch.select("key", "value", "ts", F.col("ts").alias("last_ts"), F.lit(1).cast("bigint").alias("records"))
        if before is not None:
            rows = rows.where(epoch_us("ts") + gap_us > before).unionByName(
                kept.select("key", F.col("total").alias("value"), F.col("first_ts").alias("ts"), "last_ts", "records"))
        sessions = session_totals(rows, "key", "ts", "value", self.gap_ms, self.bucket_ms, last="last_ts", records="records")
        # No row that is still in time is within the gap of a closed session.
        closed: Column = epoch_us("last_ts") + 2 * gap_us <= after
        self.open.write(sessions.withColumn("closed", closed), batch_id)

    def table(self) -> DataFrame:
        return self.open.read().where("closed").drop("batch", "closed")
