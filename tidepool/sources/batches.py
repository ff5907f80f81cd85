"""Tables written in whole batches, of which readers see only finished ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommittedBatches:
    """A table at ``path`` that grows by numbered batches.

    The rows of a batch go to a folder of their own; the batch counts once its
    marker is written after them.  If a write fails in between, a retry writes
    a new folder and readers never see the old one.  A batch that counts
    already is not written again, so a stream may replay it.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self._mark([])

    def _mark(self, markers: list) -> None:
        self.spark.createDataFrame(markers, "batch long, attempt string").coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/committed")

    def _committed(self) -> DataFrame:
        return self.spark.read.schema("batch long, attempt string").parquet(f"{self.path}/committed")

    def last(self) -> int:
        """Number of the last finished batch; -1 without any."""
        return self._committed().agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows of the last finished batch before ``batch_id``, if there is one."""
        last = self._committed().where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        return None if last is None else self.read().where(F.col("batch") == last).drop("batch")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self._committed().where(F.col("batch") == batch_id).isEmpty():
            attempt = f"try-{uuid.uuid4().hex}"
            rows.write.format(self.fmt).save(f"{self.path}/rows/batch={batch_id}/attempt={attempt}")
            self._mark([(batch_id, attempt)])

    def read(self) -> DataFrame:
        """Rows of all finished batches, with their ``batch``."""
        rows = self.spark.read.format(self.fmt).load(f"{self.path}/rows")
        return rows.join(self._committed(), ["batch", "attempt"], "left_semi").drop("attempt")
