"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidepool.session import work_root


#: Whether Spark removes the shuffle files of a query once it has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_small(spark) -> None:
    """Let Spark hand 1,000 rows at a time to Python, where the session has no setting of its own.

    Texts are long, and Spark's 10,000 rows can take up hundreds of megabytes
    in each task, in Spark and in Python.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")


def new_folder(spark, name: str) -> str:
    """The path of a folder not used before; whoever writes to it creates it."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def dropped_shuffles(spark):
    """Let Spark remove the shuffle files of each query within once it has ended."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    What follows neither repeats the work nor depends on the executors that
    did it, so their shuffle files go as soon as the table is written.
    """
    path = new_folder(df.sparkSession, name)
    with dropped_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
