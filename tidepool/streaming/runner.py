"""Running stream jobs over landed inputs: bounded runs, end of input, metrics.

A job reads a landing folder as a stream, writes through a checkpointed
sink, and can be stopped and started again: Spark resumes from the offsets
and state in the checkpoint, so nothing is lost or written twice.

``run_available`` processes everything that has landed and returns
(``availableNow`` trigger).  Windows and sessions close when the watermark
passes them, and an input that simply stops never moves the watermark again;
``close_input`` lands an end-of-input record whose event time lies far in the
future, so the next run closes every open window.  The end record's own
window never closes, so it never reaches the output and nothing has to be
filtered inside the stream (a filter there would also cancel the flush).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Event time of the end-of-input record: far beyond any real event, yet inside
# the range every engine component (pandas included) can represent.
END_OF_INPUT_TIME = dt.datetime(2200, 1, 1)
END_OF_INPUT = "tidepool.stream.endOfInput"


def input_ends(spark: SparkSession) -> bool:
    """Whether all input has landed, so that open windows and short batches are finished.

    Set ``tidepool.stream.endOfInput`` to false as long as more files may
    land; whatever lands after the end is late.
    """
    return spark.conf.get(END_OF_INPUT, "true").lower() == "true"


def marker_stream(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Stream of end-of-input records landed in ``folder`` (initially empty)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def close_input(spark: SparkSession, folder: str, schema: T.StructType, row: tuple) -> None:
    """Land one end-of-input record (a row of ``schema``) in ``folder``.

    Does nothing while the session says that more input will land.
    """
    if not input_ends(spark):
        return
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)


def run_available(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` (a configured DataStreamWriter) on all landed input and wait.

    Raises the stream's error if it failed.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish")
    if query.exception() is not None:
        raise query.exception()
    return query


def sink_writer(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                fmt: str = "parquet", name: str | None = None):
    """A file sink with a checkpoint: exactly-once output across restarts."""
    writer = (df.writeStream.format(fmt).outputMode(mode).option("path", path)
                .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer


def throughput(queries: list[StreamingQuery], rows: int | None = None) -> dict:
    """Rows and rows per second over the given finished runs.

    Pass ``rows`` if a micro-batch is read more than once: Spark counts them each time.
    """
    read, seconds = 0, 0.0
    for q in queries:
        for p in q.recentProgress:
            read += p.get("numInputRows", 0) or 0
            seconds += (p.get("durationMs", {}).get("triggerExecution", 0) or 0) / 1000.0
    rows = read if rows is None else rows
    return {"rows": rows, "seconds": seconds,
            "rows_per_second": (rows / seconds) if seconds else None}


def write_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Add the figures of one run, a line of JSON, to the folder ``path``."""
    spark.createDataFrame([(json.dumps(metrics),)], "value string") \
        .coalesce(1).write.mode("append").text(path)
