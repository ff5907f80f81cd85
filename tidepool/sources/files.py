"""Landed text files and folder sinks.

``read_lines`` keeps the arrival order of lines as data: the file path, the
position of the file split and a scan-time id, which together sort lines in
file and line order.  ``write_text`` renders rows to a text folder; in
streaming it is a file sink whose commit log hides unfinished batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``.

    Columns: ``file_name``, ``split_start``, ``line_seq`` (increasing within a
    split in line order) and ``value``.  Sort by the first three for file
    and line order; never rely on row order.
    """
    raw = spark.read.text(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("split_start"),
                      F.monotonically_increasing_id().alias("line_seq"),
                      F.col("value"))


def stream_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in folder ``path``, as a stream.

    Files are taken oldest first; ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.load(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), "value")


def write_text(df: DataFrame, path: str, line: Column | str | None = None, checkpoint: str | None = None,
               mode: str = "overwrite"):
    """Write one rendered line per row to a text folder.

    ``line`` renders a row (default: the single string column).  A streaming
    input is written by a file sink with ``checkpoint``; the returned query
    is already started.
    """
    out = df.select((F.col(line) if isinstance(line, str) else line).alias("value")) \
        if line is not None else df
    if df.isStreaming:
        return (out.writeStream.format("text").option("path", path)
                   .option("checkpointLocation", checkpoint).start())
    out.write.mode(mode).text(path)
    return None


def new_folder(folder: str, name: str) -> str:
    """The path of a folder in ``folder`` that was not used before."""
    return f"{folder}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a parquet table and read it back.

    Used where one result feeds several outputs, so the plan is not run
    twice and the lineage stops at a table in the shared work folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
