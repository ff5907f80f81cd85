"""Declared schemas of the landed inputs and loaders for them.

Inputs are read with their declared schema so that a stream over a landing
folder and a batch read of the same folder see identical columns.  Each table
lives as ``<base>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS = {
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "word_tallies": T.StructType([
        T.StructField("tally_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("frequency", T.LongType()),
    ]),
    "telemetry_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "tick_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "topic_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]),
    "order_table": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("order_price", T.IntegerType()),
    ]),
    "grade_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "salary_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "load_records": T.StructType([
        T.StructField("key", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]),
}


# Session setting that bounds every landed-table stream's micro-batches.
FILES_PER_TRIGGER = "tidepool.stream.maxFilesPerTrigger"
DEFAULT_FILES_PER_TRIGGER = 1000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of landed parquet files.

    A folder ``<name>.parquet`` is watched as a landing folder; a single
    ``<name>.parquet`` file is picked out of ``base_dir`` by a file-name
    filter.  ``max_files_per_trigger`` bounds each micro-batch; when not
    given, the session setting ``tidepool.stream.maxFilesPerTrigger`` applies
    (1000 files unless set).
    """
    path = table_path(base_dir, name)
    if max_files_per_trigger is None:
        max_files_per_trigger = int(spark.conf.get(FILES_PER_TRIGGER, str(DEFAULT_FILES_PER_TRIGGER)))
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
