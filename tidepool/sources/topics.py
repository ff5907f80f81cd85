"""Message-topic envelopes: reading, decoding, de-duplicating, writing.

A topic record is the envelope Spark's Kafka source produces: ``topic,
partition, offset, key (binary), value (binary), timestamp,
timestamp_type``.  The same shape lands as parquet for replay and tests, so
every job takes either a live topic stream or a landed table.

Topics deliver at least once: a record may arrive twice, identical in every
column.  ``(topic, partition, offset)`` identifies it, so de-duplication is a
keyed ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]


def read_topics(spark: SparkSession, servers: str, topics, starting_offsets: str = "earliest",
                min_records: int | None = None, max_trigger_delay: str | None = None,
                streaming: bool = True, **options: str) -> DataFrame:
    """Subscribe to one or several topics (needs Spark's Kafka connector).

    Offsets live in the stream's checkpoint, not in a consumer group, so an
    offset-reset policy maps to ``starting_offsets``.  ``min_records`` waits
    for that many new records per micro-batch (up to ``max_trigger_delay``).
    Extra ``options`` pass through, e.g. ``kafka.security.protocol``.
    """
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                    .option("subscribe", topic_list).option("startingOffsets", starting_offsets))
    if min_records and streaming:
        reader = reader.option("minOffsetsPerTrigger", min_records)
        if max_trigger_delay:
            reader = reader.option("maxTriggerDelay", max_trigger_delay)
    for key, value in options.items():
        reader = reader.option(key, value)
    out = reader.load()
    return out.withColumnRenamed("timestampType", "timestamp_type")


def decode_records(df: DataFrame, keep_binary: bool = False) -> DataFrame:
    """Envelope with key and value decoded from UTF-8 to text (null stays null)."""
    cols = ["topic", "partition", "offset",
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "timestamp", "timestamp_type"]
    if keep_binary:
        cols.append(F.col("value").alias("value_bytes"))
    return df.select(*cols)


def distinct_records(df: DataFrame) -> DataFrame:
    """Each record once per ``(topic, partition, offset)``.

    A redelivered record is a copy, identical in every column, so in batch
    the whole envelope is de-duplicated: a hash aggregate on the row, with
    no per-column "first" buffers to sort.  In streaming the ids of all
    records are kept as state, without a watermark: one would also discard
    records that arrive late for the first time.
    """
    return df.dropDuplicates(RECORD_ID) if df.isStreaming else df.distinct()


def committed_records(log: DataFrame) -> DataFrame:
    """The records of committed transactions, each transaction whole across its partitions.

    ``log`` holds the raw records of transactional topics: envelopes with the
    id of the ``transaction`` that wrote them, a new one for every try.  A try
    ends with a marker in each of its partitions, whose ``control`` is
    ``commit`` or ``abort`` (null in records); the value of a commit marker
    tells how many partitions the try wrote to.  Tries that were aborted, are
    still open or whose commit has not reached all of their partitions are
    left out, and so are the markers.  Records without a transaction stay.
    A record or marker delivered twice counts once.
    """
    log = distinct_records(log)
    commits = log.where("control = 'commit'").groupBy("transaction").agg(
        F.count_distinct("topic", "partition").alias("reached"), F.max(F.col("value").cast("string").try_cast("long")).alias("wanted"))
    whole = commits.where(F.col("reached") == F.col("wanted")).select("transaction")
    records = log.where("control is null")
    inside = records.join(whole, "transaction", "left_semi").select(records.columns)
    return inside.unionByName(records.where("transaction is null"))


def of_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.where(F.col("topic") == F.lit(topic))


def write_topic(df: DataFrame, topic: str, value, key=None, servers: str | None = None,
                path: str | None = None, checkpoint: str | None = None, **options: str):
    """Publish ``value`` (and ``key``) to ``topic``.

    With ``servers`` the Kafka sink is used (at least once; pass
    ``kafka.enable.idempotence`` to absorb producer retries).  Otherwise the
    records land as parquet envelopes under ``path``; a streaming file sink
    commits each micro-batch exactly once.  The columns ``partition``,
    ``offset``, ``event_ms`` and ``timestamp``, when present, travel along in
    the landed form.  For a streaming input the configured (not yet started)
    ``DataStreamWriter`` is returned; a batch input is written at once.
    """
    key_col = (F.col(key) if isinstance(key, str) else key) if key is not None else F.lit(None)
    val_col = F.col(value) if isinstance(value, str) else value
    out = df.select(F.lit(topic).alias("topic"), key_col.cast("string").alias("key"),
                    val_col.cast("string").alias("value"),
                    *[c for c in df.columns if c in ("partition", "offset", "event_ms", "timestamp")])
    if servers:
        out = out.select("topic", "key", "value")
        writer = (out.writeStream.option("checkpointLocation", checkpoint)
                  if df.isStreaming else out.write)
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers)
        for k, v in options.items():
            writer = writer.option(k, v)
        if df.isStreaming:
            return writer
        writer.save()
        return None
    if df.isStreaming:
        return (out.writeStream.format("parquet").option("path", path)
                   .option("checkpointLocation", checkpoint))
    out.write.mode("append").parquet(path)
    return None
