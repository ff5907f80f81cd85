"""Message topics: decoding, delivery audits, event-time extraction, relays.

Input: landed topic envelopes ``topic_records`` (the shape of Spark's Kafka
source).  Records can be delivered twice; unless a job reports duplicates it
counts each ``(topic, partition, offset)`` once.  Streaming jobs read the
landing folder as a stream and write through checkpointed file sinks, so a
stopped job resumes where it left off; with a broker they would read
``read_topics`` instead and write ``write_topic(..., servers=...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_message_time
from tidepool.functions.text import prefix_values, suffix_values
from tidepool.functions.timecols import epoch_ms, from_ms
from tidepool.operators.eventtime import partition_watermarks as partition_progress
from tidepool.operators.prefix import bucket_of, even_width, with_earlier_buckets, with_previous
from tidepool.operators.sketches import approx_quantiles
from tidepool.operators.windows import window_reduce
from tidepool.session import job_folder, run_folder
from tidepool.sources.files import materialize
from tidepool.sources.tables import read_table, stream_table
from tidepool.sources.topics import committed_records, decode_records, distinct_records, of_topic, write_topic
from tidepool.streaming.delivery import BufferedLoad, publish_in_batches
from tidepool.streaming.runner import (END_OF_INPUT_TIME, close_input, input_ends, marker_stream,
                                       run_available, sink_writer, throughput, write_metrics)

CLOCK = "clock.messages"
LEDGER = "ledger.counters"
HEARTBEATS = "app.heartbeats"
# Width of the broker-time buckets used to find each node's previous beat.
BEAT_BUCKET_MS = 3_600_000


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def _decoded(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    df = _records(spark, base_dir)
    if topic:
        df = of_topic(df, topic)
    return decode_records(distinct_records(df))


def decode_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed envelope with key and value as text, repeats included."""
    return decode_records(_records(spark, base_dir))


DECODE_TOPIC_RECORDS_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp",
       timestamp_type
FROM topic_records
"""


def topic_duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records landed more than once, with the number of copies."""
    counts = _records(spark, base_dir).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


TOPIC_DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM topic_records
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def topic_throughput_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and minute of broker time: records, value bytes, null values."""
    df = distinct_records(_records(spark, base_dir))
    return window_reduce(df, "topic", "timestamp", 60_000,
                         F.count(F.lit(1)).alias("records"),
                         F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint")
                         .alias("value_bytes"),
                         F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
                         with_end=False)


# One row per record (topic, partition, offset), whatever the repeats.
DISTINCT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
"""

TOPIC_THROUGHPUT_PER_MINUTE_SQL = f"""
SELECT topic, to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 60000000) / 1000000)
         AS window_start,
       count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ({DISTINCT_RECORDS_SQL}) GROUP BY topic, epoch_us("timestamp") - epoch_us("timestamp") % 60000000
"""


def message_times(records: DataFrame) -> DataFrame:
    """Timed messages with ``message``, ``event_ms``, ``ok`` and ``reason``."""
    p = parse_message_time("value")
    return p.select(records, "partition", "offset", "timestamp", F.col("value").alias("message"),
                    with_reason=True)


def extract_message_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each timed message with the event time embedded after its first comma."""
    return message_times(_decoded(spark, base_dir, CLOCK)).select(
        "partition", "offset", "message", "event_ms", "ok")


# Timed messages in DuckDB: the text after the first comma (or the whole
# message) must be a signed 64-bit integer.
MESSAGE_TIMES_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS message FROM ({DISTINCT_RECORDS_SQL})
  WHERE topic = '{CLOCK}'),
t AS (SELECT *, CASE WHEN strpos(message, ',') > 0 THEN substr(message, strpos(message, ',') + 1)
                     ELSE message END AS tail FROM m)
SELECT "partition", "offset", "timestamp", message,
       CASE WHEN regexp_full_match(tail, '[+-]?[0-9]+') THEN TRY_CAST(tail AS BIGINT) END AS event_ms
FROM t
"""

EXTRACT_MESSAGE_TIMES_SQL = f"""
SELECT "partition", "offset", message, event_ms, event_ms IS NOT NULL AS ok FROM ({MESSAGE_TIMES_SQL})
"""


def _latencies(spark: SparkSession, base_dir: str) -> DataFrame:
    times = message_times(_decoded(spark, base_dir, CLOCK)).where("ok")
    return times.withColumn("latency_ms", epoch_ms("timestamp") - F.col("event_ms"))


def message_latency_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of broker time: delay of timed messages (min, max, mean)."""
    lat = F.col("latency_ms")
    return window_reduce(_latencies(spark, base_dir), [], "timestamp", 60_000,
                         F.count(F.lit(1)).alias("messages"), F.min(lat).alias("min_latency_ms"),
                         F.max(lat).alias("max_latency_ms"), F.avg(lat).alias("avg_latency_ms"),
                         with_end=False)


MESSAGE_LATENCY_PER_MINUTE_SQL = f"""
WITH l AS (SELECT "timestamp", epoch_ms("timestamp") - event_ms AS latency_ms
           FROM ({MESSAGE_TIMES_SQL}) WHERE event_ms IS NOT NULL)
SELECT to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 60000000) / 1000000) AS window_start,
       count(*) AS messages, min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
       avg(latency_ms) AS avg_latency_ms
FROM l GROUP BY epoch_us("timestamp") - epoch_us("timestamp") % 60000000
"""


def approx_message_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of broker time: messages and estimated p50 / p99 delay."""
    out = window_reduce(_latencies(spark, base_dir), [], "timestamp", 60_000,
                        F.count(F.lit(1)).alias("messages"),
                        approx_quantiles("latency_ms", [0.5, 0.99]).alias("_q"), with_end=False)
    return out.select("window_start", "messages", F.col("_q")[0].alias("p50_latency_ms"),
                      F.col("_q")[1].alias("p99_latency_ms"))


def partition_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition of timed messages: last / highest event time, watermark, lag."""
    times = message_times(_decoded(spark, base_dir, CLOCK)).where("ok")
    out = partition_progress(times, "partition", "event_ms", "offset")
    return out.select("partition", "messages", "last_event_ms", "max_event_ms", "watermark_ms",
                      "lag_ms", "source_watermark_ms")


PARTITION_WATERMARKS_SQL = f"""
WITH p AS (
  SELECT "partition", count(*) AS messages, arg_max(event_ms, "offset") AS last_event_ms,
         max(event_ms) AS max_event_ms
  FROM ({MESSAGE_TIMES_SQL}) WHERE event_ms IS NOT NULL GROUP BY "partition")
SELECT "partition", messages, last_event_ms, max_event_ms, max_event_ms - 1 AS watermark_ms,
       (SELECT max(max_event_ms) FROM p) - max_event_ms AS lag_ms,
       (SELECT min(max_event_ms) FROM p) - 1 AS source_watermark_ms
FROM p
"""


def partition_lag_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition of timed messages and minute of broker time: event-time lag.

    For each minute, every partition's highest embedded event time is
    compared with the most advanced partition of that minute; a partition
    that keeps trailing is stalled or backlogged.  The cross-partition step
    runs per minute over one row per partition.
    """
    times = message_times(_decoded(spark, base_dir, CLOCK)).where("ok")
    per = window_reduce(times, "partition", "timestamp", 60_000,
                        F.count(F.lit(1)).alias("messages"),
                        F.max("event_ms").alias("max_event_ms"), with_end=False)
    minute = Window.partitionBy("window_start")
    return per.withColumn("lag_ms", F.max("max_event_ms").over(minute) - F.col("max_event_ms")) \
        .select("partition", "window_start", "messages", "max_event_ms", "lag_ms")


PARTITION_LAG_PER_MINUTE_SQL = f"""
WITH p AS (
  SELECT "partition", epoch_us("timestamp") - epoch_us("timestamp") % 60000000 AS w,
         count(*) AS messages, max(event_ms) AS max_event_ms
  FROM ({MESSAGE_TIMES_SQL}) WHERE event_ms IS NOT NULL GROUP BY 1, 2)
SELECT "partition", to_timestamp(w / 1000000) AS window_start, messages, max_event_ms,
       max(max_event_ms) OVER (PARTITION BY w) - max_event_ms AS lag_ms
FROM p
"""


def heartbeat_gaps(spark: SparkSession, base_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Consecutive heartbeats of a node more than ``gap_ms`` apart.

    A node's beats are ordered by ``(timestamp, partition, offset)``; the
    previous beat is found within hourly buckets of broker time, and for a
    bucket's first beat in the node's nearest earlier bucket.
    """
    beats = _decoded(spark, base_dir, HEARTBEATS).where(F.col("key").isNotNull()).select(
        F.col("key").alias("node"), "partition", "offset", "timestamp")
    bucket = F.floor(epoch_ms("timestamp") / F.lit(BEAT_BUCKET_MS))
    pairs = with_previous(beats, "node", ["timestamp", "partition", "offset"], bucket, ["timestamp"])
    pairs = pairs.where(F.col("previous_timestamp").isNotNull()).select(
        "node", "partition", "offset", F.col("previous_timestamp").alias("previous_ts"),
        F.col("timestamp").alias("ts"),
        (epoch_ms("timestamp") - epoch_ms("previous_timestamp")).alias("gap_ms"))
    return pairs.where(F.col("gap_ms") > gap_ms)


def heartbeat_gap_summary(spark: SparkSession, base_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Per node: heartbeats, silences longer than ``gap_ms`` and the longest one.

    A health view of the heartbeat log: nodes with many or long silences are
    the ones to look at.  Nodes whose beats never pause that long have zero
    silences and a null longest silence.
    """
    beats = _decoded(spark, base_dir, HEARTBEATS).where(F.col("key").isNotNull()).select(
        F.col("key").alias("node"), "partition", "offset", "timestamp")
    bucket = F.floor(epoch_ms("timestamp") / F.lit(BEAT_BUCKET_MS))
    pairs = with_previous(beats, "node", ["timestamp", "partition", "offset"], bucket, ["timestamp"])
    gap = epoch_ms("timestamp") - epoch_ms("previous_timestamp")
    silent = gap > F.lit(gap_ms)
    return pairs.groupBy("node").agg(
        F.count(F.lit(1)).alias("beats"),
        F.count(F.when(silent, F.lit(1))).alias("silences"),
        F.max(F.when(silent, gap)).alias("longest_silence_ms"))


HEARTBEAT_GAP_SUMMARY_SQL = f"""
WITH b AS (SELECT decode(key) AS node, "partition", "offset", "timestamp" AS ts
           FROM ({DISTINCT_RECORDS_SQL}) WHERE topic = '{HEARTBEATS}' AND key IS NOT NULL),
p AS (SELECT *, epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY node ORDER BY ts, "partition", "offset"))
                AS gap FROM b)
SELECT node, count(*) AS beats, count(*) FILTER (WHERE gap > 10000) AS silences,
       max(gap) FILTER (WHERE gap > 10000) AS longest_silence_ms
FROM p GROUP BY node
"""


HEARTBEAT_GAPS_SQL = f"""
WITH b AS (SELECT decode(key) AS node, "partition", "offset", "timestamp" AS ts
           FROM ({DISTINCT_RECORDS_SQL}) WHERE topic = '{HEARTBEATS}' AND key IS NOT NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY node ORDER BY ts, "partition", "offset") AS previous_ts FROM b)
SELECT node, "partition", "offset", previous_ts, ts, epoch_ms(ts) - epoch_ms(previous_ts) AS gap_ms
FROM p WHERE epoch_ms(ts) - epoch_ms(previous_ts) > 10000
"""


def cluster_health_timeline(spark: SparkSession, base_dir: str, alive_ms: int = 10_000) -> DataFrame:
    """Every moment at which nodes came up or fell silent, and how many are alive from then on.

    A heartbeat keeps its node alive for ``alive_ms``.  The timeline ends with
    the last heartbeat of any node.
    """
    run = run_folder(spark, "cluster_health_timeline")
    beats = _decoded(spark, base_dir, HEARTBEATS).where("key is not null").select(
        F.col("key").alias("node"), F.unix_micros("timestamp").alias("us")).distinct()
    beats = materialize(beats, f"{run}/beats")
    alive_us = alive_ms * 1000
    pairs = with_previous(beats, "node", "us", bucket_of(F.col("us"), BEAT_BUCKET_MS * 1000), "us")
    end = F.lit(beats.agg(F.max("us")).first()[0]).cast("bigint")
    up, down = F.lit(1).alias("came_up"), F.lit(1).alias("fell_silent")
    came = pairs.where(F.coalesce(F.col("us") - F.col("previous_us") > alive_us, F.lit(True)))
    lasts = beats.groupBy("node").agg((F.max("us") + alive_us).alias("us")).where(F.col("us") <= end)
    changes = (came.select("us", up)
               .unionByName(came.where("previous_us is not null").select((F.col("previous_us") + alive_us).alias("us"), down), allowMissingColumns=True)
               .unionByName(lasts.select("us", down), allowMissingColumns=True))
    moments = materialize(changes.groupBy("us").agg(F.count("came_up").alias("came_up"), F.count("fell_silent").alias("fell_silent")), f"{run}/moments")
    change = F.col("came_up") - F.col("fell_silent")
    rows = moments.withColumn("_b", bucket_of(F.col("us"), even_width(moments, "us", 100_000)))
    rows = with_earlier_buckets(rows, None, "_b", [("_before", "sum", F.sum(change))])
    upto = Window.partitionBy("_b").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(F.timestamp_micros("us").alias("at"), "came_up", "fell_silent",
                       (F.sum(change).over(upto) + F.coalesce("_before", F.lit(0))).alias("live_nodes"))


CLUSTER_HEALTH_TIMELINE_SQL = f"""
WITH b AS (SELECT decode(key) AS node, "timestamp" AS ts FROM ({DISTINCT_RECORDS_SQL}) WHERE topic = '{HEARTBEATS}' AND key IS NOT NULL),
p AS (SELECT *, lag(ts) OVER w AS earlier, lead(ts) OVER w AS later FROM b WINDOW w AS (PARTITION BY node ORDER BY ts)),
c AS (SELECT ts AS "at", 1 AS up, 0 AS down FROM p WHERE earlier IS NULL OR ts > earlier + INTERVAL 10 SECOND
      UNION ALL SELECT ts + INTERVAL 10 SECOND, 0, 1 FROM p WHERE later IS NULL OR later > ts + INTERVAL 10 SECOND)
SELECT "at", sum(up)::BIGINT AS came_up, sum(down)::BIGINT AS fell_silent, (sum(sum(up) - sum(down)) OVER (ORDER BY "at"))::BIGINT AS live_nodes
FROM c WHERE "at" <= (SELECT max(ts) FROM b) GROUP BY "at"
"""


# Streaming jobs over the landed topic.

def _topic_stream(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    df = stream_table(spark, base_dir, "topic_records")
    if topic:
        df = of_topic(df, topic)
    return df


def prefix_relay(spark: SparkSession, base_dir: str, prefix: str = "PREFIX:") -> DataFrame:
    """Stream timed messages to another topic, prefixed, with their event time.

    Messages whose embedded time does not parse are set aside in their own
    sink.  The event time travels with each relayed record; no record is
    dropped for being late.  Returns the relayed records.
    """
    run = job_folder(spark, "prefix_relay")
    times = message_times(decode_records(distinct_records(_topic_stream(spark, base_dir, CLOCK))))
    relayed = times.where("ok").select("partition", "offset",
                                       prefix_values("message", prefix).alias("value"),
                                       "event_ms", from_ms("event_ms").alias("event_time"))
    failed = times.where(~F.col("ok")).select("partition", "offset", "timestamp", "message", "reason")
    run_available(write_topic(relayed, "clock.prefixed", "value", path=f"{run}/topic",
                              checkpoint=f"{run}/checkpoint"))
    run_available(sink_writer(failed, f"{run}/failed", f"{run}/failed_checkpoint"))
    return spark.read.parquet(f"{run}/topic").select("partition", "offset", "value", "event_ms")


PREFIX_RELAY_SQL = f"""
SELECT "partition", "offset", 'PREFIX:' || message AS value, event_ms
FROM ({MESSAGE_TIMES_SQL}) WHERE event_ms IS NOT NULL
"""


def suffix_relay(spark: SparkSession, base_dir: str, suffix: str = "!!!") -> DataFrame:
    """Stream a keyed topic to another topic with ``suffix`` appended to each value."""
    run = job_folder(spark, "suffix_relay")
    records = decode_records(distinct_records(_topic_stream(spark, base_dir, LEDGER)))
    out = records.select("partition", "offset", "key",
                         suffix_values("value", suffix).alias("value"))
    run_available(write_topic(out, "ledger.suffixed", "value", key="key", path=f"{run}/topic",
                              checkpoint=f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/topic").select("partition", "offset", "key", "value")


SUFFIX_RELAY_SQL = f"""
SELECT "partition", "offset", decode(key) AS key, coalesce(decode(value), 'null') || '!!!' AS value
FROM ({DISTINCT_RECORDS_SQL}) WHERE topic = '{LEDGER}'
"""


def heartbeat_listener(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream heartbeats into an append-only log table."""
    run = job_folder(spark, "heartbeat_listener")
    beats = decode_records(distinct_records(_topic_stream(spark, base_dir, HEARTBEATS)))
    log = beats.select("partition", "offset", F.col("key").alias("node"), "value", "timestamp")
    run_available(sink_writer(log, f"{run}/log", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/log")


HEARTBEAT_LISTENER_SQL = f"""
SELECT "partition", "offset", decode(key) AS node, decode(value) AS value, "timestamp"
FROM ({DISTINCT_RECORDS_SQL}) WHERE topic = '{HEARTBEATS}'
"""


def transactional_publish(spark: SparkSession, base_dir: str, batch_size: int = 100) -> DataFrame:
    """Publish counter records in all-or-nothing batches of ``batch_size``.

    Records are held back until their batch (``batch_size`` consecutive
    offsets of a partition) is complete and then written in one sink commit;
    a failed micro-batch is re-run whole and replaces its own output.  At the
    end of input the short trailing batches are released.
    """
    run = job_folder(spark, "transactional_publish")
    stream = _topic_stream(spark, base_dir, LEDGER)
    schema = stream.schema
    # Only the end-of-input record moves the watermark past any record's time.
    source = stream.unionByName(marker_stream(spark, f"{run}/end", schema)).withWatermark("timestamp", "36500 days")
    records = decode_records(distinct_records(source)).select(
        "partition", "offset", "key", "value", "timestamp")
    held = publish_in_batches(records, batch_size)
    writer = sink_writer(held, f"{run}/published", f"{run}/checkpoint")
    run_available(writer)
    close_input(spark, f"{run}/end", schema, ("", -1, -1, None, None, END_OF_INPUT_TIME, 0))
    run_available(writer)
    return spark.read.parquet(f"{run}/published").where(F.col("partition") >= 0).select(
        "partition", "offset", "key", "value")


TRANSACTIONAL_PUBLISH_SQL = f"""
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM ({DISTINCT_RECORDS_SQL}) WHERE topic = '{LEDGER}'
"""


def buffered_batch_load(spark: SparkSession, base_dir: str, min_records: int = 200) -> DataFrame:
    """Resumable load of all topics into one table, each record once.

    Records are buffered durably and loaded into the table only when at least
    ``min_records`` new ones have accumulated (the final load may be
    smaller); read positions are committed after the load is written, so a
    restart resumes after the last committed micro-batch with nothing lost
    or loaded twice.  With a broker source, ``read_topics(...,
    min_records=...)`` also makes Spark wait for that many new records.
    """
    run = job_folder(spark, "buffered_batch_load")
    records = decode_records(distinct_records(_topic_stream(spark, base_dir))).select(
        "topic", "partition", "offset", "key", "value", "timestamp")
    loader = BufferedLoad(spark, f"{run}/load", min_records)
    query = run_available(records.writeStream.foreachBatch(loader)
                          .option("checkpointLocation", f"{run}/checkpoint"))
    if input_ends(spark):
        loader.finish()
    write_metrics(spark, f"{run}/metrics", {**throughput([query]), "min_records": min_records})
    return loader.table()


BUFFERED_BATCH_LOAD_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM ({DISTINCT_RECORDS_SQL})
"""


def read_committed_batches(log: DataFrame) -> DataFrame:
    """What readers may see of a transactional topic: whole committed transactions, as text.

    ``log`` is described at ``committed_records``.
    """
    committed = committed_records(log)
    return committed.select("topic", "partition", "offset", "transaction", F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"), "timestamp")
