"""Out-of-order socket ticks: parsing, watermark audits, late data, summaries.

``tick_lines(line_id, arrival_ts, value)``: ``line_id`` is the arrival
order; ``value`` normally reads ``key<sep>epoch_seconds``.  The watermark is
assigned before any keying, so it spans all keys: after each parsed line it
is ``max(0, highest event time so far) - 10 s`` (see
``tidepool.operators.eventtime``).  The batch jobs apply that rule exactly;
``streaming_tick_window_summary`` runs the same summary under Spark's own
micro-batch watermark instead.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_tick
from tidepool.functions.timecols import epoch_ms, floor_to, from_ms, ms_text, utc_text
from tidepool.operators.eventtime import mark_late, watermark_trace, with_event_time
from tidepool.operators.prefix import exclusive_over_buckets
from tidepool.session import job_folder, run_folder
from tidepool.sources.files import materialize
from tidepool.sources.tables import SCHEMAS, read_table, stream_table
from tidepool.streaming.runner import (END_OF_INPUT_TIME, close_input, marker_stream,
                                       run_available, sink_writer)

WINDOW_MS = 10_000
DELAY_MS = 10_000


def parsed_ticks(lines: DataFrame) -> DataFrame:
    """Every line with ``key``, ``event_ms``, ``ok`` and ``reason``."""
    p = parse_tick("value")
    return p.select(lines, "line_id", "value", with_reason=True)


def ticks_of(lines: DataFrame) -> DataFrame:
    """Parsed lines only: ``line_id, key, event_ms``."""
    return parsed_ticks(lines).where("ok").select("line_id", "key", "event_ms")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tick_lines")


def _stored_ticks(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Parsed ticks written once, for jobs that read them in several branches."""
    return materialize(ticks_of(_lines(spark, base_dir)), f"{run_folder(spark, job)}/ticks")


def parse_tick_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every socket line with its key, event time in ms and an ``ok`` flag."""
    return parsed_ticks(_lines(spark, base_dir)).select("line_id", "key", "event_ms", "ok")


# Parsed ticks in DuckDB: split at runs of non-word characters; seconds are
# ASCII digits, and appending three zeros multiplies by 1000 with an
# overflow check.
TICK_PARSE_SQL = r"""
WITH p AS (SELECT line_id, regexp_split_to_array(value, '[^A-Za-z0-9_]+') AS parts FROM tick_lines),
v AS (
  SELECT line_id, parts[1] AS k,
         CASE WHEN regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] || '000' AS BIGINT) END AS ms
  FROM p)
SELECT line_id, CASE WHEN ms IS NOT NULL THEN k END AS key, ms AS event_ms, ms IS NOT NULL AS ok FROM v
"""

PARSE_TICK_LINES_SQL = TICK_PARSE_SQL

TICKS_SQL = f"SELECT line_id, key, event_ms FROM ({TICK_PARSE_SQL}) WHERE ok"


def tick_watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each parsed line: running maximum event time and the watermark."""
    trace = watermark_trace(_stored_ticks(spark, base_dir, "tick_watermark_trace"), "event_ms",
                            "line_id", DELAY_MS)
    return trace.select("line_id", "key", "event_ms", "max_ms", "watermark_ms")


TICK_WATERMARK_TRACE_SQL = f"""
SELECT line_id, key, event_ms, hi AS max_ms, hi - 10000 AS watermark_ms FROM (
  SELECT *, greatest(0, max(event_ms) OVER (ORDER BY line_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS hi
  FROM ({TICKS_SQL}))
"""


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Parsed ticks with ``window_start_ms``, ``watermark_before_ms`` and ``is_late``."""
    return mark_late(ticks, "event_ms", "line_id", WINDOW_MS, DELAY_MS)


def late_tick_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed line, flagged late when its window had closed before it arrived."""
    return late_ticks(_stored_ticks(spark, base_dir, "late_tick_records")).select(
        "line_id", "key", "event_ms", "window_start_ms", "watermark_before_ms", "is_late")


# Late marking in DuckDB: the watermark before a line comes from the lines
# that arrived before it.
LATE_TICKS_SQL = f"""
SELECT line_id, key, event_ms, ws AS window_start_ms, wb AS watermark_before_ms,
       ws + 10000 - 1 <= wb AS is_late
FROM (
  SELECT *, event_ms - ((event_ms % 10000) + 10000) % 10000 AS ws,
         greatest(0, coalesce(max(event_ms) OVER (ORDER BY line_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wb
  FROM ({TICKS_SQL}))
"""

LATE_TICK_RECORDS_SQL = LATE_TICKS_SQL


def late_counts_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10 s event-time window: parsed lines counted on time and dropped as late."""
    late = late_ticks(_stored_ticks(spark, base_dir, "late_counts_per_window"))
    counts = late.groupBy("window_start_ms").agg(
        F.count(F.when(~F.col("is_late"), F.lit(1))).alias("on_time"),
        F.count(F.when(F.col("is_late"), F.lit(1))).alias("late"))
    return counts.select(from_ms("window_start_ms").alias("window_start"), "on_time", "late")


LATE_COUNTS_PER_WINDOW_SQL = f"""
SELECT to_timestamp(window_start_ms / 1000) AS window_start,
       count(*) FILTER (WHERE NOT is_late) AS on_time, count(*) FILTER (WHERE is_late) AS late
FROM ({LATE_TICKS_SQL}) GROUP BY window_start_ms
"""


def window_summary_text(df: DataFrame, start_ms: str, end_ms: str) -> DataFrame:
    """Render the summary's first/last times and window bounds as text."""
    return df.select("key", "n", F.col("first").cast("string").alias("first_ms"),
                     F.col("last").cast("string").alias("last_ms"),
                     ms_text(start_ms).alias("window_start"), ms_text(end_ms).alias("window_end"))


class OnTimeWindowCounts:
    """``foreachBatch`` writer applying the per-line watermark across micro-batches.

    Micro-batches arrive in arrival order.  Each one is parsed (failures go
    to the quarantine folder), its lines are marked late against the highest
    event time of all earlier micro-batches plus the lines before them in the
    batch, and the on-time lines are summed per key and window into a
    partial table of that micro-batch; the batch's highest event time is
    recorded last.  Re-running a micro-batch rewrites its own folders only,
    so the result is the same after a restart.  ``summary`` combines the
    partials: counts add up, first/last times take the min/max.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Before the first micro-batch the highest event time is 0.
        spark.createDataFrame([(0,)], "high long").write.mode("overwrite") \
            .parquet(f"{self.path}/highs/batch=-1")

    def _high_before(self, batch_id: int) -> int:
        try:
            highs = self.spark.read.parquet(f"{self.path}/highs")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return 0
        row = highs.where(F.col("batch") < batch_id).agg(F.max("high")).first()
        return 0 if row[0] is None else int(row[0])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_ticks(batch).persist()
        parsed.where(~F.col("ok")).select("line_id", "value", "reason") \
            .write.mode("overwrite").parquet(f"{self.path}/quarantine/batch={batch_id}")
        ticks = parsed.where("ok").select("line_id", "key", "event_ms")
        late = mark_late(ticks, "event_ms", "line_id", WINDOW_MS, DELAY_MS,
                         start_max=self._high_before(batch_id))
        (late.where(~F.col("is_late")).groupBy("key", "window_start_ms")
             .agg(F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("first"),
                  F.max("event_ms").alias("last"))
             .write.mode("overwrite").parquet(f"{self.path}/partials/batch={batch_id}"))
        ticks.agg(F.max("event_ms").alias("high")).write.mode("overwrite") \
            .parquet(f"{self.path}/highs/batch={batch_id}")
        parsed.unpersist()

    def summary(self) -> DataFrame:
        try:
            partials = self.spark.read.parquet(f"{self.path}/partials")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            partials = self.spark.createDataFrame(
                [], "key string, window_start_ms long, n long, first long, last long")
        out = partials.groupBy("key", "window_start_ms").agg(
            F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        out = out.withColumn("window_end_ms", F.try_add(F.col("window_start_ms"), F.lit(WINDOW_MS)))
        return window_summary_text(out, "window_start_ms", "window_end_ms")


def tick_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and 10 s window: count and first/last times of the on-time lines.

    Lines are read as a stream from the landing folder; lines that fail to
    parse are set aside, and late lines (by the per-line watermark, carried
    from one micro-batch to the next) are dropped.
    """
    run = run_folder(spark, "tick_window_summary")
    counts = OnTimeWindowCounts(spark, f"{run}/state")
    lines = stream_table(spark, base_dir, "tick_lines")
    run_available(lines.writeStream.foreachBatch(counts)
                  .option("checkpointLocation", f"{run}/checkpoint"))
    return counts.summary()


TICK_WINDOW_SUMMARY_SQL = f"""
SELECT key, count(*) AS n, CAST(min(event_ms) AS VARCHAR) AS first_ms,
       CAST(max(event_ms) AS VARCHAR) AS last_ms,
       strftime(to_timestamp(window_start_ms / 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(to_timestamp((window_start_ms + 10000) / 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_end
FROM ({LATE_TICKS_SQL}) WHERE NOT is_late GROUP BY key, window_start_ms
"""


def streaming_tick_window_summary(spark: SparkSession, base_dir: str,
                                  delay_ms: int = DELAY_MS) -> DataFrame:
    """The 10 s window summary as a live stream under Spark's own watermark.

    Spark advances the watermark once per micro-batch (to the highest event
    time seen minus ``delay_ms``) and drops records for windows already closed
    by it; each window is written once, when it closes.  This is more lenient
    than the per-line rule of ``tick_window_summary``: a late line in the same
    micro-batch as the line that closed its window still counts.  Lines
    that fail to parse are written to their own sink.
    """
    run = job_folder(spark, "streaming_tick_window_summary")
    landed = stream_table(spark, base_dir, "tick_lines")
    source = landed.unionByName(marker_stream(spark, f"{run}/end", SCHEMAS["tick_lines"]))
    parsed = parsed_ticks(source)
    failed = parsed.where(~F.col("ok")).select("line_id", "value", "reason")
    ticks = with_event_time(parsed.where("ok"), "event_ms", delay_ms)
    windows = (ticks.groupBy("key", F.window("event_time", f"{WINDOW_MS} milliseconds"))
                    .agg(F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("first"),
                         F.max("event_ms").alias("last")))
    summary = _summary_from_window(windows)
    summary_q = sink_writer(summary, f"{run}/summary", f"{run}/checkpoint")
    failed_q = sink_writer(failed, f"{run}/quarantine", f"{run}/quarantine_checkpoint")
    run_available(summary_q)
    run_available(failed_q)
    end_secs = calendar.timegm(END_OF_INPUT_TIME.timetuple())
    close_input(spark, f"{run}/end", SCHEMAS["tick_lines"], (-1, END_OF_INPUT_TIME, f"end {end_secs}"))
    run_available(summary_q)
    return spark.read.parquet(f"{run}/summary")


def _summary_from_window(windows: DataFrame) -> DataFrame:
    return windows.select("key", "n", F.col("first").cast("string").alias("first_ms"),
                          F.col("last").cast("string").alias("last_ms"),
                          utc_text(F.col("window.start")).alias("window_start"),
                          utc_text(F.col("window.end")).alias("window_end"))


def window_close_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10 s window, the line whose watermark closed it and how long after its end that arrived.

    A line closes every open window that ends at most the delay before it.
    So each window's lines are summed up to their first one, and the closing
    line is the first among those of all windows late enough.
    """
    lines = parse_tick("value").select(_lines(spark, base_dir), "line_id", "arrival_ts").where("ok")
    ticks = materialize(lines.select("line_id", "arrival_ts", "event_ms"), f"{run_folder(spark, 'window_close_latency')}/ticks")
    windows = ticks.select(floor_to(F.col("event_ms"), WINDOW_MS).alias("window_start_ms")).distinct()
    # The last window that the line closes: its end - 1 is at most the line's watermark.
    closes = floor_to(F.greatest("event_ms", F.lit(0)) - F.lit(DELAY_MS + WINDOW_MS - 1), WINDOW_MS)
    line = F.struct("line_id", "arrival_ts")

    def number(start):
        """Windows are numbered from the latest to the earliest."""
        return -F.call_function("div", start, F.lit(WINDOW_MS))

    first = (ticks.select(number(closes).alias("_b"), line.alias("line"))
                  .unionByName(windows.select(number(F.col("window_start_ms")).alias("_b")), allowMissingColumns=True)
                  .groupBy("_b").agg(F.min("line").alias("line")))
    earlier = exclusive_over_buckets(first, [], "_b", [("_later", "min", "line")])
    closing = first.join(earlier, "_b").select((-F.col("_b") * F.lit(WINDOW_MS)).alias("window_start_ms"), F.least("line", "_later").alias("line"))
    return windows.join(closing, "window_start_ms").select(
        "window_start_ms", F.col("line.line_id").alias("closing_line_id"), F.col("line.arrival_ts").alias("closed_at"),
        (epoch_ms("line.arrival_ts") - F.col("window_start_ms") - F.lit(WINDOW_MS)).alias("latency_ms"))


WINDOW_CLOSE_LATENCY_SQL = f"""
WITH t AS (SELECT DISTINCT line_id, event_ms, arrival_ts FROM ({TICKS_SQL}) JOIN tick_lines USING (line_id)),
w AS (SELECT DISTINCT event_ms - ((event_ms % 10000) + 10000) % 10000 AS ws FROM t),
c AS (SELECT ws, min(line_id) AS line_id, arg_min(arrival_ts, line_id) AS closed_at
      FROM w LEFT JOIN t ON greatest(0, event_ms) - 10000 >= ws::HUGEINT + 9999 GROUP BY ws)
SELECT ws AS window_start_ms, line_id AS closing_line_id, closed_at, epoch_us(closed_at) // 1000 - ws - 10000 AS latency_ms FROM c
"""


def late_lines_by_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines would be late under any watermark delay of whole seconds.

    Each line needs the smallest delay under which its window is still open
    when it arrives.  Lines are counted by that delay; those that need more
    are still late.
    """
    ticks = _stored_ticks(spark, base_dir, "late_lines_by_delay")
    marked = mark_late(ticks, "event_ms", "line_id", WINDOW_MS, delay_ms=0)
    # Whole seconds from the window's last millisecond to the highest time so far, and one more.
    seconds = [F.call_function("div", floor_to(ms, 1000), F.lit(1000)) for ms in (F.col("watermark_before_ms") - F.lit(WINDOW_MS - 1), "window_start_ms")]
    needed = seconds[0] - seconds[1] + 1
    counts = marked.groupBy(F.greatest(needed, F.lit(0)).alias("delay_s")).agg(F.count("*").alias("lines"))
    counts = materialize(counts.withColumn("_b", -F.col("delay_s")), f"{run_folder(spark, 'late_lines_by_delay')}/counts")
    longer = exclusive_over_buckets(counts, [], "_b", [("more", "sum", "lines")])
    still_late = F.coalesce("more", F.lit(0))
    return counts.join(longer, "_b").select("delay_s", "lines", still_late.alias("still_late"), (still_late / F.lit(ticks.count())).alias("late_share"))


LATE_LINES_BY_DELAY_SQL = f"""
WITH d AS (SELECT greatest(0, (watermark_before_ms::HUGEINT + 10000 - window_start_ms - 9999 + 1000000000000000000000) // 1000
                              - 1000000000000000000 + 1)::BIGINT AS delay_s FROM ({LATE_TICKS_SQL})),
c AS (SELECT delay_s, count(*) AS lines FROM d GROUP BY 1)
SELECT delay_s, lines, (sum(lines) OVER () - sum(lines) OVER (ORDER BY delay_s))::BIGINT AS still_late,
       (sum(lines) OVER () - sum(lines) OVER (ORDER BY delay_s)) / sum(lines) OVER () AS late_share
FROM c
"""
