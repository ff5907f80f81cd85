"""Event time: watermark traces, late-record marking, order audits.

The batch rule is the deterministic reading of a bounded-disorder watermark
that is refreshed after every record:

* ``max_ms`` after a record = max(0, highest event time so far, any key);
* ``watermark_before(r)`` = max(0, highest event time of records *before*
  ``r``) - delay;
* a record is late when its window's last millisecond is not after
  ``watermark_before``: ``window_end - 1 <= watermark_before``.  A record
  behind the watermark still counts while its window is open.

The watermark spans all keys, so its running maximum is global.  It is
computed with the bucketed two-level scan (``tidepool.operators.prefix``):
never a window over the whole, unpartitioned input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timecols import floor_to, from_ms
from tidepool.functions.util import col_of, names
from tidepool.operators.prefix import bucket_of, with_earlier_buckets


def watermark_trace(df: DataFrame, event_ms, order: str, delay_ms: int = 10_000,
                    bucket_rows: int = 50_000, start_max: int = 0) -> DataFrame:
    """Adds ``max_ms``, ``watermark_ms`` (after the row) and ``watermark_before_ms``.

    ``order`` is the arrival order (a unique, integral column such as a line
    id); ``bucket_rows`` is the width of the order buckets the scan works on.
    ``start_max`` is the highest event time of records that came before this
    input (0 when it is the whole stream), so a stream can be marked one
    micro-batch at a time.
    """
    e = col_of(event_ms)
    rows = df.withColumn("_e", e).withColumn("_b", bucket_of(F.col(order), bucket_rows))
    rows = with_earlier_buckets(rows, [], "_b", [("_carry", "max", F.max("_e"))])
    w = Window.partitionBy("_b").orderBy(order)
    upto = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(max(0, start_max)).cast("bigint")
    rows = (rows.withColumn("max_ms", F.greatest(zero, F.col("_carry"), upto))
                .withColumn("watermark_ms", F.col("max_ms") - F.lit(delay_ms))
                .withColumn("watermark_before_ms",
                            F.greatest(zero, F.col("_carry"), before) - F.lit(delay_ms)))
    return rows.drop("_e", "_b", "_carry")


def mark_late(df: DataFrame, event_ms, order: str, size_ms: int = 10_000,
              delay_ms: int = 10_000, bucket_rows: int = 50_000, start_max: int = 0) -> DataFrame:
    """Adds ``window_start_ms``, ``watermark_before_ms`` and ``is_late``.

    A record is late when its tumbling window of ``size_ms`` had closed
    before it arrived.  Callers drop or keep late rows as they wish.
    """
    rows = watermark_trace(df, event_ms, order, delay_ms, bucket_rows, start_max).drop(
        "max_ms", "watermark_ms")
    start = floor_to(col_of(event_ms), size_ms)
    return (rows.withColumn("window_start_ms", start)
                .withColumn("is_late", F.coalesce(
                    F.try_add(start, F.lit(size_ms - 1)) <= F.col("watermark_before_ms"), F.lit(False))))


def order_violations(df: DataFrame, keys, ts, order: str, bucket_rows: int = 50_000) -> DataFrame:
    """Rows whose time is below the highest time of earlier rows of their key.

    Output: the input columns plus ``prior_max`` (that highest earlier time).
    Equal times are no violation.
    """
    keys = names(keys)
    t = col_of(ts)
    rows = df.withColumn("_t", t).withColumn("_b", bucket_of(F.col(order), bucket_rows))
    rows = with_earlier_buckets(rows, keys, "_b", [("_carry", "max", F.max("_t"))])
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prior_max", F.greatest(F.col("_carry"), F.max("_t").over(w)))
    return rows.where(F.col("_t") < F.col("prior_max")).drop("_t", "_b", "_carry")


def partition_watermarks(df: DataFrame, partition: str, event_ms, position: str) -> DataFrame:
    """Per source partition: progress and lag of its event time.

    ``last_event_ms`` is the time of the partition's highest-``position``
    record, ``max_event_ms`` its highest time and ``watermark_ms`` that minus
    one; ``lag_ms`` is how far the partition trails the most advanced one and
    ``source_watermark_ms`` the lowest partition watermark (what a source
    that takes the minimum over its partitions would report).  The
    cross-partition step runs on one row per partition.
    """
    e = col_of(event_ms)
    per = df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max_by(e, F.col(position)).alias("last_event_ms"),
        F.max(e).alias("max_event_ms"))
    everyone = Window.partitionBy()
    return (per.withColumn("watermark_ms", F.col("max_event_ms") - F.lit(1))
               .withColumn("lag_ms", F.max("max_event_ms").over(everyone) - F.col("max_event_ms"))
               .withColumn("source_watermark_ms", F.min("watermark_ms").over(everyone)))


def with_event_time(df: DataFrame, ts_ms, delay_ms: int = 10_000, name: str = "event_time") -> DataFrame:
    """Adds ``name``, the timestamp of epoch milliseconds ``ts_ms``, with a watermark.

    On a stream, Spark keeps the watermark ``delay_ms`` behind the highest
    event time seen so far and closes windows and state behind it; on a
    table the watermark is a no-op and only the column is added.
    """
    out = df.withColumn(name, from_ms(ts_ms))
    return out.withWatermark(name, f"{delay_ms} milliseconds") if df.isStreaming else out


def with_arrival_time(df: DataFrame, source_col: str | None = None, name: str = "arrival_time") -> DataFrame:
    """Adds ``name``: the source's own arrival / ingestion timestamp when it has
    one (``source_col``), else the processing time of the (micro-)batch."""
    stamp = F.col(source_col) if source_col else F.current_timestamp()
    return df.withColumn(name, stamp)
