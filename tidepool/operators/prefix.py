"""Skew-safe running aggregates: the two-level (bucketed) prefix scan.

A running aggregate "per key, in arrival order" is naturally a window
``partitionBy(key).orderBy(order)``.  Spark evaluates such a window in one
task per key, so a key holding a third of the data becomes a third of the job
in a single task.  Instead each key's rows are cut into buckets of the order
column (a time span or a range of line ids):

1. every bucket is summarised by an ordinary aggregate (small output);
2. the summaries are scanned per key over the bucket order, which yields the
   aggregate of all *earlier* buckets ("carry");
3. the carry is joined back on ``(key, bucket)`` and combined with a window
   that only spans ``(key, bucket)``.

The big input is shuffled once, by ``(key, bucket)``, which spreads a hot key
over as many tasks as it has buckets; the window of step 3 reuses that
partitioning.  Without keys (a global running maximum, say) the bucket
summaries are themselves scanned in two levels so that no step ever puts a
large table into a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.util import names

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def null_add(a: Column, b: Column) -> Column:
    """``a + b`` where a null operand counts as 0, but null + null is null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "sum":
        return null_add(a, b)
    if how == "max":
        return F.greatest(a, b)
    if how == "min":
        return F.least(a, b)
    raise ValueError(how)


def exclusive_over_buckets(summary: DataFrame, keys, bucket: str,
                           specs: list[tuple[str, str, str]],
                           fanout: int = 4096) -> DataFrame:
    """For each ``(keys, bucket)`` row of ``summary``, aggregate earlier buckets.

    ``specs`` holds ``(out, how, src)``: ``how`` is ``sum``, ``max``, ``min``
    (over all earlier buckets) or ``last`` (the nearest earlier bucket's
    ``src``, keyed only).  Output: keys, bucket and the ``out`` columns, null
    where no earlier bucket exists.
    """
    keys = names(keys)
    earlier = Window.unboundedPreceding
    if keys:
        ordered = Window.partitionBy(*keys).orderBy(bucket)
        frame = ordered.rowsBetween(earlier, -1)
        cols = []
        for out, how, src in specs:
            if how == "last":
                cols.append(F.lag(src, 1).over(ordered).alias(out))
            else:
                cols.append(_AGG[how](src).over(frame).alias(out))
        return summary.select(*keys, bucket, *cols)

    if any(how == "last" for _, how, _ in specs):
        raise ValueError("'last' needs keys")
    # Global scan: inside blocks of `fanout` buckets, then across blocks.
    block = F.floor(F.col(bucket) / F.lit(fanout)).alias("_block")
    s = summary.select("*", block)
    inner_frame = Window.partitionBy("_block").orderBy(bucket).rowsBetween(earlier, -1)
    inner = s.select(bucket, "_block",
                     *[_AGG[how](src).over(inner_frame).alias(f"_in_{out}")
                       for out, how, src in specs])
    blocks = s.groupBy("_block").agg(*[_AGG[how](src).alias(f"_blk_{out}")
                                       for out, how, src in specs])
    outer_frame = Window.orderBy("_block").rowsBetween(earlier, -1)
    outer = blocks.select("_block", *[_AGG[how](f"_blk_{out}").over(outer_frame).alias(f"_out_{out}")
                                      for out, how, src in specs])
    joined = inner.join(outer, "_block", "left")
    return joined.select(bucket, *[_combine(how, F.col(f"_in_{out}"), F.col(f"_out_{out}")).alias(out)
                                   for out, how, src in specs])


def spread(df: DataFrame, by, rows: int, each: int = 1_000_000) -> DataFrame:
    """Deal ``df``, which has about ``rows`` rows, by the columns ``by`` to tasks of at most about ``each`` rows.

    Left to itself, Spark sizes tasks by compressed bytes.  Records of a few
    small numbers need so few that one task would sort many millions of them.
    """
    if rows <= each:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // each)), *by)


def with_earlier_buckets(df: DataFrame, keys, bucket: str,
                         specs: list[tuple[str, str, Column]],
                         fanout: int = 4096, rows: int = 0) -> DataFrame:
    """Join each row with aggregates over the earlier buckets of its key.

    ``specs`` holds ``(out, how, per_bucket_aggregate)``; ``how`` says how the
    per-bucket values combine across buckets (``sum``, ``max``, ``min`` or
    ``last``).  For example ``("before", "sum", F.count("*"))`` gives the
    number of the key's rows in earlier buckets.  Key columns must not be
    null (callers filter or coalesce them first).  ``rows``, the number of
    rows if known, bounds how many a task holds.
    """
    keys = names(keys)
    summary = df.groupBy(*keys, bucket).agg(*[agg.alias(f"_s_{out}") for out, _, agg in specs])
    carries = exclusive_over_buckets(summary, keys, bucket,
                                     [(out, how, f"_s_{out}") for out, how, _ in specs], fanout)
    return spread(df, [*keys, bucket], rows).join(carries, [*keys, bucket], "left")


def bucket_of(order_value, width: int) -> Column:
    """Bucket number of an integral order value (line id, epoch ms)."""
    return F.floor(order_value / F.lit(width)).cast("bigint")


def even_width(df: DataFrame, order: str, rows: int) -> int:
    """A bucket width for ``order`` at which a bucket holds about ``rows`` rows of all keys.

    Buckets thus grow in number with the data, whatever span it covers.
    """
    found = df.agg(F.count(order).alias("n"), F.min(order).alias("low"), F.max(order).alias("high")).first()
    return max(1, (found.high - found.low + 1) * rows // found.n) if found.n else 1


def with_previous(df: DataFrame, keys, order, bucket: Column, cols, prefix: str = "previous_") -> DataFrame:
    """Adds, per row, the ``cols`` of the row before it in its key (by ``order``).

    A skew-safe ``lag``: rows are cut into ``bucket`` ranges of the order;
    inside a bucket the previous row comes from a window over ``(key,
    bucket)``, and a bucket's first row takes the last row of the key's
    nearest earlier bucket from the bucket summaries.  The first row of a key
    gets nulls.  ``order`` columns must give a total order within a key.
    """
    keys = names(keys)
    order = names(order)
    cols = names(cols)
    pos = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                   *[F.col(c).alias(c) for c in cols])
    rows = df.withColumn("_pos", pos).withColumn("_b", bucket)
    rows = with_earlier_buckets(rows, keys, "_b", [("_carry", "last", F.max("_pos"))])
    w = Window.partitionBy(*keys, "_b").orderBy(*[F.col(c) for c in order])
    prev = F.coalesce(F.lag("_pos", 1).over(w), F.col("_carry"))
    rows = rows.withColumn("_prev", prev)
    return rows.select(*[c for c in df.columns],
                       *[F.col(f"_prev.{c}").alias(prefix + c) for c in cols])
