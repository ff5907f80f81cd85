"""Grouped, running and count-window aggregates.

All aggregates are built-in Spark aggregates with partial (map-side)
aggregation, so a hot key is pre-summed in every task before the shuffle.
Running aggregates and count windows, whose natural form is a window over the
whole key, use the bucketed prefix scan of ``tidepool.operators.prefix``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.util import col_of, names
from tidepool.operators.prefix import null_add, with_earlier_buckets


def grouped_sum(df: DataFrame, keys, value, alias: str = "total") -> DataFrame:
    """One row per key: the sum of ``value`` (nulls ignored, all-null is null)."""
    return df.groupBy(*names(keys)).agg(F.sum(col_of(value)).alias(alias))


def filter_groups(df: DataFrame, keys, value, predicate, alias: str = "total") -> DataFrame:
    """Grouped sum followed by a predicate on the sum (SQL ``HAVING``).

    ``predicate`` maps the sum Column to a boolean Column.
    """
    summed = grouped_sum(df, keys, value, alias)
    return summed.where(predicate(F.col(alias)))


def sql_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views by name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


def best_record(df: DataFrame, keys, cols, better) -> DataFrame:
    """Per key, the whole record that ranks highest by ``better``.

    ``better`` is a list of Columns compared left to right, larger wins; for
    "highest speed, then earliest line" pass ``[speed, -line_id]``.  It is a
    ``max_by`` aggregate, so it pre-aggregates before the shuffle.
    """
    keys = names(keys)
    cols = [c for c in names(cols) if c not in keys]
    rec = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[col_of(b) for b in better])
    out = df.groupBy(*keys).agg(F.max_by(rec, rank).alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def rank_key(value, order) -> Column:
    """One decimal ordering rows by higher ``value``, then by lower ``order``.

    ``value`` is a 32-bit integer and ``order`` a 64-bit integer; the key is
    ``value * 10^20 + (2^63 - 1 - order)``, exact in ``decimal(38,0)``.  A
    single fixed-width key lets ``max_by`` run as a hash aggregate, which a
    struct-valued ranking cannot.
    """
    v = col_of(value).cast("decimal(10,0)")
    o = col_of(order).cast("decimal(20,0)")
    scale = F.lit(Decimal(10 ** 20)).cast("decimal(21,0)")
    return v * scale + (F.lit(Decimal(2 ** 63 - 1)).cast("decimal(20,0)") - o)


def best_by_value(df: DataFrame, keys, cols, value: str, order: str) -> DataFrame:
    """Per key, the record with the highest 32-bit ``value``, lowest ``order`` on ties.

    Same result as ``best_record(df, keys, cols, [value, -order])``, computed
    with one ``max_by`` per column over a shared decimal key (hash aggregate,
    partial aggregation before the shuffle).
    """
    keys = names(keys)
    cols = [c for c in names(cols) if c not in keys]
    key = rank_key(value, order)
    out = df.groupBy(*keys).agg(*[F.max_by(F.col(c), key).alias(c) for c in cols])
    return out.select(*keys, *cols)


def latest_by_key(df: DataFrame, keys, cols, order) -> DataFrame:
    """Changelog compaction: per key, the record with the greatest ``order``."""
    order = [order] if isinstance(order, (str, Column)) else list(order)
    return best_record(df, keys, cols, [F.struct(*[col_of(o) for o in order])])


def running_totals(df: DataFrame, keys, value, order, bucket: Column,
                   total: str = "total", number: str | None = None,
                   nonnull: str | None = None, records: int = 0) -> DataFrame:
    """Per row, the running sum of ``value`` over its key in ``order``.

    ``bucket`` is a coarse, order-compatible cut of the key's rows (a time
    span or a line-id range); it only decides how the work is spread.
    ``number`` optionally adds the row's 1-based position in its key and
    ``nonnull`` the running count of non-null values.  Sums skip nulls and are
    null while every value so far is null.  ``records``, the number of rows if
    known, bounds how many a task sorts.
    """
    keys = names(keys)
    v = col_of(value)
    rows = df.withColumn("_bucket", bucket).withColumn("_v", v)
    specs = [("_carry_sum", "sum", F.sum("_v"))]
    if number:
        specs.append(("_carry_n", "sum", F.count(F.lit(1))))
    if nonnull:
        specs.append(("_carry_c", "sum", F.count("_v")))
    rows = with_earlier_buckets(rows, keys, "_bucket", specs, rows=records)
    ordered = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(total, null_add(F.sum("_v").over(upto), F.col("_carry_sum")))
    if number:
        rows = rows.withColumn(number, F.coalesce(F.col("_carry_n"), F.lit(0))
                               + F.row_number().over(ordered))
    if nonnull:
        rows = rows.withColumn(nonnull, F.coalesce(F.col("_carry_c"), F.lit(0))
                               + F.count("_v").over(upto))
    return rows.drop("_bucket", "_v", "_carry_sum", "_carry_n", "_carry_c")


def running_count(df: DataFrame, keys, order, bucket: Column, number: str = "count") -> DataFrame:
    """Per row, how many rows of its key come at or before it in ``order``."""
    keys = names(keys)
    rows = df.withColumn("_bucket", bucket)
    rows = with_earlier_buckets(rows, keys, "_bucket", [("_carry_n", "sum", F.count(F.lit(1)))])
    ordered = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn(number, F.coalesce(F.col("_carry_n"), F.lit(0)) + F.row_number().over(ordered))
    return rows.drop("_bucket", "_carry_n")


def count_window_sums(df: DataFrame, keys, value, order, bucket: Column,
                      size: int = 10, slide: int = 5, keep=(), records: int = 0) -> DataFrame:
    """Count windows: at every ``slide``-th row of a key, sum its last ``size`` rows.

    Rows are numbered ``k = 1, 2, ...`` per key in ``order``; a window fires at
    every multiple of ``slide`` and covers rows ``max(1, k - size + 1) .. k``.
    Rows after the last multiple never fire.  The window sum is the
    difference of two running sums, so it needs no per-key buffer: the firing
    rows are joined on ``(key, k - size)`` with the rows that end the
    preceding stretch.  Output: keys, ``k``, the ``keep`` columns and ``total``
    (null when the window holds only null values).  ``records``, the number
    of rows if known, bounds how many a task sorts.
    """
    keys = names(keys)
    keep = names(keep)
    numbered = running_totals(df, keys, value, order, bucket, total="_s", number="k", nonnull="_c", records=records)
    numbered = numbered.withColumn("_s", F.coalesce(F.col("_s"), F.lit(0)))
    fired = numbered.where(F.col("k") % F.lit(slide) == 0)
    ends = (numbered.where((F.col("k") + F.lit(size)) % F.lit(slide) == 0)
            .select(*keys, (F.col("k") + F.lit(size)).alias("k"),
                    F.col("_s").alias("_s0"), F.col("_c").alias("_c0")))
    joined = fired.join(ends, [*keys, "k"], "left")
    window_count = F.col("_c") - F.coalesce(F.col("_c0"), F.lit(0))
    total = F.when(window_count > 0, F.col("_s") - F.coalesce(F.col("_s0"), F.lit(0)))
    return joined.select(*keys, "k", *keep, total.cast("bigint").alias("total"))


def top_n(df: DataFrame, order, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    The limit is a per-task top-n followed by a merge of at most
    ``n x tasks`` rows, so nothing large meets in one place.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group, order, n: int, rank: str = "rank") -> DataFrame:
    """Per group, the first ``n`` rows in ``order``, numbered 1..n.

    Spark trims each task's rows to the group's first ``n`` before the
    shuffle (window group limit), so a group's shuffle volume is bounded.
    """
    w = Window.partitionBy(*names(group)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)
