"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters.

All are single-pass Spark aggregates whose per-group state has a fixed size
and merges across tasks (HyperLogLog++, the quantile summary behind
``percentile_approx``, and a frequent-items sketch), so a hot group costs no
more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.util import col_of, names


def approx_distinct(col, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; ``rsd`` is the relative standard error."""
    return F.approx_count_distinct(col_of(col), rsd)


def approx_quantiles(col, probabilities, accuracy: int = 10_000) -> Column:
    """Array of estimated quantiles; rank error is about ``1 / accuracy`` of n.

    Each estimate is a value that occurs in the data.
    """
    return F.percentile_approx(col_of(col), list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, item, k: int = 100, tracked: int = 10_000,
                  min_share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Items holding more than ``min_share`` of all occurrences, with estimates.

    One pass with a frequent-items sketch of ``tracked`` counters
    (``approx_top_k``).  The sketch's count error stays well below
    ``slack x N``; items whose estimate is below ``(min_share - slack) x N``
    are left out, so every listed item really is near or above the share and
    every item above it is listed.  Output: ``item``, ``estimated_count``.
    """
    sketch = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({item}, {k}, {tracked})").alias("_top"))
    floor = (F.col("_n") * F.lit(min_share - slack))
    return (sketch.select("_n", F.explode("_top").alias("_t"))
                  .select(F.col("_t.item").alias(item), F.col("_t.count").cast("bigint")
                          .alias("estimated_count"), "_n")
                  .where(F.col("estimated_count") >= floor)
                  .drop("_n"))


def per_group_quantiles(df: DataFrame, keys, value, probabilities: dict,
                        count_as: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and estimated quantiles named by ``probabilities``."""
    keys = names(keys)
    probs = list(probabilities.values())
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as),
                                approx_quantiles(value, probs, accuracy).alias("_q"))
    return out.select(*keys, count_as,
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)])
