"""As-of join: each row with what was valid for its key at that moment.

Both inputs are merged into one timeline per key and cut into time buckets.
Within a bucket, a running maximum finds the latest match so far; what earlier
buckets leave comes from their summaries.  A busy key is thus spread over as
many tasks as it has buckets, and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timecols import epoch_us
from tidepool.functions.util import names
from tidepool.operators.prefix import bucket_of, even_width, with_earlier_buckets


def asof_join(left: DataFrame, right: DataFrame, keys, left_time: str, right_time: str, tie: str,
              rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` at or before its time.

    Rows match on equal ``keys`` (null matches nothing) at any distance in
    time; among equal times, the highest ``tie`` is the latest.  The columns
    of ``right`` other than its keys are added, null where nothing matches;
    their names must not occur in ``left``.  A row of ``left`` without a time
    matches nothing, nor does such a row of ``right``.
    """
    keys = names(keys)
    added = [c for c in right.columns if c not in keys]
    match = F.struct(epoch_us(right_time).alias("_time"), F.col(tie).alias("_tie"), F.struct(*added).alias("_row"))
    known = right.dropna(subset=[*keys, right_time]).select(*keys, epoch_us(right_time).alias("_us"), match.alias("_match"))
    asking = left.select(*keys, epoch_us(left_time).alias("_us"), F.struct(*left.columns).alias("_left"))
    merged = known.unionByName(asking, allowMissingColumns=True)
    merged = merged.withColumn("_bucket", bucket_of(F.col("_us"), even_width(merged, "_us", rows_per_bucket)))
    merged = with_earlier_buckets(merged, keys, "_bucket", [("_earlier", "max", F.max("_match"))])
    upto = Window.partitionBy(*keys, "_bucket").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    latest = F.coalesce(F.max("_match").over(upto), F.col("_earlier"))
    found = merged.select("_left", F.when(F.col("_us").isNotNull(), latest).alias("_found")).where("_left is not null")
    return found.select("_left.*", *(F.col(f"_found._row.{c}").alias(c) for c in added))
