"""Distance-triggered firings and the trailing best record ("top speed").

Per key (a car), in arrival order:

1. the first record sets ``anchor = measure`` and does not fire;
2. a later record fires when ``measure - anchor > threshold`` (signed,
   strictly greater) and becomes the anchor; a large jump fires once;
3. on a firing, the key's readings older than ``horizon`` behind the highest
   time seen so far are dropped for good, and the best remaining reading is
   emitted (highest value, earliest arrival on ties).

Steps 1 and 2 look sequential, but which record fires next depends on the
anchor alone.  A key's records are cut into buckets.  In each bucket, every
record that exceeds all before it points to the next one that fires after it;
following the pointers tells where any anchor that enters the bucket leaves
it.  These few numbers per bucket are passed through in order, and then each
bucket lists its own firings.  No task holds more than a bucket.

Step 3 needs no pruning by firings: the highest time only rises, so a reading
dropped at an earlier firing would be too old now, too.  ``trailing_best``
answers it with a queue per time bucket that holds only readings which may
still become the best.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.util import names
from tidepool.operators.prefix import bucket_of, with_earlier_buckets


def _next_firings(highs: np.ndarray, threshold: float) -> np.ndarray:
    """For each of the rising ``highs``, the place of the first one that fires after it (their number if none does)."""
    n = len(highs)
    places = np.maximum(np.searchsorted(highs, highs + threshold) - 1, np.arange(n) + 1)
    while True:  # the rounding of a sum and of a difference may differ
        short = (places < n) & ~(highs[np.minimum(places, n - 1)] - highs > threshold)
        if not short.any():
            return places
        places += short


def _first_firing(highs: np.ndarray, anchor: float, threshold: float) -> int:
    """The place of the first of the rising ``highs`` that fires after ``anchor``."""
    return bisect_right(highs, threshold, key=lambda high: high - anchor)


def _ways_through(highs: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors leave a bucket: ``(highest, exits)``.

    An anchor leaves as ``exits[i]`` for the first i whose ``highest[i]``
    fires after it, or unchanged if none does.
    """
    following = _next_firings(highs, threshold)
    last = np.where(following < len(highs), following, np.arange(len(highs)))
    while (last[last] != last).any():
        last = last[last]
    ends = np.flatnonzero(np.append(last[1:] != last[:-1], True))
    return highs[ends], highs[last[ends]]


def _rising_records(df: DataFrame, keys: list[str], order: str, measure: str, bucket_rows: int) -> DataFrame:
    """Per key and bucket, the records whose measure exceeds all before them in the bucket."""
    rows = df.dropna(subset=[measure]).select(*keys, order, F.col(measure).cast("double").alias("high"), bucket_of(F.col(order), bucket_rows).alias("_bucket"))
    before = F.max("high").over(Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    rising = rows.withColumn("_before", before).where("_before is null or high > _before")
    return rising.groupBy(*keys, "_bucket").agg(F.array_sort(F.collect_list(F.struct(order, "high"))).alias("records"))


def bucket_anchors(df: DataFrame, keys, order: str, measure: str, threshold: float = 50.0,
                   starts: DataFrame | None = None, bucket_rows: int = 50_000) -> DataFrame:
    """The anchor with which each key enters and leaves each bucket of its records.

    Output: keys, ``_bucket``, ``entry`` (null before a key's first record)
    and ``exit``.  ``starts`` holds anchors (keys, ``anchor``) that earlier
    records left.
    """
    keys = names(keys)
    segments = _rising_records(df, keys, order, measure, bucket_rows)

    @F.pandas_udf("highest array<double>, exits array<double>")
    def ways(highs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_ways_through(np.asarray(own), threshold) for own in highs], columns=["highest", "exits"])

    passed = segments.select(*keys, "_bucket", ways("records.high").alias("_ways")).select(*keys, "_bucket", "_ways.*")
    passed = passed.join(starts.select(*keys, "anchor"), keys, "left") if starts else passed.withColumn("anchor", F.lit(None).cast("double"))

    def go_through(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket")
        anchor = pdf["anchor"].iloc[0]
        entries, exits = [], []
        for highest, leaving in zip(pdf["highest"], pdf["exits"]):
            entries.append(None if pd.isna(anchor) else anchor)
            place = 0 if pd.isna(anchor) else _first_firing(highest, anchor, threshold)
            anchor = leaving[place] if place < len(leaving) else anchor
            exits.append(anchor)
        return pdf[[*keys, "_bucket"]].assign(entry=np.array(entries, float), exit=exits)

    schema = T.StructType([passed.schema[c] for c in [*keys, "_bucket"]]).add("entry", "double").add("exit", "double")
    through = passed.groupBy(*keys).applyInPandas(go_through, schema)
    return through.withColumn("entry", F.when(~F.isnan("entry"), F.col("entry")))


def distance_firings(df: DataFrame, keys, order: str, measure: str, threshold: float = 50.0,
                     anchors: DataFrame | None = None, bucket_rows: int = 50_000) -> DataFrame:
    """Records at which ``measure`` moved more than ``threshold`` past the anchor.

    Output: keys, ``order``, ``measure`` and ``previous_anchor`` (the anchor
    the firing record was compared with).  ``order`` must be unique per key;
    records without a measure are left out.  ``anchors`` is what
    ``bucket_anchors`` returns for the same arguments, if it is at hand.
    """
    keys = names(keys)
    if anchors is None:
        anchors = bucket_anchors(df, keys, order, measure, threshold, None, bucket_rows)

    @F.pandas_udf("place array<int>, previous_anchor array<double>")
    def firings(highs: pd.Series, entries: pd.Series) -> pd.DataFrame:
        found = []
        for own, anchor in zip(highs, entries):
            own = np.asarray(own)
            following = _next_firings(own, threshold).tolist()
            places, previous = [], []
            if pd.isna(anchor):
                anchor, place = own[0], following[0]
            else:
                place = _first_firing(own, anchor, threshold)
            while place < len(own):
                places.append(place)
                previous.append(anchor)
                anchor, place = own[place], following[place]
            found.append((places, previous))
        return pd.DataFrame(found, columns=["place", "previous_anchor"])

    segments = _rising_records(df, keys, order, measure, bucket_rows).join(anchors, [*keys, "_bucket"])
    fired = segments.withColumn("_fired", firings("records.high", "entry"))
    each = fired.select(*keys, "records", F.inline(F.arrays_zip("_fired.place", "_fired.previous_anchor")))
    record = F.col("records")[F.col("place")]
    return each.select(*keys, record[order].alias(order), record["high"].alias(measure), "previous_anchor")


def running_max_time(df: DataFrame, keys, order: str, ts: str, out: str = "max_ts",
                     bucket_rows: int = 50_000) -> DataFrame:
    """Per row, the highest ``ts`` among its key's rows up to it in ``order``."""
    keys = names(keys)
    rows = df.withColumn("_b", bucket_of(F.col(order), bucket_rows))
    rows = with_earlier_buckets(rows, keys, "_b", [("_carry", "max", F.max(ts))])
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(out, F.greatest(F.col("_carry"), F.max(ts).over(w))).drop("_b", "_carry")


class _BestSoFar:
    """Readings that may still become the best, by rising time and falling value.

    A reading that another one outlasts and equals is never the best again.
    """

    def __init__(self):
        self.times, self.values, self.readings = [], [], []

    def add(self, time, value, reading) -> None:
        place = bisect_left(self.times, time)
        if place < len(self.times) and self.values[place] >= value:
            return
        end = place + (place < len(self.times) and self.times[place] == time)
        while place and self.values[place - 1] < value:
            place -= 1
        for held, new in ((self.times, time), (self.values, value), (self.readings, reading)):
            held[place:end] = [new]

    def after(self, time):
        """The best reading later than ``time``; older ones are dropped for good."""
        if self.times[0] <= time:
            gone = bisect_right(self.times, time)
            for held in (self.times, self.values, self.readings):
                del held[:gone]
        return self.readings[0]


def trailing_best(readings: DataFrame, keys, order: str, ts: str, value: str,
                  horizon: int = 10_000, targets: DataFrame | None = None,
                  carry=(), bucket_rows: int = 50_000, horizons_per_bucket: int = 6) -> DataFrame:
    """For each target record, the best reading of its key in the trailing horizon.

    Candidates of record ``r`` are the key's readings arrived up to ``r``
    whose ``ts`` is above ``M - horizon``, ``M`` being the highest ``ts``
    among those readings.  The best is the highest ``value``, the earliest
    ``order`` on ties.  ``targets`` (default: all readings) is a subset of
    ``readings`` identified by ``keys`` and ``order``.  Output: keys,
    ``order``, ``best_<order>``, ``best_<value>`` and ``best_<c>`` for each
    column in ``carry``.

    ``M`` rises with arrival, so buckets of it hold consecutive records.  Each
    bucket also gets the last ``horizon`` of the one before, and is gone
    through once.
    """
    keys = names(keys)
    shown = [order, value, *names(carry)]
    rows = running_max_time(readings.select(*keys, F.col(ts).alias("_ts"), *shown), keys, order, "_ts", "_high", bucket_rows)
    if targets is None:
        rows = rows.withColumn("_asks", F.lit(True))
    else:
        asking = targets.select(*keys, order, F.lit(True).alias("_asks"))
        rows = rows.join(asking, [*keys, order], "left").withColumn("_asks", F.coalesce("_asks", F.lit(False)))
    width = horizons_per_bucket * horizon
    own = bucket_of(F.col("_high"), width)
    lasting = F.col("_ts") > (own + 1) * width - horizon
    rows = rows.withColumn("_bucket", F.explode(F.when(lasting, F.array(own, own + 1)).otherwise(F.array(own))))
    rows = rows.withColumn("_asks", F.col("_asks") & (F.col("_bucket") == own))
    rows = rows.repartition(*keys, "_bucket").sortWithinPartitions(*keys, "_bucket", order)
    fields = [rows.schema[c] for c in keys + [order]] + [T.StructField(f"best_{c}", rows.schema[c].dataType) for c in shown]

    def go_through(batches):
        current, best = None, None
        for pdf in batches:
            found = []
            segments = zip(*(pdf[c] for c in [*keys, "_bucket"]))
            for segment, time, high, asks, reading in zip(segments, pdf["_ts"].tolist(), pdf["_high"].tolist(), pdf["_asks"].tolist(), zip(*(pdf[c].tolist() for c in shown))):
                if segment != current:
                    current, best = segment, _BestSoFar()
                best.add(time, reading[1], reading)
                if asks:
                    found.append(best.after(high - horizon))
            asking = pdf.loc[pdf["_asks"], [*keys, order]].reset_index(drop=True)
            yield pd.concat([asking, pd.DataFrame(found, columns=[f"best_{c}" for c in shown])], axis=1)

    return rows.mapInPandas(go_through, T.StructType(fields))
