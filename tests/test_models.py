"""Operators against plain-Python models of their rules, on random small inputs.

Bucket widths are kept tiny so that every run crosses many buckets and the
carries between buckets are exercised, with duplicate times and hot keys.
"""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.aggregate import best_by_value, count_window_sums, running_totals
from tidepool.operators.eventtime import mark_late, order_violations
from tidepool.operators.prefix import bucket_of, with_previous
from tidepool.operators.triggers import distance_firings, trailing_best
from tidepool.plans.telemetry import speed_windows

EPOCH = dt.datetime(1970, 1, 1)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),   # one key holds most rows
              st.integers(min_value=0, max_value=400),
              st.one_of(st.none(), st.integers(min_value=-5, max_value=50))),
    min_size=1, max_size=120)


def _frame(spark, rows):
    data = [(i, k, EPOCH + dt.timedelta(milliseconds=t), v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, key string, ts timestamp, value long")


def _ordered(rows):
    """Per key, rows sorted by (time, value nulls first, arrival) like the operators."""
    by_key = {}
    for i, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, v is not None, v if v is not None else 0, i, v))
    return {k: sorted(r) for k, r in by_key.items()}


@SETTINGS
@given(rows=rows_strategy)
def test_running_totals_model(spark, rows):
    df = _frame(spark, rows)
    out = running_totals(df, "key", "value", [F.col("ts"), F.col("value").asc_nulls_first()],
                         bucket_of(F.unix_millis("ts"), 37))
    got = [(r.key, r.total) for r in out.collect()]
    want = []
    for k, items in _ordered(rows).items():
        total = None
        for _, _, _, _, v in items:
            if v is not None:
                total = (total or 0) + v
            want.append((k, total))
    assert sorted(got, key=repr) == sorted(want, key=repr)


@SETTINGS
@given(rows=rows_strategy, size=st.integers(1, 7), slide=st.integers(1, 4))
def test_count_windows_model(spark, rows, size, slide):
    df = _frame(spark, rows)
    out = count_window_sums(df, "key", "value", [F.col("ts"), F.col("value").asc_nulls_first()],
                            bucket_of(F.unix_millis("ts"), 29), size, slide)
    got = sorted(((r.key, r.k, r.total) for r in out.collect()), key=repr)
    want = []
    for k, items in _ordered(rows).items():
        values = [v for *_, v in items]
        for n in range(slide, len(values) + 1, slide):
            window = [v for v in values[max(0, n - size):n] if v is not None]
            want.append((k, n, sum(window) if window else None))
    assert got == sorted(want, key=repr)


tick_strategy = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 300)),
                         min_size=1, max_size=80)


@SETTINGS
@given(ticks=tick_strategy)
def test_late_marking_model(spark, ticks):
    df = spark.createDataFrame([(i, k, t * 1000) for i, (k, t) in enumerate(ticks)],
                               "seq long, key string, event_ms long")
    got = {r.seq: (r.watermark_before_ms, r.is_late)
           for r in mark_late(df, "event_ms", "seq", 10_000, 10_000, bucket_rows=7).collect()}
    high = 0
    for i, (_, t) in enumerate(ticks):
        before = high - 10_000
        start = (t * 1000) - (t * 1000) % 10_000
        assert got[i] == (before, start + 9_999 <= before)
        high = max(high, t * 1000)
    bad = {r.seq: r.prior_max for r in order_violations(df, "key", "event_ms", "seq", 5).collect()}
    seen, want = {}, {}
    for i, (k, t) in enumerate(ticks):
        if k in seen and t * 1000 < seen[k]:
            want[i] = seen[k]
        seen[k] = max(seen.get(k, t * 1000), t * 1000)
    assert bad == want


def _trigger_model(readings, threshold, horizon):
    """Sequential model: anchor, buffer pruned at firings, fastest emitted."""
    out, state = [], {}
    for line_id, car, speed, dist, ts in readings:
        s = state.setdefault(car, {"anchor": None, "buf": []})
        s["buf"].append((line_id, speed, dist, ts))
        if s["anchor"] is None:
            s["anchor"] = dist
            continue
        if dist - s["anchor"] > threshold:
            high = max(r[3] for r in s["buf"])
            s["buf"] = [r for r in s["buf"] if r[3] > high - horizon]
            best = max(s["buf"], key=lambda r: (r[1], -r[0]))
            out.append((car, line_id, s["anchor"], best[0], best[1]))
            s["anchor"] = dist
    return out


@SETTINGS
@given(seed=st.integers(0, 10_000))
def test_top_speed_model(spark, seed):
    rng = random.Random(seed)
    readings, dist, ts = [], {0: 0.0, 1: 0.0}, {0: 0, 1: 0}
    for line_id in range(1, 150):
        car = 0 if rng.random() < 0.8 else 1          # one car holds most readings
        dist[car] += rng.choice([0.0, 5.0, 12.5, 30.0, 80.0])
        ts[car] += rng.choice([400, 900, 1000, 1500])
        late = rng.random() < 0.1
        readings.append((line_id, car, rng.choice([40, 50, 60]), dist[car] - (20.0 if late else 0.0),
                         ts[car] - (12_000 if late else 0)))
    df = spark.createDataFrame(readings, "line_id long, car_id int, speed int, distance double, ts_ms long")
    want = _trigger_model(readings, 50.0, 10_000)
    fired = distance_firings(df, "car_id", "line_id", "distance", 50.0, bucket_rows=16).collect()
    assert sorted((r.car_id, r.line_id, r.previous_anchor) for r in fired) == \
        sorted((c, line, anchor) for c, line, anchor, _, _ in want)
    best = trailing_best(df, "car_id", "line_id", "ts_ms", "speed", 10_000,
                         targets=df.where(F.col("line_id").isin([w[1] for w in want]) if want
                                          else F.lit(False)),
                         bucket_rows=16, horizons_per_bucket=1).collect()
    assert sorted((r.car_id, r.line_id, r.best_line_id, r.best_speed) for r in best) == \
        sorted((c, line, b, sp) for c, line, _, b, sp in want)


@SETTINGS
@given(rows=rows_strategy)
def test_previous_row_model(spark, rows):
    df = _frame(spark, rows)
    out = with_previous(df, "key", ["ts", "seq"], bucket_of(F.unix_millis("ts"), 23), ["seq", "value"])
    got = sorted(((r.seq, r.previous_seq, r.previous_value) for r in out.collect()), key=repr)
    last, want = {}, []
    for i, (k, t, v) in sorted(enumerate(rows), key=lambda x: (x[1][1], x[0])):
        prev = last.get(k)
        want.append((i, prev[0] if prev else None, prev[1] if prev else None))
        last[k] = (i, v)
    assert got == sorted(want, key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-2 ** 31, 2 ** 31 - 1),
                               st.integers(-2 ** 62, 2 ** 62)), min_size=1, max_size=40,
                     unique_by=lambda r: r[2]))
def test_best_by_value_model(spark, rows):
    df = spark.createDataFrame(rows, "key string, value int, ord long")
    got = {r.key: (r.value, r.ord) for r in best_by_value(df, "key", ["value", "ord"], "value", "ord").collect()}
    want = {}
    for k, v, o in rows:
        if k not in want or (v, -o) > (want[k][0], -want[k][1]):
            want[k] = (v, o)
    assert got == want


def test_speed_windows_beyond_year_9999_stay_apart(spark):
    rows = [("a", 1000, 5, 1.0), ("a", 300_000_000_000_000, 7, 2.0), ("a", 300_000_000_020_000, 9, 3.0)]
    found = speed_windows(spark.createDataFrame(rows, "car_id string, ts_ms long, speed int, distance double")).collect()
    assert sorted((r.min_speed, r.window_start is None) for r in found) == [(5, False), (7, True), (9, True)]
