"""Small exact cases for the tokenizers, parsers, windows, joins and triggers."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions import (is_blank, parse_message_time, parse_order, parse_telemetry,
                                parse_tick, whitespace_tokens, word_tokens)
from tidepool.operators.aggregate import (count_window_sums, filter_groups, grouped_sum,
                                          running_totals, sql_query)
from tidepool.functions.text import prefix_values, suffix_values
from tidepool.operators.eventtime import (mark_late, order_violations, watermark_trace,
                                          with_arrival_time, with_event_time)
from tidepool.operators.prefix import bucket_of
from tidepool.plans.telemetry import top_speeds
from tidepool.plans.ticks import window_summary_text

EPOCH = dt.datetime(1970, 1, 1)


def ts(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def one_col(spark, values, name="value", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_word_tokens(spark):
    row = one_col(spark, ["Café a_b, it's"]).select(word_tokens("value").alias("w")).first()
    assert row.w == ["caf", "a_b", "it", "s"]


def test_whitespace_tokens(spark):
    rows = one_col(spark, [" x  y ", "", "  ", "a b\tc"]).select(
        "value", whitespace_tokens("value").alias("t")).collect()
    got = {r.value: r.t for r in rows}
    assert got[" x  y "] == ["", "x", "", "y"]
    assert got[""] == [""]
    assert got["  "] == []
    assert got["a b\tc"] == ["a b", "c"]


def test_blank(spark):
    nbsp = "\u00a0"  # a no-break space is not white space for blank detection
    values = [None, "", "\t ", " x", nbsp, " \n", "\x1c", "\u2003", "\u3000 "]
    rows = one_col(spark, values).select("value", is_blank("value").alias("b")).collect()
    kept = [r.value for r in rows if not r.b]
    assert sorted(kept) == [" x", nbsp]


def test_parse_order(spark):
    # Made-up order messages, several deliberately malformed for the test.
    lines = ["4:abc:250", "4:abc:250:z", "4:abc", "4:abc: 250", "4:abc:2.5", "3000000000:a:1",
             "5::7", "+6:x:-1", "7:x:8\n"]
    p = parse_order("value")
    rows = one_col(spark, lines).select("value", *p.columns(with_reason=True)).collect()
    got = {r.value: (r.order_id, r.order_no, r.order_price) if r.ok else None for r in rows}
    assert got["4:abc:250"] == (4, "abc", 250)
    assert got["4:abc:250:z"] == (4, "abc", 250)
    assert got["5::7"] == (5, "", 7)
    assert got["+6:x:-1"] == (6, "x", -1)
    for bad in ["4:abc", "4:abc: 250", "4:abc:2.5", "3000000000:a:1", "7:x:8\n"]:
        assert got[bad] is None, bad
    assert all(r.reason for r in rows if not r.ok)


def test_parse_telemetry(spark):
    # Made-up telemetry lines, several deliberately malformed for the test.
    lines = ["(7,60,12.5,1000)", "[7,60,12.5,1000]", "(7, 60, 12.5, 1000)", "(7,60,1e2,5,9)",
             "(7,60, 12.5 ,1000)", "(", "(7,60,12.5)", "(7,fast,1.0,1)"]
    p = parse_telemetry("value")
    rows = one_col(spark, lines).select("value", *p.columns()).collect()
    got = {r.value: (r.car_id, r.speed, r.distance, r.ts_ms) if r.ok else None for r in rows}
    assert got["(7,60,12.5,1000)"] == (7, 60, 12.5, 1000)
    assert got["[7,60,12.5,1000]"] == (7, 60, 12.5, 1000)
    assert got["(7,60,1e2,5,9)"] == (7, 60, 100.0, 5)
    assert got["(7,60, 12.5 ,1000)"] == (7, 60, 12.5, 1000)
    for bad in ["(7, 60, 12.5, 1000)", "(", "(7,60,12.5)", "(7,fast,1.0,1)"]:
        assert got[bad] is None, bad


def test_parse_tick(spark):
    # Made-up socket lines, several deliberately malformed for the test.
    lines = ["x,101", "x 101", "x,-101", "x,", "x,10a", " 5", "k;7;extra", "x,99999999999999999999"]
    p = parse_tick("value")
    rows = one_col(spark, lines).select("value", *p.columns()).collect()
    got = {r.value: (r.key, r.event_ms) if r.ok else None for r in rows}
    assert got["x,101"] == got["x 101"] == got["x,-101"] == ("x", 101000)
    assert got["x,"] is None and got["x,10a"] is None
    assert got[" 5"] == ("", 5000)
    assert got["k;7;extra"] == ("k", 7000)
    assert got["x,99999999999999999999"] is None


def test_parse_message_time(spark):
    # Made-up timed messages, some deliberately malformed for the test.
    p = parse_message_time("value")
    rows = one_col(spark, ["hi,42", "42", "a,b,42", "x, 42", None]).select(
        "value", *p.columns()).collect()
    got = {r.value: r.event_ms if r.ok else None for r in rows}
    assert got == {"hi,42": 42, "42": 42, "a,b,42": None, "x, 42": None, None: None}


def test_grouped_sum_sql_and_having(spark):
    df = spark.createDataFrame([("Hello", 1), ("Ciao", 1), ("Hello", 1)], "word string, frequency long")
    summed = {r.word: r.total for r in grouped_sum(df, "word", "frequency").collect()}
    assert summed == {"Hello": 2, "Ciao": 1}
    via_sql = sql_query(spark, "SELECT word, SUM(frequency) AS f FROM wc GROUP BY word", wc=df)
    assert {r.word: r.f for r in via_sql.collect()} == summed
    kept = filter_groups(df, "word", "frequency", lambda s: s == 2).collect()
    assert [(r.word, r.total) for r in kept] == [("Hello", 2)]


def test_running_totals_emit_per_record(spark):
    df = spark.createDataFrame([(1, "x", 1), (2, "y", 1), (3, "x", 1), (4, "x", 1)],
                               "seq long, key string, value long")
    out = running_totals(df, "key", "value", [F.col("seq")], bucket_of(F.col("seq"), 2))
    assert sorted((r.seq, r.key, r.total) for r in out.collect()) == [
        (1, "x", 1), (2, "y", 1), (3, "x", 2), (4, "x", 3)]


def _count_windows(spark, values, size, slide, bucket=3):
    df = spark.createDataFrame([(i + 1, "k", v) for i, v in enumerate(values)],
                               "seq long, key string, value long")
    out = count_window_sums(df, "key", "value", [F.col("seq")], bucket_of(F.col("seq"), bucket),
                            size, slide)
    return [r.total for r in out.orderBy("k").collect()]


def test_count_windows(spark):
    assert _count_windows(spark, [1] * 17, 10, 5) == [5, 10, 10]
    assert _count_windows(spark, [1] * 3, 10, 5) == []
    assert _count_windows(spark, list(range(1, 8)), 3, 2) == [3, 9, 15]
    assert _count_windows(spark, [None, None, 4, None], 2, 2) == [None, 4]


def test_late_data(spark):
    lines = spark.createDataFrame([(1, "x", 101000), (2, "y", 125000), (3, "x", 102000),
                                   (4, "x", 114000), (5, "x", 111000)],
                                  "seq long, key string, event_ms long")
    late = {r.seq: (r.watermark_before_ms, r.is_late)
            for r in mark_late(lines, "event_ms", "seq", 10000, 10000, bucket_rows=2).collect()}
    assert late == {1: (-10000, False), 2: (91000, False), 3: (115000, True),
                    4: (115000, False), 5: (115000, False)}
    trace = {r.seq: r.max_ms for r in watermark_trace(lines, "event_ms", "seq", 10000, 2).collect()}
    assert trace == {1: 101000, 2: 125000, 3: 125000, 4: 125000, 5: 125000}
    bad = sorted(r.seq for r in order_violations(lines, [], "event_ms", "seq", 2).collect())
    assert bad == [3, 4, 5]
    kept = mark_late(lines, "event_ms", "seq", 10000, 10000, 2).where(~F.col("is_late"))
    summary = (kept.groupBy("key", "window_start_ms")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("first"),
                        F.max("event_ms").alias("last"))
                   .withColumn("end_ms", F.col("window_start_ms") + 10000))
    rows = window_summary_text(summary, "window_start_ms", "end_ms").where(
        "key = 'x' AND first_ms = '111000'").collect()
    assert [tuple(r) for r in rows] == [("x", 2, "111000", "114000", "1970-01-01 00:01:50.000",
                                         "1970-01-01 00:02:00.000")]


def _readings(spark, rows):
    return spark.createDataFrame([(seq, 0, sp, float(d), t) for seq, sp, d, t in rows],
                                 "line_id long, car_id int, speed int, distance double, ts_ms long")


def test_top_speed_boundaries(spark):
    rows = [(1, 90, 0.0, 0), (2, 70, 50.0, 4000), (3, 70, 50.5, 9999), (4, 60, 101.0, 10000),
            (5, 99, 120.0, 10000), (6, 40, 400.0, 25000)]
    out = top_speeds(_readings(spark, rows)).collect()
    assert sorted((r.fired_line_id, r.line_id) for r in out) == [(3, 1), (4, 2), (6, 6)]


def test_top_speed_golden_prefix(spark):
    speeds = [55, 50, 55, 50, 55, 60, 65, 60, 55, 60, 55, 50, 55, 60, 55, 50, 45, 50, 55, 50]
    rows, dist = [], 0.0
    for i, sp in enumerate(speeds, start=1):
        dist += sp / 3.6
        rows.append((i, sp, dist, 1001 * i))
    out = top_speeds(_readings(spark, rows)).collect()
    assert sorted((r.fired_line_id, r.line_id) for r in out) == [
        (5, 1), (8, 7), (12, 7), (16, 7), (20, 14)]


def test_relay_values_and_time_columns(spark):
    df = spark.createDataFrame([("a,5",), (None,)], "value string")
    out = df.select(prefix_values("value").alias("p"), suffix_values("value").alias("s")).collect()
    assert [(r.p, r.s) for r in out] == [("PREFIX:a,5", "a,5!!!"), (None, "null!!!")]
    timed = with_event_time(spark.createDataFrame([(1500,)], "ms long"), "ms")
    assert timed.first().event_time == ts(1500)
    stamped = with_arrival_time(spark.createDataFrame([(1,)], "x int"))
    assert stamped.first().arrival_time is not None
