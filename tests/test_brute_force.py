"""Jobs without an exact SQL statement, checked against brute-force Python.

Sketch estimates must stay within their stated error; quarantine tables must
hold exactly the records a plain-Python parser rejects.
"""

import datetime as dt
import math
import os
import re

import duckdb
import pytest

from conftest import data_root
from oracle import duck
from tidepool.plans import orders, telemetry, ticks, topics, words

WORD = re.compile(r"[A-Za-z0-9_]+")
INT = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*")


def _epoch_us(ts: dt.datetime) -> int:
    """Epoch microseconds of a timestamp returned by the session (UTC wall clock)."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _base(scale="sf0.01"):
    return os.path.join(data_root(), scale)


def _words(value):
    return WORD.findall(value.lower())


def _int(text, bits):
    if text is None or not INT.fullmatch(text):
        return None
    n = int(text)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _fields(text, sep):
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def telemetry_ok(value):
    if value is None or len(value) < 2:
        return False
    f = _fields(value[1:-1], ",")
    if len(f) < 4:
        return False
    return (_int(f[0], 32) is not None and _int(f[1], 32) is not None
            and DECIMAL.fullmatch(f[2]) is not None and _int(f[3], 64) is not None)


# Blank characters: ASCII white space, the information separators U+001C to
# U+001F, and the Unicode space separators except the no-break spaces.
BLANK = set(" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\u1680\u205f\u3000"
            + "".join(chr(c) for c in range(0x2000, 0x200B) if c != 0x2007))


def order_status(value):
    if value is None or all(ch in BLANK for ch in value):
        return "blank"
    f = _fields(value, ":")
    if len(f) < 3 or _int(f[0], 32) is None or _int(f[2], 32) is None:
        return "bad"
    return "ok"


@pytest.fixture(scope="module")
def con():
    return duck(_base())


def test_approx_distinct_words_per_file(spark, con):
    got = {r.file_name: r.distinct_words
           for r in words.approx_distinct_words_per_file(spark, _base()).collect()}
    exact = {}
    for name, value in con.execute("SELECT file_name, value FROM text_lines").fetchall():
        exact.setdefault(name, set()).update(_words(value))
    exact = {k: len(v) for k, v in exact.items() if v}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, name


def test_approx_top_words(spark, con):
    counts = {}
    for (value,) in con.execute("SELECT value FROM text_lines").fetchall():
        for w in _words(value):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    got = {r.word: r.estimated_count for r in words.approx_top_words(spark, _base()).collect()}
    assert len(got) <= 100
    for w, c in counts.items():
        if c > total / 100:
            assert w in got, w
    for w, est in got.items():
        assert abs(est - counts[w]) <= total / 1000, w
        assert counts[w] >= total / 100 - total / 1000, w


def _rank_ok(values, reported, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    lo = values.index(reported) + 1
    hi = n - values[::-1].index(reported)
    target = q * n
    return lo - tolerance * n - 1 <= target <= hi + tolerance * n


def test_approx_speed_quantiles(spark, con):
    rows = telemetry.approx_speed_quantiles_per_car(spark, _base()).collect()
    readings = con.execute(f"SELECT car_id, speed FROM ({telemetry.READINGS_SQL})").fetchall()
    by_car = {}
    for car, speed in readings:
        by_car.setdefault(car, []).append(speed)
    assert {r.car_id for r in rows} == set(by_car)
    for r in rows:
        speeds = by_car[r.car_id]
        assert r.readings == len(speeds)
        assert _rank_ok(speeds, r.p50_speed, 0.5) and _rank_ok(speeds, r.p95_speed, 0.95)


def test_approx_message_latency_quantiles(spark, con):
    rows = topics.approx_message_latency_quantiles(spark, _base()).collect()
    lat = con.execute(f"""
        SELECT epoch_us("timestamp") - epoch_us("timestamp") % 60000000 AS w,
               epoch_ms("timestamp") - event_ms
        FROM ({topics.MESSAGE_TIMES_SQL}) WHERE event_ms IS NOT NULL""").fetchall()
    by_window = {}
    for w, v in lat:
        by_window.setdefault(w, []).append(v)
    assert len(rows) == len(by_window)
    for r in rows:
        values = by_window[_epoch_us(r.window_start)]
        assert r.messages == len(values)
        assert _rank_ok(values, r.p50_latency_ms, 0.5) and _rank_ok(values, r.p99_latency_ms, 0.99)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_telemetry_quarantine(spark, scale):
    base = _base(scale)
    lines = duckdb.sql(f"SELECT line_id, value FROM '{base}/telemetry_lines.parquet'").fetchall()
    want = {line_id for line_id, value in lines if not telemetry_ok(value)}
    got = telemetry.malformed_telemetry_quarantine(spark, base).collect()
    assert {r.line_id for r in got} == want
    assert all(r.reason for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_quarantine(spark, scale):
    base = _base(scale)
    records = duckdb.sql(f"""SELECT DISTINCT "partition", "offset", decode(value)
                             FROM '{base}/topic_records.parquet' WHERE topic = 'shop.orders'""").fetchall()
    want = {(p, o) for p, o, v in records if order_status(v) == "bad"}
    got = orders.malformed_order_quarantine(spark, base).collect()
    assert {(r.partition, r.offset) for r in got} == want
    assert all(r.reason for r in got)


def test_streaming_tick_summary_keeps_what_the_exact_rule_keeps(spark):
    base = _base("sf0.001")
    exact = {(r.key, r.window_start): r.n for r in ticks.tick_window_summary(spark, base).collect()}
    live = {(r.key, r.window_start): r.n
            for r in ticks.streaming_tick_window_summary(spark, base).collect()}
    for key, n in exact.items():
        assert live.get(key, 0) >= n, key
    assert not math.isnan(sum(live.values()))
