"""Time helpers: epoch milliseconds, epoch-aligned windows, UTC rendering.

Windows are computed arithmetically on epoch micro- or milliseconds.  That is
the same half-open, epoch-aligned rule as ``F.window`` but keeps the window
start a plain column, usable as a grouping or join key and cheap to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.util import col_of

UTC_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"
# Epoch milliseconds of 10000-01-01: later (or very negative) instants have no
# timestamp in the usual calendar, so conversions give null for them.
MAX_MS = 253402300800000


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond part truncated)."""
    return F.unix_millis(col_of(ts))


def epoch_us(ts) -> Column:
    return F.unix_micros(col_of(ts))


def from_ms(ms) -> Column:
    """Timestamp of epoch milliseconds; null outside years 1 to 9999."""
    m = col_of(ms)
    return F.when((m > F.lit(-MAX_MS)) & (m < F.lit(MAX_MS)), F.timestamp_millis(m))


def floor_to(value, size) -> Column:
    """Round ``value`` down to a multiple of ``size`` (works for negatives)."""
    v = col_of(value)
    return v - F.pmod(v, F.lit(size))


def window_start_us(ts, size_ms: int) -> Column:
    """Start, in epoch microseconds, of the tumbling window holding ``ts``."""
    return floor_to(epoch_us(ts), size_ms * 1000)


def window_start_ts(ts, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts``."""
    return F.timestamp_micros(window_start_us(ts, size_ms))


def utc_text(ts, fmt: str = UTC_TEXT) -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(col_of(ts), F.current_timezone()), fmt)


def ms_text(ms, fmt: str = UTC_TEXT) -> Column:
    return utc_text(from_ms(ms), fmt)
