"""Record parsers for the landed text formats.

Every parser is a set of JVM-side Column expressions returning the parsed
fields, an ``ok`` flag and a ``reason`` (null when ``ok``).  Failed records
get null fields, so callers can keep them (``ok`` false), drop them, or route
them to a quarantine table.

Numbers follow strict integer syntax: an optional sign and ASCII digits, no
spaces.  Spark's own cast would accept surrounding blanks, so each number is
checked against an anchored pattern first and then converted with
``try_cast``, which gives null on overflow.  ``\\z`` (not ``$``) anchors the
end, so a trailing newline is rejected too.

Field splitting follows the "trailing empty fields dropped" convention of
line-oriented formats; only the existence of the needed fields matters, and a
needed field that is empty is already a bad number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import is_blank
from tidepool.functions.util import col_of

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
# A decimal number with an optional exponent, surrounded by optional control
# characters or spaces (the characters up to U+0020).
# Tick fields: the leading run of word characters (possibly empty) is the
# key; the run after the first separator run is the seconds field.
TICK_KEY = r"\A([A-Za-z0-9_]*)"
TICK_SECONDS = r"\A[A-Za-z0-9_]*[^A-Za-z0-9_]+([A-Za-z0-9_]*)"
DECIMAL_PATTERN = r"\A[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"


def strict_int(text, kind: str = "int") -> Column:
    """``text`` as a 32-bit (``int``) or 64-bit (``bigint``) integer, else null."""
    c = col_of(text)
    return F.when(c.rlike(INT_PATTERN), c.try_cast(kind))


def strict_double(text) -> Column:
    c = col_of(text)
    inner = F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.when(c.rlike(DECIMAL_PATTERN), inner.try_cast("double"))


@dataclass(frozen=True)
class Parsed:
    """Parsed fields (name -> Column), the ok flag and the failure reason."""

    fields: dict
    ok: Column
    reason: Column

    def columns(self, with_reason: bool = False) -> list[Column]:
        """Parsed fields (null on failure), ``ok`` and optionally ``reason``."""
        out = [F.when(self.ok, c).alias(name) for name, c in self.fields.items()]
        out.append(self.ok.alias("ok"))
        if with_reason:
            out.append(self.reason.alias("reason"))
        return out

    def select(self, df: DataFrame, *keep, with_reason: bool = False, strict: Column | str | None = None) -> DataFrame:
        """``df`` projected to ``keep``, the parsed fields, ``ok`` and ``reason``.

        With ``strict``, a text that tells which record it is, the first
        record that fails stops the job with an error that names it.

        The checks are evaluated once per row in a first projection; the
        second only masks failed fields, so no check is repeated per field.
        """
        raw = df.select(*keep, *[c.alias(f"_raw_{n}") for n, c in self.fields.items()],
                        self.reason.alias("reason"))
        kept = raw.columns[:len(keep)]
        if strict is not None:
            named = df.select(*keep, *[c.alias(f"_raw_{n}") for n, c in self.fields.items()],
                              self.reason.alias("reason"), F.coalesce(col_of(strict).cast("string"), F.lit("null")).alias("_record"))
            error = F.raise_error(F.concat(F.lit("malformed record "), "_record", F.lit(": "), "reason"))
            raw = named.where(F.when(F.col("reason").isNull(), True).otherwise(error.cast("boolean"))).drop("_record")
        ok = F.col("reason").isNull()
        out = [*kept, *[F.when(ok, F.col(f"_raw_{n}")).alias(n) for n in self.fields],
               ok.alias("ok")]
        if with_reason:
            out.append("reason")
        return raw.select(*out)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, why in checks:
        expr = F.when(failed, F.lit(why)) if expr is None else expr.when(failed, F.lit(why))
    return expr


def parse_order(value) -> Parsed:
    """``order_id:order_no:order_price`` -> (int, string, int).

    Blank messages fail; surplus fields are ignored; ``order_no`` may be empty.
    """
    v = col_of(value)
    parts = F.split(v, ":", -1)
    f1, f2, f3 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    order_id = strict_int(f1)
    price = strict_int(f3)
    blank = is_blank(v)
    reason = _first_failure([
        (blank, "blank message"),
        (f3.isNull() | (f3 == F.lit("")), "fewer than three fields"),
        (order_id.isNull(), "order_id is not a 32-bit integer"),
        (price.isNull(), "order_price is not a 32-bit integer"),
    ])
    ok = reason.isNull()
    return Parsed({"order_id": order_id, "order_no": f2, "order_price": price}, ok, reason)


def parse_telemetry(value) -> Parsed:
    """``(car_id,speed,distance,ts_ms)`` -> (int, int, double, bigint).

    The first and last characters are dropped unchecked, so square brackets
    parse like parentheses.  Surplus fields are ignored.
    """
    v = col_of(value)
    n = F.char_length(v)
    inner = F.when(n >= 2, F.substring(v, F.lit(2), n - 2))
    parts = F.split(inner, ",", -1)
    f = [F.get(parts, i) for i in range(4)]
    car_id, speed = strict_int(f[0]), strict_int(f[1])
    distance, ts_ms = strict_double(f[2]), strict_int(f[3], "bigint")
    reason = _first_failure([
        (v.isNull() | (n < 2), "shorter than two characters"),
        (f[3].isNull() | (f[3] == F.lit("")), "fewer than four fields"),
        (car_id.isNull(), "car_id is not a 32-bit integer"),
        (speed.isNull(), "speed is not a 32-bit integer"),
        (distance.isNull(), "distance is not a decimal number"),
        (ts_ms.isNull(), "ts_ms is not a 64-bit integer"),
    ])
    ok = reason.isNull()
    return Parsed({"car_id": car_id, "speed": speed, "distance": distance, "ts_ms": ts_ms},
                  ok, reason)


def parse_tick(value) -> Parsed:
    """``key<sep>epoch_seconds`` -> (key, event_ms).

    The separator is any run of characters other than ASCII letters, digits
    and underscore, so a minus sign separates too.  A leading separator gives
    an empty key.  Seconds are ASCII digits; ``event_ms`` must fit 64 bits.
    """
    v = col_of(value)
    key = F.regexp_extract(v, TICK_KEY, 1)
    secs = F.regexp_extract(v, TICK_SECONDS, 1)
    event_ms = F.when(secs.rlike(DIGITS_PATTERN),
                      F.try_multiply(secs.try_cast("bigint"), F.lit(1000).cast("bigint")))
    reason = _first_failure([
        (v.isNull(), "null line"),
        (secs == F.lit(""), "fewer than two fields"),
        (~secs.rlike(DIGITS_PATTERN), "seconds are not ASCII digits"),
        (event_ms.isNull(), "milliseconds overflow 64 bits"),
    ])
    ok = reason.isNull()
    return Parsed({"key": key, "event_ms": event_ms}, ok, reason)


def parse_message_time(value) -> Parsed:
    """Event time of ``message,epoch_ms``: everything after the first comma.

    A message without a comma is read whole; a second comma makes it fail.
    """
    v = col_of(value)
    pos = F.instr(v, ",")
    tail = F.when(pos > 0, F.substring(v, pos + 1, F.lit(2 ** 31 - 1))).otherwise(v)
    event_ms = strict_int(tail, "bigint")
    reason = _first_failure([
        (v.isNull(), "null message"),
        (event_ms.isNull(), "event time is not a 64-bit integer"),
    ])
    ok = reason.isNull()
    return Parsed({"event_ms": event_ms}, ok, reason)
