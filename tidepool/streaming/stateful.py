"""Streaming forms of the per-record stateful operators.

Spark's streaming aggregates emit once per key and micro-batch, whereas these
operators emit at every record (running counts), at every n-th record (count
windows) or at data-driven firings (distance trigger).  Each is a keyed
``applyInPandasWithState`` step: the micro-batch rows of one key arrive as
pandas chunks, are joined and sorted by the arrival order, and the small
per-key state (a counter, an anchor, a 10-second buffer) carries over to the
next micro-batch through the checkpointed state store.  A micro-batch is
bounded by the source's per-trigger limits, which bounds every group.

The results equal the batch operators for any split of the input into
micro-batches, provided micro-batches arrive in arrival order (landed files
taken oldest first).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def _collect(chunks, order) -> pd.DataFrame:
    parts = [c for c in chunks if len(c)]
    if not parts:
        return pd.DataFrame()
    pdf = pd.concat(parts, ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def running_occurrences(tokens: DataFrame, key: str, order: list[str],
                        count: str = "count") -> DataFrame:
    """Streaming running count: per row, occurrences of its key so far.

    ``tokens`` holds ``key`` and the ``order`` columns (unique per key).
    Output: the input columns plus ``count`` (1 for a first occurrence).
    """
    in_fields = [tokens.schema[c] for c in [key, *order]]
    out_schema = T.StructType([*in_fields, T.StructField(count, T.LongType())])
    state_schema = T.StructType([T.StructField("seen", T.LongType())])

    def step(group_key, chunks, state):
        pdf = _collect(chunks, order)
        if pdf.empty:
            return
        seen = state.get[0] if state.exists else 0
        n = len(pdf)
        pdf[count] = range(seen + 1, seen + n + 1)
        state.update((seen + n,))
        yield pdf[[key, *order, count]]

    return tokens.select(key, *order).groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def count_window_firings(tokens: DataFrame, key: str, order: list[str], size: int = 10,
                         slide: int = 5) -> DataFrame:
    """Streaming count windows of unit values: fire at every ``slide``-th occurrence.

    Output: key, ``occurrence`` (k), the ``order`` columns of the firing row
    and ``total`` = min(k, size).
    """
    in_fields = [tokens.schema[c] for c in [key, *order]]
    out_schema = T.StructType([tokens.schema[key], T.StructField("occurrence", T.LongType()),
                               *in_fields[1:], T.StructField("total", T.LongType())])
    state_schema = T.StructType([T.StructField("seen", T.LongType())])

    def step(group_key, chunks, state):
        pdf = _collect(chunks, order)
        if pdf.empty:
            return
        seen = state.get[0] if state.exists else 0
        k = pd.Series(range(seen + 1, seen + len(pdf) + 1))
        state.update((seen + len(pdf),))
        fire = (k % slide == 0).to_numpy()
        if fire.any():
            out = pdf.loc[fire, [key, *order]].copy()
            out.insert(1, "occurrence", k[fire].to_numpy())
            out["total"] = [min(int(x), size) for x in k[fire]]
            yield out[[key, "occurrence", *order, "total"]]

    return tokens.select(key, *order).groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def top_speed_firings(readings: DataFrame, key: str = "car_id", order: str = "line_id",
                      speed: str = "speed", distance: str = "distance", ts: str = "ts_ms",
                      threshold: float = 50.0, horizon: int = 10_000) -> DataFrame:
    """Streaming distance trigger with the trailing fastest reading.

    State per key: the anchor, the highest time seen, and the readings not yet
    older than ``horizon`` behind it (pruned at every record: the cutoff only
    rises, so a pruned reading can never be emitted again).  Output per
    firing: key, ``fired_<order>``, and the emitted reading's ``order``,
    ``speed``, ``distance`` and ``ts``.
    """
    cols = [key, order, speed, distance, ts]
    f = {c: readings.schema[c] for c in cols}
    out_schema = T.StructType([f[key], T.StructField(f"fired_{order}", f[order].dataType),
                               f[order], f[speed], f[distance], f[ts]])
    state_schema = T.StructType([T.StructField("anchor", T.DoubleType()),
                                 T.StructField("max_ts", T.LongType()),
                                 T.StructField("buffer", T.StringType())])

    def step(group_key, chunks, state):
        pdf = _collect(chunks, [order])
        if pdf.empty:
            return
        if state.exists:
            anchor, max_ts, buf = state.get
            buffer = [tuple(x) for x in json.loads(buf)]
        else:
            anchor, max_ts, buffer = None, None, []
        out = []
        for o, s, d, t in zip(pdf[order].tolist(), pdf[speed].tolist(),
                              pdf[distance].tolist(), pdf[ts].tolist()):
            buffer.append((o, s, d, t))
            max_ts = t if max_ts is None else max(max_ts, t)
            cutoff = max_ts - horizon
            buffer = [r for r in buffer if r[3] > cutoff]
            if anchor is None:
                anchor = d
            elif d - anchor > threshold:
                best = max(buffer, key=lambda r: (r[1], -r[0]))
                out.append((group_key[0], o, *best))
                anchor = d
        state.update((anchor, max_ts, json.dumps(buffer)))
        if out:
            yield pd.DataFrame(out, columns=[key, f"fired_{order}", order, speed, distance, ts])

    return readings.select(*cols).groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
