"""Exactly-once deliveries: all-or-nothing batches and resumable loads.

Both rest on Structured Streaming's file sink: a micro-batch becomes visible
only when its entry is written to the sink's commit log, a failed
micro-batch leaves nothing visible and is re-run from the checkpoint, and a
re-run micro-batch replaces its own files instead of adding to them.  Readers
that read the sink folder with Spark therefore never see partial or repeated
output.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tidepool.sources.batches import CommittedBatches


def publish_in_batches(records: DataFrame, batch_size: int = 100, grace: str = "1 minute",
                       partition: str = "partition", offset: str = "offset",
                       time_col: str = "timestamp") -> DataFrame:
    """Hold records back until their batch of ``batch_size`` is complete.

    A batch is ``batch_size`` consecutive offsets of one source partition
    (``offset div batch_size``); it is released in one piece, in one
    micro-batch, once all its offsets are present.  A batch that stays
    incomplete is released as it stands when the watermark on ``time_col``
    passes its newest record by ``grace`` (this is how the last, short batch
    of a finished input is published).  Input must be de-duplicated and
    carry a watermark on ``time_col``.  Output: the input columns plus
    ``batch``.
    """
    fields = records.schema.fields
    names = [f.name for f in fields]
    out_schema = T.StructType([*fields, T.StructField("batch", T.LongType())])
    state_schema = T.StructType([T.StructField("rows", T.StringType()),
                                 T.StructField("newest_ms", T.LongType())])
    grace_ms = interval_ms(grace)
    time_pos = names.index(time_col)

    def step(group_key, chunks, state):
        if state.hasTimedOut:
            rows = json.loads(state.get[0])
            state.remove()
            if rows:
                yield _frame(rows, names, time_pos, group_key[1])
            return
        held = json.loads(state.get[0]) if state.exists else []
        newest = state.get[1] if state.exists else None
        for pdf in chunks:
            for rec in pdf.itertuples(index=False, name=None):
                rec = list(rec)
                ts = pd.Timestamp(rec[time_pos])
                ms = int(ts.value // 1_000_000)
                rec[time_pos] = ms
                held.append(rec)
                newest = ms if newest is None else max(newest, ms)
        if len({r[names.index(offset)] for r in held}) >= batch_size:
            state.remove()
            yield _frame(held, names, time_pos, group_key[1])
            return
        state.update((json.dumps(held), newest))
        state.setTimeoutTimestamp(newest + grace_ms)

    keyed = records.withColumn("_batch", F.floor(F.col(offset) / F.lit(batch_size)).cast("bigint"))
    grouped = keyed.groupBy(partition, "_batch")
    return grouped.applyInPandasWithState(
        lambda k, it, s: step(k, (c.drop(columns=["_batch"]) for c in it), s),
        out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)


def _frame(rows, names, time_pos, batch) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=names)
    pdf[names[time_pos]] = pd.to_datetime(pdf[names[time_pos]], unit="ms", utc=True)
    pdf["batch"] = batch
    return pdf


def interval_ms(text: str) -> int:
    """Milliseconds of a time span like "2 minutes"."""
    amount, unit = text.split()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000}
    return int(float(amount) * scale[unit.rstrip("s")])


class BufferedLoad:
    """``foreachBatch`` writer that loads a table only in batches of ``min_records``.

    Each micro-batch first lands in a buffer.  Once the records buffered since
    the last load reach ``min_records``, they are written to the table as one
    load, numbered like the micro-batch that completed it; Spark commits the
    stream's read position after the writer returns.  Buffer and table count
    only finished batches, so a failed or replayed one neither loses nor
    repeats a record, and a restart resumes with the buffer intact.
    ``finish`` loads what is left when the input has ended.
    """

    def __init__(self, spark, path: str, min_records: int = 200):
        self.buffer = CommittedBatches(spark, f"{path.rstrip('/')}/buffer")
        self.loads = CommittedBatches(spark, f"{path.rstrip('/')}/table")
        self.min_records = min_records

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.buffer.write(batch, batch_id)
        self._load(batch_id, self.min_records)

    def _load(self, upto: int, least: int) -> None:
        last = self.loads.last()
        if last < upto:
            pending = self.buffer.read().where((F.col("batch") > last) & (F.col("batch") <= upto)).drop("batch")
            if pending.count() >= least:
                self.loads.write(pending, upto)

    def finish(self) -> None:
        """Load the records still buffered once the input has ended."""
        self._load(self.buffer.last(), 1)

    def table(self) -> DataFrame:
        return self.loads.read().drop("batch")
