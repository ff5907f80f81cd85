"""Physical-plan checks: parsing, windows and joins stay on the JVM, keyed
scans never gather a whole input into one partition, and scans read only the
columns and rows a job needs."""

import contextlib
import io
import os

import pytest
from tidepool.plans import joins, ticks, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_closing_windows_are_scanned_in_blocks(spark, sf0001, monkeypatch):
    scan, numbers = ticks.exclusive_over_buckets, []

    def noted(summary, keys, bucket, specs):
        numbers.extend(row[0] for row in summary.select(bucket).collect())
        return scan(summary, keys, bucket, specs)

    monkeypatch.setattr(ticks, "exclusive_over_buckets", noted)
    ticks.window_close_latency(spark, sf0001)
    assert len(numbers) > 2 and len({number // 4096 for number in numbers}) <= 2
