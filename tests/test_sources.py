"""Landed text files, the upsert table and topic envelopes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_order
from tidepool.plans import topics as topic_plans
from tidepool.sources.files import read_lines, stream_lines, write_text
from tidepool.sources.topics import decode_records, distinct_records
from tidepool.sources.upsert import ChangelogTable, replace_statement
from tidepool.streaming.runner import run_available, sink_writer


def test_read_lines_keeps_file_and_line_order(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    texts = {"a.txt": [f"a{i}" for i in range(2000)], "b.txt": ["b0", "", "b2"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = read_lines(spark, folder).orderBy("file_name", "split_start", "line_seq").collect()
    assert [r.value for r in rows] == texts["a.txt"] + texts["b.txt"]


def test_stream_lines_and_text_sink(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="text-out-")
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("x y\nz\n")
    stream = stream_lines(spark, folder, files_per_trigger=1)
    run_available(sink_writer(stream.select("value"), os.path.join(out, "lines"),
                              os.path.join(out, "checkpoint"), fmt="text"))
    assert sorted(r.value for r in spark.read.text(os.path.join(out, "lines")).collect()) == ["x y", "z"]
    df = spark.createDataFrame([("w", 2)], "word string, n long")
    write_text(df, os.path.join(out, "rendered"), F.concat_ws(" ", "word", "n"))
    assert [r.value for r in spark.read.text(os.path.join(out, "rendered")).collect()] == ["w 2"]


def test_upsert_table_keeps_latest_and_ignores_replays(spark):
    path = tempfile.mkdtemp(prefix="upsert-")
    table = ChangelogTable(spark, path, "order_id", ["order_no", "order_price"], "bigint")
    table.initialize(spark.createDataFrame([(1, "old", 1), (3, "keep", 3)],
                                           "order_id long, order_no string, order_price int"))
    # Made-up order messages for the test.
    messages = spark.createDataFrame([(0, "1:aaa:10"), (1, "2:bbb:20"), (2, "1:ccc:5")],
                                     "seq long, value string")
    parsed = parse_order("value").select(messages, "seq").where("ok") \
        .withColumn("order_id", F.col("order_id").cast("bigint"))
    table.apply(parsed, F.col("seq"), batch_id=0)
    first = sorted(tuple(r) for r in table.current().collect())
    table.apply(parsed, F.col("seq"), batch_id=0)
    assert sorted(tuple(r) for r in table.current().collect()) == first
    assert first == [(1, "ccc", 5), (2, "bbb", 20), (3, "keep", 3)]
    late = spark.createDataFrame([(-1, "2:zzz:99")], "seq long, value string")
    stale = parse_order("value").select(late, "seq").withColumn("order_id", F.col("order_id").cast("bigint"))
    table.apply(stale, F.col("seq"), batch_id=1)
    assert (2, "bbb", 20) in [tuple(r) for r in table.current().collect()]


def test_topic_envelopes_decode_and_deduplicate(spark):
    rows = [("t", 0, 5, b"k", "café".encode(), 0, 0), ("t", 0, 5, b"k", "café".encode(), 0, 0),
            ("t", 1, 5, None, None, 1, 1)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                     "ts long, timestamp_type int") \
        .withColumn("timestamp", F.timestamp_seconds("ts")).drop("ts")
    out = sorted((r.partition, r.key, r.value) for r in decode_records(distinct_records(df)).collect())
    assert out == [(0, "k", "café"), (1, None, None)]


def test_upsert_statement_replaces_rows_by_primary_key():
    assert replace_statement("orders", "staging", ["id", "price"]) == "REPLACE INTO orders (`id`, `price`) SELECT `id`, `price` FROM staging"


def test_a_strict_parser_stops_at_a_bad_record_and_names_it(spark):
    """The messages are made up."""
    good, bad = (spark.createDataFrame([(i, value) for i, value in enumerate(values)], "n int, value string") for values in (["1:AB:5"], ["1:AB:5", "2:AB"]))
    assert parse_order("value").select(good, "n", strict="value").count() == 1
    assert parse_order("value").select(bad, "n").where("ok").count() == 1
    with pytest.raises(Exception, match="malformed record 2:AB"):
        parse_order("value").select(bad, "n", strict="value").count()


def test_only_whole_committed_transactions_are_read(spark):
    # A made-up log: (partition, offset, value, transaction, control)
    log = [(0, 0, "a", "t1-1", None), (1, 0, "b", "t1-1", None), (0, 1, "2", "t1-1", "abort"), (1, 1, "2", "t1-1", "abort"),  # aborted ...
           (0, 2, "a", "t1-2", None), (1, 2, "b", "t1-2", None), (0, 3, "2", "t1-2", "commit"), (1, 3, "2", "t1-2", "commit"),  # ... and retried
           (0, 4, "c", "t2", None), (1, 4, "d", "t2", None), (0, 5, "2", "t2", "commit"),  # not committed in partition 1 yet
           (0, 6, "e", "t3", None),  # still open
           (0, 7, None, "t4", None), (0, 8, "1", "t4", "commit"), (1, 9, "f", None, None)]  # a null value; no transaction
    rows = [("x", p, o, None, v and bytearray(v.encode()), None, t, c) for p, o, v, t, c in log]
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, transaction string, control string"
    for times in 1, 2:  # delivered once or twice
        read = topic_plans.read_committed_batches(spark.createDataFrame(rows * times, schema))
        assert sorted((r.partition, r.offset, r.value) for r in read.collect()) == [(0, 2, "a"), (0, 7, None), (1, 2, "b"), (1, 9, "f")]
    assert topic_plans.read_committed_batches(spark.createDataFrame([], schema)).count() == 0
