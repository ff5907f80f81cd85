"""Streams equal their batch results for any split of the input, and after a restart.

The smallest tables are cut into several landed files (ascending arrival
order, ascending modification times) and read one file per micro-batch.
"""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import data_root
from oracle import assert_same, duck, spark_rows
from tidepool.plans import orders, telemetry, topics, words
from tidepool.session import JOBS_DIR
from tidepool.sources.batches import CommittedBatches
from tidepool.sources.tables import FILES_PER_TRIGGER, SCHEMAS
from tidepool.sources.topics import decode_records, distinct_records
from tidepool.streaming.closing import ClosingSessions
from tidepool.streaming.delivery import BufferedLoad, publish_in_batches
from tidepool.streaming.runner import (END_OF_INPUT_TIME, close_input, marker_stream, run_available,
                                       sink_writer)
from tidepool.streaming.stateful import (count_window_firings, running_occurrences,
                                         top_speed_firings)

SPLIT_ORDER = {"text_lines": "line_id", "telemetry_lines": "line_id", "tick_lines": "line_id",
               "topic_records": "timestamp", "grade_events": "event_id",
               "salary_events": "event_id", "load_records": "ts", "order_table": "order_id"}


def land_in_pieces(src_dir: str, dst_dir: str, table: str, pieces: int) -> list[str]:
    """Write ``table`` as ``pieces`` files in arrival order; returns the file paths."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    data = data.sort_by([(SPLIT_ORDER[table], "ascending")])
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    paths, n = [], data.num_rows
    stamp = time.time() - 1000
    for i in range(pieces):
        part = data.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (stamp + i, stamp + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landed():
    src = os.path.join(data_root(), "sf0.001")
    dst = tempfile.mkdtemp(prefix="landed-")
    for table in SPLIT_ORDER:
        land_in_pieces(src, dst, table, 4)
    return src, dst


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set(FILES_PER_TRIGGER, "1")
    yield
    spark.conf.unset(FILES_PER_TRIGGER)


def _restart_case(spark, tmp, table, build, batch_result, pieces=4):
    """Stream the first half of the pieces, stop, land the rest, resume; compare."""
    src = os.path.join(data_root(), "sf0.001")
    paths = land_in_pieces(src, tmp, table, pieces)
    later = os.path.join(tmp, "later")
    os.makedirs(later)
    hidden = []
    for p in paths[pieces // 2:]:
        os.rename(p, os.path.join(later, os.path.basename(p)))
        hidden.append(p)
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(tmp, f"{table}.parquet"))
    result = build(stream)
    writer = sink_writer(result, os.path.join(tmp, "out"), os.path.join(tmp, "checkpoint"))
    run_available(writer)
    for p in hidden:
        os.rename(os.path.join(later, os.path.basename(p)), p)
        os.utime(p, None)
    run_available(writer)
    got = spark.read.parquet(os.path.join(tmp, "out"))
    want = batch_result(spark.read.parquet(os.path.join(src, f"{table}.parquet")))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_running_word_count_resumes(spark):
    def build(lines):
        occ = words.word_occurrences(lines, "line_id")
        return running_occurrences(occ, "word", ["line_id", "position"])

    def batch(lines):
        return words.running_word_counts(lines, line_bucket=100).select(
            "word", "line_id", "position", "count")

    _restart_case(spark, tempfile.mkdtemp(prefix="rwc-"), "text_lines", build, batch)


def test_count_window_word_count_resumes(spark):
    def build(lines):
        occ = words.word_occurrences(lines, "line_id")
        return count_window_firings(occ, "word", ["line_id", "position"])

    def batch(lines):
        return words.count_window_words(lines, line_bucket=100).select(
            "word", "occurrence", "line_id", "position", "total")

    _restart_case(spark, tempfile.mkdtemp(prefix="cww-"), "text_lines", build, batch)


def test_top_speed_resumes(spark):
    def build(lines):
        return top_speed_firings(telemetry.readings_of(lines))

    def batch(lines):
        return telemetry.top_speeds(telemetry.readings_of(lines)).select(
            "car_id", "fired_line_id", "line_id", "speed", "distance", "ts_ms")

    _restart_case(spark, tempfile.mkdtemp(prefix="top-"), "telemetry_lines", build, batch)


def test_landed_pieces_keep_every_row(landed):
    src, dst = landed
    for table in SPLIT_ORDER:
        whole = pq.read_table(os.path.join(src, f"{table}.parquet")).num_rows
        parts = sum(pq.read_table(os.path.join(dst, f"{table}.parquet", f)).num_rows
                    for f in os.listdir(os.path.join(dst, f"{table}.parquet")))
        assert parts == whole


def test_buffered_load_writes_only_full_loads(spark):
    tmp = tempfile.mkdtemp(prefix="buffered-")
    src = os.path.join(data_root(), "sf0.001")
    land_in_pieces(src, tmp, "topic_records", 5)
    stream = spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(tmp, "topic_records.parquet"))
    loader = BufferedLoad(spark, os.path.join(tmp, "load"), min_records=300)
    run_available(stream.writeStream.foreachBatch(loader)
                  .option("checkpointLocation", os.path.join(tmp, "checkpoint")))
    loader.finish()
    sizes = sorted((r.batch, r["count"]) for r in loader.loads.read().groupBy("batch").count().collect())
    assert all(n >= 300 for _, n in sizes[:-1])
    total = pq.read_table(os.path.join(src, "topic_records.parquet")).num_rows
    assert sum(n for _, n in sizes) == total


def test_batched_publish_releases_only_whole_batches(spark):
    tmp = tempfile.mkdtemp(prefix="publish-")
    src = os.path.join(data_root(), "sf0.001")
    land_in_pieces(src, tmp, "topic_records", 3)
    schema = SCHEMAS["topic_records"]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(tmp, "topic_records.parquet"))
    stream = stream.where("topic = 'ledger.counters'").unionByName(
        marker_stream(spark, os.path.join(tmp, "end"), schema))
    records = decode_records(distinct_records(stream.withWatermark("timestamp", "36500 days"))).select(
        "partition", "offset", "key", "value", "timestamp")
    writer = sink_writer(publish_in_batches(records, 10), os.path.join(tmp, "out"),
                         os.path.join(tmp, "checkpoint"))
    run_available(writer)
    published = spark.read.parquet(os.path.join(tmp, "out"))
    sizes = [r["count"] for r in published.groupBy("partition", "batch").count().collect()]
    assert sizes and all(n == 10 for n in sizes)
    close_input(spark, os.path.join(tmp, "end"), schema,
                ("", -1, -1, None, None, END_OF_INPUT_TIME, 0))
    run_available(writer)
    final = spark.read.parquet(os.path.join(tmp, "out")).where("partition >= 0")
    want = duckdb_counters(src)
    assert sorted((r.partition, r.offset) for r in final.collect()) == want


def duckdb_counters(src):
    import duckdb
    return sorted(duckdb.sql(f"""SELECT DISTINCT "partition", "offset"
                                 FROM '{src}/topic_records.parquet'
                                 WHERE topic = 'ledger.counters'""").fetchall())


TOPIC_JOBS = [(topics.prefix_relay, topics.PREFIX_RELAY_SQL), (topics.suffix_relay, topics.SUFFIX_RELAY_SQL),
              (topics.heartbeat_listener, topics.HEARTBEAT_LISTENER_SQL),
              (topics.transactional_publish, topics.TRANSACTIONAL_PUBLISH_SQL),
              (topics.buffered_batch_load, topics.BUFFERED_BATCH_LOAD_SQL),
              (orders.orders_to_database, orders.ORDERS_TO_DATABASE_SQL)]


@pytest.mark.parametrize("job, sql", TOPIC_JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_no_record_is_lost_when_partitions_land_one_after_another(spark, tmp_path, one_file_per_batch, job, sql):
    """A partition that lands last is older than all that landed before it."""
    src = os.path.join(data_root(), "sf0.001")
    land_in_pieces(src, str(tmp_path), "order_table", 1)
    data = pq.read_table(os.path.join(src, "topic_records.parquet"))
    os.makedirs(tmp_path / "topic_records.parquet")
    for i, partition in enumerate(sorted(set(data["partition"].to_pylist()), reverse=True)):
        path = tmp_path / "topic_records.parquet" / f"part-{i}.parquet"
        pq.write_table(data.filter(pc.equal(data["partition"], partition)), path)
        os.utime(path, (time.time() - 1000 + i,) * 2)
    assert_same(job(spark, str(tmp_path)), duck(src), sql)


@pytest.mark.parametrize("module, job", [(words, "running_word_count"), (telemetry, "top_speed")], ids=["words", "speed"])
def test_a_later_call_writes_only_what_is_new(spark, tmp_path, module, job):
    table = "text_lines" if module is words else "telemetry_lines"
    _, later = land_in_pieces(os.path.join(data_root(), "sf0.001"), str(tmp_path / "landed"), table, 2)
    hidden = os.path.join(os.path.dirname(later), "_later")
    os.rename(later, hidden)
    spark.conf.set(JOBS_DIR, f"{tmp_path}/jobs")
    try:
        written = []
        for _ in range(3):
            rows = getattr(module, job)(spark, str(tmp_path / "landed")).count()
            written.append({p for p in (tmp_path / "jobs" / job / "text").rglob("*.txt") if p.stat().st_size})
            assert sum(len(p.read_text().splitlines()) for p in written[-1]) == rows
            if os.path.exists(hidden):
                os.rename(hidden, later)
        assert written[0] < written[1] == written[2]
    finally:
        spark.conf.unset(JOBS_DIR)


def test_a_batch_that_failed_between_rows_and_marker_is_written_once(spark, tmp_path, monkeypatch):
    table = CommittedBatches(spark, f"file://{tmp_path}/table")
    table.write(spark.range(3), 0)

    def fail(markers):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(table, "_mark", fail)
        with pytest.raises(OSError):
            table.write(spark.range(3, 9), 1)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]
    for _ in range(2):
        table.write(spark.range(3, 9), 1)
    assert sorted(r.id for r in table.read().collect()) == list(range(9))


def test_a_session_goes_on_over_many_micro_batches(spark, tmp_path):
    """Rows 2 ms apart, one of them landing within the session so far; then a row long after, and one too late."""
    closing = ClosingSessions(spark, str(tmp_path), "1 second", gap_ms=3, bucket_ms=10)
    for batch, times in enumerate([[*range(0, 90, 2)], [*range(90, 140, 2), 51], [9000], [60, 9002], [20_000]]):
        closing(spark.createDataFrame([(t,) for t in times], "t long").selectExpr(
            "1L AS key", "t AS value", "timestamp_millis(t) AS ts"), batch)
    got = closing.table().selectExpr("unix_millis(first_ts)", "unix_millis(last_ts)", "records", "total").collect()
    assert sorted(map(tuple, got)) == [(0, 138, 71, sum(range(0, 140, 2)) + 51), (9000, 9002, 2, 18_002)]
