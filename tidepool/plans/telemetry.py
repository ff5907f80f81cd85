"""Car telemetry: parsing, quarantine, top speed and per-car audits.

``telemetry_lines(line_id, file_name, line_no, value)``: ``line_id`` is the
arrival order; ``value`` normally reads ``(car_id,speed,distance,ts_ms)``.
A reading is a line that parses (``parse_telemetry``); repeated lines are
separate readings.  Cars report at very different volumes, so per-car work is
spread over time or line-id buckets wherever the rule allows; only the
distance trigger walks each car in arrival order, carrying two numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_telemetry
from tidepool.functions.text import render_tuple
from tidepool.functions.timecols import from_ms
from tidepool.operators.aggregate import best_by_value
from tidepool.operators.eventtime import order_violations
from tidepool.operators.sketches import per_group_quantiles
from tidepool.operators.prefix import bucket_of, with_earlier_buckets, with_previous
from tidepool.operators.triggers import bucket_anchors, distance_firings, trailing_best
from tidepool.session import job_folder, run_folder
from tidepool.sources.batches import CommittedBatches
from tidepool.sources.files import materialize, new_folder
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.runner import run_available

READING_COLS = ["car_id", "speed", "distance", "ts_ms"]
READING_SCHEMA = "line_id long, car_id int, speed int, distance double, ts_ms long"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """All lines with parsed fields, ``ok`` and ``reason``."""
    p = parse_telemetry("value")
    return p.select(lines, "line_id", "file_name", "line_no", "value", with_reason=True)


def readings_of(lines: DataFrame) -> DataFrame:
    """The lines that parse: ``line_id, car_id, speed, distance, ts_ms``."""
    return parsed_lines(lines).where("ok").select("line_id", *READING_COLS)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "telemetry_lines")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_of(_lines(spark, base_dir))


def _stored_readings(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Parsed readings written once, for jobs that read them in several branches."""
    return materialize(_readings(spark, base_dir), f"{run_folder(spark, job)}/readings")


def parse_telemetry_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its parsed fields and an ``ok`` flag."""
    return parsed_lines(_lines(spark, base_dir)).select("line_id", *READING_COLS, "ok")


# Parsed telemetry readings in DuckDB: fields between the first and last
# character, split at commas; strict integers, decimal distance.
TELEMETRY_PARSE_SQL = r"""
WITH p AS (
  SELECT line_id, value,
         CASE WHEN length(value) >= 2 THEN string_split(substr(value, 2, length(value) - 2), ',') END AS parts
  FROM telemetry_lines),
c AS (SELECT line_id, parts[1] AS f1, parts[2] AS f2, parts[3] AS f3, parts[4] AS f4 FROM p),
v AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS car_id,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS speed,
         CASE WHEN regexp_full_match(f3, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN TRY_CAST(regexp_replace(f3, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS distance,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts_ms
  FROM c),
o AS (SELECT *, coalesce(car_id IS NOT NULL AND speed IS NOT NULL AND distance IS NOT NULL
                         AND ts_ms IS NOT NULL, false) AS ok FROM v)
SELECT line_id, CASE WHEN ok THEN car_id END AS car_id, CASE WHEN ok THEN speed END AS speed,
       CASE WHEN ok THEN distance END AS distance, CASE WHEN ok THEN ts_ms END AS ts_ms, ok
FROM o
"""

PARSE_TELEMETRY_LINES_SQL = TELEMETRY_PARSE_SQL

# The readings: parsed lines only.
READINGS_SQL = f"SELECT line_id, car_id, speed, distance, ts_ms FROM ({TELEMETRY_PARSE_SQL}) WHERE ok"


def malformed_telemetry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that fail to parse, with source position and reason, in their own table."""
    out = run_folder(spark, "malformed_telemetry_quarantine")
    bad = parsed_lines(_lines(spark, base_dir)).where(~F.col("ok")).select(
        "line_id", "file_name", "line_no", "value", "reason")
    return materialize(bad, f"{out}/quarantine")


def fastest_reading_per_car(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per car, its fastest reading; the earliest-arrived one on ties."""
    r = _readings(spark, base_dir)
    best = best_by_value(r, "car_id", ["line_id", "speed", "distance", "ts_ms"], "speed", "line_id")
    return best.select("car_id", "line_id", "speed", "distance", "ts_ms")


FASTEST_READING_PER_CAR_SQL = f"""
SELECT car_id, line_id, speed, distance, ts_ms FROM ({READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY speed DESC, line_id) = 1
"""


def trailing_fastest_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, the car's fastest reading of the trailing 10 s seen so far."""
    r = _stored_readings(spark, base_dir, "trailing_fastest_reading")
    best = trailing_best(r, "car_id", "line_id", "ts_ms", "speed", 10_000)
    return best.select("line_id", "car_id", "best_line_id", "best_speed")


TRAILING_FASTEST_READING_SQL = f"""
WITH r AS ({READINGS_SQL}),
m AS (SELECT *, max(ts_ms) OVER (PARTITION BY car_id ORDER BY line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi FROM r)
SELECT m.line_id, m.car_id, c.line_id AS best_line_id, c.speed AS best_speed
FROM m JOIN r AS c ON c.car_id = m.car_id AND c.line_id <= m.line_id AND c.ts_ms > m.hi - 10000
QUALIFY row_number() OVER (PARTITION BY m.line_id ORDER BY c.speed DESC, c.line_id) = 1
"""


def distance_trigger_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings where the distance since the last firing first exceeds 50 m."""
    fired = distance_firings(_readings(spark, base_dir), "car_id", "line_id", "distance", 50.0)
    return fired.select("line_id", "car_id", "distance", "previous_anchor")


# The firing chain, one reading per recursion step, carrying the anchor.
FIRINGS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT car_id, line_id, distance,
         row_number() OVER (PARTITION BY car_id ORDER BY line_id) AS n FROM ({READINGS_SQL})),
chain(car_id, n, line_id, distance, anchor, fired, previous_anchor) AS (
  SELECT car_id, n, line_id, distance, distance, false, CAST(NULL AS DOUBLE) FROM r WHERE n = 1
  UNION ALL
  SELECT r.car_id, r.n, r.line_id, r.distance,
         CASE WHEN r.distance - c.anchor > 50 THEN r.distance ELSE c.anchor END,
         r.distance - c.anchor > 50, c.anchor
  FROM chain AS c JOIN r ON r.car_id = c.car_id AND r.n = c.n + 1)
SELECT line_id, car_id, distance, previous_anchor FROM chain WHERE fired
"""

DISTANCE_TRIGGER_FIRINGS_SQL = FIRINGS_SQL


def telemetry_firing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per car, how far and how long apart consecutive distance-trigger firings are.

    One row per firing after a car's first: the firing's line id, the previous
    firing's line id, the distance and event time covered since it.  A quick
    check of the 50 m trigger on real fleets: long gaps in time mean a car
    crawled or stalled, large distances mean readings were sparse.
    """
    readings = _stored_readings(spark, base_dir, "telemetry_firing_gaps")
    fired = distance_firings(readings, "car_id", "line_id", "distance", 50.0) \
        .join(readings.select("car_id", "line_id", "ts_ms"), ["car_id", "line_id"])
    gaps = with_previous(fired, "car_id", ["line_id"], bucket_of(F.col("line_id"), FIRING_BUCKET),
                         ["line_id", "distance", "ts_ms"])
    return gaps.where(F.col("previous_line_id").isNotNull()).select(
        "car_id", "line_id", "previous_line_id",
        (F.col("distance") - F.col("previous_distance")).alias("distance_m"),
        (F.col("ts_ms") - F.col("previous_ts_ms")).alias("elapsed_ms"))


# Line ids per bucket when pairing a car's consecutive firings.
FIRING_BUCKET = 50_000

TELEMETRY_FIRING_GAPS_SQL = f"""
WITH f AS ({FIRINGS_SQL}),
r AS ({READINGS_SQL}),
g AS (SELECT f.car_id, f.line_id, f.distance, r.ts_ms,
             lag(f.line_id) OVER w AS previous_line_id, lag(f.distance) OVER w AS previous_distance,
             lag(r.ts_ms) OVER w AS previous_ts_ms
      FROM f JOIN r ON r.line_id = f.line_id
      WINDOW w AS (PARTITION BY f.car_id ORDER BY f.line_id))
SELECT car_id, line_id, previous_line_id, distance - previous_distance AS distance_m,
       ts_ms - previous_ts_ms AS elapsed_ms
FROM g WHERE previous_line_id IS NOT NULL
"""


def telemetry_order_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings older than a reading of the same car that arrived before them."""
    readings = _stored_readings(spark, base_dir, "telemetry_order_violations")
    bad = order_violations(readings, "car_id", "ts_ms", "line_id")
    return bad.select("line_id", "car_id", "ts_ms", F.col("prior_max").alias("prior_max_ts_ms"))


TELEMETRY_ORDER_VIOLATIONS_SQL = f"""
SELECT line_id, car_id, ts_ms, prior_max_ts_ms FROM (
  SELECT *, max(ts_ms) OVER (PARTITION BY car_id ORDER BY line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts_ms
  FROM ({READINGS_SQL}))
WHERE ts_ms < prior_max_ts_ms
"""


def speed_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per car and 10 s event-time window: readings, speed range, distance covered."""
    return speed_windows(_readings(spark, base_dir))


def speed_windows(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Speed range and distance per car and window.

    Windows outside the years 1 to 9999 have a row each, too, but no start.
    """
    start = F.try_subtract("ts_ms", F.pmod("ts_ms", F.lit(size_ms)))
    return (readings.groupBy("car_id", start.alias("start"))
                    .agg(F.count(F.lit(1)).alias("readings"),
                         F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed"),
                         (F.max("distance") - F.min("distance")).alias("distance_span"))
                    .select("car_id", from_ms("start").alias("window_start"), "readings", "min_speed", "max_speed", "distance_span"))


SPEED_WINDOW_SUMMARY_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT car_id, to_timestamp((ts_ms - ((ts_ms % 10000) + 10000) % 10000) / 1000) AS window_start,
       count(*) AS readings, min(speed) AS min_speed, max(speed) AS max_speed,
       max(distance) - min(distance) AS distance_span
FROM r GROUP BY car_id, ts_ms - ((ts_ms % 10000) + 10000) % 10000
"""


def top_speeds(readings: DataFrame, threshold: float = 50.0, horizon: int = 10_000,
               anchors: DataFrame | None = None, recent: DataFrame | None = None) -> DataFrame:
    """Per firing of the distance trigger, the fastest reading of the trailing horizon.

    Output: ``car_id, fired_line_id, line_id, speed, distance, ts_ms``.
    ``anchors`` is what ``bucket_anchors`` returns for the readings, and
    ``recent`` holds readings from before them that may still be the fastest.
    """
    fired = distance_firings(readings, "car_id", "line_id", "distance", threshold, anchors)
    best = trailing_best(readings.unionByName(recent) if recent else readings, "car_id", "line_id", "ts_ms", "speed", horizon,
                         targets=fired, carry=["distance", "ts_ms"])
    return best.select("car_id", F.col("line_id").alias("fired_line_id"),
                       F.col("best_line_id").alias("line_id"), F.col("best_speed").alias("speed"),
                       F.col("best_distance").alias("distance"), F.col("best_ts_ms").alias("ts_ms"))


def top_speed(spark: SparkSession, base_dir: str, threshold: float = 50.0, horizon: int = 10_000) -> DataFrame:
    """Top speed per 50 m driven: the fastest reading of the last 10 s at every firing.

    Lines are read as a stream; those that fail to parse are set aside.  The
    firings are written as a table and as ``(car_id,speed,distance,ts_ms)``
    text.  Each micro-batch starts from every car's anchor and its readings of
    the last 10 s, which the one before left, so a later call reads and writes
    only what is new.  Files must land in the order of their line ids.
    """
    run = job_folder(spark, "top_speed")
    quarantine, firings = CommittedBatches(spark, f"{run}/quarantine"), CommittedBatches(spark, f"{run}/firings")
    text = CommittedBatches(spark, f"{run}/text", "text")
    anchors, recent = CommittedBatches(spark, f"{run}/anchors"), CommittedBatches(spark, f"{run}/recent")
    anchors.write(spark.createDataFrame([], "car_id int, anchor double"), -1)
    recent.write(spark.createDataFrame([], READING_SCHEMA), -1)
    firings.write(spark.createDataFrame([], f"fired_line_id long, {READING_SCHEMA}"), -1)

    def fire(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parsed_lines(batch), new_folder(run, "parsed"))
        quarantine.write(parsed.where(~F.col("ok")).select("line_id", "file_name", "line_no", "value", "reason"), batch_id)
        readings = parsed.where("ok").select("line_id", *READING_COLS)
        before, earlier = (table.read().where(F.col("batch") == batch_id - 1).drop("batch") for table in (anchors, recent))
        passed = materialize(bucket_anchors(readings, "car_id", "line_id", "distance", threshold, before), new_folder(run, "passed"))
        firings.write(top_speeds(readings, threshold, horizon, passed, earlier), batch_id)
        text.write(firings.read().where(F.col("batch") == batch_id).select(render_tuple("car_id", "speed", "distance", "ts_ms")), batch_id)
        left = passed.groupBy("car_id").agg(F.max_by("exit", "_bucket").alias("exit")).join(before, "car_id", "full_outer")
        anchors.write(left.select("car_id", F.coalesce("exit", "anchor").alias("anchor")), batch_id)
        all_readings = readings.unionByName(earlier.select(readings.columns))
        highest = all_readings.groupBy("car_id").agg(F.max("ts_ms").alias("high"))
        recent.write(all_readings.join(highest, "car_id").where(F.col("ts_ms") > F.col("high") - horizon).select("line_id", *READING_COLS), batch_id)

    run_available(stream_table(spark, base_dir, "telemetry_lines").writeStream.foreachBatch(fire)
                  .option("checkpointLocation", f"{run}/checkpoint"))
    return firings.read().select("car_id", "fired_line_id", "line_id", "speed", "distance", "ts_ms")


TOP_SPEED_SQL = f"""
WITH f AS ({FIRINGS_SQL}),
r AS ({READINGS_SQL}),
m AS (SELECT *, max(ts_ms) OVER (PARTITION BY car_id ORDER BY line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi FROM r)
SELECT m.car_id, m.line_id AS fired_line_id, c.line_id, c.speed, c.distance, c.ts_ms
FROM m JOIN f ON f.line_id = m.line_id
JOIN r AS c ON c.car_id = m.car_id AND c.line_id <= m.line_id AND c.ts_ms > m.hi - 10000
QUALIFY row_number() OVER (PARTITION BY m.line_id ORDER BY c.speed DESC, c.line_id) = 1
"""


def approx_speed_quantiles_per_car(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per car: exact reading count and estimated median and 95th-percentile speed."""
    return per_group_quantiles(_readings(spark, base_dir), "car_id", "speed",
                               {"p50_speed": 0.5, "p95_speed": 0.95}, "readings")


# Silence that ends a trip, and width of the time buckets that spread a car's readings.
TRIP_GAP_MS = 10_000
TRIP_BUCKET_MS = 600_000


def car_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip log: each car's readings, by their own time, split at silences over 10 s.

    Readings of the same time are summed up first.  Late readings belong to
    the trip of their time and may connect two.
    """
    moments = _stored_readings(spark, base_dir, "car_trips").groupBy("car_id", "ts_ms").agg(
        F.count(F.lit(1)).alias("readings"), F.min("distance").alias("low"), F.max("distance").alias("high"),
        F.max("speed").alias("speed"))
    bucket = bucket_of(F.col("ts_ms"), TRIP_BUCKET_MS)
    rows = with_previous(moments, "car_id", "ts_ms", bucket, "ts_ms")
    silence = F.try_subtract("ts_ms", "previous_ts_ms")
    rows = rows.withColumn("_start", F.when(F.coalesce(silence > TRIP_GAP_MS, F.lit(True)), F.col("ts_ms"))).withColumn("_b", bucket)
    rows = with_earlier_buckets(rows, "car_id", "_b", [("_carry", "max", F.max("_start"))])
    upto = Window.partitionBy("car_id", "_b").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start_ms", F.greatest("_carry", F.max("_start").over(upto)))
    trips = rows.groupBy("car_id", "start_ms").agg(
        F.max("ts_ms").alias("end_ms"), F.sum("readings").alias("readings"),
        (F.max("high") - F.min("low")).alias("distance_m"), F.max("speed").alias("top_speed"))
    duration = F.col("end_ms") - F.col("start_ms")
    return trips.select("car_id", "start_ms", "end_ms", "readings", "distance_m", "top_speed",
                        F.when(duration > 0, F.col("distance_m") / duration * 3600).alias("avg_speed_kmh"))


CAR_TRIPS_SQL = f"""
WITH g AS (SELECT *, coalesce(ts_ms::HUGEINT - lag(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) > 10000, true) AS fresh
           FROM ({READINGS_SQL})),
t AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY car_id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS trip FROM g)
SELECT car_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS readings, max(distance) - min(distance) AS distance_m,
       max(speed) AS top_speed,
       CASE WHEN max(ts_ms) > min(ts_ms) THEN (max(distance) - min(distance)) / (max(ts_ms) - min(ts_ms)) * 3600 END AS avg_speed_kmh
FROM t GROUP BY car_id, trip
"""


def car_positions_every_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance and speed of every car at each whole second of its trips.

    Between two readings the distance grows evenly and the speed is that of
    the earlier one.  Silences over 10 s, which part trips, have no rows.  Of
    readings of the same time, the first to arrive counts.
    """
    readings = _stored_readings(spark, base_dir, "car_positions_every_second").groupBy("car_id", "ts_ms").agg(
        F.min(F.struct("line_id", "speed", "distance")).alias("first")).select("car_id", "ts_ms", "first.speed", "first.distance")
    rows = with_previous(readings, "car_id", "ts_ms", bucket_of(F.col("ts_ms"), TRIP_BUCKET_MS), ["ts_ms", "speed", "distance"])
    elapsed = F.try_subtract("ts_ms", "previous_ts_ms")
    after = F.when(elapsed <= TRIP_GAP_MS, F.col("previous_ts_ms")).otherwise(F.try_subtract("ts_ms", F.lit(1)))
    # The whole seconds after the reading before, up to this one.
    back = F.sequence(F.lit(0), F.lit(TRIP_GAP_MS), F.lit(1000))
    seconds = F.transform(back, lambda ms: F.try_subtract("ts_ms", F.pmod("ts_ms", F.lit(1000)) + ms))
    rows = rows.withColumn("at_ms", F.explode(F.filter(seconds, lambda second: second > after)))
    there = F.col("at_ms") == F.col("ts_ms")
    between = F.col("previous_distance") + (F.col("distance") - F.col("previous_distance")) * (F.col("at_ms") - F.col("previous_ts_ms")) / elapsed
    return rows.select("car_id", "at_ms", F.when(there, F.col("distance")).otherwise(between).alias("distance_m"),
                       F.when(there, F.col("speed")).otherwise(F.col("previous_speed")).alias("speed"))


CAR_POSITIONS_EVERY_SECOND_SQL = f"""
WITH r AS (SELECT DISTINCT ON (car_id, ts_ms) * FROM ({READINGS_SQL}) ORDER BY car_id, ts_ms, line_id),
n AS (SELECT *, lead(ts_ms) OVER w AS next_ms, lead(distance) OVER w AS next_distance FROM r WINDOW w AS (PARTITION BY car_id ORDER BY ts_ms)),
-- Each reading covers the seconds from its own time until just before the next reading of its trip.
s AS (SELECT *, unnest(CASE WHEN next_ms::HUGEINT - ts_ms <= 10000 THEN range(ts_ms + (1000 - ts_ms % 1000) % 1000, next_ms, 1000)
                            WHEN ts_ms % 1000 = 0 THEN [ts_ms] ELSE [] END) AS at_ms FROM n)
SELECT car_id, at_ms, CASE WHEN at_ms = ts_ms THEN distance
                           ELSE distance + (next_distance - distance) * (at_ms - ts_ms) / (next_ms - ts_ms) END AS distance_m, speed
FROM s
"""
