"""Grades with salaries: by 2-second windows of ingestion time, and as of each grade event.

A grade and a salary event match when their names are exactly equal and
their ``ingest_ts`` fall in the same epoch-aligned 2-second window; ``m``
grades and ``n`` salaries of a name in a window give ``m x n`` rows.  The
join key includes the window, so one busy name is spread over its windows.
On streams, both sides carry a watermark on ``ingest_ts`` so Spark drops
join state once a window can no longer receive a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.asof import asof_join
from tidepool.operators.prefix import bucket_of, exclusive_over_buckets, with_earlier_buckets
from tidepool.operators.windows import window_join, window_pair_counts
from tidepool.session import job_folder, run_folder
from tidepool.sources.files import materialize
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.runner import run_available, sink_writer

WINDOW_MS = 2000


def grade_salary_pairs(grades: DataFrame, salaries: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Matching (grade event, salary event) pairs; batch or streaming inputs."""
    g = grades.select(F.col("event_id").alias("grade_event_id"), "name", "grade",
                      F.col("ingest_ts").alias("grade_ts"))
    s = salaries.select(F.col("event_id").alias("salary_event_id"), "name", "salary",
                        F.col("ingest_ts").alias("salary_ts"))
    pairs = window_join(g, s, "name", "grade_ts", "salary_ts", size_ms)
    return pairs.select("grade_event_id", "salary_event_id", "name", "grade", "salary", "window_start")


def _streamed_pairs(spark: SparkSession, base_dir: str, job: str, lateness: str) -> DataFrame:
    run = job_folder(spark, job)
    grades = stream_table(spark, base_dir, "grade_events").withWatermark("ingest_ts", lateness)
    salaries = stream_table(spark, base_dir, "salary_events").withWatermark("ingest_ts", lateness)
    pairs = grade_salary_pairs(grades, salaries)
    run_available(sink_writer(pairs, f"{run}/pairs", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/pairs")


def grades_with_salaries(spark: SparkSession, base_dir: str, lateness: str = "5 seconds") -> DataFrame:
    """Grade-salary pairs of the same name and 2 s ingestion window, joined as streams.

    ``lateness`` must cover how far ingestion times run backwards (up to 3 s
    here); state for windows older than the watermark is discarded.
    """
    return _streamed_pairs(spark, base_dir, "grades_with_salaries", lateness)


GRADES_WITH_SALARIES_SQL = """
SELECT g.event_id AS grade_event_id, s.event_id AS salary_event_id, g.name, g.grade, s.salary,
       to_timestamp((epoch_us(g.ingest_ts) - epoch_us(g.ingest_ts) % 2000000) / 1000000) AS window_start
FROM grade_events AS g JOIN salary_events AS s
  ON g.name = s.name
 AND epoch_us(g.ingest_ts) - epoch_us(g.ingest_ts) % 2000000 = epoch_us(s.ingest_ts) - epoch_us(s.ingest_ts) % 2000000
"""


def streaming_grades_with_salaries(spark: SparkSession, base_dir: str,
                                   lateness: str = "5 seconds") -> DataFrame:
    """The windowed join on two streams, resumable from its checkpoint."""
    return _streamed_pairs(spark, base_dir, "streaming_grades_with_salaries", lateness)


STREAMING_GRADES_WITH_SALARIES_SQL = GRADES_WITH_SALARIES_SQL


def join_pair_counts_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name and 2 s window: grades, salaries and the pairs the join yields."""
    grades = read_table(spark, base_dir, "grade_events")
    salaries = read_table(spark, base_dir, "salary_events")
    counts = window_pair_counts(grades, salaries, "name", "ingest_ts", "ingest_ts", WINDOW_MS)
    return counts.select("name", "window_start", F.col("left_rows").alias("grades"),
                         F.col("right_rows").alias("salaries"), "pairs")


JOIN_PAIR_COUNTS_PER_WINDOW_SQL = """
WITH g AS (SELECT name, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 2000000 AS ws, count(*) AS grades
           FROM grade_events GROUP BY ALL),
s AS (SELECT name, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 2000000 AS ws, count(*) AS salaries
      FROM salary_events GROUP BY ALL)
SELECT g.name, to_timestamp(g.ws / 1000000) AS window_start, grades, salaries, grades * salaries AS pairs
FROM g JOIN s ON g.name = s.name AND g.ws = s.ws
"""


def grades_with_latest_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grade event with the salary its person had at that moment.

    The latest salary event of exactly the same name at or before the grade
    event counts, however old; the windowed join misses it when the two fall
    into different windows.
    """
    grades = read_table(spark, base_dir, "grade_events")
    salaries = read_table(spark, base_dir, "salary_events")
    joined = asof_join(grades.select(F.col("event_id").alias("grade_event_id"), "name", "grade", "ingest_ts"),
                       salaries.select(F.col("event_id").alias("salary_event_id"), "name", "salary", F.col("ingest_ts").alias("salary_ts")),
                       "name", "ingest_ts", "salary_ts", tie="salary_event_id")
    return joined.select("grade_event_id", "name", "grade", "salary_event_id", "salary")


GRADES_WITH_LATEST_SALARY_SQL = """
SELECT g.event_id AS grade_event_id, g.name, g.grade, s.event_id AS salary_event_id, s.salary
FROM grade_events AS g
LEFT JOIN LATERAL (SELECT event_id, salary FROM salary_events AS s WHERE s.name = g.name AND s.ingest_ts <= g.ingest_ts
                   ORDER BY s.ingest_ts DESC, event_id DESC LIMIT 1) AS s ON true
"""


# Minutes in a bucket when a person's events are spread over tasks.
PERSON_BUCKET_MINUTES = 60


def salary_by_grade_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grade, how many people have it and what they earn on average, after every minute with events.

    People keep their latest grade and salary until an event changes them.
    Each minute of a person's events moves them from one grade and salary to
    another; these moves are added up per grade, and a grade's state is
    repeated for the minutes until its next move.
    """
    def last_of_minute(table: str, value: str) -> DataFrame:
        minute = F.floor(F.unix_micros("ingest_ts") / 60_000_000).alias("minute")
        return read_table(spark, base_dir, table).groupBy("name", minute).agg(F.max(F.struct("ingest_ts", "event_id", value)).alias(value))

    run = run_folder(spark, "salary_by_grade_over_time")
    events = last_of_minute("grade_events", "grade").join(last_of_minute("salary_events", "salary"), ["name", "minute"], "full_outer")
    events = materialize(events, f"{run}/events")
    minutes = events.select("minute", F.lit(1).alias("one")).distinct()
    numbered = materialize(minutes.join(exclusive_over_buckets(minutes, None, "minute", [("earlier", "sum", "one")]), "minute")
                           .select("minute", F.coalesce("earlier", F.lit(0)).alias("number")), f"{run}/minutes")

    rows = with_earlier_buckets(events.withColumn("_b", bucket_of(F.col("minute"), PERSON_BUCKET_MINUTES)), "name", "_b",
                                [("_grade", "max", F.max("grade")), ("_salary", "max", F.max("salary"))])
    ordered = Window.partitionBy("name", "_b").orderBy("minute")

    def state(sign: int, last: int):
        """What the person has after the rows up to ``last``, counted ``sign`` times."""
        frame = ordered.rowsBetween(Window.unboundedPreceding, last)
        latest = {c: F.greatest(F.max(c).over(frame), F.col(f"_{c}"))[c] for c in ("grade", "salary")}
        return F.struct(latest["grade"].alias("grade"), F.lit(sign).alias("people"), (latest["salary"].cast("bigint") * sign).alias("salary"))

    moves = rows.select("minute", state(-1, -1).alias("_before"), state(1, 0).alias("_after"))
    moves = moves.select("minute", F.inline(F.array("_before", "_after"))).where("grade is not null and salary is not null")
    moves = moves.groupBy("grade", "minute").agg(F.sum("people").alias("people"), F.sum("salary").alias("salary")).join(numbered, "minute")
    # One row per grade and minute is left, whatever the number of people.
    by_grade = Window.partitionBy("grade").orderBy("number")
    upto = by_grade.rowsBetween(Window.unboundedPreceding, 0)
    states = moves.select("grade", "number", F.sum("people").over(upto).alias("people"), F.sum("salary").over(upto).alias("salary"),
                          F.lead("number", 1, numbered.count()).over(by_grade).alias("next"))
    lasting = states.where("people > 0").withColumn("number", F.explode(F.sequence("number", F.col("next") - 1)))
    return lasting.join(numbered, "number").select(F.timestamp_micros(F.col("minute") * 60_000_000).alias("window_start"), "grade", "people",
                                                   (F.col("salary") / F.col("people")).alias("avg_salary"))


SALARY_BY_GRADE_OVER_TIME_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) AS ws FROM grade_events
           UNION SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) FROM salary_events),
g AS (SELECT ws, name, grade FROM w JOIN grade_events ON ingest_ts < ws + INTERVAL 1 MINUTE
      QUALIFY row_number() OVER (PARTITION BY ws, name ORDER BY ingest_ts DESC, event_id DESC) = 1),
s AS (SELECT ws, name, salary FROM w JOIN salary_events ON ingest_ts < ws + INTERVAL 1 MINUTE
      QUALIFY row_number() OVER (PARTITION BY ws, name ORDER BY ingest_ts DESC, event_id DESC) = 1)
SELECT ws AS window_start, grade, count(*) AS people, avg(salary) AS avg_salary
FROM g JOIN s USING (ws, name) WHERE grade IS NOT NULL AND salary IS NOT NULL GROUP BY ws, grade
"""
