"""The landed text feeds together: how clean they are, and where a strict job would stop.

Feeds: order messages and timed messages (topic records, each counted once
however often it was delivered), telemetry lines and tick lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_tick
from tidepool.functions.text import is_blank
from tidepool.plans import orders, telemetry, ticks, topics
from tidepool.sources.tables import read_table
from tidepool.sources.topics import decode_records, distinct_records, of_topic

FEEDS = ["orders", "messages", "telemetry", "ticks"]


def feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every feed: ``feed, source, position, value, blank, ok``.

    A source is read in order of ``position``: a topic partition by offset, a
    telemetry file by line, all ticks as one socket.
    """
    records = read_table(spark, base_dir, "topic_records")
    messages = topics.message_times(decode_records(distinct_records(of_topic(records, topics.CLOCK))))
    lines = parse_tick("value").select(read_table(spark, base_dir, "tick_lines"), "line_id", "value")
    found = {
        "orders": (orders.parsed_orders(distinct_records(records)), F.col("partition").cast("string"), "offset", "value"),
        "messages": (messages, F.col("partition").cast("string"), "offset", "message"),
        "telemetry": (telemetry.parsed_lines(read_table(spark, base_dir, "telemetry_lines")), F.col("file_name"), "line_id", "value"),
        "ticks": (lines, F.lit("socket"), "line_id", "value"),
    }
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(feed).alias("feed"), source.alias("source"), F.col(position).alias("position"), F.col(value).alias("value"),
                    is_blank(value).alias("blank"), "ok") for feed, (rows, source, position, value) in found.items()))


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of each feed that are blank, malformed or usable; a feed without records has zeros."""
    counts = feed_records(spark, base_dir).groupBy("feed").agg(
        F.count("*").alias("records"), F.count_if("blank").alias("blank"), F.count_if(~F.col("blank") & ~F.col("ok")).alias("malformed"),
        F.count_if(~F.col("blank") & F.col("ok")).alias("parsed"))
    feeds = spark.createDataFrame([(feed,) for feed in FEEDS], "feed string")
    return feeds.join(counts, "feed", "left").na.fill(0)


ALL_FEEDS_SQL = f"""
SELECT 'orders' AS feed, "partition"::VARCHAR AS source, "offset" AS position, value, ok FROM ({orders.ORDERS_PARSE_SQL})
UNION ALL SELECT 'messages', "partition"::VARCHAR, "offset", message, event_ms IS NOT NULL FROM ({topics.MESSAGE_TIMES_SQL})
UNION ALL SELECT 'telemetry', file_name, line_id, value, ok FROM telemetry_lines JOIN ({telemetry.TELEMETRY_PARSE_SQL}) USING (line_id)
UNION ALL SELECT 'ticks', 'socket', line_id, value, ok FROM tick_lines JOIN ({ticks.TICK_PARSE_SQL}) USING (line_id)
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, value IS NULL OR regexp_full_match(value, '{orders.BLANK_CLASS}') AS blank FROM ({ALL_FEEDS_SQL}))
SELECT f.feed, count(r.feed) AS records, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND NOT ok) AS malformed, count(*) FILTER (WHERE NOT blank AND ok) AS parsed
FROM (SELECT unnest({FEEDS}) AS feed) AS f LEFT JOIN r ON r.feed = f.feed GROUP BY f.feed
"""


def strict_feed_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record at which a strict job stops in each source, and the usable ones before and behind it.

    Blank order messages are skipped by such jobs and stop none.  Sources
    without a bad record have no row.
    """
    records = feed_records(spark, base_dir)
    bad = records.where(~F.col("ok") & ~((F.col("feed") == "orders") & F.col("blank")))
    stops = bad.groupBy("feed", "source").agg(F.min(F.struct("position", "value")).alias("stop"))
    usable = records.where("ok").select("feed", "source", "position").join(stops, ["feed", "source"], "right")
    before = F.coalesce(F.col("position") < F.col("stop.position"), F.lit(False))
    return usable.groupBy("feed", "source", "stop").agg(F.count_if(before).alias("usable_before"), F.count_if(F.col("position") > F.col("stop.position")).alias("usable_behind")).select(
        "feed", "source", "stop.position", "stop.value", "usable_before", "usable_behind")


STRICT_FEED_STOPS_SQL = f"""
WITH r AS ({ALL_FEEDS_SQL}),
s AS (SELECT feed, source, min(position) AS position, arg_min(struct_pack(v := value), position).v AS value FROM r
      WHERE NOT ok AND NOT (feed = 'orders' AND (value IS NULL OR regexp_full_match(value, '{orders.BLANK_CLASS}'))) GROUP BY ALL)
SELECT s.feed, s.source, s.position, s.value, count(*) FILTER (WHERE ok AND r.position < s.position) AS usable_before,
       count(*) FILTER (WHERE ok AND r.position > s.position) AS usable_behind
FROM s JOIN r ON r.feed = s.feed AND r.source = s.source GROUP BY ALL
"""
