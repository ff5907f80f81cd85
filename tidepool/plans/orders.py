"""Order changelog: blank filtering, parsing, quarantine, compaction, upserts.

Messages of topic ``shop.orders`` read ``order_id:order_no:order_price``;
they change rows of the orders table (``order_table``).  Message order is
``(timestamp, partition, offset)``: the last parsed message of an order id
replaces its row.  Blank messages are skipped, malformed ones set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_order
from tidepool.functions.text import is_blank
from tidepool.operators.aggregate import latest_by_key, running_count
from tidepool.operators.prefix import bucket_of, even_width, exclusive_over_buckets, with_previous
from tidepool.session import job_folder, run_folder
from tidepool.sources.batches import CommittedBatches
from tidepool.sources.files import materialize, write_text
from tidepool.sources.tables import read_table, stream_table
from tidepool.sources.topics import decode_records, distinct_records, of_topic, write_topic
from tidepool.sources.upsert import ChangelogTable
from tidepool.streaming.runner import run_available

ORDERS = "shop.orders"


def _order_messages(records: DataFrame) -> DataFrame:
    return decode_records(of_topic(records, ORDERS))


def parsed_orders(records: DataFrame) -> DataFrame:
    """Order messages with parsed fields, ``ok``, ``reason`` and ``blank``."""
    msgs = _order_messages(records)
    p = parse_order("value")
    return p.select(msgs, "partition", "offset", "timestamp", "value", is_blank("value").alias("blank"),
                    with_reason=True)


def message_order() -> list:
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


def latest_orders(parsed: DataFrame) -> DataFrame:
    """Latest parsed message per order id, by ``(timestamp, partition, offset)``.

    Messages delivered twice change nothing, so they need not be removed first.
    """
    ok = parsed.where("ok")
    return latest_by_key(ok, "order_id", ["order_no", "order_price", "partition", "offset"],
                         message_order())


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def drop_blank_order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages that are not null, empty or white space, repeats included."""
    msgs = _order_messages(_records(spark, base_dir))
    return msgs.where(~is_blank("value")).select("partition", "offset", "value")


# Blank in DuckDB: null, or nothing but the white-space characters the
# parser treats as blank.
BLANK_CLASS = r"[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]*"

DROP_BLANK_ORDER_MESSAGES_SQL = f"""
SELECT "partition", "offset", decode(value) AS value FROM topic_records
WHERE topic = '{ORDERS}' AND value IS NOT NULL AND NOT regexp_full_match(decode(value), '{BLANK_CLASS}')
"""

# Parsed order messages in DuckDB, one row per distinct record.
ORDERS_PARSE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = '{ORDERS}'),
m AS (SELECT "partition", "offset", "timestamp", decode(value) AS value FROM d),
p AS (SELECT *, value IS NULL OR regexp_full_match(value, '{BLANK_CLASS}') AS blank,
             string_split(value, ':') AS parts FROM m),
v AS (SELECT *,
             CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS oid,
             parts[2] AS ono,
             CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS price
      FROM p)
SELECT "partition", "offset", "timestamp", value, blank,
       coalesce(NOT blank AND oid IS NOT NULL AND price IS NOT NULL, false) AS ok,
       oid, ono, price
FROM v
"""


def parse_order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order record parsed into id, code and price, with an ``ok`` flag."""
    parsed = parsed_orders(distinct_records(_records(spark, base_dir)))
    return parsed.select("partition", "offset", "order_id", "order_no", "order_price", "ok")


PARSE_ORDER_MESSAGES_SQL = f"""
SELECT "partition", "offset", CASE WHEN ok THEN oid END AS order_id, CASE WHEN ok THEN ono END AS order_no,
       CASE WHEN ok THEN price END AS order_price, ok
FROM ({ORDERS_PARSE_SQL})
"""


def latest_order_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order changelog compacted to the latest parsed message per order id."""
    latest = latest_orders(parsed_orders(_records(spark, base_dir)))
    return latest.select("order_id", "order_no", "order_price", "partition", "offset")


LATEST_ORDERS_SQL = f"""
SELECT oid AS order_id, ono AS order_no, price AS order_price, "partition", "offset"
FROM ({ORDERS_PARSE_SQL}) WHERE ok
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

LATEST_ORDER_PER_ID_SQL = LATEST_ORDERS_SQL


def malformed_order_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank order messages that fail to parse, kept in their own table."""
    out = run_folder(spark, "malformed_order_quarantine")
    parsed = parsed_orders(distinct_records(_records(spark, base_dir)))
    bad = parsed.where(~F.col("ok") & ~F.col("blank")).select(
        "partition", "offset", "timestamp", "value", "reason")
    return materialize(bad, f"{out}/quarantine")


def _table_after(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    before = read_table(spark, base_dir, "order_table")
    latest = latest_orders(parsed_orders(_records(spark, base_dir)))
    return before, latest.select(F.col("order_id").cast("bigint").alias("order_id"),
                                 "order_no", "order_price")


def upsert_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How loading the changelog affects the table: inserted, changed, same, untouched."""
    before, latest = _table_after(spark, base_dir)
    b = before.select("order_id", F.col("order_no").alias("b_no"), F.col("order_price").alias("b_price"),
                      F.lit(True).alias("_in_before"))
    a = latest.select("order_id", F.col("order_no").alias("a_no"), F.col("order_price").alias("a_price"),
                      F.lit(True).alias("_messaged"))
    both = b.join(a, "order_id", "full_outer")
    same = F.col("b_no").eqNullSafe(F.col("a_no")) & F.col("b_price").eqNullSafe(F.col("a_price"))
    action = (F.when(F.col("_in_before").isNull(), F.lit("inserted"))
               .when(F.col("_messaged").isNull(), F.lit("untouched"))
               .when(same, F.lit("same"))
               .otherwise(F.lit("changed")))
    return both.groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("orders"))


UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH a AS (SELECT CAST(order_id AS BIGINT) AS order_id, order_no, order_price FROM ({LATEST_ORDERS_SQL})),
j AS (SELECT b.order_id AS b_id, a.order_id AS a_id, b.order_no AS b_no, a.order_no AS a_no,
             b.order_price AS b_price, a.order_price AS a_price
      FROM order_table AS b FULL OUTER JOIN a ON a.order_id = b.order_id)
SELECT CASE WHEN b_id IS NULL THEN 'inserted' WHEN a_id IS NULL THEN 'untouched'
            WHEN b_no IS NOT DISTINCT FROM a_no AND b_price IS NOT DISTINCT FROM a_price THEN 'same'
            ELSE 'changed' END AS action, count(*) AS orders
FROM j GROUP BY 1
"""


def order_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every applied order message with the values it replaced.

    One row per parsed message, in message order per order id: the new
    ``order_no`` / ``order_price`` and those of the order's previous parsed
    message (null for its first message; rows of the starting table are not
    messages).  The audit trail behind ``orders_to_database``.
    """
    parsed = parsed_orders(distinct_records(_records(spark, base_dir))).where("ok")
    bucket = F.floor(F.unix_millis("timestamp") / F.lit(HISTORY_BUCKET_MS))
    history = with_previous(parsed.select("order_id", "partition", "offset", "timestamp",
                                          "order_no", "order_price"),
                            "order_id", ["timestamp", "partition", "offset"], bucket,
                            ["order_no", "order_price"])
    return history.select("order_id", "partition", "offset", "timestamp", "order_no", "order_price",
                          "previous_order_no", "previous_order_price")


# Width of the broker-time buckets that spread an order id's messages.
HISTORY_BUCKET_MS = 3_600_000

ORDER_CHANGE_HISTORY_SQL = f"""
SELECT oid AS order_id, "partition", "offset", "timestamp", ono AS order_no, price AS order_price,
       lag(ono) OVER w AS previous_order_no, lag(price) OVER w AS previous_order_price
FROM ({ORDERS_PARSE_SQL}) WHERE ok
WINDOW w AS (PARTITION BY oid ORDER BY "timestamp", "partition", "offset")
"""


def orders_to_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream order messages into the orders table, latest message per order id.

    The table starts as ``order_table``.  Each micro-batch skips blank
    messages, sets malformed ones aside (quarantine folder of the batch) and
    upserts the latest parsed message per order id, keyed by order id and
    ordered by ``(timestamp, partition, offset)`` across batches, so a late
    message never overrides a newer one, and a replayed batch or a message
    delivered twice changes nothing.
    The stream's checkpoint records the committed read position.
    """
    run = job_folder(spark, "orders_to_database")
    table = ChangelogTable(spark, f"{run}/orders", "order_id", ["order_no", "order_price"],
                           "struct<timestamp:timestamp,partition:int,offset:bigint>")
    table.initialize(read_table(spark, base_dir, "order_table"))
    quarantine = CommittedBatches(spark, f"{run}/quarantine")
    stream = of_topic(stream_table(spark, base_dir, "topic_records"), ORDERS)

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_orders(batch).where(~F.col("blank")).persist()
        quarantine.write(parsed.where(~F.col("ok")).select("partition", "offset", "timestamp", "value", "reason"), batch_id)
        good = parsed.where("ok").withColumn("order_id", F.col("order_id").cast("bigint"))
        table.apply(good, F.struct(*message_order()), batch_id)
        parsed.unpersist()

    writer = (stream.writeStream.foreachBatch(load)
                    .option("checkpointLocation", f"{run}/checkpoint"))
    run_available(writer)
    return table.current().select("order_id", "order_no", "order_price")


ORDERS_TO_DATABASE_SQL = f"""
WITH a AS (SELECT CAST(order_id AS BIGINT) AS order_id, order_no, order_price FROM ({LATEST_ORDERS_SQL}))
SELECT order_id, order_no, order_price FROM a
UNION ALL
SELECT order_id, order_no, order_price FROM order_table WHERE order_id NOT IN (SELECT order_id FROM a)
"""


# A minute before all others, to which the rows of the starting table belong.
BEFORE_ALL = -(1 << 40)


def orders_value_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and total price of the orders table after every minute with parsed messages.

    Each message changes the table by the difference between its row and the
    order's previous one, so the table at any time is the sum of all changes
    so far.  The rows of ``order_table`` come before all messages.
    """
    columns = ["order_id", "order_price", "timestamp", "partition", "offset"]
    messages = parsed_orders(distinct_records(_records(spark, base_dir))).where("ok").select(
        F.col("order_id").cast("bigint").alias("order_id"), *columns[1:], F.floor(F.unix_micros("timestamp") / 60_000_000).alias("minute"))
    start = read_table(spark, base_dir, "order_table").select(
        "order_id", "order_price", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(-1).alias("partition"),
        F.lit(-1).cast("bigint").alias("offset"), F.lit(BEFORE_ALL).alias("minute"))
    hour = F.floor(F.col("minute") / 60)
    rows = with_previous(start.unionByName(messages), "order_id", ["timestamp", "partition", "offset"], hour, ["order_id", "order_price"])
    changes = rows.groupBy("minute").agg(
        F.count("timestamp").alias("messages"), F.count_if(F.col("previous_order_id").isNull()).alias("added"),
        F.sum(F.coalesce("order_price", F.lit(0)).cast("bigint") - F.coalesce("previous_order_price", F.lit(0))).alias("gained"))
    before = exclusive_over_buckets(changes, None, "minute", [("orders_before", "sum", "added"), ("price_before", "sum", "gained")])
    total = [F.col(change) + F.coalesce(earlier, F.lit(0)) for change, earlier in (("added", "orders_before"), ("gained", "price_before"))]
    return changes.join(before, "minute").where("messages > 0").select(
        F.timestamp_micros(F.col("minute") * 60_000_000).alias("window_start"), "messages", total[0].alias("orders"), total[1].alias("total_price"))


ORDERS_VALUE_OVER_TIME_SQL = f"""
WITH m AS (SELECT oid AS order_id, price, "timestamp", "partition", "offset", time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start
           FROM ({ORDERS_PARSE_SQL}) WHERE ok),
w AS (SELECT window_start, count(*) AS messages FROM m GROUP BY 1),
s AS (SELECT order_id, order_price AS price, NULL AS "timestamp", -1 AS "partition", -1 AS "offset", NULL AS window_start FROM order_table
      UNION ALL SELECT * FROM m),
d AS (SELECT window_start, coalesce(price, 0) - coalesce(lag(price) OVER o, 0) AS gained, (lag(order_id) OVER o IS NULL)::INT AS added FROM s
      WINDOW o AS (PARTITION BY order_id ORDER BY "timestamp" NULLS FIRST, "partition", "offset"))
SELECT w.window_start, messages, sum(added)::BIGINT AS orders, sum(gained)::BIGINT AS total_price
FROM w JOIN d ON d.window_start IS NULL OR d.window_start <= w.window_start GROUP BY ALL
"""


def orders_mysql_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """One MySQL statement per order that writes its latest message to the orders table.

    The statements are also written to a text folder, each ended by a
    semicolon, for databases that the cluster cannot reach.
    """
    latest = latest_orders(parsed_orders(_records(spark, base_dir)))
    doubled = F.replace(F.replace("order_no", F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    statement = F.concat(F.lit("replace into orders(order_id,order_no,order_price) values("), F.col("order_id").cast("string"),
                         F.lit(",'"), doubled, F.lit("',"), F.col("order_price").cast("string"), F.lit(")"))
    out = run_folder(spark, "orders_mysql_script")
    script = materialize(latest.select("order_id", statement.alias("statement")), f"{out}/statements")
    write_text(script, f"{out}/script", F.concat("statement", F.lit(";")))
    return script


ORDERS_MYSQL_SCRIPT_SQL = rf"""
SELECT order_id, 'replace into orders(order_id,order_no,order_price) values(' || order_id || ','''
       || replace(replace(order_no, '\', '\\'), '''', '''''') || ''',' || order_price || ')' AS statement
FROM ({LATEST_ORDERS_SQL})
"""


def keyed_order_topic(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """Order messages republished by order id, so that no message of an order overtakes another.

    An order's messages share a partition of the new topic, in message order.
    Messages that fail to parse are set aside.
    """
    run = run_folder(spark, "keyed_order_topic")
    parsed = materialize(parsed_orders(distinct_records(_records(spark, base_dir))).where(~F.col("blank")), f"{run}/parsed")
    materialize(parsed.where(~F.col("ok")).select("partition", "offset", "timestamp", "value", "reason"), f"{run}/quarantine")
    messages = parsed.where("ok").select(
        F.pmod("order_id", F.lit(partitions)).alias("partition"), F.col("order_id").cast("string").alias("key"), "value", "timestamp",
        F.unix_micros("timestamp").alias("_us"), F.struct("partition", "offset").alias("_source"))
    bucket = bucket_of(F.col("_us"), even_width(messages, "_us", 1_000_000))
    placed = running_count(messages, "partition", ["_us", "_source"], bucket, "_place")
    write_topic(placed.withColumn("offset", F.col("_place") - 1), "shop.orders.keyed", "value", key="key", path=f"{run}/topic")
    return spark.read.parquet(f"{run}/topic").select("partition", "offset", "key", "value", "timestamp")


KEYED_ORDER_TOPIC_SQL = f"""
SELECT (oid % 4 + 4) % 4 AS "partition", row_number() OVER (PARTITION BY (oid % 4 + 4) % 4 ORDER BY "timestamp", p."partition", p."offset") - 1 AS "offset",
       oid::VARCHAR AS key, value, "timestamp"
FROM ({ORDERS_PARSE_SQL}) AS p WHERE ok
"""
