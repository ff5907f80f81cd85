"""Word counts over landed text lines and over partial word tallies.

``text_lines(line_id, file_name, line_no, arrival_ts, value)``: ``line_id``
is the arrival order (file order, then line order).  Words come from
``word_tokens`` (lower-cased, split at non-word characters); whitespace
tokens from ``whitespace_tokens`` (case and punctuation kept).

A few words dominate the corpus, so counts are grouped aggregates with
map-side partial counts, and the per-occurrence running counts use the
bucketed prefix scan over line-id ranges instead of one task per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import render_csv, render_words, whitespace_tokens, word_tokens
from tidepool.functions.timecols import window_start_us
from tidepool.operators.aggregate import (filter_groups, grouped_sum, running_count, running_totals, sql_query,
                                          top_n_per_group)
from tidepool.operators.prefix import bucket_of
from tidepool.operators.sketches import approx_distinct, heavy_hitters
from tidepool.session import job_folder, run_folder
from tidepool.sources.batches import CommittedBatches
from tidepool.sources.files import materialize, new_folder, write_text
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.runner import run_available

# Lines per bucket when spreading a word's occurrences for running counts.
LINE_BUCKET = 10_000


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_occurrences(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``position``, ``word``.

    ``position`` is the 0-based index among the line's words.
    """
    return lines.select(*keep, F.posexplode(word_tokens("value")).alias("position", "word"))


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    words = word_occurrences(_lines(spark, base_dir))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_FREQUENCIES_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(value), '[^a-zA-Z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def whitespace_token_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token, case kept."""
    tokens = _lines(spark, base_dir).select(F.explode(whitespace_tokens("value")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


WHITESPACE_TOKEN_FREQUENCIES_SQL = r"""
WITH l AS (SELECT value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS s FROM text_lines),
t AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(s, '[ \t\n\x0B\f\r]') END) AS token
  FROM l)
SELECT token, count(*) AS count FROM t GROUP BY token
"""


def words_seen_exactly_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words whose total count over the corpus is exactly 2."""
    return word_frequencies(spark, base_dir).where(F.col("count") == 2)


WORDS_SEEN_EXACTLY_TWICE_SQL = f"SELECT * FROM ({WORD_FREQUENCIES_SQL}) WHERE count = 2"


def per_file_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word in every landed file."""
    words = word_occurrences(_lines(spark, base_dir), "file_name")
    return words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


PER_FILE_WORD_COUNTS_SQL = """
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest(regexp_split_to_array(lower(value), '[^a-zA-Z0-9_]+')) AS word
      FROM text_lines)
WHERE word <> '' GROUP BY file_name, word
"""


def top_words_per_arrival_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent words of each 5-second arrival window."""
    words = word_occurrences(_lines(spark, base_dir), "arrival_ts")
    counts = (words.withColumn("_ws", window_start_us("arrival_ts", 5000))
                   .groupBy("_ws", "word").agg(F.count(F.lit(1)).alias("count")))
    top = top_n_per_group(counts, "_ws", [F.col("count").desc(), F.col("word").asc()], 3)
    return top.select(F.timestamp_micros("_ws").alias("window_start"), "rank", "word", "count")


TOP_WORDS_PER_ARRIVAL_WINDOW_SQL = """
WITH w AS (
  SELECT epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS ws,
         unnest(regexp_split_to_array(lower(value), '[^a-zA-Z0-9_]+')) AS word
  FROM text_lines),
c AS (SELECT ws, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ws, word),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY count DESC, word) AS rank FROM c)
SELECT to_timestamp(ws / 1000000) AS window_start, CAST(rank AS INTEGER) AS rank, word, count
FROM r WHERE rank <= 3
"""


def running_word_counts(lines: DataFrame, line_bucket: int = LINE_BUCKET,
                        store: str | None = None) -> DataFrame:
    """Per word occurrence in arrival order, the word's count so far.

    Output: ``line_id``, ``position``, ``word``, ``count``.  With ``store``,
    the occurrences are written there once instead of being tokenized for
    each branch of the scan.
    """
    words = word_occurrences(lines, "line_id")
    if store:
        words = materialize(words, store)
    numbered = running_count(words, "word", [F.col("line_id"), F.col("position")],
                             bucket_of(F.col("line_id"), line_bucket), "count")
    return numbered.select("line_id", F.col("position").cast("int"), "word",
                           F.col("count").cast("bigint"))


def continued_word_counts(lines: DataFrame, totals: DataFrame, line_bucket: int = LINE_BUCKET) -> DataFrame:
    """``running_word_counts`` of further lines, after those that led to ``totals`` (word, count).

    Output: also a row per word of ``totals``, without a ``line_id``; the
    highest count of each word is its new total.
    """
    words = word_occurrences(lines, "line_id").withColumn("n", F.lit(1).cast("bigint"))
    rows = words.unionByName(totals.select("word", F.col("count").alias("n")), allowMissingColumns=True)
    bucket = F.coalesce(bucket_of(F.col("line_id"), line_bucket), F.lit(-1))
    counted = running_totals(rows, "word", "n", [F.col("line_id"), F.col("position")], bucket, total="count")
    return counted.select("line_id", F.col("position").cast("int"), "word", "count")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of each word at every occurrence; also written as ``word,count`` text.

    Lines are read as a stream.  Each micro-batch starts from the totals that
    the one before left, so a later call reads and writes only what is new.
    Files must land in the order of their line ids.
    """
    run = job_folder(spark, "running_word_count")
    counts, text = CommittedBatches(spark, f"{run}/counts"), CommittedBatches(spark, f"{run}/text", "text")
    totals = CommittedBatches(spark, f"{run}/totals")
    totals.write(spark.createDataFrame([], "word string, count long"), -1)
    counts.write(spark.createDataFrame([], "line_id long, position int, word string, count long"), -1)

    def count(batch: DataFrame, batch_id: int) -> None:
        before = totals.read().where(F.col("batch") == batch_id - 1)
        counted = materialize(continued_word_counts(batch, before), new_folder(run, "counted"))
        new = counted.where("line_id is not null")
        counts.write(new, batch_id)
        text.write(new.select(render_csv("word", "count")), batch_id)
        totals.write(counted.groupBy("word").agg(F.max("count").alias("count")), batch_id)

    run_available(stream_table(spark, base_dir, "text_lines").writeStream.foreachBatch(count)
                  .option("checkpointLocation", f"{run}/checkpoint"))
    return counts.read().drop("batch")


RUNNING_WORD_COUNT_SQL = """
WITH w AS (
  SELECT line_id, unnest(list_filter(regexp_split_to_array(lower(value), '[^a-zA-Z0-9_]+'),
                                     lambda x: x <> '')) AS word,
         unnest(range(len(list_filter(regexp_split_to_array(lower(value), '[^a-zA-Z0-9_]+'),
                                      lambda x: x <> '')))) AS position
  FROM text_lines)
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM w
"""


def count_window_words(lines: DataFrame, size: int = 10, slide: int = 5,
                       line_bucket: int = LINE_BUCKET, store: str | None = None) -> DataFrame:
    """Per word, count windows of its last ``size`` occurrences firing every ``slide``.

    Every occurrence has value 1, so the window total is ``min(k, size)``.
    With ``store``, the occurrences are written there once.
    """
    words = word_occurrences(lines, "line_id")
    if store:
        words = materialize(words, store)
    numbered = running_count(words, "word", [F.col("line_id"), F.col("position")],
                             bucket_of(F.col("line_id"), line_bucket), "occurrence")
    fired = numbered.where(F.col("occurrence") % F.lit(slide) == 0)
    return fired.select("word", F.col("occurrence").cast("bigint"), "line_id",
                        F.col("position").cast("int"),
                        F.least(F.col("occurrence"), F.lit(size)).cast("bigint").alias("total"))


def count_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count windows of 10 occurrences every 5th occurrence, per word; also as text."""
    out = run_folder(spark, "count_window_word_count")
    result = materialize(count_window_words(_lines(spark, base_dir), store=f"{out}/words"),
                         f"{out}/windows")
    write_text(result, f"{out}/text", render_csv("word", "total"))
    return result


COUNT_WINDOW_WORD_COUNT_SQL = f"""
SELECT word, count AS occurrence, line_id, position, least(count, 10) AS total
FROM ({RUNNING_WORD_COUNT_SQL}) WHERE count % 5 = 0
"""


def whitespace_counts_per_window(lines: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per arrival-time window and whitespace token: occurrences (batch or stream)."""
    tokens = lines.select("arrival_ts", F.explode(whitespace_tokens("value")).alias("word"))
    if lines.isStreaming:
        counts = (tokens.groupBy(F.window("arrival_ts", f"{size_ms} milliseconds"), "word")
                        .agg(F.count(F.lit(1)).alias("count")))
        return counts.select(F.col("window.start").alias("window_start"),
                             F.col("window.end").alias("window_end"), "word", "count")
    ws = window_start_us("arrival_ts", size_ms)
    counts = tokens.withColumn("_ws", ws).groupBy("_ws", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.timestamp_micros("_ws").alias("window_start"),
                         F.timestamp_micros(F.col("_ws") + F.lit(size_ms * 1000)).alias("window_end"),
                         "word", "count")


def timed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming whitespace-token counts per 5-second arrival window.

    Lines are read as a stream from the landing folder.  Each micro-batch adds
    its own counts, which are summed when read, so every line counts however
    late it lands.  Rows are also rendered as ``word : count`` text.
    """
    run, out = job_folder(spark, "timed_word_count"), run_folder(spark, "timed_word_count_report")
    counted = CommittedBatches(spark, f"{run}/counts")
    run_available(stream_table(spark, base_dir, "text_lines").writeStream
                  .foreachBatch(lambda lines, batch_id: counted.write(whitespace_counts_per_window(lines), batch_id))
                  .option("checkpointLocation", f"{run}/checkpoint"))
    counts = counted.read().groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))
    result = materialize(counts, f"{out}/counts")
    write_text(result, f"{out}/text", render_words("word", F.lit(":"), "count"))
    return result


TIMED_WORD_COUNT_SQL = r"""
WITH l AS (SELECT arrival_ts, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS s
           FROM text_lines),
t AS (
  SELECT epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS ws,
         unnest(CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(s, '[ \t\n\x0B\f\r]') END) AS word
  FROM l)
SELECT to_timestamp(ws / 1000000) AS window_start, to_timestamp((ws + 5000000) / 1000000) AS window_end,
       word, count(*) AS count
FROM t GROUP BY ws, word
"""


def approx_distinct_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct words per landed file (HyperLogLog++, ~1% error)."""
    words = word_occurrences(_lines(spark, base_dir), "file_name")
    return words.groupBy("file_name").agg(approx_distinct("word", 0.01).alias("distinct_words"))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words above 1% of all occurrences, with estimated counts, in one pass."""
    words = word_occurrences(_lines(spark, base_dir)).select("word")
    return heavy_hitters(words, "word", k=100, tracked=10_000, min_share=0.01, slack=0.0005)


# Word tallies: partial counts sent by shards.

def _tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_tallies")


def sql_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed tallies per word, written as SQL text over a named table."""
    return sql_query(spark, "SELECT word, SUM(frequency) AS frequency FROM word_tallies GROUP BY word",
                     word_tallies=_tallies(spark, base_dir))


SQL_WORD_COUNT_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_tallies GROUP BY word
"""


def table_word_count_having(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed tallies per word, kept only where the total is exactly 2."""
    return filter_groups(_tallies(spark, base_dir), "word", "frequency", lambda s: s == 2,
                         alias="frequency")


TABLE_WORD_COUNT_HAVING_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_tallies
GROUP BY word HAVING sum(frequency) = 2
"""


def render_word_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed tallies rendered as ``WC word frequency`` lines in a text folder."""
    out = run_folder(spark, "render_word_tallies")
    summed = grouped_sum(_tallies(spark, base_dir), "word", "frequency", alias="frequency")
    write_text(summed, f"{out}/text", render_words(F.lit("WC"), "word", "frequency"))
    return spark.read.text(f"{out}/text").withColumnRenamed("value", "line")


RENDER_WORD_TALLIES_SQL = """
SELECT 'WC ' || coalesce(word, 'null') || ' ' || coalesce(CAST(sum(frequency) AS VARCHAR), 'null') AS line
FROM word_tallies GROUP BY word
"""


def file_keywords(spark: SparkSession, base_dir: str, most: int = 10) -> DataFrame:
    """The words that set each landed file apart from the others, best first.

    A word scores its occurrences in the file times the logarithm of how rare
    files with it are; words of all files are left out.
    """
    counts = materialize(per_file_word_counts(spark, base_dir), f"{run_folder(spark, 'file_keywords')}/counts")
    files = counts.select("file_name").distinct().count()
    rare = counts.groupBy("word").agg(F.count("*").alias("files")).where(F.col("files") < files)
    scored = counts.join(rare, "word").withColumn("score", F.col("count") * F.log(F.lit(files) / F.col("files")))
    top = top_n_per_group(scored, "file_name", [F.round("score", 6).desc(), F.col("word").asc()], most)
    return top.select("file_name", "rank", "word", "count", "score")


FILE_KEYWORDS_SQL = f"""
WITH c AS ({PER_FILE_WORD_COUNTS_SQL}),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT file_name, word, count, count * ln((SELECT count(DISTINCT file_name) FROM c) / files) AS score
      FROM c JOIN f USING (word) WHERE files < (SELECT count(DISTINCT file_name) FROM c))
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS rank, word, count, score
FROM s QUALIFY rank <= 10
"""
