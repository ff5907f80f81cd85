"""A training corpus from raw documents: filtered, de-duplicated, decontaminated and encoded.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps,
with the columns of ``docs``; the last returns token ids.  ``run`` writes the
result of each stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import decode_ids, encode_texts
from tidepool.llm.decontaminate import benchmark_leaks
from tidepool.llm.jaccard import similar_documents
from tidepool.llm.lines import drop_repeated_lines
from tidepool.llm.queries import vocabulary_path
from tidepool.llm.storage import keep_batches_small, stored
from tidepool.llm.toxicity import fit_toxicity, score_toxicity
from tidepool.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    keep_batches_small(spark)
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), score_column="toxicity score")
    return scored.where(F.col("toxicity score") < 0.5).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that later ones repeat."""
    keep_batches_small(spark)
    own = {name: f"own {name}" for name in ("n_lines", "n_dropped") if name in docs.columns}
    kept = drop_repeated_lines(docs.withColumnsRenamed(own))
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    kept = kept.withColumn("n_chars", length).drop("n_lines", "n_dropped")
    return kept.withColumnsRenamed({renamed: name for name, renamed in own.items()}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 %
    of its five-word shingles.  Documents without an id all stay, and so do
    different texts of one id."""
    keep_batches_small(spark)
    groups = similar_documents(docs, shingle_words=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    keep_batches_small(spark)
    leaks = benchmark_leaks(docs, spark.read.parquet(table_path(base_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    keep_batches_small(spark)
    decoded = decode_ids(encode_texts(docs, vocabulary_path()), vocabulary_path())
    restored = F.coalesce("text", F.lit("")).cast("binary") == F.col("decoded")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), restored.alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line de-duplication", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus")
    return docs
