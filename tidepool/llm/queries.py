"""Reports of the operators over whole tables: ``report(spark, base_dir) -> DataFrame``.

Each applies its operator to the table ``<base_dir>/<name>.parquet`` and
returns one row per document, page or vector, with digests in place of texts
and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.alignment import align_tokens, piece_count, score_links
from tidepool.llm.bpe import decode_ids, encode_texts
from tidepool.llm.decontaminate import benchmark_leaks
from tidepool.llm.embeddings import similar_vectors
from tidepool.llm.filters import failure_counts, filter_interactions
from tidepool.llm.jaccard import similar_documents
from tidepool.llm.language_model import score_texts
from tidepool.llm.licenses import scan_licenses
from tidepool.llm.lines import drop_repeated_lines
from tidepool.llm.neighbours import nearest_vectors
from tidepool.llm.passages import drop_repeated_passages
from tidepool.llm.storage import keep_batches_small
from tidepool.llm.toxicity import fit_toxicity, score_toxicity
from tidepool.llm.warc import read_archives, write_archives
from tidepool.sources.tables import table_path


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    keep_batches_small(spark)
    return spark.read.parquet(table_path(base_dir, name))


def _fold(folds: int) -> Column:
    """The part of the documents that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file, at first the multilingual one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the archives hold of each page, read back after all are written.

    Digests of whole payloads are computed from what was read.
    """
    records = read_archives(write_archives(_read(spark, base_dir, "pages")))
    return records.select("page_id", "payload_bytes", F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def line_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, those dropped as repeated, and a digest of the rest."""
    kept = drop_repeated_lines(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of each embedding at a cosine similarity of 0.9."""
    return similar_vectors(_read(spark, base_dir, "embeddings"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    encoded = encode_texts(_read(spark, base_dir, "documents").select("doc_id", "text"), vocabulary_path()).drop("text")
    decoded = decode_ids(encoded, vocabulary_path())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(_read(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out from learning."""
    documents = _read(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents.where(_fold(5) != 0), _read(spark, base_dir, "labels").where(_fold(5) != 0))
    return score_toxicity(documents, model).select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def passage_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one holds."""
    return drop_repeated_passages(_read(spark, base_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return benchmark_leaks(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document; a seventh of the documents is held out from learning."""
    documents = _read(spark, base_dir, "documents").select("doc_id", "text")
    scores = score_texts(documents, learnt=_fold(7) != 2)
    return scores.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(_read(spark, base_dir, "documents"), shingle_words=4, percent=85)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings nearest to each hundredth one, among all."""
    embeddings = _read(spark, base_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, per source."""
    return filter_interactions(failure_counts(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model lie on each
    document, with a digest of the groups they form."""
    pieces = vocabulary_path("piece_bpe_32k.model")
    aligned = align_tokens(_read(spark, base_dir, "documents").select("doc_id", "text"), vocabulary_path("byte_bpe_50k.json"), pieces)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    digests = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "links", groups)
    return score_links(digests, piece_count(pieces)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
