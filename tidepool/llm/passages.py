"""Removal of passages that appear again, found by spans of sentences and of words.

Spans of whole sentences find repeats that keep to them.  For all others, spans
of a fixed number of words start at places that the words themselves choose:
among so many neighbouring spans, that with the smallest hash.  So two copies
of a passage hold the same spans, wherever their sentences begin and end.

Hashes alone are counted first.  A Bloom filter of the repeated ones then tells
which places are worth a shuffle.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.hashing import raw_texts, word_hashes
from tidepool.llm.storage import stored
from tidepool.llm.tables import is_marked, marked_keys

#: A sentence ends with its closing marks and white space, or with its line.
_SENTENCE_END = re.compile(rb"[.!?]+\s+|\n\s*")
#: A character (as UTF-8) of Chinese, Japanese, Thai, Lao, Burmese or Khmer, which put no spaces between words.
_UNSPACED = rb"(?:[\xe3-\xe9][\x80-\xbf]|\xe0[\xb8-\xbb]|\xe1[\x80\x81\x9e\x9f]|\xf0[\xa0-\xbf][\x80-\xbf])[\x80-\xbf]"
_UNSPACED_CHARACTER = re.compile(_UNSPACED)
_WORD = re.compile(_UNSPACED + rb"|(?:(?!" + _UNSPACED + rb")\S)+")
#: Places of a span from which on it is common; at most as many spans are.
_COMMON = 10_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def sentences(text: bytes) -> list[bytes]:
    """The sentences of a text; joined, they are the text."""
    ends = [0, *(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]
    return [text[start:end] for start, end in zip(ends, ends[1:]) if end > start]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


def words_of(text: bytes) -> list[bytes]:
    """Words with ASCII letters in lower case; where words are not spaced, each character is one."""
    text = text.lower()
    return (text if text.isascii() else _UNSPACED_CHARACTER.sub(rb" \g<0> ", text)).split()


def sliding_spans(parts: list[bytes], least_sentences: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From each sentence on, and up to each, the shortest run that has enough
    sentences and words; and of ``least_words`` words each, the first span, the
    last, and at least one within any ``2 * least_words`` consecutive words.

    Returns the first word of each span, the one after its last, a hash of its
    words that doesn't depend on case (of ASCII letters) or white space, and
    the first word of each sentence.
    """
    words = [words_of(part) for part in parts]
    total = np.cumsum([0, *map(len, words)])
    places = np.arange(len(parts) + 1)
    ends = np.maximum(np.searchsorted(total, total + least_words), places + least_sentences)
    starts = np.minimum(np.searchsorted(total, total - least_words, side="right") - 1, places - least_sentences)
    after, before = ends <= len(parts), starts >= 0
    starts, ends = np.concatenate([total[places[after]], total[starts[before]]]), np.concatenate([total[ends[after]], total[places[before]]])

    hashes = word_hashes([word for own in words for word in own])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes))[:len(hashes)], dtype=np.uint64)])
    back = _powers(_INVERSE, len(hashes))
    last = len(hashes) - least_words
    if last >= 0:
        chosen = np.array([0, last])
        if last >= least_words:
            own = (sums[least_words:] - sums[:last + 1]) * back[:last + 1]
            near = np.lib.stride_tricks.sliding_window_view(own, least_words + 1).argmin(axis=1)
            chosen = np.concatenate([chosen, near + np.arange(len(near))])
        starts, ends = np.concatenate([starts, chosen]), np.concatenate([ends, chosen + least_words])
    spans = np.unique(starts << 32 | ends)
    starts, ends = spans >> 32, spans & 0xFFFFFFFF
    return starts, ends, (sums[ends] - sums[starts]) * back[starts], total


def drop_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           least_sentences: int = 2, least_words: int = 25) -> DataFrame:
    """Remove the words of every repeated span but its first occurrence.

    A span is a run of at least ``least_sentences`` consecutive sentences with
    at least ``least_words`` words, or ``least_words`` words anywhere, of which
    every passage of twice as many words holds one.  The first occurrence of a
    span is that in the document with the smallest id, and there the earliest.
    Words that belong to a later occurrence of any span go.  Where words are
    not spaced, characters count as words.

    Returns the rows of ``documents`` with the remaining text, and n_sentences
    and n_removed (sentences that lost words), which replace columns of these
    names.  A null or empty text
    has no sentences; a null text stays null.  Rows that repeat id and text
    count as one document; those without an id keep all their text and are no
    first occurrence.
    """
    kept = [c for c in documents.columns if c not in ("n_sentences", "n_removed")]
    inner = (documents.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)))
                      .withColumn("id", F.col(f"c{kept.index(id_column)}")).withColumn("version", F.xxhash64(f"c{kept.index(text_column)}")))
    own_text = kept.index(text_column)

    def hash_spans(batches):
        for batch in batches:
            found = [sliding_spans(sentences(text), least_sentences, least_words)[2].view(np.int64) for text in raw_texts(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], names=["id", "version", "spans"])

    id_type = documents.schema[id_column].dataType.simpleString()
    spans = stored(inner.where("id is not null").select("id", "version", f"c{own_text}")
                        .mapInArrow(hash_spans, f"id {id_type}, version long, spans array<long>"), "spans")
    counts = spans.select(F.explode("spans").alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    repeated = stored(counts, "repeated")
    marked = documents.sparkSession.sparkContext.broadcast(marked_keys(repeated.select("hash"), repeated.count()))

    def suspects(batches):
        for batch in batches:
            spans = batch.column(2)
            hashes, sizes = spans.flatten().to_numpy(), spans.value_lengths().to_numpy()
            chosen = np.flatnonzero(is_marked(marked.value, hashes))
            row = np.repeat(np.arange(len(batch)), sizes)[chosen]
            span = chosen - (np.cumsum(sizes) - sizes)[row]
            yield pa.RecordBatch.from_arrays([*(column.take(pa.array(row)) for column in batch.columns[:2]), pa.array(span.astype(np.int32)), pa.array(hashes[chosen])],
                                             names=["id", "version", "span", "hash"])

    places = spans.mapInArrow(suspects, f"id {id_type}, version long, span int, hash long")
    place = F.struct("id", "version", "span")
    first = stored(places.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).where("first < last").drop("last"), "first")
    # Spans that very many places hold are few, so every task gets them.
    common = first.where(F.col("n") >= max(_COMMON, (first.agg(F.sum("n")).first()[0] or 0) // _COMMON)).select("hash", F.col("first").alias("common"))
    told = stored(places.join(F.broadcast(common), "hash", "left"), "places")
    later = (told.where("common is null").join(first, "hash").where(place != F.col("first")).select("id", "version", "span")
                 .unionByName(told.where(place != F.col("common")).select("id", "version", "span"))
                 .groupBy("id", "version").agg(F.collect_set("span").alias("later")))

    def remove(batches):
        for batch in batches:
            texts, counts, gone = batch.column(own_text).cast(pa.binary()).to_pylist(), [], []
            for i, (text, later) in enumerate(zip(texts, batch.column(len(kept)).to_pylist())):
                parts = sentences(text or b"")
                counts.append(len(parts))
                gone.append(0)
                if later:
                    starts, ends, _, total = sliding_spans(parts, least_sentences, least_words)
                    covered = np.zeros(total[-1], bool)
                    for span in later:
                        covered[starts[span]:ends[span]] = True
                    # White space goes with the word before it, that at the start with the first word.
                    cuts = [0, *[match.start() for match in _WORD.finditer(text)][1:], len(text)]
                    texts[i] = b"".join(text[start:end] for start, end, drop in zip(cuts, cuts[1:], covered) if not drop)
                    lost = np.append(0, np.cumsum(covered))[total]
                    gone[-1] = int((lost[1:] > lost[:-1]).sum())
            columns = [*batch.columns[:len(kept)], pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
            columns[own_text] = pa.array(texts, pa.binary()).cast(batch.schema.field(own_text).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*(f"c{i}" for i in range(len(kept))), "n_sentences", "n_removed"])

    joined = inner.join(later, ["id", "version"], "left").select(*(f"c{i}" for i in range(len(kept))), "later")
    schema = T.StructType([*joined.schema.fields[:-1], T.StructField("n_sentences", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(remove, schema).select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), "n_sentences", "n_removed")
