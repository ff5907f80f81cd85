"""Removal of lines that many documents repeat."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored
from tidepool.llm.tables import add_bits, filled_table, has_bits

_BLANK = " \t\n\x0b\x0c\r"
_MIN_BITS, _MAX_BITS = 20, 30
_BITS_PER_DOCUMENT = 256


def line_key(line: str, min_chars: int) -> bytes | None:
    """What two lines must share to count as the same: the line without
    ASCII white space at its ends and with A-Z lower-cased.  None if shorter
    than ``min_chars`` code points."""
    line = line.strip(_BLANK)
    return line.encode().lower() if len(line) >= min_chars else None


def _hashed_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key, None for lines too short to count."""
    keys = (line_key(line, min_chars) for line in (text or "").split("\n"))
    return [None if key is None else xxhash.xxh3_128_digest(key) for key in keys]


def _places(hashes: list[bytes], bits: int) -> np.ndarray:
    """Two places in a Bloom filter for each hash, shaped (hashes, 2)."""
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2) & np.uint64(bits - 1)


def _merge(held: np.ndarray, more: np.ndarray) -> None:
    held[1] |= more[1] | (held[0] & more[0])
    held[0] |= more[0]


def _twice_seen(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """A Bloom filter of the keys that two or more documents may hold."""
    def fill(batches):
        once, twice = table = np.zeros((2, bits // 8), np.uint8)
        for batch in batches:
            found = [places for text in batch.column(0).to_pylist()
                     if (keys := {key for key in _hashed_keys(text, min_chars) if key is not None})
                     for places in [np.unique(_places(list(keys), bits))]]
            if found:
                places, times = np.unique(np.concatenate(found), return_counts=True)
                add_bits(twice, places[(times > 1) | has_bits(once, places)])
                add_bits(once, places)
        return table

    table = filled_table(texts, fill, _merge, lambda piece: piece[1:].copy())
    return np.zeros(bits // 8, np.uint8) if table is None else table[0]


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop each line that ``min_documents`` or more documents hold, except in
    the document with the largest id that holds it.

    Lines are compared by ``line_key``; shorter ones always stay.  Two Bloom
    filters mark the keys seen once and seen again, so only lines that look
    repeated are shuffled, as hashes, to be counted exactly.  The filters grow
    with the documents up to 128 MB each; a fuller filter lets more lines
    through to the exact count and changes no result.

    Returns the rows of ``documents`` with the kept lines as text, and the
    columns n_lines (before dropping) and n_dropped, which replace columns of
    these names.  A null or empty text is one empty line; a null text stays
    null.  Rows with one id count as one document, and a document without an
    id counts for none and keeps its lines.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    rows = max(1, documents.count())
    bits = 1 << min(_MAX_BITS, max(_MIN_BITS, (_BITS_PER_DOCUMENT * rows).bit_length()))
    twice = spark.sparkContext.broadcast(_twice_seen(texts.select("text"), min_chars, bits))

    id_type = texts.schema["id"].dataType

    def suspects(batches):
        for batch in batches:
            at, keys = [], []
            for i, text in enumerate(batch.column(0).to_pylist()):
                own = list({key for key in _hashed_keys(text, min_chars) if key is not None})
                at += [i] * len(own)
                keys += own
            if keys:
                seen = has_bits(twice.value, _places(keys, bits)).all(axis=1)
                chosen = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[i] for i in chosen], pa.binary()),
                    batch.column(1).take(pa.array(np.array(at)[chosen]))], names=["key", "id"])

    suspected = stored(texts.where("id is not null").mapInArrow(suspects, f"key binary, id {id_type.simpleString()}"), "lines")
    repeated = (suspected.groupBy("key").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
                         .where(F.col("n") >= min_documents).drop("n"))
    dropped = (suspected.join(repeated, "key").where(F.col("id") != F.col("keeper"))
                        .groupBy("id").agg(F.collect_set("key").alias("dropped")))

    kept = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    inner = documents.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)))
    own_id, own_text = f"c{kept.index(id_column)}", kept.index(text_column)
    joined = inner.join(dropped.withColumnRenamed("id", "dropped_id"), F.col(own_id) == F.col("dropped_id"), "left").drop("dropped_id")

    def apply(batches):
        for batch in batches:
            texts, drops = batch.column(own_text).to_pylist(), batch.column(len(kept)).to_pylist()
            lines, gone = [], []
            for i, (text, drop) in enumerate(zip(texts, drops)):
                lines.append((text or "").count("\n") + 1)
                gone.append(0)
                if drop:
                    drop = set(drop)
                    stay = [line for line, key in zip(text.split("\n"), _hashed_keys(text, min_chars)) if key not in drop]
                    gone[-1] = lines[-1] - len(stay)
                    texts[i] = "\n".join(stay)
            columns = [*batch.columns[:len(kept)], pa.array(lines, pa.int64()), pa.array(gone, pa.int64())]
            columns[own_text] = pa.array(texts, batch.schema.field(own_text).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:len(kept)], "n_lines", "n_dropped"])

    schema = inner.schema.add("n_lines", "long").add("n_dropped", "long")
    result = joined.mapInArrow(apply, schema)
    return result.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), "n_lines", "n_dropped")
