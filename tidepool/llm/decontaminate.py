"""Documents that hold passages of benchmark items, even reordered ones.

Greedy string tiling covers an item with pieces of a document: the longest
run of words that both have and no earlier piece uses becomes the next piece,
until only runs shorter than the seeds remain.  Running Karp-Rabin hashes
find the runs of one length in all places at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.hashing import raw_texts, shingle_hashes, word_hashes
from tidepool.llm.storage import stored
from tidepool.llm.tables import add_bits, filled_table, has_bits

_FILTER_BITS = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates words.
_WORDS = bytes(b if b >= 0x80 or chr(b).islower() or chr(b).isdigit() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words without case and ASCII punctuation."""
    return text.translate(_WORDS).split()


def _rolling(words: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Prefix hashes: the hash of a run is a difference of two of them."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:len(words)], dtype=np.uint64)])


def tile(item: np.ndarray, document: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two texts given as word hashes.

    Returns the pieces as (place in item, place in document, words), longest
    first; of equally long ones the first in the item, then in the document.
    No piece is shorter than ``least`` words, and none overlaps another.
    """
    powers = np.cumprod(np.full(max(len(item), len(document)) + 1, _BASE), dtype=np.uint64)
    free = [np.ones(len(item), bool), np.ones(len(document), bool)]
    prefix = [_rolling(item, powers), _rolling(document, powers)]

    def matches(length):
        """Pairs of free equal runs of this length."""
        runs = []
        for text, own in zip(free, prefix):
            used = np.concatenate([[0], np.cumsum(~text)])
            starts = np.flatnonzero(used[length:] == used[:-length]) if len(text) >= length else np.zeros(0, int)
            # Hashes of different places are brought to one power, that of the longer text's end.
            runs.append((starts, (own[starts + length] - own[starts]) * powers[len(powers) - 1 - starts]))
        shared = np.isin(runs[0][1], runs[1][1])
        return runs[0][0][shared], runs[0][1][shared], runs[1]

    pieces, longest = [], min(len(item), len(document))
    while longest >= least:
        low, high = least, longest  # a run of some length holds all shorter ones
        if not len(matches(low)[0]):
            break
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        longest = low
        starts, hashes, (places, other) = matches(longest)
        for start, value in zip(starts, hashes):
            if free[0][start:start + longest].all():
                for place in places[other == value]:
                    if free[1][place:place + longest].all():
                        free[0][start:start + longest] = free[1][place:place + longest] = False
                        pieces.append((int(start), int(place), longest))
                        break
    return pieces


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text",
                    seed_words: int = 5, least_coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words it holds
    ``least_coverage`` or more, in runs of ``seed_words`` or more.

    Returns the id, the item, n_pieces, covered (the share of the item's
    words) and places (the first word and the number of words of each run in
    the document).  Items shorter than a seed must occur whole.  Texts without
    words and rows without an id match nothing; of rows that share their ids
    the best covered counts.

    A bit filter of fixed size holds the items' seeds; only documents with a
    seed are kept for the join with them.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("item_text")).where("item is not null")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    places = np.uint64((1 << _FILTER_BITS) - 1)

    def seeds(text: bytes, length: int) -> np.ndarray:
        return np.unique(shingle_hashes(word_hashes(plain_words(text)), length))

    def item_seeds(batches):
        for batch in batches:
            for i, text in enumerate(raw_texts(batch.column(1))):
                words = plain_words(text)
                if words:
                    found = seeds(text, seed_words)
                    n = len(found)
                    # Pieces of at least seed_words words that cover enough have so many seeds.
                    least = max(1, int(least_coverage * len(words) / seed_words) - (len(words) - min(seed_words, len(words)) + 1 - n))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([i] * n)), pa.array(found.view(np.int64)), pa.array([least] * n, pa.int32()),
                                                      pa.array([min(seed_words, len(words))] * n, pa.int32())], names=["item", "seed", "least", "length"])

    item_type, id_type = items.schema["item"].dataType.simpleString(), texts.schema["id"].dataType.simpleString()
    index = stored(items.mapInArrow(item_seeds, f"item {item_type}, seed long, least int, length int"), "seeds")
    lengths = sorted(row.length for row in index.select("length").distinct().collect())

    def fill(batches):
        bits = np.zeros((1, (1 << _FILTER_BITS) // 8), np.uint8)
        for batch in batches:
            add_bits(bits[0], batch.column(0).to_numpy().view(np.uint64) & places)
        return bits

    def merge(held, more):
        held |= more

    table = filled_table(index.select("seed"), fill, merge)
    bits = spark.sparkContext.broadcast(np.zeros((1 << _FILTER_BITS) // 8, np.uint8) if table is None else table[0])

    def seeded(batches):
        for batch in batches:
            chosen, found = [], []
            for i, text in enumerate(raw_texts(batch.column(1))):
                hashes = word_hashes(plain_words(text))
                for length in lengths if len(hashes) else ():
                    if len(hashes) >= length:
                        own = shingle_hashes(hashes, length)
                        own = np.unique(own[has_bits(bits.value, own & places)])
                        if len(own):
                            if not chosen or chosen[-1] != i:
                                chosen.append(i)
                                found.append(own)
                            else:
                                found[-1] = np.concatenate([found[-1], own])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(chosen, pa.int64())), batch.column(1).take(pa.array(chosen, pa.int64())),
                                              pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], names=["id", "text", "seeds"])

    held = stored(texts.mapInArrow(seeded, f"id {id_type}, text string, seeds array<long>"), "seeded")
    pairs = (held.select("id", F.explode("seeds").alias("seed")).distinct().join(index, "seed")
                 .groupBy("id", "item").agg(F.count("*").alias("n"), F.max("least").alias("least")).where("n >= least"))

    def cover(batches):
        for batch in batches:
            rows = []
            for text, item in zip(raw_texts(batch.column(2)), raw_texts(batch.column(3))):
                item = word_hashes(plain_words(item))
                pieces = tile(item, word_hashes(plain_words(text)), min(seed_words, len(item)))
                rows.append((len(pieces), sum(piece[2] for piece in pieces) / len(item),
                             [{"start": place, "words": words} for _, place, words in pieces]))
            good = pa.array([row[1] >= least_coverage for row in rows], pa.bool_())
            columns = [pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.float64()),
                       pa.array([row[2] for row in rows], pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([column.filter(good) for column in (*batch.columns[:2], *columns)],
                                             names=["id", "item", "n_pieces", "covered", "places"])

    covered = (held.select("id", "text").join(pairs.select("id", "item"), "id").join(items, "item").select("id", "item", "text", "item_text")
                   .mapInArrow(cover, f"id {id_type}, item {item_type}, n_pieces long, covered double, places array<struct<start: long, words: long>>"))
    return (covered.groupBy("id", "item").agg(F.max_by(F.struct("n_pieces", "covered", "places"), "covered").alias("best"))
                   .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.*"))
