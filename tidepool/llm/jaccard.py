"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets of similarity ``percent`` / 100 or more share one of the first
tokens of each, whatever order the tokens are put in.  Rare tokens first:
then a passage that many documents hold joins no documents that differ
elsewhere.  The order only needs to be the same for all sets, so a counter
table of fixed size, filled from all documents, is enough to tell rare tokens
from frequent ones.

Set relations save the rest of the work:

* equal sets are joined once, as one set;
* an index entry says how long its set is and where in it the token stands,
  which bounds the overlap of two sets, so most of an index list is skipped;
* a set that is similar to the first of its index list takes over that set's
  answer: only sets whose groups still differ are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.hashing import raw_texts, shingle_hashes, spaced_words, word_hashes
from tidepool.llm.storage import stored
from tidepool.llm.tables import add_bits, filled_table, has_bits

_CELL_BITS = 21
_SKETCH_WORDS = 8
_BLOCK = 2048
_FILTER_BITS = 26
_BUCKETS = 512
_SKETCH = [f"s{i}" for i in range(_SKETCH_WORDS)]


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(spaced_words(text)), size))


def most_unshared(sizes, percent: int):
    """How many tokens two similar sets may hold that the other doesn't, by the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _rarity(texts: DataFrame, size: int) -> np.ndarray:
    """For each cell of the counter table, how far it exceeds the usual count
    of a cell, as a number of doublings; 0 for most."""
    def fill(batches):
        counts = np.zeros((1, 1 << _CELL_BITS), np.uint32)
        for batch in batches:
            found = [shingle_set(text, size) for text in raw_texts(batch.column(0))]
            if found:
                counts[0] += np.bincount(_cells(np.concatenate(found)), minlength=1 << _CELL_BITS).astype(np.uint32)
        return counts

    def merge(held, more):
        held += more

    counts = filled_table(texts, fill, merge)
    if counts is None:
        return np.zeros(1 << _CELL_BITS, np.uint8)
    usual = 2 * counts.mean() + 32
    return np.log2(np.maximum(1, counts[0] / usual)).astype(np.uint8)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits of a set: two sets differ in at least as many tokens as their sketches in bits."""
    bits = np.bincount((shingles & np.uint64(64 * _SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * _SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _histogram(shingles: np.ndarray) -> bytes:
    """Counts of a set's tokens in ``_BUCKETS`` buckets: two sets differ in at least as many tokens as all counts together."""
    return np.minimum(255, np.bincount((shingles % np.uint64(_BUCKETS)).astype(np.int64), minlength=_BUCKETS)).astype(np.uint8).tobytes()


def _measured(documents: DataFrame, size: int, percent: int, rarity) -> DataFrame:
    """Each document's set: its length, a hash that equal sets share, its sketch and its first tokens."""
    def measure(batches):
        for batch in batches:
            sets = [shingle_set(text, size) for text in raw_texts(batch.column(1))]
            tokens = []
            for shingles in sets:
                levels = rarity.value[_cells(shingles)]
                if levels.any():
                    shingles = shingles[np.argsort(levels, kind="stable")]
                n = len(shingles)
                tokens.append(shingles[:n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
            ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            sketches = np.array([_sketch(x) for x in sets], np.int64).reshape(-1, _SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *tokens]))),
                pa.array([_histogram(x) for x in sets], pa.binary()),
                *(pa.array(sketches[:, i]) for i in range(_SKETCH_WORDS))], names=["id", "n", "same", "tokens", "histogram", *_SKETCH])

    id_type = documents.schema["id"].dataType.simpleString()
    sketch = ", ".join(f"{name} long" for name in _SKETCH)
    return documents.mapInArrow(measure, f"id {id_type}, n long, same binary, tokens array<long>, histogram binary, {sketch}")


def _shared_entries(sets: DataFrame) -> DataFrame:
    """Index entries (token, id, n, place, own, low, high, sketch) of the tokens that several sets hold.

    A long index list is cut into blocks, and each pair of blocks (low, high)
    is a list of its own; ``own`` is the block an entry comes from.
    """
    lists = Window.partitionBy("token")
    entries = (sets.select("id", "n", F.posexplode("tokens").alias("place", "token")).withColumn("n", F.col("n").cast("int"))
                   .withColumn("held_by", F.count("*").over(lists)).where("held_by > 1")
                   .withColumn("blocks", F.ceil(F.col("held_by") / _BLOCK).cast("int"))
                   .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (entries.select("token", "id", "n", "place", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                   .join(sets.select("id", *_SKETCH), "id"))


def _candidates(entries: DataFrame, percent: int, with_first: bool) -> DataFrame:
    """Pairs (a, b) of one index list that differ in ``group`` and whose
    lengths, places and sketches allow them to be similar.

    ``with_first`` compares all sets of a list with its first one only.
    Otherwise a task compares each entry with the 1st, 2nd, ... one after it,
    all its lists at once; pairs that can't be similar never leave the task.
    """
    def scan(batches):
        held = None
        for batch in batches:
            rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            if held is not None:
                rows = {name: np.concatenate([held[name], rows[name]]) for name in rows}
            starts = list_starts(rows)
            yield from compare({name: values[:starts[-1]] for name, values in rows.items()})
            held = {name: values[starts[-1]:] for name, values in rows.items()}
        if held is not None:
            yield from compare(held)

    def list_starts(rows):
        changes = [rows[name][1:] != rows[name][:-1] for name in ("token", "low", "high")]
        return np.flatnonzero(np.r_[True, np.logical_or.reduce(changes)])

    def compare(rows):
        total = len(rows["token"])
        if not total:
            return
        starts = list_starts(rows)
        ends = np.repeat(np.r_[starts[1:], total], np.diff(np.r_[starts, total]))
        sketches = np.stack([rows[name] for name in _SKETCH], axis=1)
        right = np.arange(total)
        found = []
        if with_first:
            found.append(fitting(rows, sketches, np.repeat(starts, np.diff(np.r_[starts, total])), right))
        else:
            left, lag = right, 1
            while len(left := left[left + lag < ends[left]]):
                right = left + lag
                near = rows["n"][right] - rows["n"][left] <= most_unshared(rows["n"][left] + rows["n"][right], percent)
                left = left[near]  # a list ascends by length: later sets would be longer still
                found.append(fitting(rows, sketches, left, right[near]))
                lag += 1
        if found:
            a, b = (np.concatenate(side) for side in zip(*found))
            ids = pa.array(rows["id"])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])

    def fitting(rows, sketches, a, b):
        limit = most_unshared(rows["n"][a] + rows["n"][b], percent)
        before = np.abs(rows["place"][a] - rows["place"][b])
        after = np.abs((rows["n"][a] - rows["place"][a]) - (rows["n"][b] - rows["place"][b]))
        fit = (before + after <= limit) & (rows["group"][a] != rows["group"][b])
        fit &= (rows["own"][a] != rows["own"][b]) | (rows["low"][a] == rows["high"][a])
        a, b, limit = a[fit], b[fit], limit[fit]
        fit = np.bitwise_count((sketches[a] ^ sketches[b]).view(np.uint64)).sum(axis=1, dtype=np.int64) <= limit
        return a[fit], b[fit]

    id_type = entries.schema["id"].dataType.simpleString()
    pairs = (entries.repartition("token", "low", "high")
                    .sortWithinPartitions("token", "low", "high", "id" if with_first else "n")
                    .mapInArrow(scan, f"a {id_type}, b {id_type}"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole sets are similar.  Only texts of pairs
    with similar histograms are read into sets again."""
    spark = documents.sparkSession

    def alike(batches):
        for batch in batches:
            n = batch.column(4).to_numpy() + batch.column(5).to_numpy()
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, _BUCKETS).astype(np.int16) for i in (2, 3))
            good = np.abs(x - y).sum(axis=1) <= most_unshared(n, percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    id_type = documents.schema["id"].dataType.simpleString()
    pairs = (pairs.join(sets.select(F.col("id").alias("a"), F.col("histogram").alias("x"), F.col("n").alias("nx")), "a")
                  .join(sets.select(F.col("id").alias("b"), F.col("histogram").alias("y"), F.col("n").alias("ny")), "b")
                  .select("a", "b", "x", "y", "nx", "ny").mapInArrow(alike, f"a {id_type}, b {id_type}"))
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.xxhash64("a").alias("id")).union(pairs.select(F.xxhash64("b")))
    places = np.uint64((1 << _FILTER_BITS) - 1)

    def fill(batches):
        bits = np.zeros((1, (1 << _FILTER_BITS) // 8), np.uint8)
        for batch in batches:
            add_bits(bits[0], batch.column(0).to_numpy().view(np.uint64) & places)
        return bits

    def merge(held, more):
        held |= more

    bits = filled_table(wanted, fill, merge)
    if bits is None:
        return pairs
    bits = spark.sparkContext.broadcast(bits[0])

    def read(batches):
        for batch in batches:
            batch = batch.filter(pa.array(has_bits(bits.value, batch.column(2).to_numpy().view(np.uint64) & places)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([shingle_set(text, size).tobytes() for text in raw_texts(batch.column(1))], pa.binary())], names=["id", "shingles"])

    def verify(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    texts = documents.select("id", "text", F.xxhash64("id")).mapInArrow(read, f"id {id_type}, shingles binary")
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(texts.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                 .select("a", "b", "x", "y").mapInArrow(verify, f"a {id_type}, b {id_type}"))


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns the id column, n_shingles and component_id (the smallest id
    reachable by links, its own included) for each row.  A text with fewer
    words than a shingle is one shingle.  A null text or one without words
    has no shingles and links with nothing, and so does a row without an id,
    whose component_id is null.  Rows with one id count as one document, in
    the group of each of its texts.
    """
    documents = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rarity = documents.sparkSession.sparkContext.broadcast(_rarity(documents.select("text"), shingle_words))
    measured = stored(_measured(documents, shingle_words, percent, rarity), "sets")

    real = measured.where("n > 0 and id is not null")
    copies = real.groupBy("same").agg(F.min("id").alias("first"))
    copy_links = real.join(copies, "same").select(F.col("first").alias("a"), F.col("id").alias("b")).where("a <> b")
    sets = real.join(copies.withColumnRenamed("first", "id"), ["same", "id"]).drop("same").dropDuplicates(["id", "n", *_SKETCH])
    entries = stored(_shared_entries(sets), "index")

    links = stored(_verified(_candidates(entries.withColumn("group", F.col("id")), percent, True), sets, documents, shingle_words, percent), "links")
    groups = connected_components(links)
    grouped = (entries.join(groups, F.col("id") == F.col("node"), "left")
                      .withColumn("group", F.coalesce("component", "id")).drop("node", "component"))
    more = _verified(_candidates(grouped, percent, False), sets, documents, shingle_words, percent)

    groups = connected_components(links.union(more).union(copy_links))
    return (measured.join(groups, F.col("id") == F.col("node"), "left")
                    .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
