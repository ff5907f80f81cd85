"""Fixed-size numpy tables (bit filters, counters) filled from all rows of a DataFrame.

Each task fills a table of its own.  The tables are cut into pieces, equal
pieces meet by a shuffle, and only the merged table, whose size does not
depend on the data, reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "piece int, data binary"
_ARROW = pa.schema([("piece", pa.int32()), ("data", pa.binary())])
PIECES = 64


def add_bits(bits: np.ndarray, places: np.ndarray) -> None:
    """Set the bits at ``places`` of a packed bit table."""
    places = np.unique(places)
    if not len(places):
        return
    bytes_ = places >> np.uint64(3)
    starts = np.flatnonzero(np.r_[True, bytes_[1:] != bytes_[:-1]])
    values = np.left_shift(1, (places & np.uint64(7)).astype(np.uint8)).astype(np.uint8)
    bits[bytes_[starts]] |= np.bitwise_or.reduceat(values, starts)


def has_bits(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each of ``places`` is set in a packed bit table."""
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _batch(pieces: list[int], data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array(data, pa.binary())], schema=_ARROW)


def filled_table(df: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                 merge: Callable[[np.ndarray, np.ndarray], None],
                 finish: Callable[[np.ndarray], np.ndarray] = lambda table: table) -> np.ndarray | None:
    """One table over all rows of ``df``.

    ``fill`` makes a task's table, shaped (layers, cells) with cells a
    multiple of 64, from its Arrow batches.  ``merge(a, b)`` adds piece b to
    piece a in place; ``finish`` turns a merged piece into its final layers.
    Returns None if ``df`` has no partitions.
    """
    def fill_task(batches):
        table = fill(batches)
        pack = zstandard.ZstdCompressor(level=1).compress
        for i, piece in enumerate(np.split(table, PIECES, axis=1)):
            if piece.any():
                yield _batch([i], [pack(_framed(piece))])
        yield _batch([0], [pack(_framed(np.zeros_like(table[:, :table.shape[1] // PIECES])))])

    def merge_task(batches):
        unpack, at, held = zstandard.ZstdDecompressor().decompress, None, None
        for batch in batches:
            for i, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                piece = _unframed(unpack(data))
                if i != at:
                    if held is not None:
                        yield _batch([at], [pack(held)])
                    at, held = i, piece
                else:
                    merge(held, piece)
        if held is not None:
            yield _batch([at], [pack(held)])

    def pack(piece):
        return zstandard.ZstdCompressor(level=1).compress(_framed(finish(piece)))

    merged = (df.mapInArrow(fill_task, _SCHEMA).repartition("piece")
                .sortWithinPartitions("piece").mapInArrow(merge_task, _SCHEMA))
    found = {row.piece: _unframed(zstandard.ZstdDecompressor().decompress(row.data)) for row in merged.collect()}
    if not found:
        return None
    empty = np.zeros_like(next(iter(found.values())))
    return np.concatenate([found.get(i, empty) for i in range(PIECES)], axis=1)


def _two_places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """Two places in a table of ``bits`` bits for each 64-bit hash."""
    keys = keys.view(np.uint64)
    return [keys & np.uint64(bits - 1), (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits.bit_length() + 1)]


def marked_keys(keys: DataFrame, count: int) -> np.ndarray:
    """A Bloom filter of the 64-bit hashes in the one column of ``keys``, about ``count``.

    It has 16 bits for each up to 128 MB in all; a fuller filter lets more
    other keys through.
    """
    bits = 1 << min(30, max(20, (16 * count).bit_length()))

    def fill(batches):
        table = np.zeros((1, bits // 8), np.uint8)
        for batch in batches:
            for places in _two_places(batch.column(0).to_numpy(), bits):
                add_bits(table[0], places)
        return table

    def merge(held, more):
        held |= more

    table = filled_table(keys, fill, merge)
    return np.zeros(bits // 8, np.uint8) if table is None else table[0]


def is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be among the ``marked_keys``; never false for one that is."""
    first, second = (has_bits(table, places) for places in _two_places(keys, 8 * len(table)))
    return first & second


def _framed(piece: np.ndarray) -> bytes:
    """The piece with its element type and number of layers in front."""
    return piece.dtype.str.encode().ljust(7) + bytes([piece.shape[0]]) + np.ascontiguousarray(piece).tobytes()


def _unframed(data: bytes) -> np.ndarray:
    return np.frombuffer(data, data[:7].strip().decode(), offset=8).reshape(data[7], -1).copy()


def least_count(counts: DataFrame, most: int) -> int:
    """The lowest count ``n`` that at most ``most`` rows reach, to tell how many fit into a table."""
    rows = counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).limit(most).toArrow().to_pandas()
    fitting = rows.n[rows["rows"].cumsum() <= most]
    return int(fitting.min()) if len(fitting) else 1 << 62
