"""Nearest vectors by vantage-point trees, one per shard.

A vantage point splits vectors into those within a radius around it and the
rest.  By the triangle inequality, a query at distance d from the point is at
least ``|d - radius|`` away from all vectors on the other side, so they can be
passed over once as many nearer ones are known as are wanted.  Multiplying
that gap by a factor above one passes over more, and finds nearly all
neighbours in less time; a factor of one finds them all.

A tree of the same kind, built on a sample, deals all vectors to shards.  A
query first searches the shard where it would lie itself; the distances found
there decide which other shards it visits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

#: Numbers (vectors times their length) that one tree holds, about.
_SHARD_NUMBERS = 1 << 21
#: Vectors that the tree over shards is built on, and its most levels; shards
#: that come out larger are cut up by id.
_SAMPLE, _MOST_LEVELS = 8192, 10
_LEAF, _BLOCK = 256, 1 << 22

_KEYS = ["length", "shard", "piece"]
_FOUND = "query long, id long, apart double"


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of a to each of b, but for rounding."""
    return np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T))


class VantageTree:
    """A complete binary tree of vantage points over the rows of ``vectors``.

    Node i has the nodes 2i+1 (within its radius) and 2i+2 below it.
    ``leaves`` holds the rows in each leaf.
    """

    def __init__(self, vectors: np.ndarray, levels: int):
        inner = (1 << levels) - 1
        self.levels, self.points, self.radii = levels, np.zeros((inner, vectors.shape[1])), np.zeros(inner)
        self.leaves = [np.arange(len(vectors))]
        for node in range(inner):
            rows = self.leaves.pop(0)
            apart = np.zeros(0)
            if len(rows):
                self.points[node] = vectors[rows[len(rows) // 2]]
                apart = np.sqrt(_squares(vectors[rows], self.points[node:node + 1])[:, 0])
                self.radii[node] = np.median(apart)
            self.leaves += [rows[apart <= self.radii[node]], rows[apart > self.radii[node]]]

    def gaps(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector is at least from all that lies in each leaf; 0 for its own leaf."""
        gaps = np.zeros((len(vectors), 1))
        if self.levels:
            beyond = np.sqrt(_squares(vectors, self.points)) - self.radii
            for level in range(self.levels):
                own = beyond[:, (1 << level) - 1:(2 << level) - 1]
                gaps = np.stack([np.maximum(gaps, own), np.maximum(gaps, -own)], axis=2).reshape(len(vectors), -1)
        return np.maximum(0, gaps - 1e-7 * np.linalg.norm(vectors, axis=1)[:, None])  # less what rounding may add


def _nearest(query: np.ndarray, apart: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Of each query's entries the k nearest in order, ties by id."""
    order = np.lexsort((ids, apart, query))
    query = query[order]
    kept = np.r_[np.full(min(k, len(query)), True), query[k:] != query[:-k]]
    return [query[kept], apart[order][kept], ids[order][kept]]


class Shard:
    """Vectors of one length, searched for the k nearest by a tree of their own."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Among a query's k nearest, equal vectors stand with their smallest ids;
        # one more is kept, since the query itself doesn't count.
        same = np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)
        order = np.lexsort((ids, same))
        order = order[np.r_[True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0)]]
        order = order[np.r_[np.full(min(k + 1, len(order)), True), same[order][k + 1:] != same[order][:-k - 1]]]
        self.ids, self.vectors, self.k = ids[order], vectors[order], k
        self.tree = VantageTree(self.vectors, max(0, int(np.ceil(np.log2(len(order) / _LEAF)))))

    def search(self, own: np.ndarray, queries: np.ndarray, reach: np.ndarray, relaxation: float) -> list[np.ndarray]:
        """(query row, distance, id) of what lies nearest to each query and within its reach.

        ``own`` holds the queries' ids.  Leaf by leaf, the nearest first, each
        query goes on until the rest is out of reach.
        """
        gaps, reach = self.tree.gaps(queries) * relaxation, reach.copy()
        leaves = np.argsort(gaps, axis=1, kind="stable")
        found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for leaf in leaves.T:
            active = np.flatnonzero(gaps[np.arange(len(queries)), leaf] <= reach)
            if not len(active):
                break
            active = active[np.argsort(leaf[active], kind="stable")]
            new = [found]
            for asking in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
                rows = self.tree.leaves[leaf[asking[0]]]
                step = max(1, _BLOCK // max(1, len(rows)))
                new += [self._compare(asking[i:i + step], rows, own, queries, reach) for i in range(0, len(asking), step)]
            found = _nearest(*(np.concatenate(parts) for parts in zip(*new)), self.k)
            last = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == self.k)
            reach[last] = np.minimum(reach[last], found[1][np.searchsorted(found[0], last, "right") - 1])
        return found

    def _compare(self, asking, rows, own, queries, reach):
        vectors = self.vectors[rows]
        squares = _squares(queries[asking], vectors)
        squares[own[asking][:, None] == self.ids[rows]] = np.inf
        limit = reach[asking] ** 2
        if len(rows) >= self.k:
            limit = np.minimum(limit, np.partition(squares, self.k - 1, axis=1)[:, self.k - 1])
        rounding = 1e-12 * ((queries[asking] ** 2).sum(axis=1) + (vectors ** 2).sum(axis=1).max(initial=0))
        query, row = np.nonzero((squares <= (limit + rounding)[:, None]) & (squares < np.inf))
        apart = np.sqrt(((queries[asking[query]] - vectors[row]) ** 2).sum(axis=1))
        return asking[query], apart, self.ids[rows[row]]


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _by_length(batches: Iterator[pa.RecordBatch], work: Callable) -> Iterator[pa.RecordBatch]:
    """``work`` on the vectors of each length in each batch, whose first two columns are length and vector."""
    for batch in batches:
        lengths = batch.column(0).to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            yield from work(int(length), _matrix(part.column(1), length), part)


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(f"`{vector_column}`")
    rows = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"))
    if rows.schema["vector"].dataType.simpleString() != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    real = "exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    return rows.where("id is not null and vector is not null").where(real).select(F.size("vector").alias("length"), "vector", "id")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, relaxation: float = 4.0,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k vectors at the smallest Euclidean distance from each query.

    Both tables have the two named columns.  Returns query_id, rank (from 1),
    the neighbour's id and score (the distance), ties by the smaller id; a
    query with fewer than k candidates gets them all.  With ``relaxation`` 1
    the result is exact; with more, some neighbours may be missed.

    A query's own id is no candidate.  Vectors that are null, empty or zero,
    or hold null or non-finite components, take no part, nor do rows without
    an id; vectors of different lengths are never near each other.  Equal
    rows count once; different vectors of one id each count as candidates,
    and of different queries with one id the smallest vector is asked for.
    """
    rows = _usable(vectors, id_column, vector_column)
    asked = _usable(queries, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector")).select(F.size("vector").alias("length"), "vector", "id")
    numbers = rows.agg(F.sum("length")).first()[0] or 0
    levels = min(_MOST_LEVELS, max(0, int(np.ceil(np.log2(max(1, numbers) / _SHARD_NUMBERS)))))
    trees = {}
    if levels:
        sample = rows.orderBy(F.xxhash64("id", "vector")).limit(_SAMPLE).select("length", "vector").toArrow().combine_chunks()
        list(_by_length(sample.to_batches(), lambda length, matrix, _: [trees.update({length: VantageTree(matrix, levels)})]))
    trees = vectors.sparkSession.sparkContext.broadcast(trees)

    def gaps(length: int, matrix: np.ndarray) -> np.ndarray:
        tree = trees.value.get(length)
        return tree.gaps(matrix) if tree else np.zeros((len(matrix), 1))

    def deal(length, matrix, part):
        shard = pa.array(gaps(length, matrix).argmin(axis=1).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*part.columns, shard], names=["length", "vector", "id", "shard"])

    def visit(length, matrix, part):
        apart = gaps(length, matrix)
        wanted = apart * relaxation <= part.column(3).to_numpy()[:, None]
        wanted[np.arange(len(matrix)), apart.argmin(axis=1)] = False
        query, shard = np.nonzero(wanted)
        yield pa.RecordBatch.from_arrays([*part.take(pa.array(query)).columns, pa.array(shard.astype(np.int32))], names=["length", "vector", "id", "reach", "shard"])

    kind = rows.schema["vector"].dataType.simpleString()
    dealt_schema = f"length int, vector {kind}, id long, shard int"
    dealt = stored(rows.mapInArrow(lambda batches: _by_length(batches, deal), dealt_schema), "vectors")
    pieces = dealt.groupBy("length", "shard").agg(F.ceil(F.count("*") * F.col("length") / _SHARD_NUMBERS).cast("int").alias("pieces"))
    held = (dealt.join(pieces, ["length", "shard"])
                 .select("length", "shard", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int").alias("piece"), F.lit(False).alias("asks"), "id", "vector", F.lit(0.0).alias("reach")))

    def search(batches):
        shard = key = None
        parts = []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)], axis=1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else np.zeros(0, int)
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                length, asks, part = int(keys[start][0]), keys[start][3], batch.slice(start, end - start)
                if tuple(keys[start][:3]) != key:
                    key, shard, parts = tuple(keys[start][:3]), None, []
                ids, matrix = part.column(4).to_numpy(), _matrix(part.column(5), length)
                if not asks:
                    parts.append((ids, matrix))
                    continue
                if shard is None:
                    shard, parts = Shard(*map(np.concatenate, zip(*parts)), k), []
                query, apart, near = shard.search(ids, matrix, part.column(6).to_numpy(), relaxation)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(near), pa.array(apart)], names=["query", "id", "apart"])

    def found(visits: DataFrame) -> DataFrame:
        visits = visits.join(pieces, ["length", "shard"]).select(
            "length", "shard", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.lit(True).alias("asks"), "id", F.col("vector").cast(kind).alias("vector"), "reach")
        near = held.unionByName(visits).repartition(*_KEYS).sortWithinPartitions(*_KEYS, "asks").mapInArrow(search, _FOUND)
        return stored(near, "neighbours")

    def best(found: DataFrame) -> DataFrame:
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("apart", "id")))
        return ranked.where(F.col("rank") <= k)

    unlimited = F.lit(float("inf"))
    home = found(asked.mapInArrow(lambda batches: _by_length(batches, deal), dealt_schema.replace(kind, asked.schema["vector"].dataType.simpleString())).withColumn("reach", unlimited))
    reach = best(home).where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("apart").alias("reach"))
    further = asked.join(reach, "id", "left").select("length", "vector", "id", F.coalesce("reach", unlimited).alias("reach"))
    further = found(further.mapInArrow(lambda batches: _by_length(batches, visit), f"length int, vector {kind}, id long, reach double, shard int"))
    return best(home.unionByName(further)).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), F.col("apart").alias("score"))
