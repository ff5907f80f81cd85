"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors of high cosine similarity project to nearly the same value on any
direction.  A vector enters the sorted lists of the few directions it points
along most, where all its near-duplicates are met, whatever lies elsewhere.
Within a list, two vectors collide on a projection if one lies in a window
around the other.  Pairs that collide on enough projections are verified by
their exact cosine.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, comb, erf, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.storage import stored

_LISTS_OF_A_VECTOR = 8
_PROJECTIONS = 32
_WINDOW = 0.6
_RECALL = 0.999
_BLOCK = 1024


@lru_cache(maxsize=4)
def directions(dimensions: int, count: int) -> np.ndarray:
    """Random directions, one a column, equal in every process."""
    return np.random.default_rng(dimensions).standard_normal((dimensions, count), dtype=np.float32)


def least_collisions(similarity: float) -> int:
    """The count of collisions that pairs of this cosine similarity reach with
    probability ``_RECALL`` or more; more similar pairs collide more often."""
    collides = erf(_WINDOW / sqrt(2 * (1 - similarity)) / sqrt(2)) if similarity < 1 else 1.0
    at_least = 0.0
    for count in range(_PROJECTIONS, 0, -1):
        at_least += comb(_PROJECTIONS, count) * collides ** count * (1 - collides) ** (_PROJECTIONS - count)
        if at_least >= _RECALL:
            return count
    return 0


def _vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Unit vectors; None for those that point nowhere."""
    found = []
    for value in column:
        vector = np.array(value.as_py() or [], np.float64) if value.is_valid else np.zeros(0)
        length = np.abs(vector).max(initial=0)
        good = length > 0 and np.isfinite(vector).all()
        found.append(vector / length / np.linalg.norm(vector / length) if good else None)
    return found


def _forest(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of n rows the smallest row reachable by the given links."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", similarity: float = 0.9) -> DataFrame:
    """Link vectors whose cosine similarity is ``similarity`` or more.

    Returns for each row its id, n_links (other vectors linked directly),
    component_id (the smallest id reachable by links, its own included) and
    kept (whether that is its own id).  Nearly all links are found, and none
    is below ``similarity``.  Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing; vectors of different
    lengths don't link.  Rows with one id count as one vector (the smallest);
    a row without an id links with nothing and its component_id is null.

    The number of lists grows with the square root of the number of vectors.
    A list that many vectors share is compared block by block, in many tasks.
    Equal vectors are compared with others once, as one that counts many times.
    """
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    real = "exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    single = stored(rows.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")).where(real)
                        .withColumns({"same": F.xxhash64("vector"), "same2": F.xxhash64(F.lit(1), "vector")}), "single")
    copies = stored(single.groupBy("same", "same2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "copies")
    distinct = single.select("id", "vector").join(copies.select(F.col("first").alias("id"), "copies"), "id")
    lists = 1 << ceil(log2(8 * sqrt(max(64, rows.count()))))
    least = least_collisions(similarity)
    id_type = rows.schema["id"].dataType.simpleString()

    def enlist(batches):
        for batch in batches:
            found = _vectors(batch.column(1))
            good = [i for i, vector in enumerate(found) if vector is not None]
            chosen = [np.argpartition(-(found[i].astype(np.float32) @ directions(len(found[i]), lists)), _LISTS_OF_A_VECTOR)[:_LISTS_OF_A_VECTOR] for i in good]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(good, pa.int64())), pa.array([found[i] for i in good], pa.list_(pa.float64())),
                pa.array([len(found[i]) for i in good], pa.int32()), pa.array([np.sort(x).astype(np.int32) for x in chosen], pa.list_(pa.int32())),
                batch.column(2).take(pa.array(good, pa.int64()))], names=["id", "vector", "dimensions", "lists", "copies"])

    listed = stored(distinct.mapInArrow(enlist, f"id {id_type}, vector array<double>, dimensions int, lists array<int>, copies long"), "vectors")
    sizes = (listed.select("dimensions", F.explode("lists").alias("list")).groupBy("dimensions", "list").agg(F.count("*").alias("n"))
                   .where("n > 1").select("dimensions", "list", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks")))
    entries = (listed.withColumn("list", F.explode("lists")).join(sizes, ["dimensions", "list"])
                     .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .select("dimensions", "list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "vector", "lists", "copies"))

    def scan(batches):
        held, key = [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if key is not None and tuple(keys[start]) != key:
                    yield from compare(key, held)
                    held = []
                key = tuple(keys[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield from compare(key, held)

    def compare(key, parts):
        dimensions, own_list, low, high = key
        table = pa.Table.from_batches(parts).combine_chunks()
        own, copies = table["own"].to_numpy(), table["copies"].to_numpy()
        unit = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        member = table["lists"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
        values = (unit @ directions(dimensions, lists)[:, :_PROJECTIONS]).astype(np.float32)
        links, left, right = np.zeros(len(unit), np.int64), [], []
        for start in range(0, len(unit), 128):
            queries = values[start:start + 128]
            collisions = np.zeros((len(queries), len(unit)), np.uint8)
            for i in range(_PROJECTIONS):
                collisions += np.abs(queries[:, i, None] - values[:, i]) <= _WINDOW
            a, b = np.nonzero(collisions >= least)
            a += start
            keep = (a < b) & ((own[a] != own[b]) | (low == high))
            a, b = a[keep], b[keep]
            for i in range(0, len(a), 65536):
                x, y = a[i:i + 65536], b[i:i + 65536]
                linked = np.einsum("ij,ij->i", unit[x], unit[y]) >= similarity
                x, y = x[linked], y[linked]
                # A pair that meets in several lists is counted in the first of them.
                earlier = ((member[x][:, :, None] == member[y][:, None, :]) & (member[x] < own_list)[:, :, None]).any(axis=(1, 2))
                np.add.at(links, x[~earlier], copies[y[~earlier]])
                np.add.at(links, y[~earlier], copies[x[~earlier]])
                left.append(x)
                right.append(y)
        root = _forest(np.concatenate([np.zeros(0, int), *left]), np.concatenate([np.zeros(0, int), *right]), len(unit))
        touched = np.flatnonzero((links > 0) | (root != np.arange(len(unit))))
        ids = table["id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(touched)), ids.take(pa.array(root[touched])), pa.array(links[touched])], names=["id", "other", "links"])

    found = stored(entries.repartition("dimensions", "list", "low", "high").sortWithinPartitions("dimensions", "list", "low", "high")
                          .mapInArrow(scan, f"id {id_type}, other {id_type}, links long"), "links")
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = (copies.join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
                    .select("same", "same2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "first").alias("component")))
    linked = single.select("id", "same", "same2").join(linked, ["same", "same2"]).select("id", "links", "component")
    component = F.coalesce("component", "id")
    return (rows.select("id").join(linked, "id", "left")
                .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
