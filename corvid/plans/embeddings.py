"""Nearest neighbours among stored vectors.

Vectors are dealt to cells around centres that are fitted to a bounded sample.
Every vector lies in its nearest cell, and its neighbours are looked for in the
cells nearest to it.  How many cells that takes is measured: some vectors are
compared with all others, which shows in which cells their true neighbours lie.
The more the vectors cluster, the fewer cells are searched.

Equal vectors are searched once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.sources.staging import stage

SAMPLE_ROWS = 20_000
MOST_CENTRES = 1024
CELL_ROWS = 1_000
# Searched together by one task, about.
TASK_ROWS = 50_000
CHECKED_ROWS = 200


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def fit_centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """``count`` centres of ``sample`` by k-means, started from random rows."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = sample[nearest == k].mean(0)
    return centres


def _nearest(queries: pa.Table, members: np.ndarray, ids: np.ndarray, k: int) -> Iterator[pa.Table]:
    """The ``k`` members nearest to each query, itself left out."""
    own, vectors = queries["key"].to_numpy(), _matrix(queries["vector"])
    for start in range(0, len(own), 1024):
        key = own[start:start + 1024]
        distance = _distances(vectors[start:start + 1024], members)
        distance[key[:, None] == ids] = np.inf
        best = np.argpartition(distance, min(k, len(ids)) - 1, axis=1)[:, :k]
        row = np.repeat(np.arange(len(key)), best.shape[1])
        near = best.ravel()
        kept = np.isfinite(distance[row, near])
        row, near = row[kept], near[kept]
        exact = np.sqrt(((vectors[start + row] - members[near]) ** 2).sum(1))
        yield pa.table({"key": key[row], "near": ids[near], "distance": exact})


NEIGHBOURS = "key bigint, near bigint, distance double"


def _best(found: DataFrame, k: int) -> DataFrame:
    by_distance = Window.partitionBy("key").orderBy("distance", "near")
    return found.withColumn("_place", F.row_number().over(by_distance)).where(F.col("_place") <= k).drop("_place")


def fit_cells(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Centres of cells for the vectors of every length that a sample holds."""
    counts = {r["size"]: r["count"] for r in vectors.groupBy(F.size("vector").alias("size")).count().collect()}
    sample = vectors.orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    sizes = np.array([len(v) for v in sample])
    return {size: fit_centres(_matrix(sample.filter(pa.array(sizes == size))), min(MOST_CENTRES, -(-n // CELL_ROWS)))
            for size, n in counts.items() if (sizes == size).any()}


def search_cells(vectors: DataFrame, centres: dict[int, np.ndarray], k: int, probes: int) -> DataFrame:
    """The ``k`` nearest others of every row (key, vector) among those in the
    ``probes`` cells nearest to it, as (key, near, distance)."""
    vectors = vectors.withColumn("size", F.size("vector"))
    slices = {r["size"]: max(1, r["count"] // (len(centres.get(r["size"], [0])) * TASK_ROWS))
              for r in vectors.groupBy("size").count().collect()}
    schema = f"size int, cell int, slice int, is_query boolean, key bigint, vector {vectors.schema['vector'].dataType.simpleString()}"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for size in np.unique(table["size"].to_numpy()).tolist():
                rows = table.filter(pa.compute.equal(table["size"], size))
                points = centres.get(size, np.zeros((1, size)))
                order = np.argsort(_distances(_matrix(rows["vector"]), points), axis=1)[:, :probes]
                key, parts = rows["key"].to_numpy(), slices[size]
                # Members go to every slice of their cell, queries to one slice of each cell near them.
                row = np.concatenate([np.repeat(np.arange(len(key)), parts), np.repeat(np.arange(len(key)), order.shape[1])])
                cell = np.concatenate([np.repeat(order[:, 0], parts), order.ravel()])
                part = np.concatenate([np.tile(np.arange(parts), len(key)), np.repeat(key % parts, order.shape[1])])
                asks = np.arange(len(row)) >= len(key) * parts
                taken = rows.take(pa.array(row))
                yield from pa.table({"size": taken["size"], "cell": pa.array(cell, pa.int32()), "slice": pa.array(part, pa.int32()),
                                     "is_query": asks, "key": taken["key"], "vector": taken["vector"]}).combine_chunks().to_batches()

    def search(rows: pa.Table) -> pa.Table:
        asks = rows["is_query"]
        members, queries = rows.filter(pa.compute.invert(asks)), rows.filter(asks)
        found = [pa.table({"key": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})]
        if members.num_rows and queries.num_rows:
            found += _nearest(queries, _matrix(members["vector"]), members["key"].to_numpy(), k)
        return pa.concat_tables(found)

    return _best(vectors.select("key", "vector", "size").mapInArrow(deal, schema)
                 .groupBy("size", "cell", "slice").applyInArrow(search, NEIGHBOURS), k)


def cells_to_search(vectors: DataFrame, centres: dict[int, np.ndarray], k: int, least_share: float) -> int:
    """How many of its nearest cells hold ``least_share`` of a vector's true
    neighbours, measured on CHECKED_ROWS vectors compared with all others."""
    checked = vectors.orderBy(F.xxhash64("key", F.lit(1))).limit(CHECKED_ROWS).select("key", "vector").toArrow()
    sizes = np.array([len(v) for v in checked["vector"]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = pa.compute.list_value_length(table["vector"]).to_numpy()
            for size in np.intersect1d(lengths, sizes):
                rows = table.filter(pa.array(lengths == size))
                for some in _nearest(checked.filter(pa.array(sizes == size)), _matrix(rows["vector"]), rows["key"].to_numpy(), k):
                    yield from some.to_batches()

    true = _best(vectors.select("key", "vector").mapInArrow(compare, NEIGHBOURS), k)
    # At most CHECKED_ROWS times k rows.
    near = vectors.select(F.col("key").alias("near"), "vector").join(F.broadcast(true), "near").select("key", "vector").toArrow()
    own = dict(zip(checked["key"].to_pylist(), checked["vector"].to_pylist()))
    ranks = []
    for key, vector in zip(near["key"].to_pylist(), near["vector"].to_pylist()):
        points = centres.get(len(vector), np.zeros((1, len(vector))))
        from_own, from_near = _distances(np.array([own[key], vector], np.float64), points)
        ranks.append(int((from_own < from_own[from_near.argmin()]).sum()))
    return int(np.quantile(ranks, least_share, method="higher")) + 1 if ranks else 1


def embedding_neighbours(embeddings: DataFrame, k: int = 10, least_share: float = 0.93) -> DataFrame:
    """The ``k`` nearest other vectors of every stored vector by Euclidean distance
    (vec_id, rank, neighbour_id, distance), among vectors of the same length.

    Rows take part if all their elements are finite numbers.  Neighbours may be
    missed: so many cells are searched that about ``least_share`` of the true
    neighbours are found."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = stage(embeddings.where((F.size("embedding") > 0) & finite & F.col("vec_id").isNotNull())
                 # Adding zero makes -0.0 equal to 0.0.
                 .withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
                 .select("vec_id", "embedding", F.xxhash64("embedding").alias("a"),
                         F.xxhash64(F.lit(1), "embedding").alias("b")), "vectors")
    # Of equal vectors, which may be many, no row needs more than the first k + 1.
    by_id = Window.partitionBy("a", "b").orderBy("vec_id")
    first = rows.withColumn("_place", F.row_number().over(by_id)).where(F.col("_place") <= k + 1)
    distinct = stage(first.groupBy("a", "b").agg(
        F.min("vec_id").alias("key"), F.array_sort(F.collect_set("vec_id")).alias("ids"),
        F.min_by("embedding", "vec_id").alias("vector")), "distinct-vectors")
    centres = fit_cells(distinct)
    found = stage(search_cells(distinct, centres, k, cells_to_search(distinct, centres, k, least_share)), "neighbours")
    others = found.join(distinct.select(F.col("key").alias("near"), "ids"), "near").select(
        "key", F.explode("ids").alias("id"), "distance")
    near = (distinct.select("key", F.explode("ids").alias("id"), F.lit(0.0).alias("distance")).unionByName(others)
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near"))
            .join(distinct.select("key", "a", "b"), "key").drop("key"))
    own = F.slice(F.filter("near", lambda n: n["id"] != F.col("vec_id")), 1, k)
    return (rows.select("vec_id", "a", "b").join(near, ["a", "b"]).select("vec_id", F.posexplode(own).alias("_place", "_near"))
            .select("vec_id", (F.col("_place") + 1).alias("rank"), F.col("_near.id").alias("neighbour_id"), "_near.distance"))
