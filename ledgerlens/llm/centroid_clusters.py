"""K-means over a vector approximation file, in exact whole numbers.

Vectors are laid out in blocks. A block keeps its vectors twice: whole, and as cells of
six bits per dimension. Each cell stands for its middle value, and what all cells of a
vector lose together is kept as one number. For a set of centroids, tables give the
distance from the middle of each cell, so looking up the cells and adding gives the
distance of the approximation to every centroid, and the loss says how far the true one
can lie from it. Centroids whose interval stays clear of that of the nearest are out. Only
where intervals overlap are whole vectors fetched and their distances worked out, to the
centroids in question alone.

All values are whole numbers, so neither the partitioning nor the order of rows changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize, new_work_dir

CELLS = 1 << 6
# Vectors looked up at a time, so that their distances stay in the processor's cache.
STEP = 1024
# Beyond this a squared distance would not fit into a long.
LARGEST = float(1 << 20)
BLOCKS = "ids array<long>, middles binary, cells binary, lost binary, vectors binary"


def _blocks(dims: int, scale: int):
    """Lays out each batch of vectors as one block."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.floor(batch.column(1).flatten().to_numpy().reshape(-1, dims) * scale).astype(np.int32)
            cells, middles = np.empty((dims, len(values)), dtype=np.uint8), np.zeros((dims, CELLS), dtype=np.int32)
            lost = np.zeros(len(values), dtype=np.int64)
            for d, column in enumerate(values.T.astype(np.int64)):
                low, width = column.min(), (column.max() - column.min()) // CELLS + 1
                cells[d] = (column - low) // width
                middles[d] = low + np.arange(CELLS) * width + width // 2
                lost += (column - middles[d][cells[d]]) ** 2
            parts = [pa.array([a.tobytes()], pa.binary()) for a in (middles, cells, lost, values)]
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([ids, *parts], ["ids", "middles", "cells", "lost", "vectors"])

    return build


def possible_centroids(middles: np.ndarray, cells: np.ndarray, lost: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be the nearest of each vector, by its cells alone.

    With m for the approximation of x, and b for the centroid nearest to m, the difference
    |x-c|^2 - |x-b|^2 is |m-c|^2 - |m-b|^2, give or take 2 |x-m| |b-c|.
    """
    tables = (middles[..., None] - centroids.T[:, None]) ** 2
    apart = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(axis=2))
    possible = np.empty((len(lost), len(centroids)), dtype=bool)
    for start in range(0, len(lost), STEP):
        distance = np.zeros((len(lost[start : start + STEP]), len(centroids)), dtype=np.int64)
        for table, cell in zip(tables, cells[:, start : start + STEP]):
            distance += table[cell]
        closest = distance.argmin(axis=1)
        margin = 2.0 * np.sqrt(lost[start : start + STEP])[:, None] * apart[closest]
        # One more than the margin, whatever its last digits are.
        possible[start : start + STEP] = distance - distance.min(axis=1, keepdims=True) <= margin * (1 + 1e-12) + 1
    return possible


def nearest(middles: np.ndarray, cells: np.ndarray, lost: np.ndarray, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first of equals."""
    possible = possible_centroids(middles, cells, lost, centroids)
    cluster = possible.argmax(axis=1)
    several = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[several])
    exact = np.full((len(several), len(centroids)), np.iinfo(np.int64).max)
    exact[row, centroid] = squared_distance(vectors[several[row]], centroids[centroid])
    cluster[several] = exact.argmin(axis=1)
    return cluster


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", difference, difference)


def _read(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple]:
    """Per block: the ids, what :func:`nearest` takes before the centroids, and again the whole vectors."""
    for batch in batches:
        for i in range(batch.num_rows):
            kinds = enumerate(("i4", "u1", "i8", "i4"), 1)
            middles, cells, lost, vectors = (np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in kinds)
            vectors = vectors.reshape(-1, dims)
            yield batch.column(0)[i].values, (middles.reshape(dims, -1), cells.reshape(dims, -1), lost, vectors), vectors


def _sums(centroids: np.ndarray):
    """Number and sum of the vectors of each cluster, one row per cluster and task."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, block, vectors in _read(batches, centroids.shape[1]):
            cluster = nearest(*block, centroids)
            order = np.argsort(cluster, kind="stable")
            found, begins = np.unique(cluster[order], return_index=True)
            counts += np.bincount(cluster, minlength=len(centroids))
            totals[found] += np.add.reduceat(vectors[order], begins, axis=0, dtype=np.int64)
        seen = np.flatnonzero(counts)
        rows = [pa.array(seen, pa.int32()), pa.array(counts[seen]), pa.array(totals[seen].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "n", "total"])

    return assign


def _labels(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block, vectors in _read(batches, centroids.shape[1]):
            cluster = nearest(*block, centroids)
            distance = squared_distance(vectors, centroids[cluster])
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def _updated(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floored mean of its vectors; one without vectors stays."""
    sums = blocks.mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
    # One row per cluster and dimension reaches the driver.
    each = sums.select("cluster", "n", F.posexplode("total").alias("dimension", "total"))
    exact = each.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in exact.collect():
        moved[r["cluster"], r["dimension"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors of ``dims`` components, each turned into the whole number floor(scale * x).

    The first centroids are the ``k`` vectors with the smallest SHA-256 of "seed:id". Returns
    (id, cluster, distance, centroid): distance is squared, centroid holds its components.

    Vectors that are null, of another length, or with a component that is null, not finite or
    beyond a million (2^20) take no part. Rows without an id are clustered but never chosen as
    centroids. Repeated rows all count. With fewer than ``k`` vectors there are fewer clusters.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = given.filter((F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.filter("vec_id is not null").orderBy(draw, "vector").limit(k).collect()
    labels = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{labels}, centroid array<long>").withColumnRenamed("vec_id", id_col)
    centroids = np.floor(np.array([r["vector"] for r in first]) * scale).astype(np.int64)
    folder = new_work_dir(spark, "vector_blocks")
    usable.mapInArrow(_blocks(dims, scale), BLOCKS).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    for _ in range(rounds):
        centroids = _updated(blocks, centroids)
    places = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    found = materialize(blocks.mapInArrow(_labels(centroids), labels))
    # One row for each of the k centroids.
    return found.join(F.broadcast(places), "cluster").select(F.col("vec_id").alias(id_col), "cluster", "distance", "centroid")


def with_inertia(clustered: DataFrame) -> DataFrame:
    """Adds cluster_inertia and inertia, the distances summed over each cluster and over all vectors."""
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    each = clustered.groupBy("cluster").agg(exact.alias("part"))
    total = each.agg(F.sum("part").cast("long").alias("inertia"))
    parts = each.select("cluster", F.col("part").cast("long").alias("cluster_inertia")).join(F.broadcast(total))
    return clustered.join(F.broadcast(parts), "cluster")
