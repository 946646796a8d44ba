"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised with a small codebook each; a pair of centroids
is a cell, so few centroids make many cells. A query walks the cells by the sum of its
distances to the two centroids, with a heap, until enough vectors lie in them. Those
vectors are then ranked by their exact distance.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_TASK = 20_000


def kmeans(points: np.ndarray, k: int, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Centroids of a sample that fits the driver; empty clusters keep their place."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(seed).permutation(len(centres))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def cells_by_distance(first: np.ndarray, second: np.ndarray, counts: np.ndarray, different: np.ndarray, wanted: tuple[int, int]) -> list[int]:
    """Cells in order of ``first[i] + second[j]`` until enough vectors, and enough different ones, lie in them."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, found = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], [0, 0]
    while heap and (found[0] < wanted[0] or found[1] < wanted[1]):
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if counts[cell]:
            cells.append(cell)
            found = [found[0] + counts[cell], found[1] + different[cell]]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, centroids: int = 64, sample: int = 20_000, share: float = 0.45,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, without the query's own id.

    Codebooks are fitted on at most ``sample`` vectors, but every vector is indexed. A query
    looks through cells that hold at least ``share`` of all vectors (and 100 * k), and as large a
    share of the different ones, so that many copies in a cell don't end a search early. Vectors
    without clusters need a large share for a recall of 0.9, clustered ones far less. Returns
    query_id, rank (from 1), vec_id and score (Euclidean distance in double precision),
    equal distances by smaller id. Vectors that are null, zero, hold null or non-finite
    components, or have another length than the first sampled one take no part, nor do null ids.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(id_col).alias("id"), v.cast("array<double>").alias("v")).filter(F.col("id").isNotNull() & sound)

    index, asked = usable(vectors), usable(queries)
    drawn = index.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toPandas()["v"]
    empty = "query_id long, rank int, vec_id long, score double"
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], empty)
    width = len(drawn.iloc[0])
    half = (width + 1) // 2
    points = np.array([v for v in drawn if len(v) == width], dtype=np.float64)
    books = [kmeans(points[:, :half], centroids), kmeans(points[:, half:], centroids) if width > 1 else np.zeros((1, 0))]
    index, asked = index.filter(F.size("v") == width), asked.filter(F.size("v") == width)

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        x = np.stack(v.to_numpy()) if len(v) else np.zeros((0, width))
        a, b = squared_distances(x[:, :half], books[0]).argmin(1), squared_distances(x[:, half:], books[1]).argmin(1)
        return pd.Series(a * len(books[1]) + b, dtype="int32")

    index = index.withColumn("cell", cell_of("v"))
    counts, different = np.zeros((2, len(books[0]) * len(books[1])), dtype=np.int64)
    copies = index.groupBy("cell", "v").agg(F.count("*").alias("n"))
    for row in copies.groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("different")).collect():
        counts[row["cell"]], different[row["cell"]] = row["n"], row["different"]
    wanted = max(100 * k, math.ceil(share * counts.sum())), math.ceil(share * different.sum())
    # The cells of one first-half centroid make a block; one with very many vectors is split into parts.
    parts = F.array(*(F.lit(max(1, math.ceil(n / VECTORS_PER_TASK))) for n in counts.reshape(len(books[0]), -1).sum(1)))

    @F.pandas_udf("array<array<int>>")
    def cells_for(v: pd.Series) -> pd.Series:
        x = np.stack(v.to_numpy()) if len(v) else np.zeros((0, width))
        a, b = squared_distances(x[:, :half], books[0]), squared_distances(x[:, half:], books[1])
        return pd.Series([by_block(cells_by_distance(p, q, counts, different, wanted)) for p, q in zip(a, b)])

    def by_block(cells: list[int]) -> list[np.ndarray]:
        ordered = np.sort(np.array(cells, dtype=np.int32))
        return np.split(ordered, np.flatnonzero(np.diff(ordered // len(books[1]))) + 1)

    def rank_cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            all_ids, x, cell = held["id"].to_numpy(), np.stack(held["v"].to_numpy()), held["cell"].to_numpy()
            for query, v, cells in zip(asked["id"], asked["v"], asked["cells"]):
                near = np.flatnonzero(np.isin(cell, cells) & (all_ids != query))
                ids, d = all_ids[near], np.sqrt(((x[near] - v) ** 2).sum(1))
                best = np.lexsort((ids, d))[:k]
                out += zip([query] * len(best), ids[best].tolist(), d[best].tolist())
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    block = F.floor(F.col("cell") / len(books[1])).cast("int")
    held = index.withColumn("block", block)
    held = held.withColumn("part", F.pmod(F.xxhash64("id"), F.get(parts, F.col("block"))).cast("int"))
    asked = asked.withColumn("cells", F.explode(cells_for("v"))).withColumn("cell", F.get("cells", F.lit(0))).withColumn("block", block)
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.get(parts, F.col("block")) - 1)))
    pairs = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part"))
    found = pairs.applyInPandas(rank_cell, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
