"""K-means segmentation of customers and its quality measures.

Inputs are six purchase features, clipped at zero, log-compressed and
standardized over all customers. The restarts of all cluster counts advance
together: one pass over the customers moves the centers of every run that has
not settled yet, so the number of passes does not grow with the number of runs.
The restart with the lowest inertia wins. Its labels are then checked against
the Lloyd condition (every customer is nearest to its own cluster's mean) and
re-assigned until they satisfy it, and clusters are numbered by descending mean
spend.

The silhouette needs every pairwise distance. Customers are packed into blocks,
and each pair of blocks meets in one task, which computes their distances once
for all clusterings under comparison and keeps only sums per customer and
cluster. The sampled variant measures distances to a bounded, size-checked
sample of anchor customers that is shipped to every task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import PROFILE_FEATURES
from ledgerlens.session import materialize

Z_COLUMNS = [f"z_{c}" for c in PROFILE_FEATURES]


class ClusteringError(ValueError):
    """The customer table cannot be clustered as requested."""


def cluster_features(
    feat: DataFrame, features: Sequence[str] = PROFILE_FEATURES, carry: Sequence[str] = ()
) -> DataFrame:
    """``z_<feature>`` = standardized ``ln(1 + max(x, 0))`` over all customers.

    The population deviation is used; a constant column is only centred.
    Columns named in ``carry`` (such as a cluster label) are passed through.
    """
    logs = feat.select(
        "customer_id", *carry, *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in features]
    )
    stats = logs.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    cols = []
    for c in features:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        z = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.col(c) - F.lit(mean)
        cols.append(z.cast("double").alias(f"z_{c}"))
    return logs.select("customer_id", *cols, *carry)


def kmeans_fit(
    zf: DataFrame,
    k: int,
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    spend: DataFrame | None = None,
    cols: Sequence[str] = Z_COLUMNS,
    max_polish: int = 1000,
) -> DataFrame:
    """``(customer_id, cluster)`` from the best of ``restarts`` K-means runs.

    ``spend`` (customer_id, monetary) orders the cluster numbers by descending
    mean spend, ties by the smallest customer id; without it, by cluster size.
    Every customer ends in the cluster whose mean is nearest; if customers still
    move after ``max_polish`` re-assignments, the fit fails.
    """
    return _renumber(_kmeans_labels(zf, [k], restarts, seed, max_iter, cols, max_polish)[k], spend, k)


def _kmeans_labels(zf, ks, restarts, seed, max_iter, cols, max_polish) -> dict[int, DataFrame]:
    """For each k, the customers with the ``cluster`` of the best restart."""
    cols = list(cols)
    slices = zf.sparkSession.sparkContext.defaultParallelism
    n = zf.count()
    if n < max(ks):
        raise ClusteringError(f"{n} customers cannot form {max(ks)} clusters")

    def pack(batches):
        for pdf in batches:
            yield pd.DataFrame({"h": [pdf["_h"].to_numpy("int64").tobytes()], "x": [pdf[cols].to_numpy(float).tobytes()]})

    hashed = zf.select(F.xxhash64("customer_id", F.lit(seed)).alias("_h"), *cols).repartition(slices, "_h")
    # Every pass reads the customers again, so they stay in memory as arrays.
    points = hashed.mapInPandas(pack, "h binary, x binary").rdd.map(tuple).persist()
    try:
        starts = _seed_centers(points, len(cols), [k for k in ks for _ in range(restarts)])
        runs = _lloyd(points, starts, max_iter)
        # The lowest inertia wins, among runs without an empty cluster if there are any.
        best = [min((r for r in runs if len(r[0]) == k), key=lambda r: (r[1].min() == 0, r[2]))[0] for k in ks]
        centers = [r[0] for r in _lloyd(points, best, max_polish)]
    finally:
        points.unpersist()
    names = [f"_c{k}" for k in ks]
    labelled = zf.select("customer_id", *cols, *[F.lit(-1).alias(c) for c in names])
    # Lloyd condition: re-assign to the nearest mean until nothing moves.
    for _ in range(max_polish):
        labelled = materialize(_assign(labelled, cols, names, centers))
        if labelled.filter("_moved").isEmpty():
            return {k: labelled.select("customer_id", *cols, F.col(c).alias("cluster")) for k, c in zip(ks, names)}
        centers = _means(labelled, cols, names, centers)
    raise ClusteringError(f"customers still change cluster after {max_polish} re-assignments")


def _assign(labelled: DataFrame, cols: list[str], names: list[str], centers: list[np.ndarray]) -> DataFrame:
    """Each customer's nearest center per clustering, and whether any of them changed.

    A center that is nearer only by rounding does not take a customer away.
    """

    def assign(batches):
        for pdf in batches:
            x, moved = pdf[cols].to_numpy(float), np.zeros(len(pdf), bool)
            for name, center in zip(names, centers):
                dist = np.stack([((x - c) ** 2).sum(axis=1) for c in center], axis=1)
                old = pdf[name].to_numpy("int32")
                moves = (old < 0) | (dist[np.arange(len(x)), old] > dist.min(axis=1) * (1 + 1e-12))
                pdf[name] = np.where(moves, dist.argmin(axis=1), old).astype("int32")
                moved |= moves
            yield pdf[["customer_id", *cols, *names]].assign(_moved=moved)

    schema = "customer_id long, " + "".join(f"`{c}` double, " for c in cols) + "".join(f"`{c}` int, " for c in names)
    return labelled.select("customer_id", *cols, *names).mapInPandas(assign, schema + "_moved boolean")


def _means(labelled: DataFrame, cols: list[str], names: list[str], before: list[np.ndarray]) -> list[np.ndarray]:
    """The mean of every cluster of every clustering; an empty cluster keeps its center."""
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("c")) for i, c in enumerate(names)])).alias("_l")
    centers = [c.copy() for c in before]
    for r in labelled.select(*cols, each).groupBy("_l.i", "_l.c").agg(*[F.avg(c) for c in cols]).collect():
        centers[r[0]][r[1]] = r[2:]
    return centers


def _seed_centers(points: RDD, width: int, sizes: Sequence[int]) -> list[np.ndarray]:
    """First centers of every run, by k-means++ over all customers.

    Each next center is a customer drawn with a chance in proportion to its squared
    distance from the centers so far. The draw is a race: the smallest ``-ln(u) / weight``
    wins, with ``u`` hashed from the customer id, so tasks only report their own winners.
    """
    chosen: list[list] = [[] for _ in sizes]
    for step in range(max(sizes)):
        running = [r for r, k in enumerate(sizes) if k > step]
        so_far = {r: np.array(chosen[r]) for r in running}

        def race(batches):
            best = {}
            for h, x in batches:
                x, h = np.frombuffer(x).reshape(-1, width), np.frombuffer(h, "uint64")
                for r in running:
                    z = h + np.uint64(((r + 1) * 1_000_003 + step) * 0x9E3779B97F4A7C15 % 2**64)
                    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                    u = ((z ^ (z >> np.uint64(31))) >> np.uint64(11)).astype(float) + 0.5
                    weight = np.min([((x - c) ** 2).sum(axis=1) for c in so_far[r]], axis=0) if step else np.ones(len(x))
                    with np.errstate(divide="ignore"):
                        time = -np.log(u / 2.0**53) / weight
                    i = int(time.argmin())
                    if r not in best or time[i] < best[r][0]:
                        best[r] = (float(time[i]), x[i].tolist())
            return best.items()

        winners = {}
        for r, found in points.mapPartitions(race).collect():
            winners[r] = min(winners.get(r, found), found)
        for r in running:
            chosen[r].append(winners[r][1])
    return [np.array(c) for c in chosen]


def _lloyd(points: RDD, starts: list[np.ndarray], max_iter: int) -> list[tuple]:
    """Move the centers of every run to their customers' means until they rest, at most ``max_iter`` times.

    Returns centers, cluster sizes and inertia per run. An empty cluster keeps its center.
    """
    results = [(c, None, math.inf) for c in starts]
    active = list(range(len(starts)))
    width = starts[0].shape[1]
    for _ in range(max_iter):
        centers = [results[r][0] for r in active]
        stacked = np.vstack(centers)
        bounds = np.cumsum([0, *map(len, centers)])

        def sums(batches):
            total, cost = np.zeros((len(stacked), width + 1)), np.zeros(len(centers))
            half = (stacked**2).sum(axis=1)[:, None] / 2
            for _, x in batches:
                x = np.frombuffer(x).reshape(-1, width)
                whole = np.column_stack([x, np.ones(len(x))])
                for x in (whole[i : i + 2048] for i in range(0, len(whole), 2048)):
                    # Half the squared distance, less a part that is the same for all centers.
                    near = half - stacked @ x[:, :-1].T
                    member = np.empty_like(near)
                    norm = (x[:, :-1] ** 2).sum()
                    for r, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
                        least = near[lo:hi].min(axis=0)
                        label = near[lo:hi].argmin(axis=0) if hi - lo > 2 else (near[hi - 1] < near[lo]).astype(int)
                        for c in range(hi - lo):
                            member[lo + c] = label == c
                        cost[r] += 2 * least.sum() + norm
                    total += member @ x
            yield total, cost

        parts = points.mapPartitions(sums).collect()
        total, cost = sum(t for t, _ in parts), sum(c for _, c in parts)
        moving = []
        for i, (r, lo, hi) in enumerate(zip(active, bounds, bounds[1:])):
            count = total[lo:hi, -1:]
            moved = np.where(count > 0, total[lo:hi, :-1] / np.maximum(count, 1), centers[i])
            results[r] = (moved, count[:, 0], float(cost[i]))
            if np.abs(moved - centers[i]).max() > 1e-12:
                moving.append(r)
        active = moving
        if not active:
            break
    return results


def _renumber(labelled: DataFrame, spend: DataFrame | None, k: int) -> DataFrame:
    if spend is not None:
        stats = labelled.join(spend.select("customer_id", "monetary"), on="customer_id").groupBy("cluster").agg(
            F.avg("monetary").alias("_spend"), F.min("customer_id").alias("_first")
        )
        order = sorted(stats.collect(), key=lambda r: (-(r["_spend"] or 0.0), r["_first"]))
    else:
        stats = labelled.groupBy("cluster").agg(F.count("*").alias("_n"), F.min("customer_id").alias("_first"))
        order = sorted(stats.collect(), key=lambda r: (-r["_n"], r["_first"]))
    mapping = {r["cluster"]: i for i, r in enumerate(order)}
    remap = F.create_map(*[x for old, new in mapping.items() for x in (F.lit(old), F.lit(new))])
    return labelled.withColumn("cluster", F.element_at(remap, F.col("cluster")).cast("int"))


def inertia(labelled: DataFrame, cols: Sequence[str] = Z_COLUMNS) -> float:
    """Sum of squared distances of customers to their own cluster's mean."""
    cols = list(cols)
    means = labelled.groupBy("cluster").agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    joined = labelled.join(F.broadcast(means), on="cluster")  # k rows
    sq = sum((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in cols)
    return float(joined.agg(F.sum(sq)).first()[0] or 0.0)


# --- silhouette ---------------------------------------------------------------------------


def distance_kernel():
    """A self-contained NumPy kernel for use inside pandas UDFs.

    Returns ``f(x, y, y_labels, k) -> (sums, counts)``: per row of ``x`` the sum
    of Euclidean distances to the rows of ``y`` carrying each label, and the
    number of rows per label. It is built as a closure so that tasks receive it
    by value and need nothing but NumPy.
    """

    def distance_sums(x, y, y_labels, k):
        sq = np.zeros((x.shape[0], y.shape[0]))
        for j in range(x.shape[1]):
            d = x[:, j][:, None] - y[:, j][None, :]
            sq += d * d
        dist = np.sqrt(sq)
        onehot = np.zeros((y.shape[0], k))
        onehot[np.arange(y.shape[0]), y_labels] = 1.0
        return dist @ onehot, onehot.sum(axis=0)

    return distance_sums


def _silhouettes(points: DataFrame, cols: Sequence[str], labels: Sequence[str], block_size: int = 8192) -> DataFrame:
    """Exact silhouette per customer for several clusterings: ``customer_id``, the labels and ``s`` (an array in their order).

    Customers are packed into blocks of about ``block_size``. Each unordered pair of
    blocks is compared once, and a task adds up its sums before it hands them on.
    """
    cols, labels = list(cols), list(labels)
    tops = points.agg(F.count("*"), *[F.max(c) for c in labels]).first()
    blocks = max(1, math.ceil(tops[0] / block_size))
    ks = [int(t) + 1 if t is not None else 0 for t in tops[1:]]
    offsets = np.cumsum([0, *ks])
    sizes = np.zeros(offsets[-1])
    for o, c in zip(offsets, labels):
        for r in points.groupBy(c).count().collect():
            sizes[o + r[0]] = r[1]

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(labels)
        x, lbl = pdf[cols].to_numpy(float), pdf[labels].to_numpy("int32")
        return pd.DataFrame({"b": [pdf["_b"].iloc[0]], "ids": [pdf["customer_id"].to_numpy("int64").tobytes()], "x": [x.tobytes()], "lbl": [lbl.tobytes()]})

    packed = materialize(
        points.select("customer_id", *cols, *[F.col(c).cast("int").alias(c) for c in labels])
        .withColumn("_b", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int"))
        .groupBy("_b").applyInPandas(pack, "b int, ids binary, x binary, lbl binary")
    )
    width, count = len(cols), len(labels)

    def tiles(x, lbl, size):
        """Pieces of a block: where they begin, their points and squared norms, and who is in which cluster.

        Neighbours in a block mostly share all labels. A piece therefore has a column for each
        combination of labels in it, and says which clusters that combination stands for.
        """
        x, lbl = np.frombuffer(x).reshape(-1, width), np.frombuffer(lbl, "int32").reshape(-1, count)
        for a in range(0, len(x), size):
            part = x[a : a + size]
            found, code = np.unique(lbl[a : a + size], axis=0, return_inverse=True)
            clusters = np.zeros((len(found), offsets[-1]))
            clusters[np.arange(len(found))[:, None], offsets[:-1] + found] = 1.0
            member = np.eye(len(found))[code.ravel()] if len(found) < offsets[-1] else clusters[code.ravel()]
            yield a, part, (part**2).sum(axis=1), member, clusters if len(found) < offsets[-1] else np.eye(offsets[-1])

    def pair_distances(x, nx, y, ny, out):
        """Euclidean distances between the rows of ``x`` and ``y``, which have the squared norms ``nx`` and ``ny``.

        They come from a matrix product; where that would lose digits, because two
        points are close to each other, from the differences themselves.
        """
        sides = np.column_stack([x, nx, np.ones(len(x))]), np.column_stack([-2.0 * y, np.ones(len(y)), ny])
        sq = np.matmul(sides[0], sides[1].T, out=out[: len(x) * len(y)].reshape(len(x), len(y)))
        near = 1e-6 * (nx.max() + ny.max())
        if sq.min() < near:
            i, j = np.nonzero(sq < near)
            sq[i, j] = ((x[i] - y[j]) ** 2).sum(axis=1)
        return np.sqrt(sq, out=sq)

    def compare(batches):
        sums, space = {}, np.empty(256 * 1024)
        for pdf in batches:
            for i, j, xi, li, xj, lj in pdf.itertuples(index=False):
                left = sums.setdefault(i, np.zeros((len(li) // (4 * count), offsets[-1])))
                right = sums.setdefault(j, np.zeros((len(lj) // (4 * count), offsets[-1])))
                others = list(tiles(xj, lj, 1024))
                # Small tiles stay in the processor's cache.
                for a, x, nx, mx, cx in tiles(xi, li, 256):
                    for b, y, ny, my, cy in others:
                        dist = pair_distances(x, nx, y, ny, space)
                        left[a : a + len(x)] += (dist @ my) @ cy
                        if i != j:
                            right[b : b + len(y)] += (mx.T @ dist).T @ cx
        for b, total in sums.items():
            yield pd.DataFrame({"b": [b], "total": [total.tobytes()]})

    # A grid of tasks: each side is split into parts, and every pair of parts is one task.
    side = min(blocks, math.ceil(math.sqrt(4 * points.sparkSession.sparkContext.defaultParallelism)))
    left = packed.select(F.col("b").alias("i"), F.col("x").alias("xi"), F.col("lbl").alias("li")).repartition(side)
    right = packed.select(F.col("b").alias("j"), F.col("x").alias("xj"), F.col("lbl").alias("lj")).repartition(side)
    # Of (i, j) and (j, i) one is compared, by turns, so that all tasks have as much to do.
    once = F.when((F.col("i") + F.col("j")) % 2 == 0, F.col("i") <= F.col("j")).otherwise(F.col("i") > F.col("j"))
    pairs = left.hint("shuffle_replicate_nl").join(right, once).select("i", "j", "xi", "li", "xj", "lj")
    partial = pairs.mapInPandas(compare, "b int, total binary")

    def finish(totals: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(block["ids"].iloc[0], "int64")
        lbl = np.frombuffer(block["lbl"].iloc[0], "int32").reshape(-1, count)
        total = sum(np.frombuffer(t) for t in totals["total"]).reshape(len(ids), -1)
        rows, scores = np.arange(len(ids)), np.zeros((len(ids), count))
        for c, (lo, hi) in enumerate(zip(offsets, offsets[1:])):
            own, size = lbl[:, c], sizes[lo:hi]
            with np.errstate(divide="ignore", invalid="ignore"):
                a = total[rows, lo + own] / (size[own] - 1)
                other = np.where(size > 0, total[:, lo:hi] / size, np.inf)
                other[rows, own] = np.inf
                b = other.min(axis=1)
                s = (b - a) / np.maximum(a, b)
            scores[:, c] = np.where((size[own] <= 1) | ~np.isfinite(s), 0.0, s)
        return pd.DataFrame({"customer_id": ids, **dict(zip(labels, lbl.T)), "s": list(scores)})

    schema = "customer_id long, " + ", ".join(f"`{c}` int" for c in labels) + ", s array<double>"
    return partial.groupBy("b").cogroup(packed.select("b", "ids", "lbl").groupBy("b")).applyInPandas(finish, schema)


def silhouette_samples(
    points: DataFrame, cols: Sequence[str] = Z_COLUMNS, label: str = "cluster", block_size: int = 8192
) -> DataFrame:
    """Exact silhouette per customer: ``(customer_id, cluster, s)``."""
    scored = _silhouettes(points, cols, [label], block_size)
    return scored.select("customer_id", F.col(label).alias("cluster"), F.col("s")[0].alias("s"))


def silhouette(points: DataFrame, cols: Sequence[str] = Z_COLUMNS, label: str = "cluster") -> DataFrame:
    """One row: ``k`` (clusters present) and the exact mean silhouette."""
    s = silhouette_samples(points, cols, label)
    return s.agg(F.countDistinct("cluster").cast("int").alias("k"), F.avg("s").cast("double").alias("silhouette"))


def approx_silhouette(
    points: DataFrame,
    cols: Sequence[str] = Z_COLUMNS,
    label: str = "cluster",
    anchors_per_cluster: int = 1000,
    seed: int = 42,
    max_anchor_rows: int = 200_000,
) -> DataFrame:
    """Mean silhouette with distances to a uniform sample of anchors per cluster.

    Clusters with at most ``anchors_per_cluster`` members are used whole. The
    sample is drawn by hashing customer ids, counted, and refused above
    ``max_anchor_rows`` before it is shipped to the tasks.
    """
    cols = list(cols)
    pts = points.select("customer_id", F.col(label).cast("int").alias("lbl"), *cols)
    sizes = {r["lbl"]: r["n"] for r in pts.groupBy("lbl").agg(F.count("*").alias("n")).collect()}
    k = max(sizes) + 1 if sizes else 0
    rate = F.element_at(
        F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(min(1.0, anchors_per_cluster / n)))]),
        F.col("lbl"),
    )
    u = (F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30))
    sample = pts.filter(u < rate)
    count = sample.count()
    if count > max_anchor_rows:
        raise ClusteringError(f"anchor sample of {count} rows exceeds the limit of {max_anchor_rows}")
    anchors = sample.toPandas()
    a_x = anchors[cols].to_numpy(float)
    a_lbl = anchors["lbl"].to_numpy(int)
    a_ids = anchors["customer_id"].to_numpy()
    bc = points.sparkSession.sparkContext.broadcast((a_x, a_lbl, a_ids))
    size_arr = np.array([sizes.get(c, 0) for c in range(k)])
    distance_sums = distance_kernel()

    def score(batches):
        x_all, lbl_all, ids_all = bc.value
        # Some hundred rows at a time: each has a distance to every anchor.
        for pdf in (batch[i : i + 512] for batch in batches for i in range(0, len(batch), 512)):
            x = pdf[cols].to_numpy(float)
            own = pdf["lbl"].to_numpy(int)
            sums, counts = distance_sums(x, x_all, lbl_all, k)
            counts = np.tile(counts, (len(pdf), 1))
            is_anchor = np.isin(pdf["customer_id"].to_numpy(), ids_all)
            rows = np.arange(len(pdf))
            counts[rows[is_anchor], own[is_anchor]] -= 1  # leave the customer itself out
            with np.errstate(divide="ignore", invalid="ignore"):
                means = sums / counts
            a = means[rows, own]
            other = means.copy()
            other[rows, own] = np.inf
            other[counts <= 0] = np.inf
            b = other.min(axis=1)
            s = (b - a) / np.maximum(a, b)
            s = np.where((size_arr[own] <= 1) | ~np.isfinite(s), 0.0, s)
            yield pd.DataFrame({"s": s})

    scored = pts.mapInPandas(score, "s double")
    return scored.agg(F.lit(len(sizes)).cast("int").alias("k"), F.avg("s").cast("double").alias("silhouette"))


# --- choosing k ---------------------------------------------------------------------------


def kmeans_sweep(
    zf: DataFrame,
    ks: Sequence[int] = range(2, 8),
    restarts: int = 10,
    seed: int = 42,
    spend: DataFrame | None = None,
    sampled: bool = False,
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Inertia and silhouette per k, plus the labels of each clustering.

    The silhouette is exact, which compares all pairs of customers. With
    ``sampled`` it is the estimate of :func:`approx_silhouette`, whose cost
    grows only with the number of customers.
    """
    ks = list(ks)
    fitted = _kmeans_labels(zf, ks, restarts, seed, 300, Z_COLUMNS, 1000)
    labels = {k: _renumber(fitted[k], spend, k) for k in ks}
    if sampled:
        scores = [approx_silhouette(labels[k]).first()["silhouette"] for k in ks]
    else:
        # The distances are the same for every k, so all clusterings are scored in one comparison.
        together = reduce(
            lambda a, b: a.join(b, "customer_id"),
            [labels[k].select("customer_id", *(Z_COLUMNS if k == ks[0] else ()), F.col("cluster").alias(f"k{k}")) for k in ks],
        )
        scored = _silhouettes(materialize(together), Z_COLUMNS, [f"k{k}" for k in ks])
        scores = scored.agg(*[F.avg(F.col("s")[i]) for i in range(len(ks))]).first()
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        rows = [(int(k), i, float(s)) for k, i, s in zip(ks, pool.map(lambda k: inertia(labels[k]), ks), scores)]
    return zf.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double"), labels


def best_k(sweep_rows: list) -> int:
    """Highest silhouette; the smaller k wins ties."""
    return sorted(sweep_rows, key=lambda r: (-r["silhouette"], r["k"]))[0]["k"]


def customer_clusters(
    rfm: DataFrame,
    zf: DataFrame,
    ks: Sequence[int] = range(2, 7),
    restarts: int = 10,
    seed: int = 42,
    sampled: bool = False,
) -> DataFrame:
    """The RFM table plus the cluster of the best-silhouette clustering."""
    if zf.limit(2).count() < 2:
        raise ClusteringError("fewer than 2 customers")
    spend = rfm.select("customer_id", "monetary")
    sweep, labels = kmeans_sweep(zf, ks, restarts, seed, spend, sampled)
    k = best_k(sweep.collect())
    return rfm.join(labels[k].select("customer_id", "cluster"), on="customer_id")
