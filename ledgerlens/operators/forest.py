"""A random forest whose trees grow side by side, from any number of rows.

Features are cut into bins, so a row is a few bytes. While a node holds many rows, all
tasks count its rows per bin and the counts decide its split. As soon as a node is small
enough, its rows meet in one task, which grows the rest of that branch. Branches stay in
a table; scoring brings blocks of rows and branches together.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize

BRANCH_SCHEMA = "tree int, node int, feature binary, cut binary, child binary, share binary, importance array<double>"


@dataclass
class Forest:
    """Fitted trees: the bin limits, the splits of large nodes by tree, and the table of branches."""

    features: list[str]
    expressions: dict[str, str]
    limits: list[list[float]]
    tops: list[list[list[int]]]
    branches: DataFrame

    def save(self, path: str) -> None:
        spark = self.branches.sparkSession
        self.branches.write.parquet(f"{path}/branches")
        settings = json.dumps([self.features, self.expressions, self.limits, self.tops])
        spark.createDataFrame([(settings,)], "settings string").coalesce(1).write.parquet(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        settings = json.loads(spark.read.parquet(f"{path}/forest").first()[0])
        return cls(*settings, spark.read.schema(BRANCH_SCHEMA).parquet(f"{path}/branches"))

    def importances(self) -> list[float]:
        """Mean over the trees of each feature's share in the decrease of impurity."""
        width = len(self.features)
        trees = np.zeros((len(self.tops), width))
        for r in self.branches.groupBy("tree").agg(*[F.sum(F.col("importance")[i]) for i in range(width)]).collect():
            trees[r[0]] = r[1:]
        for tree, top in enumerate(self.tops):
            for feature, _, _, gain in top:
                if feature >= 0:
                    trees[tree, feature] += gain
        total = trees.sum(axis=1, keepdims=True)
        shares = np.divide(trees, total, out=np.zeros_like(trees), where=total > 0).sum(axis=0)
        return (shares / (shares.sum() or 1.0)).tolist()

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``customer_id`` and the mean over the trees of the churn share in the leaf reached."""
        limits, tops, route = self.limits, self.tops, _router()
        width, trees = len(self.features), len(self.tops)
        binned = _binner(self.features, limits)

        def pack(batches):
            for pdf in batches:
                if len(pdf):
                    ids = pdf["customer_id"].to_numpy("int64")
                    yield pd.DataFrame({"b": pdf["_b"].iloc[:1].to_numpy(), "ids": [ids.tobytes()], "x": [binned(pdf).tobytes()]})

        inputs = rows.select("customer_id", *[F.expr(e).cast("double").alias(c) for c, e in self.expressions.items()])
        blocks = materialize(
            inputs.withColumn("_b", F.monotonically_increasing_id()).mapInPandas(pack, "b long, ids binary, x binary")
        )

        def walk(rows):
            totals = {}
            for tree, node, feature, cut, child, share, b, x in rows:
                x = np.frombuffer(x, "uint8").reshape(-1, width)
                total = totals.setdefault(b, np.zeros(len(x)))
                feature, cut = np.frombuffer(feature, "int8"), np.frombuffer(cut, "uint8")
                child, share = np.frombuffer(child, "int32"), np.frombuffer(share)
                here = np.flatnonzero(route(tops[tree], x) == node)
                at = np.zeros(len(here), "int32")
                while len(here):
                    leaf = feature[at] < 0
                    total[here[leaf]] += share[at[leaf]]
                    here, at = here[~leaf], at[~leaf]
                    at = child[at] + (x[here, feature[at]] > cut[at])
            return ((int(b), bytearray(t.tobytes())) for b, t in totals.items())

        slices = rows.sparkSession.sparkContext.defaultParallelism
        pairs = self.branches.drop("importance").coalesce(slices).hint("shuffle_replicate_nl").crossJoin(blocks.select("b", "x").coalesce(4))
        partial = pairs.rdd.mapPartitions(walk).toDF("b long, total binary")

        def finish(totals, block):
            total = sum(np.frombuffer(t) for t in totals["total"])
            return pd.DataFrame({"customer_id": np.frombuffer(block["ids"].iloc[0], "int64"), "p": np.clip(total / trees, 0.0, 1.0)})

        return partial.groupBy("b").cogroup(blocks.groupBy("b")).applyInPandas(finish, "customer_id long, p double")


def _binner(names, limits):
    def binned(pdf):
        return np.stack([np.searchsorted(t, pdf[c].to_numpy(float)) for c, t in zip(names, limits)], axis=1).astype("uint8")

    return binned


def _router():
    """The node that each row reaches among the splits of large nodes."""

    def route(top, x):
        at = np.zeros(len(x), "int32")
        for node, (feature, cut, child, _) in enumerate(top):  # children come after their parent
            if feature >= 0:
                here = np.flatnonzero(at == node)
                at[here] = child + (x[here, feature] > cut)
        return at

    return route


def _splitter(width: int, bins: int, tried: int):
    """Best split per node from its weights per bin, among features drawn for that node."""

    def best_splits(counts, nodes, rng, mixed=True):
        """``counts(f, chosen)`` gives an array (chosen nodes, bins, class). Only ``mixed`` nodes can gain from a split."""
        drawn = rng.random((nodes, width)).argsort(axis=1) < tried
        gain, feature, cut = np.zeros(nodes), np.full(nodes, -1, "int8"), np.zeros(nodes, "uint8")
        for f in range(width):
            chosen = np.flatnonzero(drawn[:, f] & mixed)
            if len(chosen):
                left = counts(f, chosen).cumsum(axis=1)
                total = left[:, -1:]
                right = total - left

                def purity(w):
                    size = w.sum(axis=2)
                    return np.divide((w**2).sum(axis=2), size, out=np.zeros_like(size), where=size > 1e-9)

                gains = purity(left) + purity(right) - purity(total)
                at = gains.argmax(axis=1)
                found = gains[np.arange(len(chosen)), at]
                better = found > np.maximum(gain[chosen], 1e-9 * total.sum(axis=(1, 2)))
                won = chosen[better]
                gain[won], feature[won], cut[won] = found[better], f, at[better]
        return gain, feature, cut

    return best_splits


def fit_forest(
    rows: DataFrame, features: list[str], expressions: dict[str, str], weights: dict[int, float], settings, branch_rows: int = 100_000
) -> Forest:
    """Grow ``settings.num_trees`` trees on ``customer_id``, the inputs of ``expressions`` and ``churn``.

    Every tree sees a bootstrap sample of all rows: how often a row counts is hashed from
    its customer id. Nodes with more than ``branch_rows`` rows are split by all tasks together.
    """
    spark, bins, seed, depth_limit = rows.sparkSession, settings.max_bins, settings.seed, settings.max_depth
    width, trees = len(features), settings.num_trees
    inputs = rows.select(
        F.xxhash64("customer_id", F.lit(seed)).alias("_h"), "churn", *[F.expr(e).cast("double").alias(c) for c, e in expressions.items()]
    )
    found = inputs.approxQuantile(features, [i / bins for i in range(1, bins)], 0.001)
    limits = [sorted(set(q)) for q in found]
    binned, route, best_splits = _binner(features, limits), _router(), _splitter(width, bins, math.ceil(math.sqrt(width)))
    weight = np.array([weights[0], weights[1]])
    chances = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])

    def pack(batches):
        for pdf in batches:
            yield pd.DataFrame(
                {"h": [pdf["_h"].to_numpy("int64").tobytes()], "x": [binned(pdf).tobytes()], "y": [pdf["churn"].to_numpy("uint8").tobytes()]}
            )

    slices = spark.sparkContext.defaultParallelism
    points = inputs.repartition(slices, "_h").mapInPandas(pack, "h binary, x binary, y binary").rdd.map(tuple).persist()

    def samples(blocks, tops):
        """Per block and tree: the rows drawn, how often, and the node that each has reached."""
        for h, x, y in blocks:
            h, x, y = np.frombuffer(h, "uint64"), np.frombuffer(x, "uint8").reshape(-1, width), np.frombuffer(y, "uint8")
            for tree in range(trees):
                z = h + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
                z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                times = np.searchsorted(chances, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53).astype("uint8")
                drawn = np.flatnonzero(times)
                yield tree, x[drawn], y[drawn], times[drawn], route(tops[tree], x[drawn])

    # A node is [feature, cut, first child, gain]; feature -1 marks the root of a branch.
    tops = [[[-1, 0, 0, 0.0]] for _ in range(trees)]
    depths = [[0] for _ in range(trees)]
    try:
        size = points.map(lambda p: len(p[2])).sum()
        large = {(t, 0) for t in range(trees)} if size > branch_rows else set()
        while large:

            def count(blocks):
                sums = {}
                for tree, x, y, times, at in samples(blocks, tops):
                    for node in np.unique(at).tolist():
                        if (tree, node) in large:
                            here = at == node
                            cells = (np.arange(width) * bins + x[here]) * 2 + y[here][:, None]
                            n = np.bincount(cells.ravel(), np.repeat(times[here], width), width * bins * 2)
                            sums[tree, node] = sums.get((tree, node), 0) + n
                return sums.items()

            def split(item):
                (tree, node), n = item
                n = n.reshape(width, 1, bins, 2)
                gain, feature, cut = best_splits(lambda f, _: n[f] * weight, 1, np.random.default_rng([seed, tree, node]))
                left = n[feature[0], 0, : cut[0] + 1].sum()
                return tree, node, int(feature[0]), int(cut[0]), float(gain[0]), float(left), float(n[0].sum() - left)

            splits = points.mapPartitions(count).reduceByKey(lambda a, b: a + b, slices).map(split).collect()
            large = set()
            for tree, node, feature, cut, gain, *sizes in sorted(splits):
                if feature >= 0 and depths[tree][node] < depth_limit:
                    first = len(tops[tree])
                    tops[tree][node] = [feature, cut, first, gain]
                    tops[tree] += [[-1, 0, 0, 0.0], [-1, 0, 0, 0.0]]
                    depths[tree] += [depths[tree][node] + 1] * 2
                    large |= {(tree, first + i) for i in (0, 1) if sizes[i] > branch_rows}

        def deal(blocks):
            for tree, x, y, times, at in samples(blocks, tops):
                for node in np.unique(at).tolist():
                    here = at == node
                    yield (tree, node), (x[here].tobytes(), y[here].tobytes(), times[here].tobytes())

        def grow(item):
            (tree, node), parts = item
            x, y, times = (np.frombuffer(b"".join(p), "uint8") for p in zip(*parts))
            x, w = x.reshape(-1, width), times * weight[y]
            rng = np.random.default_rng([seed, tree, node, 1])
            levels, importance, made, nodes = [], np.zeros(width), 1, 1
            at = np.zeros(len(y), "int64")
            for depth in range(depths[tree][node], depth_limit + 1):
                total = np.bincount(at * 2 + y, w, nodes * 2).reshape(-1, 2)

                def counts(f, chosen):
                    place = np.full(nodes, -1)
                    place[chosen] = np.arange(len(chosen))
                    to = place[at]
                    here = to >= 0
                    cells = (to[here] * bins + x[here, f]) * 2 + y[here]
                    return np.bincount(cells, w[here], len(chosen) * bins * 2).reshape(-1, bins, 2)

                if depth < depth_limit:
                    gain, feature, cut = best_splits(counts, nodes, rng, (total > 0).all(axis=1))
                else:
                    gain, feature, cut = np.zeros(nodes), np.full(nodes, -1, "int8"), np.zeros(nodes, "uint8")
                parents = np.flatnonzero(feature >= 0)
                rank = np.zeros(nodes, "int64")
                rank[parents] = np.arange(len(parents))
                levels.append((feature, cut, (made + 2 * rank).astype("int32"), total[:, 1] / total.sum(axis=1)))
                importance += np.bincount(feature[parents], gain[parents], width)
                if not len(parents):
                    break
                stay = feature[at] >= 0
                x, y, w, at = x[stay], y[stay], w[stay], at[stay]
                at = 2 * rank[at] + (x[np.arange(len(at)), feature[at]] > cut[at])
                nodes = 2 * len(parents)
                made += nodes
            return (tree, node, *(bytearray(np.concatenate(a).tobytes()) for a in zip(*levels)), importance.tolist())

        branches = points.mapPartitions(deal).groupByKey(min(trees, 4 * slices)).map(grow)
        grown = materialize(spark.createDataFrame(branches, BRANCH_SCHEMA))
    finally:
        points.unpersist()
    return Forest(features, expressions, limits, tops, grown)
