"""Model building blocks on small inputs with known answers, and planted signal."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import churn, clustering
from ledgerlens.operators.forest import fit_forest
from ledgerlens.schema import CHURN_FEATURES


def test_silhouette_is_euclidean(spark):
    points = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 4.0, 1), (4, 5.0, 1)], "customer_id long, x double, cluster int")
    row = clustering.silhouette(points, cols=["x"]).first()
    assert row["k"] == 2
    assert row["silhouette"] == pytest.approx(0.746032, abs=1e-6)


def test_singleton_cluster_scores_zero(spark):
    points = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 9.0, 1)], "customer_id long, x double, cluster int")
    s = {r["customer_id"]: r["s"] for r in clustering.silhouette_samples(points, cols=["x"]).collect()}
    assert s[3] == 0.0


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert churn.training_medians(df, ["x"]) == {"x": 2.5}


def test_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    means, stds = churn.training_moments(df, ["x"])
    assert means["x"] == pytest.approx(4.0)
    assert stds["x"] == pytest.approx(3.535534, abs=1e-6)


def test_balanced_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "churn int")
    got = {r["churn"]: r["weight"] for r in churn.class_weight_table(df).collect()}
    assert got[0] == pytest.approx(2 / 3) and got[1] == pytest.approx(2.0)


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "churn_probability double, churn int")
    assert churn.roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "churn_probability double, churn int")
    assert churn.roc_auc(df).first()["roc_auc"] is None


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(3)
    centers = np.array([[0] * 6, [8] * 6, [-8, 8, -8, 8, -8, 8]], dtype=float)
    rows, truth = [], {}
    for i in range(240):
        g = i % 3
        rows.append((i, *map(float, centers[g] + rng.normal(0, 0.3, 6))))
        truth[i] = g
    zf = spark.createDataFrame(rows, ["customer_id", *clustering.Z_COLUMNS])
    labels = {r["customer_id"]: r["cluster"] for r in clustering.kmeans_fit(zf, 3, restarts=3).collect()}
    pairs = {(truth[i], labels[i]) for i in truth}
    assert len(pairs) == 3 and len({b for _, b in pairs}) == 3
    sweep, _ = clustering.kmeans_sweep(zf, ks=[2, 3, 4], restarts=2)
    assert clustering.best_k(sweep.collect()) == 3


def _planted_matrix(spark, n=400):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        freq = float(rng.integers(1, 30))
        others = rng.normal(50, 10, 6)
        churned = int(freq < 10)
        gap = None if i % 17 == 0 else float(others[5])
        rows.append((i + 1, freq, *map(float, others[:5]), gap, churned))
    schema = "customer_id long, " + ", ".join(f"{c} double" for c in CHURN_FEATURES) + ", churn int"
    return spark.createDataFrame(rows, schema)


def test_planted_churn_signal_and_reload(spark, scratch):
    matrix = _planted_matrix(spark).cache()
    exp = churn.ChurnExperiment(matrix, forest=churn.ForestSettings(num_trees=20, max_depth=6))
    assert exp.auc(churn.LOGISTIC) > 0.9
    assert exp.auc(churn.FOREST) > 0.9
    importance = churn.feature_importance(exp.refit(), spark).collect()
    assert importance[0]["feature"] == "frequency"
    assert all(r["importance"] >= 0 for r in importance)
    path = exp.save(f"{scratch}/model")
    before = {r["customer_id"]: r["churn_probability"] for r in churn.score(exp.refit(), matrix).collect()}
    after = {r["customer_id"]: r["churn_probability"] for r in churn.score_with_saved(path, matrix).collect()}
    assert before.keys() == after.keys()
    assert max(abs(before[k] - after[k]) for k in before) < 1e-9


def test_logistic_solves_weighted_l2_objective(spark):
    matrix = _planted_matrix(spark, 300).withColumn("frequency", F.col("frequency") + F.rand(5) * 10)
    exp = churn.ChurnExperiment(matrix)
    coef = {r["feature"]: r["coefficient"] for r in churn.logistic_coefficients(exp.model(churn.LOGISTIC), spark).collect()}
    train = churn.churn_standardize(matrix).filter("split = 'train'").toPandas()
    x = train[CHURN_FEATURES].to_numpy(float)
    y = train["churn"].to_numpy(float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y))
        grad[:-1] += beta[:-1]
        hess = (xb * (w * p * (1 - p))[:, None]).T @ xb
        hess[np.arange(7), np.arange(7)] += 1
        beta -= np.linalg.solve(hess, grad)
    got = np.array([coef[c] for c in CHURN_FEATURES] + [coef["intercept"]])
    assert np.allclose(got, beta, atol=1e-4, rtol=1e-4)


def test_single_class_training_is_an_error(spark):
    matrix = _planted_matrix(spark, 50).withColumn("churn", F.lit(0))
    with pytest.raises(churn.ChurnDataError):
        churn.ChurnExperiment(matrix).model(churn.LOGISTIC)


def test_sweep_with_sampled_silhouette_picks_planted_k(spark):
    rng = np.random.default_rng(9)
    centers = np.array([[0] * 6, [6] * 6, [-6, 6, -6, 6, -6, 6], [6, -6, 6, -6, 6, -6]], dtype=float)
    rows = [(i, *map(float, centers[i % 4] + rng.normal(0, 0.4, 6))) for i in range(400)]
    zf = spark.createDataFrame(rows, ["customer_id", *clustering.Z_COLUMNS])
    exact, _ = clustering.kmeans_sweep(zf, ks=[3, 4, 5], restarts=2)
    sampled, _ = clustering.kmeans_sweep(zf, ks=[3, 4, 5], restarts=2, sampled=True)
    assert clustering.best_k(exact.collect()) == clustering.best_k(sampled.collect()) == 4
    e = {r["k"]: r["silhouette"] for r in exact.collect()}
    a = {r["k"]: r["silhouette"] for r in sampled.collect()}
    assert all(abs(e[k] - a[k]) < 0.02 for k in e)


def test_several_clusterings_are_scored_in_one_comparison(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, (90, 2))
    x[60:] = x[:30]  # copies, and points that differ by little
    x[60:75] += 1e-7
    labels = np.stack([np.arange(90) % 2, np.arange(90) % 3], axis=1)
    rows = [(i, *map(float, x[i]), *map(int, labels[i])) for i in range(90)]
    points = spark.createDataFrame(rows, "customer_id long, x double, y double, a int, b int")
    got = {r["customer_id"]: r["s"] for r in clustering._silhouettes(points, ["x", "y"], ["a", "b"], block_size=20).collect()}
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    for i in range(90):
        for j, own in enumerate(labels[i]):
            mean = [dist[i, labels[:, j] == c].sum() / ((labels[:, j] == c).sum() - (c == own)) for c in range(j + 2)]
            a, b = mean[own], min(m for c, m in enumerate(mean) if c != own)
            assert got[i][j] == pytest.approx((b - a) / max(a, b), abs=1e-12)


def test_forest_splits_large_nodes_together_and_ranks_as_well(spark, scratch):
    matrix = _planted_matrix(spark).cache()
    prep, settings = churn.fit_preprocessing(matrix, standardize=False), churn.ForestSettings(num_trees=12, max_depth=8)
    for branch_rows in (50, 1000):
        model = fit_forest(matrix, prep.features, prep.expressions(), {0: 1.0, 1: 1.0}, settings, branch_rows)
        assert all((len(top) > 1) == (branch_rows == 50) for top in model.tops)
        assert churn.feature_importance(model, spark).first()["feature"] == "frequency"
        scored = churn.score(model, matrix).join(matrix, "customer_id")
        assert scored.count() == 400 and churn.roc_auc(scored).first()["roc_auc"] > 0.99


def test_both_churn_models_are_fitted_at_the_same_time(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, *rng.normal(i % 2, 1, len(CHURN_FEATURES)).tolist(), i % 2) for i in range(100)]
    matrix = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in CHURN_FEATURES) + ", churn int")
    both, fit = threading.Barrier(2, timeout=60), churn.fit_churn_model
    monkeypatch.setattr(churn, "fit_churn_model", lambda *given: (both.wait(), fit(*given))[1])
    experiment = churn.ChurnExperiment(matrix, forest=churn.ForestSettings(num_trees=5))
    assert {r["model"] for r in experiment.roc_table().collect()} == {churn.LOGISTIC, churn.FOREST}
