"""Reports on clusters and churn against NumPy and answers worked out by hand, on made-up customers."""

import collections
import math

import numpy as np
import pytest

from helpers import data
from ledgerlens.operators import churn, clustering, reports
from ledgerlens.plans import jobs, queries
from ledgerlens.schema import PROFILE_FEATURES


@pytest.fixture(scope="module")
def customers():
    rng = np.random.default_rng(8)
    rows = []
    for i in range(90):
        values = [float(v) for v in rng.gamma(1.0, 50.0, 6).round(2)]
        values[1] = 3.0 if i % 3 == 2 else values[1]  # one value throughout a cluster
        rows.append((i, i % 3, i % 2, *values))
    return rows


@pytest.fixture(scope="module")
def table(spark, customers):
    return spark.createDataFrame(customers, ["customer_id", "cluster", "churn", *PROFILE_FEATURES]).cache()


def column(customers, feature, **where):
    place = {"cluster": 1, "churn": 2}
    return np.array([r[3 + PROFILE_FEATURES.index(feature)] for r in customers if all(r[place[k]] == v for k, v in where.items())])


def check_bins(rows, values, bins, span=None):
    """The rows of one histogram hold NumPy's counts and edges."""
    rows = sorted(rows, key=lambda r: r["bin"])
    low, high = span or (values.min(), values.max())
    if low == high:
        assert [(r["bin"], r["bin_lo"], r["bin_hi"], r["count"]) for r in rows] == [(0, low, high, len(values))]
        return
    counts, edges = np.histogram(values, bins, (low, high))
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r["bin_lo"] for r in rows] + [rows[-1]["bin_hi"]] == pytest.approx(edges.tolist())


def by(rows, *keys):
    groups = collections.defaultdict(list)
    for r in rows.collect():
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def test_cluster_features_are_standardized_logs(table, customers):
    got = {r["customer_id"]: r for r in clustering.cluster_features(table).collect()}
    for feature in PROFILE_FEATURES:
        logs = np.log1p(column(customers, feature))
        want = (logs - logs.mean()) / logs.std()
        assert [got[i][f"z_{feature}"] for i in range(90)] == pytest.approx(want.tolist())


def test_cluster_features_of_negative_and_constant_values(spark):
    rows = [(1, -5.0, 7.0), (2, math.e - 1, 7.0)]
    got = clustering.cluster_features(spark.createDataFrame(rows, "customer_id long, a double, b double"), ["a", "b"]).orderBy("customer_id").collect()
    assert [(r["z_a"], r["z_b"]) for r in got] == [(pytest.approx(-1), 0), (pytest.approx(1), 0)]


def test_cluster_profile(spark):
    rows = [(0, 10, 2, 100.0, 50.0), (0, 21, 3, 50.005, 16.67), (1, 5, 1, 450.0, 450.0)]
    names = "cluster int, recency long, frequency long, monetary double, avg_order_value double"
    got = sorted(map(tuple, reports.cluster_profile(spark.createDataFrame(rows, names)).collect()))
    assert got == [(0, 2, 15.5, 2.5, 75.0, 33.34, 150.01, 66.7, 25.0), (1, 1, 5.0, 1.0, 450.0, 450.0, 450.0, 33.3, 75.0)]


def test_cluster_boxplot_and_histograms(table, customers):
    boxes, bins = by(reports.cluster_boxplot(table), "cluster", "feature"), by(reports.cluster_histograms(table), "cluster", "feature")
    assert len(boxes) == len(bins) == 18
    for (cluster, feature), (box,) in boxes.items():
        values = column(customers, feature, cluster=cluster)
        capped = np.minimum(values, np.percentile(values, 95))
        assert [box[k] for k in ("min", "q1", "median", "q3", "max")] == pytest.approx(np.percentile(capped, [0, 25, 50, 75, 100]).tolist())
        check_bins(bins[cluster, feature], capped, 40)


def test_churn_histograms(table, customers):
    own, shared = (by(f(table), "feature", "status") for f in (reports.churn_histograms, reports.churn_histograms_global_cap))
    assert len(own) == len(shared) == 6
    for feature, status in own:
        values, everyone = column(customers, feature, churn=int(status == "Inactive")), column(customers, feature)
        check_bins(own[feature, status], np.minimum(values, np.percentile(values, 95)), 40)
        cap = np.percentile(everyone, 95)
        check_bins(shared[feature, status], np.minimum(values, cap), 40, (everyone.min(), cap))


def test_classification_report_by_hand():
    # Of 6 customers who stayed 4 are found, of 4 who left 3.
    rows = {r[1]: r[2:] for r in churn.report_rows("m", {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3})}
    assert rows["0"] == pytest.approx((4 / 5, 4 / 6, 8 / 11, 6)) and rows["1"] == pytest.approx((3 / 5, 3 / 4, 2 / 3, 4))
    assert rows["accuracy"][2] == pytest.approx(0.7) and rows["macro avg"][0] == pytest.approx(0.7)
    assert rows["weighted avg"][1] == pytest.approx(0.7) and rows["weighted avg"][3] == 10
    never = {r[1]: r[2:] for r in churn.report_rows("m", {(0, 0): 3, (1, 0): 1})}
    assert never["1"] == (0.0, 0.0, 0.0, 1)


def test_importances_come_in_order(spark):
    rows = queries.feature_importance(spark, data("sf0.001")).collect()
    assert len(rows) == 7 and rows == sorted(rows, key=lambda r: (-r["importance"], r["feature"]))


def test_sampled_silhouette_is_close_to_the_exact_one(spark):
    points = spark.createDataFrame([(i, float(i % 2 * 9 + i % 7), i % 2) for i in range(400)], "customer_id long, x double, cluster int")
    exact = clustering.silhouette(points, cols=["x"]).first()["silhouette"]
    assert clustering.approx_silhouette(points, cols=["x"]).first()["silhouette"] == pytest.approx(exact, abs=0.02)


def test_forest_grows_from_a_bounded_number_of_rows(spark):
    rng = np.random.default_rng(0)
    rows = [(i, *map(float, rng.normal(i % 2, 0.1, 7)), i % 2) for i in range(200)]
    matrix = spark.createDataFrame(rows, ["customer_id", *churn.CHURN_FEATURES, "churn"])
    model = churn.fit_churn_model(matrix, churn.FOREST, churn.ForestSettings(num_trees=5, max_rows=40))
    scored = churn.score(model, matrix).join(matrix, "customer_id")
    assert scored.count() == 200 and scored.filter("prediction != churn").count() < 5


def test_no_run_before_the_first_is_published(spark, scratch):
    assert jobs.latest_run(spark, scratch, "job") is None
    run = jobs.new_run(scratch)
    jobs.publish(spark, run, "job")
    assert jobs.latest_run(spark, scratch, "job") == run.path and jobs.latest_run(spark, scratch, "other") is None
