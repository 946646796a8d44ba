"""Approximate variants stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from helpers import data
from ledgerlens.plans import queries as q

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_counts_within_five_percent(spark, scale):
    exact = q.ledger_summary(spark, data(scale)).first()
    approx = q.approx_ledger_summary(spark, data(scale)).first()
    for c in ["unique_customers", "unique_orders", "unique_products"]:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    assert approx["total_revenue"] == exact["total_revenue"]
    monthly = {r["month"]: r for r in q.monthly_revenue(spark, data(scale)).collect()}
    for r in q.approx_monthly_active(spark, data(scale)).collect():
        e = monthly[r["month"]]
        assert abs(r["orders"] - e["orders"]) <= 0.05 * e["orders"]
        assert abs(r["active_customers"] - e["active_customers"]) <= 0.05 * e["active_customers"]
        assert r["revenue"] == pytest.approx(e["revenue"])


def _rank_ok(values: np.ndarray, got: float, p: float) -> bool:
    """An observed value whose position is within 0.01 n of p (n - 1)."""
    v = np.sort(values)
    n = len(v)
    target = p * (n - 1)
    positions = np.nonzero(np.isclose(v, got, rtol=0, atol=1e-9))[0]
    return len(positions) > 0 and np.min(np.abs(positions - target)) <= 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quantiles_are_near_ranks(spark, scale):
    feat = q.customer_features(spark, data(scale)).toPandas()
    for r in q.approx_rfm_thresholds(spark, data(scale)).collect():
        assert _rank_ok(feat[r["metric"]].to_numpy(float), r["threshold"], r["p"])
    summary = q.approx_feature_summary(spark, data(scale)).collect()
    exact = {r["feature"]: r for r in q.feature_summary(spark, data(scale)).collect()}
    for r in summary:
        for c in ["count", "mean", "std", "min", "max"]:
            assert r[c] == exact[r["feature"]][c]
        assert r["p25"] <= r["p50"] <= r["p75"]
