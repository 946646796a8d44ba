"""The batch job writes exactly what the operators return, and reruns agree."""

import pytest
from pyspark.sql import functions as F

from helpers import data
from ledgerlens.operators import churn, cleaning, cohorts, features, segments
from ledgerlens.plans import jobs
from ledgerlens.sources.ledger import read_invoice_lines


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark):
    return read_invoice_lines(spark, data("sf0.001")).cache()


def test_retail_batch_job(spark, raw, scratch):
    root = f"{scratch}/retail"
    totals = jobs.retail_batch_job(spark, raw, root, ks=[2, 3], restarts=2).first()
    tx = cleaning.clean_transactions(raw)
    assert totals["clean_lines"] == tx.count()
    assert totals["customers"] == tx.select("customer_id").distinct().count()
    run = jobs.latest_run(spark, root, "retail_batch_job")
    assert same_rows(spark.read.parquet(f"{run}/clean_transactions"), tx)
    feat = features.customer_features(tx)
    assert same_rows(spark.read.parquet(f"{run}/customer_features"), feat)
    assert same_rows(spark.read.parquet(f"{run}/rfm_segments"), segments.rfm_segments(feat))
    assert same_rows(spark.read.parquet(f"{run}/cohort_retention"), cohorts.cohort_retention(tx))
    assert same_rows(spark.read.parquet(f"{run}/churn_dataset"), churn.churn_dataset(tx))
    clusters = spark.read.parquet(f"{run}/customer_clusters")
    assert clusters.count() == feat.count() and clusters.select("cluster").distinct().count() in (2, 3)
    importance = spark.read.parquet(f"{run}/feature_importance")
    assert importance.count() == 7 and importance.agg(F.max("importance")).first()[0] > 0
    model = churn.load_churn_model(f"{run}/churn_model")
    assert churn.model_features(model) == list(churn.CHURN_FEATURES)

    again = jobs.retail_batch_job(spark, raw, root, ks=[2, 3], restarts=2).first()
    assert again == totals
    rerun = jobs.latest_run(spark, root, "retail_batch_job")
    assert rerun != run
    assert same_rows(spark.read.parquet(f"{rerun}/customer_features"), spark.read.parquet(f"{run}/customer_features"))


    refreshed = {r["table_name"]: r["row_count"] for r in jobs.dashboard_refresh(spark, root, f"{scratch}/dashboard").collect()}
    assert len(refreshed) == 14 and refreshed["kpi_summary"] == 1 and refreshed["churn_summary"] == 2
    shown = jobs.latest_run(spark, f"{scratch}/dashboard", "dashboard_refresh")
    revenue = [spark.read.parquet(f"{shown}/{t}").agg(F.sum(c)).first()[0] for t, c in (("monthly_revenue", "revenue"), ("daily_activity", "revenue"))]
    assert revenue == pytest.approx([totals["revenue"]] * 2)


def test_dashboard_needs_the_batch_results(spark, raw, scratch):
    with pytest.raises(jobs.MissingResultsError, match="no finished batch run"):
        jobs.dashboard_refresh(spark, f"{scratch}/nothing", f"{scratch}/dashboard")
    run = jobs.new_run(f"{scratch}/partial")
    cleaning.clean_transactions(raw).write.parquet(run.table("clean_transactions"))
    jobs.publish(spark, run, "retail_batch_job")
    with pytest.raises(jobs.MissingResultsError, match="rfm_segments, customer_clusters, cohort_retention"):
        jobs.dashboard_refresh(spark, f"{scratch}/partial", f"{scratch}/dashboard")


def test_temporal_churn_job(spark, raw, scratch):
    result = jobs.temporal_churn_job(spark, raw, f"{scratch}/churn").collect()
    assert sorted(r["model"] for r in result) == ["logistic", "random_forest"]
    assert sum(r["selected"] for r in result) == 1


def test_empty_observation_window_is_an_error(spark, raw):
    with pytest.raises(churn.ChurnDataError):
        churn.resolve_cutoff(cleaning.clean_transactions(raw), fraction=0.0)
