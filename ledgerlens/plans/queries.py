"""One runnable function per query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the landed tables (``invoice_lines``,
``ledger_text``, ``till_feed``) as Parquet. Queries that write tables (jobs,
ingests, models) write into a fresh folder under the session's checkpoint
root and return what they wrote, read back. Defaults are the operators'
defaults unless noted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    analyses,
    approx,
    baskets,
    categories,
    churn,
    cleaning,
    clustering,
    cohorts,
    features,
    migration,
    order_rate,
    outlook,
    reports,
    repurchase,
    restatement,
    returns,
    segments,
)
from ledgerlens.plans import jobs
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import checkpoint_root, new_work_dir
from ledgerlens.sources import incremental
from ledgerlens.sources.ledger import read_invoice_lines, read_table
from ledgerlens.sources.ledger_text import parse_ledger_text
from ledgerlens.sources.till_feed import parse_till_feed
from ledgerlens.sources.transactions import transactions_table as save_and_load

# Number of clusters for the single-k K-means query.
KMEANS_K = 4
# Nightly loads applied per commit when catching up on the whole history
# (about a quarter of a year); each line still gets its earliest load date.
CATCH_UP_LOADS_PER_COMMIT = 92


# --- shared inputs --------------------------------------------------------------------


def _tx(spark: SparkSession, data_dir: str, dealt: bool = False) -> DataFrame:
    return cleaning.clean_transactions(read_invoice_lines(spark, data_dir), dealt)


def _stable(df: DataFrame) -> DataFrame:
    """Materialize to the checkpoint folder before iterative work re-reads it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _features(spark, data_dir) -> DataFrame:
    latest = features.latest_line_ts(_tx(spark, data_dir))
    end = latest + dt.timedelta(days=1) if latest is not None else None
    return features.customer_features(_tx(spark, data_dir, dealt=True), end)


def _rfm(spark, data_dir) -> DataFrame:
    return segments.rfm_segments(_stable(_features(spark, data_dir)))


def _clusters(spark, data_dir) -> DataFrame:
    feat = _stable(_features(spark, data_dir))
    rfm = _stable(segments.rfm_segments(feat))
    zf = _stable(clustering.cluster_features(feat))
    return _stable(clustering.customer_clusters(rfm, zf))


def _churn(spark, data_dir) -> DataFrame:
    return churn.churn_dataset(_tx(spark, data_dir, dealt=True), churn.resolve_cutoff(_tx(spark, data_dir)))


def _matrix(spark, data_dir) -> DataFrame:
    return _stable(churn.churn_matrix(_churn(spark, data_dir)))


def _experiment(spark, data_dir) -> churn.ChurnExperiment:
    return churn.ChurnExperiment(_matrix(spark, data_dir))


def _write(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- cleaning and features -------------------------------------------------------------


def clean_transactions(spark, data_dir):
    return _tx(spark, data_dir)


def cleaning_audit(spark, data_dir):
    return cleaning.cleaning_audit(read_invoice_lines(spark, data_dir))


def null_profile(spark, data_dir):
    return cleaning.null_profile(read_invoice_lines(spark, data_dir))


def order_rollup(spark, data_dir):
    return features.order_rollup(_tx(spark, data_dir))


def order_gaps(spark, data_dir):
    return features.order_gaps(features.order_rollup(_tx(spark, data_dir)))


def customer_features(spark, data_dir):
    return _features(spark, data_dir)


# --- RFM and segments -----------------------------------------------------------------


def rfm_thresholds(spark, data_dir):
    return segments.rfm_thresholds(_features(spark, data_dir))


def rfm_scores(spark, data_dir):
    scored = segments.rfm_scores(_stable(_features(spark, data_dir)))
    return scored.select("customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_score")


def rfm_segments(spark, data_dir):
    return _rfm(spark, data_dir)


def rfm_segments_documented(spark, data_dir):
    return segments.rfm_segments_documented(_stable(_features(spark, data_dir)))


def rule_segments(spark, data_dir):
    return segments.rule_segments(_tx(spark, data_dir))


def segment_revenue(spark, data_dir):
    return segments.segment_revenue(_rfm(spark, data_dir))


def segment_profile(spark, data_dir):
    return segments.segment_profile(_rfm(spark, data_dir))


def segment_radar(spark, data_dir):
    return segments.segment_radar(_rfm(spark, data_dir))


# --- cohorts ---------------------------------------------------------------------------


def cohort_sizes(spark, data_dir):
    return cohorts.cohort_sizes(_tx(spark, data_dir))


def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(_tx(spark, data_dir))


def cohort_matrix(spark, data_dir):
    return cohorts.cohort_matrix(cohorts.cohort_retention(_tx(spark, data_dir)))


def retention_curve(spark, data_dir):
    return cohorts.retention_curve(cohorts.cohort_retention(_tx(spark, data_dir)))


# --- ledger analyses -------------------------------------------------------------------


def total_revenue(spark, data_dir):
    return analyses.total_revenue(_tx(spark, data_dir))


def ledger_summary(spark, data_dir):
    return analyses.ledger_summary(_tx(spark, data_dir))


def monthly_revenue(spark, data_dir):
    return analyses.monthly_revenue(_tx(spark, data_dir))


def country_revenue(spark, data_dir):
    return analyses.country_revenue(_tx(spark, data_dir))


def top_customers(spark, data_dir):
    return analyses.top_customers(_tx(spark, data_dir))


def repeat_customers(spark, data_dir):
    return analyses.repeat_customers(_tx(spark, data_dir))


def top_products(spark, data_dir):
    return analyses.top_products(_tx(spark, data_dir))


def frequent_products(spark, data_dir):
    return analyses.frequent_products(_tx(spark, data_dir))


def customer_ranking(spark, data_dir):
    return analyses.customer_ranking(_tx(spark, data_dir))


def hourly_pattern(spark, data_dir):
    return analyses.hourly_pattern(_tx(spark, data_dir))


def revenue_quintiles(spark, data_dir):
    return analyses.revenue_quintiles(_tx(spark, data_dir))


# --- dashboard reports -----------------------------------------------------------------


def kpi_summary(spark, data_dir):
    return reports.kpi_summary(_tx(spark, data_dir))


def top_countries(spark, data_dir):
    return reports.top_countries(_tx(spark, data_dir))


def country_share(spark, data_dir):
    return reports.country_share(_tx(spark, data_dir))


def daily_activity(spark, data_dir):
    return reports.daily_activity(_tx(spark, data_dir))


def monthly_series(spark, data_dir):
    return reports.monthly_series(_tx(spark, data_dir))


def top_product_variants(spark, data_dir):
    return reports.top_product_variants(_tx(spark, data_dir))


def pareto_curve(spark, data_dir):
    return reports.pareto_curve(_tx(spark, data_dir))


def pareto_threshold(spark, data_dir):
    return reports.pareto_threshold(_tx(spark, data_dir))


def pareto_split(spark, data_dir):
    return reports.pareto_split(_tx(spark, data_dir))


def line_histograms(spark, data_dir):
    return reports.line_histograms(_tx(spark, data_dir))


def feature_histograms(spark, data_dir):
    return reports.feature_histograms(_stable(_features(spark, data_dir)))


def feature_summary(spark, data_dir):
    return reports.feature_summary(_stable(_features(spark, data_dir)))


def feature_correlation(spark, data_dir):
    return reports.feature_correlation(_features(spark, data_dir))


# --- approximate variants ---------------------------------------------------------------


def approx_ledger_summary(spark, data_dir):
    return approx.approx_ledger_summary(_tx(spark, data_dir))


def approx_monthly_active(spark, data_dir):
    return approx.approx_monthly_active(_tx(spark, data_dir))


def approx_rfm_thresholds(spark, data_dir):
    return approx.approx_rfm_thresholds(_features(spark, data_dir))


def approx_feature_summary(spark, data_dir):
    return reports.approx_feature_summary(_stable(_features(spark, data_dir)))


def approx_silhouette(spark, data_dir):
    points = _stable(clustering.cluster_features(_clusters(spark, data_dir), carry=["cluster"]))
    return clustering.approx_silhouette(points)


# --- churn ------------------------------------------------------------------------------


def churn_cutoff(spark, data_dir):
    return churn.churn_cutoff(_tx(spark, data_dir))


def churn_dataset(spark, data_dir):
    return _churn(spark, data_dir)


def churn_matrix(spark, data_dir):
    return churn.churn_matrix(_churn(spark, data_dir))


def ordered_split(spark, data_dir):
    return churn.ordered_split(churn.churn_matrix(_churn(spark, data_dir)))


def median_impute(spark, data_dir):
    return churn.median_impute(_matrix(spark, data_dir))


def churn_standardize(spark, data_dir):
    return churn.churn_standardize(_matrix(spark, data_dir))


def class_weights(spark, data_dir):
    return churn.class_weights(_matrix(spark, data_dir))


def churn_logistic(spark, data_dir):
    exp = _experiment(spark, data_dir)
    return churn.logistic_coefficients(exp.model(churn.LOGISTIC), spark)


def churn_forest(spark, data_dir):
    return _experiment(spark, data_dir).test_scores(churn.FOREST)


def churn_roc_auc(spark, data_dir):
    return _experiment(spark, data_dir).roc_table()


def classification_report(spark, data_dir):
    return _experiment(spark, data_dir).report()


def churn_model_selection(spark, data_dir):
    exp = _experiment(spark, data_dir)
    exp.save(new_work_dir(spark, "churn_model"))
    return exp.selection_table()


def churn_scores(spark, data_dir):
    exp = _experiment(spark, data_dir)
    return churn.score(exp.refit(), exp.matrix)


def feature_importance(spark, data_dir):
    exp = _experiment(spark, data_dir)
    # Files have no order of their own.
    return _write(churn.feature_importance(exp.refit(), spark), "feature_importance").orderBy(F.desc("importance"), "feature")


def churn_model_reload(spark, data_dir):
    exp = _experiment(spark, data_dir)
    path = exp.save(new_work_dir(spark, "churn_model"))
    return churn.score_with_saved(path, exp.matrix)


def temporal_churn_job(spark, data_dir):
    return jobs.temporal_churn_job(spark, read_invoice_lines(spark, data_dir), new_work_dir(spark, "churn_job"))


def churn_summary(spark, data_dir):
    return reports.churn_summary(_churn(spark, data_dir))


def churn_histograms(spark, data_dir):
    return reports.churn_histograms(_stable(_churn(spark, data_dir)))


def churn_histograms_global_cap(spark, data_dir):
    return reports.churn_histograms_global_cap(_stable(_churn(spark, data_dir)))


def churn_profile(spark, data_dir):
    return reports.churn_profile(_churn(spark, data_dir))


def churn_scores_by_segment(spark, data_dir):
    return outlook.churn_scores_by_segment(_rfm(spark, data_dir), churn_scores(spark, data_dir))


def churn_outreach(spark, data_dir):
    # The model and the list both read the clean lines several times.
    tx = _write(_tx(spark, data_dir, dealt=True), "outreach_lines")
    matrix = _stable(churn.churn_matrix(churn.churn_dataset(tx)))
    path = churn.ChurnExperiment(matrix).save(new_work_dir(spark, "churn_model"))
    return outlook.churn_outreach(tx, path)


def customer_value_forecast(spark, data_dir):
    tx = _tx(spark, data_dir)
    cutoff = churn.resolve_cutoff(tx)
    return outlook.customer_value_forecast(tx, churn.churn_dataset(tx, cutoff), cutoff)


def churn_backtest(spark, data_dir):
    return churn.churn_backtest(_write(_tx(spark, data_dir, dealt=True), "backtest_lines"))


def segment_revenue_forecast(spark, data_dir):
    return outlook.segment_revenue_forecast(_write(_tx(spark, data_dir, dealt=True), "forecast_lines"))


# --- products, returns and customer alerts -----------------------------------------------


def returned_goods(spark, data_dir):
    return returns.returned_goods(read_invoice_lines(spark, data_dir))


def product_affinity(spark, data_dir):
    return baskets.product_affinity(_tx(spark, data_dir))


def product_recommendations(spark, data_dir):
    tx = _tx(spark, data_dir)
    return baskets.product_recommendations(tx, churn.resolve_cutoff(tx))


def product_categories(spark, data_dir):
    return categories.product_categories(_tx(spark, data_dir))


def order_rate_alerts(spark, data_dir):
    return order_rate.order_rate_alerts(features.order_rollup(_tx(spark, data_dir)))


def segment_migration(spark, data_dir):
    return migration.segment_migration(_tx(spark, data_dir))


def repeat_purchase_curve(spark, data_dir):
    tx = _tx(spark, data_dir)
    return repurchase.repeat_purchase_curve(features.order_gaps(features.order_rollup(tx)), features.latest_line_ts(tx))


def gateway_products(spark, data_dir):
    tx = _tx(spark, data_dir)
    return repurchase.gateway_products(tx, features.order_rollup(tx))


def reorder_reminders(spark, data_dir):
    return repurchase.reorder_reminders(_tx(spark, data_dir))


def revenue_restatement(spark, data_dir):
    return restatement.revenue_restatement(read_invoice_lines(spark, data_dir))


# --- clustering -------------------------------------------------------------------------


def cluster_features(spark, data_dir):
    return clustering.cluster_features(_features(spark, data_dir))


def kmeans_fit(spark, data_dir):
    feat = _stable(_features(spark, data_dir))
    zf = _stable(clustering.cluster_features(feat))
    return clustering.kmeans_fit(zf, KMEANS_K, spend=feat).select("customer_id", "cluster")


def kmeans_sweep(spark, data_dir):
    feat = _stable(_features(spark, data_dir))
    zf = _stable(clustering.cluster_features(feat))
    sweep, _ = clustering.kmeans_sweep(zf, spend=feat)
    return sweep


def customer_clusters(spark, data_dir):
    return _write(_clusters(spark, data_dir), "customer_clusters")


def cluster_silhouette(spark, data_dir):
    points = _stable(clustering.cluster_features(_clusters(spark, data_dir), carry=["cluster"]))
    return clustering.silhouette(points)


def cluster_profile(spark, data_dir):
    return reports.cluster_profile(_clusters(spark, data_dir))


def cluster_boxplot(spark, data_dir):
    return reports.cluster_boxplot(_clusters(spark, data_dir))


def cluster_histograms(spark, data_dir):
    return reports.cluster_histograms(_clusters(spark, data_dir))


# --- ingest -----------------------------------------------------------------------------


def _write_parsed(parsed, root: str) -> None:
    """Write the accepted rows and the quarantine from one parse of the input.

    The checked table is kept only for the two writes; both results are read
    back from the written files.
    """
    parsed.checked.persist()
    try:
        parsed.quarantine.write.parquet(f"{root}/quarantine")
        parsed.rows.write.parquet(f"{root}/lines")
    finally:
        parsed.checked.unpersist()


def ledger_text_ingest(spark, data_dir):
    root = new_work_dir(spark, "ledger_text_ingest")
    _write_parsed(parse_ledger_text(read_table(spark, data_dir, "ledger_text")), root)
    return spark.read.parquet(f"{root}/lines")


def till_feed_ingest(spark, data_dir):
    root = new_work_dir(spark, "till_feed_ingest")
    _write_parsed(parse_till_feed(read_table(spark, data_dir, "till_feed")), root)
    return spark.read.parquet(f"{root}/lines")


def all_sources_clean(spark, data_dir):
    """The three sources stacked, tagged, de-duplicated per source and cleaned."""
    root = new_work_dir(spark, "all_sources")
    text = parse_ledger_text(read_table(spark, data_dir, "ledger_text"))
    feed = parse_till_feed(read_table(spark, data_dir, "till_feed"))
    _write_parsed(text, f"{root}/text")
    _write_parsed(feed, f"{root}/feed")
    stacked = (
        read_invoice_lines(spark, data_dir).select(F.lit("lines").alias("source"), *LEDGER_COLUMNS)
        .unionByName(spark.read.parquet(f"{root}/text/lines").select(F.lit("text").alias("source"), *LEDGER_COLUMNS))
        .unionByName(spark.read.parquet(f"{root}/feed/lines").select(F.lit("feed").alias("source"), *LEDGER_COLUMNS))
    )
    kept = stacked.filter(cleaning.line_is_sale()).dropDuplicates(["source", *LEDGER_COLUMNS])
    combined = kept.withColumn("revenue", (F.col("quantity") * F.col("unit_price")).cast("double"))
    combined.write.partitionBy("source").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/clean").select("source", *LEDGER_COLUMNS, "revenue")


def transactions_table(spark, data_dir):
    return save_and_load(_tx(spark, data_dir), new_work_dir(spark, "transactions"))


def ledger_incremental_load(spark, data_dir):
    return incremental.incremental_load(
        spark, read_invoice_lines(spark, data_dir), new_work_dir(spark, "ledger_load"), CATCH_UP_LOADS_PER_COMMIT
    )


def customer_features_upsert(spark, data_dir):
    return incremental.incremental_features(
        spark, read_invoice_lines(spark, data_dir), new_work_dir(spark, "feature_upsert"), CATCH_UP_LOADS_PER_COMMIT
    )


# --- the batch job ------------------------------------------------------------------------


def retail_batch_job(spark, data_dir):
    return jobs.retail_batch_job(spark, read_invoice_lines(spark, data_dir), new_work_dir(spark, "retail_batch"))




def dashboard_refresh(spark, data_dir):
    batch = new_work_dir(spark, "retail_batch")
    jobs.retail_batch_job(spark, read_invoice_lines(spark, data_dir), batch)
    return jobs.dashboard_refresh(spark, batch, new_work_dir(spark, "dashboard"))
