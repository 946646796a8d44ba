"""Every query with reference SQL returns what DuckDB computes from the same tables."""

import os

import pytest

from helpers import assert_frames_match, data, duck
from ledgerlens.operators import (
    analyses, baskets, churn, cleaning, cohorts, features, migration, order_rate, reports, repurchase, restatement, returns,
    segments,
)
from ledgerlens.plans import queries as q

CASES = {
    "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
    "cleaning_audit": cleaning.CLEANING_AUDIT_SQL,
    "null_profile": cleaning.NULL_PROFILE_SQL,
    "order_rollup": features.ORDER_ROLLUP_SQL,
    "order_gaps": features.ORDER_GAPS_SQL,
    "customer_features": features.CUSTOMER_FEATURES_SQL,
    "rfm_thresholds": segments.RFM_THRESHOLDS_SQL,
    "rfm_scores": segments.RFM_SCORES_SQL,
    "rfm_segments": segments.RFM_SEGMENTS_SQL,
    "rfm_segments_documented": segments.RFM_SEGMENTS_DOCUMENTED_SQL,
    "rule_segments": segments.RULE_SEGMENTS_SQL,
    "segment_revenue": segments.SEGMENT_REVENUE_SQL,
    "segment_profile": segments.SEGMENT_PROFILE_SQL,
    "segment_radar": segments.SEGMENT_RADAR_SQL,
    "cohort_sizes": cohorts.COHORT_SIZES_SQL,
    "cohort_retention": cohorts.COHORT_RETENTION_SQL,
    "cohort_matrix": cohorts.COHORT_MATRIX_SQL,
    "retention_curve": cohorts.RETENTION_CURVE_SQL,
    "total_revenue": analyses.TOTAL_REVENUE_SQL,
    "ledger_summary": analyses.LEDGER_SUMMARY_SQL,
    "monthly_revenue": analyses.MONTHLY_REVENUE_SQL,
    "country_revenue": analyses.COUNTRY_REVENUE_SQL,
    "top_customers": analyses.TOP_CUSTOMERS_SQL,
    "repeat_customers": analyses.REPEAT_CUSTOMERS_SQL,
    "top_products": analyses.TOP_PRODUCTS_SQL,
    "frequent_products": analyses.FREQUENT_PRODUCTS_SQL,
    "customer_ranking": analyses.CUSTOMER_RANKING_SQL,
    "hourly_pattern": analyses.HOURLY_PATTERN_SQL,
    "revenue_quintiles": analyses.REVENUE_QUINTILES_SQL,
    "kpi_summary": reports.KPI_SUMMARY_SQL,
    "top_countries": reports.TOP_COUNTRIES_SQL,
    "country_share": reports.COUNTRY_SHARE_SQL,
    "daily_activity": reports.DAILY_ACTIVITY_SQL,
    "monthly_series": reports.MONTHLY_SERIES_SQL,
    "top_product_variants": reports.TOP_PRODUCT_VARIANTS_SQL,
    "pareto_curve": reports.PARETO_CURVE_SQL,
    "pareto_threshold": reports.PARETO_THRESHOLD_SQL,
    "pareto_split": reports.PARETO_SPLIT_SQL,
    "line_histograms": reports.LINE_HISTOGRAMS_SQL,
    "feature_histograms": reports.FEATURE_HISTOGRAMS_SQL,
    "feature_summary": reports.FEATURE_SUMMARY_SQL,
    "feature_correlation": reports.FEATURE_CORRELATION_SQL,
    "churn_cutoff": churn.CHURN_CUTOFF_SQL,
    "churn_dataset": churn.CHURN_DATASET_SQL,
    "churn_matrix": churn.CHURN_MATRIX_SQL,
    "ordered_split": churn.ORDERED_SPLIT_SQL,
    "median_impute": churn.MEDIAN_IMPUTE_SQL,
    "churn_standardize": churn.CHURN_STANDARDIZE_SQL,
    "class_weights": churn.CLASS_WEIGHTS_SQL,
    "churn_summary": churn.CHURN_SUMMARY_SQL,
    "churn_profile": churn.CHURN_PROFILE_SQL,
    "returned_goods": returns.RETURNED_GOODS_SQL,
    "order_rate_alerts": order_rate.ORDER_RATE_ALERTS_SQL,
    "product_affinity": baskets.PRODUCT_AFFINITY_SQL,
    "segment_migration": migration.SEGMENT_MIGRATION_SQL,
    "repeat_purchase_curve": repurchase.REPEAT_PURCHASE_CURVE_SQL,
    "gateway_products": repurchase.GATEWAY_PRODUCTS_SQL,
    "reorder_reminders": repurchase.REORDER_REMINDERS_SQL,
    "revenue_restatement": restatement.REVENUE_RESTATEMENT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    folder = data(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is not available")
    got = getattr(q, name)(spark, folder).toPandas()
    assert_frames_match(got, duck(folder, CASES[name]))
