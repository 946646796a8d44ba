"""Backtests, forecasts, categories and return reports against brute force, on generated and made-up lines."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data
from ledgerlens.operators import categories, churn, cleaning, features, outlook, repurchase, restatement, segments
from ledgerlens.schema import LEDGER_SCHEMA
from ledgerlens.sources.ledger import read_invoice_lines


@pytest.fixture(scope="module")
def tx(spark):
    return cleaning.clean_transactions(read_invoice_lines(spark, data("sf0.01"))).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return cleaning.clean_transactions(spark.createDataFrame([], LEDGER_SCHEMA))


def test_backtest_uses_only_what_was_known(tx):
    got = churn.churn_backtest(tx, days=180).orderBy("cutoff").collect()
    lines = tx.select("customer_id", "invoice_ts").toPandas()
    end = lines.invoice_ts.max().normalize() + pd.Timedelta(days=1)
    assert [r["cutoff"] for r in got] == [end - pd.Timedelta(days=180 * k) for k in (3, 2, 1)]
    for r in got:
        seen = set(lines.customer_id[lines.invoice_ts < r["cutoff"]])
        later = lines[(lines.invoice_ts >= r["cutoff"]) & (lines.invoice_ts < r["cutoff"] + pd.Timedelta(days=180))]
        assert r["customers"] == len(seen)
        assert r["churn_rate"] == pytest.approx(1 - len(seen & set(later.customer_id)) / len(seen))
    assert got[-1]["roc_auc"] > 0.6


def test_one_class_has_no_curve(spark):
    start = dt.datetime(2024, 1, 1, 9)
    # Customer 1 buys every day, so nobody ever leaves.
    rows = [(str(d), "A", "Mug", 1, start + dt.timedelta(days=d), 1.0, 1, "UK") for d in range(40)]
    got = churn.churn_backtest(cleaning.clean_transactions(spark.createDataFrame(rows, LEDGER_SCHEMA)), days=10).collect()
    assert [(r["customers"], r["churn_rate"], r["roc_auc"]) for r in got] == [(1, 0.0, None)] * 2


def test_forecast_learns_from_the_past_alone(tx):
    got = outlook.segment_revenue_forecast(tx).toPandas()
    origins = sorted(got.origin.unique())
    assert origins == [dt.date(2021, 9, 1), dt.date(2021, 12, 1)] and (got.predicted_revenue >= 0).all()
    test = got[got.origin == origins[0]]
    assert got.actual_revenue.isna().equals(got.origin == origins[1])

    past = tx.filter(F.col("invoice_ts") < features.ntz_literal(origins[0]))
    named = segments.rfm_segments(features.customer_features(past, origins[0])).select("customer_id", "segment").toPandas()
    spent = tx.selectExpr("customer_id", "CAST(trunc(invoice_ts, 'month') AS DATE) AS month", "revenue").toPandas().merge(named)
    actual = spent.groupby(["segment", "month"]).revenue.sum()
    usual = spent[(spent.month >= dt.date(2021, 6, 1)) & (spent.month < origins[0])].groupby("segment").revenue.sum() / 3
    for r in test.itertuples():
        assert r.actual_revenue == pytest.approx(actual.get((r.segment, r.month), 0.0))
    plain = (test.actual_revenue - test.segment.map(usual)).abs().sum()
    assert (test.actual_revenue - test.predicted_revenue).abs().sum() <= 1.25 * plain

    until = tx.filter(F.col("invoice_ts") < features.ntz_literal(dt.date(2021, 9, 2)))
    early = outlook.segment_revenue_forecast(until).toPandas()
    early = early[early.origin == origins[0]].set_index(["segment", "month"]).predicted_revenue
    assert test.set_index(["segment", "month"]).predicted_revenue.to_dict() == pytest.approx(early.to_dict())


def test_products_with_the_same_words_share_a_category(spark):
    texts = {
        "1": ["Red  MUG"], "2": ["mug red"], "3": ["blue mug"], "4": ["oak frame"], "5": ["Frame\u00a0oak", "frame"],
        "6": ["pine frame"], "7": ["  "], "8": [None],
    }
    rows = [("1", c, t, 1, dt.datetime(2024, 1, 1), 1.0, 1, "UK") for c, ts in texts.items() for t in ts] + [("1", None, "mug", 1, dt.datetime(2024, 1, 1), 1.0, 1, "UK")]
    lines = cleaning.clean_transactions(spark.createDataFrame(rows, LEDGER_SCHEMA))
    got = {r["stock_code"]: (r["category"], r["theme"]) for r in categories.product_categories(lines, k=2).collect()}
    assert got["1"] == got["2"] and got["4"] == got["5"] and set(got) == set("123456")
    whole = categories.product_categories(lines, k=1).collect()
    assert {(r["category"], r["theme"]) for r in whole} == {(0, "frame")}


def test_reports_of_an_empty_ledger_are_empty(spark, nothing):
    orders = features.order_rollup(nothing)
    raw = spark.createDataFrame([], LEDGER_SCHEMA).withColumn("ingest_ts", F.lit(None).cast("timestamp_ntz"))
    reports = [
        repurchase.repeat_purchase_curve(features.order_gaps(orders), features.latest_line_ts(nothing)),
        repurchase.gateway_products(nothing, orders), repurchase.reorder_reminders(nothing), restatement.revenue_restatement(raw),
        churn.churn_backtest(nothing), outlook.segment_revenue_forecast(nothing), categories.product_categories(nothing),
    ]
    assert [r.count() for r in reports] == [0] * len(reports)


def test_outreach_does_not_read_the_ledger_again_for_its_result(spark, scratch):
    cleaning.clean_transactions(read_invoice_lines(spark, data("sf0.01"))).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    matrix = churn.churn_matrix(churn.churn_dataset(lines)).cache()
    path = churn.ChurnExperiment(matrix, forest=churn.ForestSettings(num_trees=5, max_depth=3)).save(f"{scratch}/model")
    offered = outlook.churn_outreach(lines, path)
    assert lines.inputFiles() and not set(lines.inputFiles()) & set(offered.inputFiles())
    assert offered.count() == lines.select("customer_id").distinct().count()
