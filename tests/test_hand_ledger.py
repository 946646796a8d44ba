"""A 13-line ledger with answers worked out by hand.

The lines are made up for the test. They cover a repeated line, an invoice
whose lines differ in time and cross midnight, a zero-day gap, one-time
buyers, a second description, a revenue tie, a line exactly at the churn
cutoff, a customer first seen after it, a guest line, a zero price, a return
and a lower-case cancellation.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import analyses, churn, cleaning, cohorts, features, reports, segments
from ledgerlens.schema import LEDGER_SCHEMA


def ts(month, day, hour, minute=0):
    return dt.datetime(2024, month, day, hour, minute)


ROWS = [
    ("1001", "A", "Mug", 2, ts(1, 1, 23), 5.0, 1, "UK"),
    ("1001", "A", "Mug", 2, ts(1, 1, 23), 5.0, 1, "UK"),
    ("1001", "B", "Lamp", 1, ts(1, 1, 23, 5), 20.0, 1, "UK"),
    ("1002", "A", "Mug", 4, ts(1, 2, 1), 5.0, 1, "UK"),
    ("1003", "B", "Lamp", 3, ts(1, 10, 9), 20.0, 2, "FR"),
    ("1004", "A", "Mug blue", 1, ts(2, 5, 12), 5.0, 3, "UK"),
    ("1005", "B", "Lamp", 3, ts(3, 1, 10), 20.0, 4, "DE"),
    ("1006", "C", None, 10, ts(3, 15, 0), 1.5, 1, "UK"),
    ("1007", "A", "Mug", 2, ts(3, 20, 15), 5.0, 5, "UK"),
    ("1008", "A", "Mug", 1, ts(1, 3, 10), 5.0, None, "UK"),
    ("1009", "A", "Mug", 1, ts(1, 4, 10), 0.0, 2, "FR"),
    ("1010", "A", "Mug", -1, ts(1, 5, 10), 5.0, 2, "FR"),
    ("c1011", "A", "Mug", 1, ts(1, 6, 10), 5.0, 2, "FR"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, LEDGER_SCHEMA)


@pytest.fixture(scope="module")
def tx(raw):
    return cleaning.clean_transactions(raw).cache()


@pytest.fixture(scope="module")
def feat(tx):
    return features.customer_features(tx).cache()


def by_customer(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_clean_lines(tx):
    assert tx.count() == 8
    assert tx.select("invoice_no").distinct().count() == 7
    assert tx.agg(F.sum("revenue")).first()[0] == pytest.approx(200.0)


def test_cleaning_audit(raw):
    left = [r["rows_left"] for r in cleaning.cleaning_audit(raw).orderBy("step_no").collect()]
    assert left == [12, 11, 10, 9, 8]


def test_features(feat):
    got = by_customer(
        feat, "frequency", "monetary", "total_items", "recency", "customer_lifetime_days", "avg_days_between_orders"
    )
    assert got == {
        1: (3, 65.0, 17, 6, 73, 36.0),
        2: (1, 60.0, 3, 71, 0, None),
        3: (1, 5.0, 1, 45, 0, None),
        4: (1, 60.0, 3, 20, 0, None),
        5: (1, 10.0, 2, 1, 0, None),
    }


def test_order_time_is_earliest_line_and_gaps_are_floored(tx):
    gaps = features.order_gaps(features.order_rollup(tx)).filter("customer_id = 1").orderBy("order_ts").collect()
    assert [r["order_ts"] for r in gaps] == [ts(1, 1, 23), ts(1, 2, 1), ts(3, 15, 0)]
    assert [r["gap_days"] for r in gaps] == [None, 0, 72]


def test_thresholds_and_scores(feat):
    t = segments.collect_thresholds(segments.rfm_thresholds(feat))
    assert t["recency"] == pytest.approx([5, 14.4, 30, 50.2])
    assert t["frequency"] == pytest.approx([1, 1, 1, 1.4])
    assert t["monetary"] == pytest.approx([9, 40, 60, 61])
    scores = by_customer(segments.rfm_scores(feat), "r", "f", "m")
    assert scores == {1: (4, 5, 5), 2: (1, 1, 3), 3: (2, 1, 1), 4: (3, 1, 3), 5: (5, 1, 2)}


def test_segments(feat):
    code = by_customer(segments.rfm_segments(feat), "segment")
    assert code == {
        1: ("Loyal Customer",),
        2: ("At Risk/Lost",),
        3: ("At Risk/Lost",),
        4: ("At Risk/Lost",),
        5: ("Low Value",),
    }
    documented = by_customer(segments.rfm_segments_documented(feat), "segment")
    assert documented[4] == ("Low Value",)


def test_cohorts(tx):
    rows = {(r["cohort_month"], r["cohort_index"]): r["retention"] for r in cohorts.cohort_retention(tx).collect()}
    assert rows == {("2024-01", 1): 1.0, ("2024-01", 3): 0.5, ("2024-02", 1): 1.0, ("2024-03", 1): 1.0}
    curve = {r["cohort_index"]: r["retention"] for r in cohorts.retention_curve(cohorts.cohort_retention(tx)).collect()}
    assert curve == {1: 1.0, 3: 0.5}


def test_products(tx):
    top = [(r["stock_code"], r["description"], r["revenue"]) for r in analyses.top_products(tx).collect()]
    assert top == [("B", "Lamp", 140.0), ("A", "Mug blue", 45.0), ("C", None, 15.0)]
    variants = [(r["stock_code"], r["description"], r["revenue"]) for r in reports.top_product_variants(tx).collect()]
    assert variants == [("B", "Lamp", 140.0), ("A", "Mug", 40.0), ("A", "Mug blue", 5.0)]


def test_top_customers_share_ranks_on_ties(tx):
    got = by_customer(analyses.top_customers(tx), "revenue_rank", "cumulative_pct")
    assert got == {1: (1, 32.5), 2: (2, 92.5), 4: (2, 92.5), 5: (4, 97.5), 3: (5, 100.0)}


def test_pareto_curve_advances_row_by_row(tx):
    got = by_customer(reports.pareto_curve(tx), "position", "cum_revenue_share")
    assert got[2][0] == 2 and got[4][0] == 3
    assert got[1][1] == pytest.approx(0.325) and got[4][1] == pytest.approx(0.925)
    assert got[3] == (5, 1.0)
    row = reports.pareto_threshold(tx).first()
    assert row["position"] == 3 and row["customer_share"] == pytest.approx(0.6)


def test_days_since_last_purchase_and_rule_recency(tx):
    as_of = dt.datetime(2024, 3, 20)
    ranking = by_customer(analyses.customer_ranking(tx, as_of=as_of), "days_since_last_purchase")
    assert ranking[5][0] == pytest.approx(-0.625)
    rules = by_customer(segments.rule_segments(tx, as_of=as_of), "recency_days")
    assert rules[5] == (0,)


def test_daily_activity_fills_every_day(tx):
    rows = reports.daily_activity(tx).orderBy("day").collect()
    assert len(rows) == 80
    assert all(r["revenue_ma"] is None for r in rows[:6])
    assert rows[6]["revenue_ma"] == pytest.approx(50 / 7)


def test_churn_cutoff_and_labels(tx):
    cut = churn.churn_cutoff(tx).first()
    assert cut["cutoff"] == dt.datetime(2024, 3, 15) and cut["position"] == 5 and cut["trading_days"] == 7
    data = by_customer(churn.churn_dataset(tx), "recency", "churn")
    assert data == {1: (72, 0), 2: (64, 1), 3: (38, 1), 4: (13, 1)}


def test_post_cutoff_amounts_do_not_change_features(spark, raw, tx):
    changed = raw.withColumn(
        "quantity", F.when(F.col("invoice_ts") >= F.lit("2024-03-15").cast("timestamp_ntz"), F.col("quantity") * 7).otherwise(F.col("quantity"))
    )
    cols = ["customer_id", "frequency", "monetary", "recency", "avg_days_between_orders"]
    before = churn.churn_dataset(tx).select(*cols).orderBy("customer_id").collect()
    after = churn.churn_dataset(cleaning.clean_transactions(changed)).select(*cols).orderBy("customer_id").collect()
    assert before == after


def test_elapsed_days_ignore_the_session_time_zone(spark):
    from ledgerlens.functions.expressions import elapsed_days_floor, elapsed_days_fraction

    # Across the 2024 spring-forward change in New York: still 1 day and 2 hours on the wall clock.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 0), dt.datetime(2024, 3, 11, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(elapsed_days_floor("a", "b").alias("d"), elapsed_days_fraction("a", "b").alias("f")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == 1 and row["f"] == pytest.approx(26 / 24)


def test_audit_deals_lines_out_before_it_groups_them(raw):
    plan = cleaning.cleaning_audit(raw)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning(invoice_no") :]
    assert "Aggregate" not in below


def test_dealt_lines_are_moved_once_for_repeats_and_orders(spark, capsys):
    # Made up for the test: a repeated line and another one of the same invoice.
    line = ("1", "A", "MUG", 2, dt.datetime(2020, 1, 1, 9), 1.5, 7, "X")
    raw = spark.createDataFrame([line, line, ("1", "B", *line[2:])], LEDGER_SCHEMA)
    orders = features.order_rollup(cleaning.clean_transactions(raw, dealt=True))
    capsys.readouterr()
    orders.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [tuple(r)[3:] for r in orders.collect()] == [(6.0, 4)]
