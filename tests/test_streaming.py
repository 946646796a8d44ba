"""Streaming over a landing folder: exactly once per message across restarts."""

import pytest
from pyspark.sql import functions as F

from helpers import data
from ledgerlens.operators import churn
from ledgerlens.operators.cleaning import clean_transactions, line_is_sale
from ledgerlens.operators.features import customer_features
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.ledger import read_invoice_lines, read_table
from ledgerlens.sources.till_feed import parse_till_feed
from ledgerlens.streaming import till_stream


def land(feed, landing, months):
    """Write the rows received in the given months as new landing files."""
    for m in months:
        feed.filter(F.date_format("received_ts", "yyyy-MM") == m).coalesce(1).write.parquet(f"{landing}/m={m}")


@pytest.fixture(scope="module")
def feed(spark):
    return read_table(spark, data("sf0.001"), "till_feed").cache()


@pytest.fixture(scope="module")
def expected_clean(feed):
    rows = parse_till_feed(feed).rows.filter(line_is_sale())
    return rows.select("msg_id", *LEDGER_COLUMNS, (F.col("quantity") * F.col("unit_price")).alias("revenue"))


def months_of(feed):
    return [r["m"] for r in feed.select(F.date_format("received_ts", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]


def test_clean_stream_survives_restart(spark, feed, expected_clean, scratch):
    months = months_of(feed)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    half = len(months) // 2
    land(feed, landing, months[:half])
    till_stream.stream_feed_clean(spark, landing, out, max_files_per_trigger=3)
    land(feed, landing, months[half:])
    result = till_stream.stream_feed_clean(spark, landing, out, max_files_per_trigger=3)
    assert result.count() == expected_clean.count()
    assert result.select("msg_id").distinct().count() == result.count()
    assert result.exceptAll(expected_clean).count() == 0


def test_daily_and_customer_totals(spark, feed, expected_clean, scratch):
    months = months_of(feed)
    landing = f"{scratch}/landing"
    land(feed, landing, months)
    daily = till_stream.stream_daily_revenue(spark, landing, f"{scratch}/daily", max_files_per_trigger=4)
    want = expected_clean.groupBy(F.to_date("invoice_ts").alias("day")).agg(
        F.countDistinct("invoice_no").alias("invoices"), F.count("*").alias("lines"), F.sum("revenue").alias("revenue")
    )
    got = {r["day"]: (r["invoices"], r["lines"], r["revenue"]) for r in daily.collect()}
    for r in want.collect():
        inv, lines, rev = got[r["day"]]
        assert (inv, lines) == (r["invoices"], r["lines"]) and rev == pytest.approx(r["revenue"])
    assert len(got) == want.count()
    totals = till_stream.stream_customer_totals(spark, landing, f"{scratch}/cust", max_files_per_trigger=4)
    want_c = {r["customer_id"]: r["n"] for r in expected_clean.groupBy("customer_id").agg(F.countDistinct("invoice_no").alias("n")).collect()}
    got_c = {r["customer_id"]: r["frequency"] for r in totals.collect()}
    assert got_c == want_c


def test_files_out_of_order_and_late_redeliveries(spark, feed, expected_clean, scratch):
    months = months_of(feed)
    landing = f"{scratch}/landing"
    land(feed, landing, months[6:])
    till_stream.stream_daily_revenue(spark, landing, f"{scratch}/daily")
    land(feed, landing, months[:6])
    # Made up for the test: a month of messages delivered again, ten days later.
    again = feed.filter(F.date_format("received_ts", "yyyy-MM") == months[7])
    again = again.withColumn("received_ts", F.expr("received_ts + interval 10 days"))
    again.write.parquet(f"{landing}/m=again")
    daily = till_stream.stream_daily_revenue(spark, landing, f"{scratch}/daily")
    want = expected_clean.groupBy(F.to_date("invoice_ts").alias("day")).count()
    assert {r["day"]: r["lines"] for r in daily.collect()} == {r["day"]: r["count"] for r in want.collect()}


def test_replayed_batch_adds_nothing(spark, feed, expected_clean, scratch):
    seen = []
    for _ in range(2):
        till_stream.write_batch(feed, 0, scratch, lambda new: seen.append(new.count()))
    clean = spark.read.parquet(f"{scratch}/clean")
    assert seen == [expected_clean.count()] * 2 and clean.count() == seen[0]
    assert spark.read.parquet(f"{scratch}/quarantine").groupBy("msg_id").count().filter("count > 1").isEmpty()


def test_churn_scores_follow_the_feed(spark, feed, expected_clean, scratch):
    history = clean_transactions(read_invoice_lines(spark, data("sf0.001"))).cache()
    matrix = churn.churn_matrix(churn.churn_dataset(history)).cache()
    churn.fit_churn_model(matrix, churn.LOGISTIC).write().save(f"{scratch}/model")
    months, landing, out = months_of(feed), f"{scratch}/landing", f"{scratch}/out"
    run = lambda: till_stream.stream_churn_scores(spark, landing, out, history, f"{scratch}/model", max_files_per_trigger=5)
    half = len(months) // 2
    land(feed, landing, months[half:])
    run()
    land(feed, landing, months[:half])  # late messages, after a restart
    got = {r["customer_id"]: tuple(r)[1:] for r in run().collect()}

    both = history.select("customer_id", "invoice_no", "invoice_ts", "quantity", "revenue").unionByName(
        expected_clean.select("customer_id", "invoice_no", "invoice_ts", "quantity", "revenue"))
    now = customer_features(both).join(expected_clean.select("customer_id").distinct(), "customer_id", "left_semi")
    scores = churn.score_with_saved(f"{scratch}/model", churn.churn_matrix(now.selectExpr("*", "0 AS churn")))
    want = now.join(scores, "customer_id").select("customer_id", "last_purchase", "frequency", "monetary", "recency", "churn_probability")
    want = {r["customer_id"]: tuple(r)[1:] for r in want.collect()}
    assert set(got) == set(want) and len(got) > 10
    for customer, row in want.items():
        assert got[customer][0] == row[0] and got[customer][1:] == pytest.approx(row[1:])
    with pytest.raises(churn.ChurnDataError):
        till_stream.stream_churn_scores(spark, landing, f"{scratch}/other", history, f"{scratch}/missing")
