"""Returns, baskets, order rates, forecasts and the saved ledger, on made-up lines with answers worked out by hand or by brute force."""

import collections
import datetime as dt
import itertools

import numpy as np
import pytest

from ledgerlens.operators import baskets, churn, cleaning, order_rate, outlook, returns
from ledgerlens.schema import LEDGER_SCHEMA
from ledgerlens.sources import transactions


def at(day, hour=9):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)


def line(invoice, code, quantity, time, price=2.0, customer=1):
    return (invoice, code, "Mug", quantity, time, price, customer, "UK")


def test_returns_are_backed_by_what_is_still_held(spark):
    lines = [
        line("C1", "A", -1, at(0)),            # nothing bought yet
        line("10", "A", 5, at(1)),
        line("c2", "A", -2, at(1)),            # bought at the same time
        line("c2", "A", -2, at(2), price=3.0), # the same invoice, counted from its first line on
        line("11", "A", -4, at(3)),            # one left
        line("12", "A", 3, at(4)),
        line("C5", "A", -2, at(4, 8)),         # an hour before that purchase
        line("13", "A", -1, at(5)),
        line("14", None, 2, at(1)), line("15", None, -3, at(2)),
        line("16", "A", -9, at(6), customer=2), line("17", "A", -9, at(6), customer=None), line("18", "A", -1, at(6), price=0.0),
    ]
    raw = spark.createDataFrame(lines + lines[3:5], LEDGER_SCHEMA)
    got = {(r["customer_id"], r["invoice_no"]): (r["kind"], r["units"], r["refund"], r["backed_units"]) for r in returns.returned_goods(raw).collect()}
    assert got == {
        (1, "C1"): ("cancellation", 1, 2.0, 0), (1, "c2"): ("cancellation", 4, 10.0, 4), (1, "11"): ("return", 4, 8.0, 1),
        (1, "C5"): ("cancellation", 2, 4.0, 0), (1, "13"): ("return", 1, 2.0, 1), (1, "15"): ("return", 3, 6.0, 2),
        (2, "16"): ("return", 9, 18.0, 0),
    }


def test_pairs_of_large_baskets_all_count(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 4)
    rng = np.random.default_rng(3)
    sets = {f"i{i}": sorted(rng.choice(40, size, replace=False).tolist()) for i, size in enumerate([1, 2, 4, 5, 9, 33, 40, 17])}
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    got = baskets.pair_counts(spark.createDataFrame(rows, "owner string, item int"), "owner", "item", more_than=1)
    want = collections.Counter(pair for items in sets.values() for pair in itertools.combinations(items, 2))
    assert {(r["a"], r["b"]): r["together"] for r in got.collect()} == {p: n for p, n in want.items() if n > 1}


def test_recommendations_follow_other_buyers(spark):
    buys = {1: "AB", 2: "ABC", 3: "ABC", 4: "DE", 5: "DEF", 6: "DEF", 7: "ABCDEFG", 8: "D", 9: "D"}
    lines = [line(f"{c}{p}", p, 1, at(0), customer=c) for c, products in buys.items() for p in products]
    lines += [line("late", "C", 1, at(9), customer=1), line("later", "Z", 1, at(9), customer=10)]
    tx = cleaning.clean_transactions(spark.createDataFrame(lines, LEDGER_SCHEMA))
    got = collections.defaultdict(list)
    for r in sorted(baskets.product_recommendations(tx, at(5), k=3).collect(), key=lambda r: r["position"]):
        got[r["customer_id"]].append(r["stock_code"])
        assert r["position"] == len(got[r["customer_id"]])
    assert got[1][0] == "C" and got[4][0] == "F" and set(got) == set(buys) - {7}
    assert all(len(set(codes)) == 3 and not set(codes) & set(buys[c]) for c, codes in got.items())


def test_alerts_start_and_end_on_the_day(spark):
    # Daily orders for 120 days, then none until day 200.
    orders = [(1, f"{d}", at(d)) for d in [*range(120), 200]] + [(2, "x", at(0)), (3, "y", at(230))]
    runs = sorted(map(tuple, order_rate.order_rate_alerts(spark.createDataFrame(orders, "customer_id long, invoice_no string, order_ts timestamp_ntz")).collect()))
    day = lambda n: at(n).date()
    # Customer 1: on day 149 the window holds 30 orders, half the usual 60; on day 150 only 29.
    assert runs[0] == (1, day(150), day(230), 29, pytest.approx(60.0))
    assert runs[1] == (2, day(119), day(230), 0, pytest.approx(1.0)) and len(runs) == 2


ODD_TEXTS = [None, "", " ", '"', '""', "\\", '\\"', "a,b", "x\ny", "x\r\ny", "\r", "\n", "  edges  ", "\tTab\t", "é 日本  ", "null", "#1", "'", '"quoted"', "end\\"]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_saved_transactions_keep_every_value(spark, scratch, fmt):
    numbers = itertools.cycle([0.1 + 0.2, 1e-17, 1.7976931348623157e308, 12345678901234.567, 5e-324])
    rows = [
        (f"n{i}", a, b, 2**62 + i, dt.datetime(2024, 3, 10, 2, 30, 0, i), next(numbers), None if i % 3 else -(2**63), a, next(numbers))
        for i, (a, b) in enumerate(itertools.product(ODD_TEXTS, ODD_TEXTS[::-1]))
    ]
    types = "invoice_no string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, unit_price double, customer_id long, country string, revenue double"
    tx = spark.createDataFrame(rows, types)
    table = transactions.transactions_table(tx, scratch, fmt)
    assert table.columns == transactions.EXPORT_NAMES
    assert collections.Counter(map(tuple, spark.sql("SELECT * FROM transactions").collect())) == collections.Counter(rows)
    # Another save takes its place; what was read before can still be read.
    transactions.save_transactions(tx.limit(3), scratch, fmt)
    assert transactions.load_transactions(spark, scratch).count() == 3 and table.count() == len(rows)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        transactions.load_transactions(spark, f"{scratch}/nothing")


def test_value_forecast_learns_from_training_rows(spark):
    rng = np.random.default_rng(1)
    rate = rng.gamma(1.0, 4.0, 300)
    lines = [line(f"{c}-{i}", "A", 1 + int(q), at(int(d)), customer=c) for c in range(300) for i, (d, q) in enumerate(
        zip(rng.integers(0, 100, 1 + rng.poisson(rate[c])), rng.integers(0, 5, 100)))]
    tx = cleaning.clean_transactions(spark.createDataFrame(lines, LEDGER_SCHEMA)).cache()
    cutoff = at(70, 0)
    forecast = lambda tx: outlook.customer_value_forecast(tx, churn.churn_dataset(tx, cutoff), cutoff).toPandas().set_index("customer_id").sort_index()
    got = forecast(tx)
    train, test = got[got.split == "train"], got[got.split == "test"]
    assert train.predicted_revenue.sum() == pytest.approx(train.future_revenue.sum(), rel=1e-3)
    assert (got.predicted_revenue > 0).all() and np.corrcoef(test.predicted_revenue, test.future_revenue)[0, 1] > 0.4
    first_test = int(test.index.min())
    kept = forecast(tx.filter(f"customer_id < {first_test} OR invoice_ts < timestamp_ntz'{cutoff}'"))
    assert kept.predicted_revenue.to_dict() == pytest.approx(got.predicted_revenue.to_dict())


def test_scores_by_segment_count_everyone(spark):
    rfm = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "a")], "customer_id long, segment string")
    scores = spark.createDataFrame([(1, 0.9, 1), (2, 0.7, 1)], "customer_id long, churn_probability double, prediction int")
    got = sorted(map(tuple, outlook.churn_scores_by_segment(rfm, scores).collect()))
    assert got == [("a", 3, 2, pytest.approx(0.8), 1), ("b", 1, 0, None, 0)]
