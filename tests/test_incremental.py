"""Nightly loads end equal to a full clean, and survive a stop and restart."""

import pytest
from pyspark.sql import functions as F

from helpers import data
from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.operators.features import customer_features
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.incremental import FeatureTable, IncrementalLedger, incremental_features, incremental_load
from ledgerlens.sources.ledger import read_invoice_lines


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark):
    return read_invoice_lines(spark, data("sf0.001")).cache()


def test_loads_equal_full_clean(spark, raw, scratch):
    table = incremental_load(spark, raw, f"{scratch}/a", loads_per_commit=40)
    assert same_rows(table.drop("load_date"), clean_transactions(raw))


def test_load_date_is_first_load_and_batching_does_not_matter(spark, raw, scratch):
    one = incremental_load(spark, raw, f"{scratch}/one", loads_per_commit=9)
    many = incremental_load(spark, raw, f"{scratch}/many", loads_per_commit=40)
    assert same_rows(one, many)
    first = raw.filter(F.col("customer_id").isNotNull()).groupBy(*LEDGER_COLUMNS).agg(
        F.min(F.to_date("ingest_ts")).alias("expected")
    )
    joined = one.join(first, on=[one[c].eqNullSafe(first[c]) for c in LEDGER_COLUMNS])
    assert joined.filter(F.col("load_date") != F.col("expected")).count() == 0


def test_restart_after_stop(spark, raw, scratch):
    root = f"{scratch}/restart"
    ledger = IncrementalLedger(spark, root)
    pending = ledger.pending_loads(raw)
    for d in pending[:10]:
        ledger.apply(raw, [d])
    # A stop after writing the lines of a load but before recording it.
    ledger.write_lines(raw, [pending[10]])
    assert IncrementalLedger(spark, root).completed_loads() == set(pending[:10])
    resumed = IncrementalLedger(spark, root).run(raw, loads_per_commit=50)
    assert same_rows(resumed.drop("load_date"), clean_transactions(raw))
    assert resumed.count() == clean_transactions(raw).count()


def test_feature_upsert_equals_recompute(spark, raw, scratch):
    root = f"{scratch}/features"
    ledger = IncrementalLedger(spark, root)
    features = FeatureTable(spark, root)
    pending = ledger.pending_loads(raw)
    for d in pending[:5]:
        ledger.apply(raw, [d])
        features.merge(ledger.table(), ledger.lines_of([d]), d)
    # Stop between a ledger commit and its merge; the restart catches up.
    ledger.apply(raw, [pending[5]])
    table = incremental_features(spark, raw, root, loads_per_commit=60)
    assert same_rows(table, customer_features(clean_transactions(raw)))


def test_features_after_a_stop_between_lines_and_log(spark, raw, scratch):
    root = f"{scratch}/stopped"
    ledger = IncrementalLedger(spark, root)
    pending = ledger.pending_loads(raw)
    last = pending[-1]
    incremental_features(spark, raw.filter(F.to_date("ingest_ts") < F.lit(last)), root, loads_per_commit=len(pending))
    ledger.write_lines(raw, [last])
    table = incremental_features(spark, raw, root)
    assert same_rows(table, customer_features(clean_transactions(raw)))


def test_lines_of_an_invoice_stay_in_one_file_of_their_month(spark, raw, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        IncrementalLedger(spark, scratch).run(raw, loads_per_commit=1000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    lines = spark.read.parquet(f"{scratch}/lines").withColumn("file", F.input_file_name())
    files = lines.groupBy("customer_id", "invoice_no", "trade_month").agg(F.countDistinct("file").alias("n"))
    assert files.filter("n > 1").isEmpty()
