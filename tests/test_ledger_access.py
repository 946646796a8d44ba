"""Views, files and rounding of ledger tables."""

from pyspark.sql import functions as F

from helpers import data
from ledgerlens.functions.expressions import rounded_ratio
from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.ledger import read_invoice_lines, read_ledger, register_views, write_table


def test_ratios_are_rounded_once(spark):
    # One unit short of half a cent, exactly half a cent, and below zero.
    rows = [("4999.999999", 1_000_000), ("5000", 1_000_000), ("-5000", 1_000_000), ("1", 0), ("10", 3)]
    df = spark.createDataFrame(rows, "s string, n long").select(F.col("s").cast("decimal(38,6)").alias("s"), "n")
    got = [r[0] for r in df.select(rounded_ratio("s", "n", 2)).collect()]
    assert got == [0.0, 0.01, -0.01, None, 3.33]


def test_views_for_sql_users(spark):
    register_views(spark, data("sf0.001"))
    lines = read_invoice_lines(spark, data("sf0.001"))
    assert spark.sql("select count(*) from transactions").first()[0] == clean_transactions(lines).count()


def test_ledger_survives_csv(spark, scratch):
    ledger = clean_transactions(read_invoice_lines(spark, data("sf0.001"))).limit(50)
    names = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    text = ledger.withColumn("invoice_ts", F.date_format("invoice_ts", "yyyy-MM-dd HH:mm:ss")).select(LEDGER_COLUMNS).toDF(*names)
    kept = spark.read.parquet(write_table(text, f"{scratch}/kept"))
    back = read_ledger(spark, write_table(kept, f"{scratch}/csv", "csv"), "csv")
    assert back.count() == 50 and back.agg(F.sum("quantity")).first() == kept.agg(F.sum("Quantity")).first()
