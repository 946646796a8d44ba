"""How the revenue of past months grew as late ledger lines arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import money_sum, month_key, safe_ratio
from ledgerlens.operators.cleaning import line_is_sale
from ledgerlens.schema import LEDGER_COLUMNS


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Lines and revenue that each month gained in each month of arrival, and what was known by then.

    A line arrives when the first of its copies does, so lines delivered again add nothing.
    Later loads never change what was known earlier.
    """
    lines = raw.filter(line_is_sale()).groupBy(*LEDGER_COLUMNS).agg(F.min("ingest_ts").alias("arrived"))
    revenue = (F.col("quantity") * F.col("unit_price")).cast("double")
    added = lines.groupBy(month_key("invoice_ts").alias("month"), month_key("arrived").alias("load_month")).agg(
        F.count("*").alias("added_lines"), money_sum(revenue).alias("added")
    )
    # A month has one row per month of arrival, however many lines there are.
    month = Window.partitionBy("month")
    known = added.withColumn("known", F.sum("added").over(month.orderBy("load_month"))).withColumn("total", F.sum("added").over(month))
    return known.select(
        "month", "load_month", "added_lines", F.col("added").cast("double").alias("added_revenue"),
        F.col("known").cast("double").alias("known_revenue"), safe_ratio("known", "total").alias("known_share"),
    )


# Reference SQL (DuckDB).
REVENUE_RESTATEMENT_SQL = """WITH lines AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, min(ingest_ts) AS arrived
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price) AND quantity > 0 AND NOT invoice_no ILIKE 'C%'
  GROUP BY ALL
), added AS (
  SELECT strftime(invoice_ts, '%Y-%m') AS month, strftime(arrived, '%Y-%m') AS load_month, count(*) AS added_lines,
         sum(CAST(CAST(quantity * unit_price AS DOUBLE) AS DECIMAL(38,6))) AS added FROM lines GROUP BY 1, 2
)
SELECT a.month, a.load_month, a.added_lines, CAST(a.added AS DOUBLE) AS added_revenue,
       CAST(sum(b.added) FILTER (b.load_month <= a.load_month) AS DOUBLE) AS known_revenue,
       CAST(sum(b.added) FILTER (b.load_month <= a.load_month) AS DOUBLE) / CAST(sum(b.added) AS DOUBLE) AS known_share
FROM added a JOIN added b USING (month) GROUP BY ALL"""
