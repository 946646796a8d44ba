"""Cancelled and returned goods, and how far earlier purchases back them.

A customer's holding of a product grows with each purchase and falls with each return, but
never below zero: what is returned beyond it has no purchase behind it. With S for the
running sum of purchases less returns, the holding is S less the smaller of 0 and the
lowest S so far, so two running windows replace a walk through the events. Both are taken
within a customer's day first and then over the customer's days, so that no task needs all
events of a large account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import is_cancellation, money_sum, positive
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE, clean_transactions
from ledgerlens.schema import LEDGER_COLUMNS


def returned_lines(raw: DataFrame) -> DataFrame:
    """Lines that take goods back from a known customer at a price, each repeated line once."""
    back = F.col("customer_id").isNotNull() & positive("unit_price") & (F.col("quantity") < 0)
    return raw.select(*LEDGER_COLUMNS).filter(back).dropDuplicates(LEDGER_COLUMNS)


def returned_goods(raw: DataFrame) -> DataFrame:
    """One row per customer, invoice and product taken back.

    ``kind`` tells cancellations from other returns, ``refund`` is the value of the ``units``,
    and ``backed_units`` says how many of them the customer held from earlier purchases not yet
    returned. Purchases at the time of a return count as earlier; returns are taken in order of
    time, then of invoice number. Products are compared by their exact code; lines without a
    code belong to one product.
    """
    key = ["customer_id", "stock_code"]
    returns = returned_lines(raw).groupBy(*key, "invoice_no").agg(
        F.min("invoice_ts").alias("at"), F.sum(-F.col("quantity")).alias("units"), money_sum(-F.col("quantity") * F.col("unit_price")).alias("refund")
    )
    # Only products that come back need their purchases.
    product = F.struct(*key)
    bought = clean_transactions(raw).select(*key, "invoice_ts", "quantity").withColumn("product", product)
    bought = bought.join(returns.select(product.alias("product")).distinct(), "product", "left_semi")
    bought = bought.groupBy(*key, F.col("invoice_ts").alias("at")).agg(F.sum("quantity").alias("change"))
    events = bought.unionByName(returns.withColumn("change", -F.col("units")), allowMissingColumns=True)

    day = F.to_date("at").alias("day")
    order = [F.col("at"), F.col("units").isNotNull(), F.col("invoice_no")]
    in_day = Window.partitionBy("product", "day").orderBy(*order)
    events = events.select(product.alias("product"), day, "at", "invoice_no", "units", "refund", "change")
    events = events.withColumn("sum", F.sum("change").over(in_day))
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("low", F.min("sum").over(so_far)).withColumn("low_before", F.min("sum").over(earlier))

    days = events.groupBy("product", "day").agg(F.sum("change").alias("change"), F.min("sum").alias("low"))
    past = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("start", F.coalesce(F.sum("change").over(past), F.lit(0)))
    days = days.withColumn("lowest", F.least(F.lit(0), F.min(F.col("start") + F.col("low")).over(past)))

    found = events.filter("units is not null").join(days.select("product", "day", "start", "lowest"), ["product", "day"])
    # least() skips the null of a day's first event.
    fallen = F.least("lowest", F.col("start") + F.col("low")) - F.least("lowest", F.col("start") + F.col("low_before"))
    return found.select(
        "product.customer_id",
        "invoice_no",
        "product.stock_code",
        F.when(is_cancellation("invoice_no"), "cancellation").otherwise("return").alias("kind"),
        F.col("at").alias("returned_ts"),
        F.col("units").cast("bigint").alias("units"),
        F.col("refund").cast("double").alias("refund"),
        (F.col("units") + fallen).cast("bigint").alias("backed_units"),
    )


# Reference SQL (DuckDB): the same balance over all events of a customer and product at once.
RETURNED_GOODS_SQL = f"""WITH {CLEAN_LINES_CTE}, returns AS (
  SELECT customer_id, stock_code, invoice_no, min(invoice_ts) AS moment, sum(-quantity) AS units,
         CAST(sum(CAST(-quantity * unit_price AS DECIMAL(38,6))) AS DOUBLE) AS refund
  FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country FROM invoice_lines)
  WHERE customer_id IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price) AND quantity < 0
  GROUP BY ALL
), events AS (
  SELECT customer_id, stock_code, invoice_ts AS moment, 0 AS later, NULL AS invoice_no, quantity AS change, NULL AS units, NULL AS refund FROM clean
  UNION ALL SELECT customer_id, stock_code, moment, 1, invoice_no, -units, units, refund FROM returns
), sums AS (
  SELECT *, row_number() OVER w AS n, sum(change) OVER (w ROWS UNBOUNDED PRECEDING) AS s
  FROM events WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY moment, later, invoice_no)
), lows AS (
  SELECT *, least(0, min(s) OVER (w ROWS UNBOUNDED PRECEDING)) AS low,
         least(0, min(s) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS low_before
  FROM sums WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY n)
)
SELECT customer_id, invoice_no, stock_code,
       CASE WHEN invoice_no LIKE 'C%' OR invoice_no LIKE 'c%' THEN 'cancellation' ELSE 'return' END AS kind,
       moment AS returned_ts, CAST(units AS BIGINT) AS units, refund, CAST(units + low - low_before AS BIGINT) AS backed_units
FROM lows WHERE later = 1"""
