"""How customers move between RFM segments from month to month.

At the start of each month every customer so far is scored as if the ledger ended there.
The ledger is read once: purchases are summed by customer and month, running totals give
the state after each month with purchases, and the state is repeated for the months
until the next one. Thresholds are exact quantiles of each month's customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import band_label, count_below, elapsed_days_floor, money_sum, month_start
from ledgerlens.functions.ordering import exact_quantiles
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.segments import CODE_BANDS, _bands_sql, _score
from ledgerlens.schema import RFM_METRICS, RFM_PROBS
from ledgerlens.session import materialize

NEW = "New"


def monthly_states(tx: DataFrame) -> DataFrame:
    """(customer_id, month, recency, frequency, monetary) at the start of each month after the first lines.

    A month has a row for every customer with an earlier line, computed from earlier lines alone.
    The last month is that of the latest line. An order counts from its earliest line on, and
    each line's value from its own month on.
    """
    lines = tx.groupBy("customer_id", "invoice_no", month_start("invoice_ts").alias("active")).agg(
        F.min("invoice_ts").alias("order_ts"), money_sum("revenue").alias("value"))
    # The first of an order's months holds its time; a later one only adds value.
    first = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("active")) == 1
    active = lines.withColumn("first", first).groupBy("customer_id", "active").agg(
        F.count_if("first").alias("orders"), F.sum("value").alias("value"), F.max(F.when(F.col("first"), F.col("order_ts"))).alias("latest"))
    by_month = Window.partitionBy("customer_id").orderBy("active")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Null when the latest line falls on the very start of a month and opens it.
    end = active.agg(F.max("active").alias("end"))
    states = active.join(F.broadcast(end)).select(
        "customer_id",
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("value").over(so_far).cast("double").alias("monetary"),
        F.max("latest").over(so_far).alias("last_purchase"),
        F.add_months("active", 1).alias("from"),
        F.coalesce(F.lead("active").over(by_month), "end").alias("to"),
    ).filter(F.col("from") <= F.col("to"))
    months = F.explode(F.sequence("from", "to", F.expr("interval 1 month"))).alias("month")
    each = states.select("customer_id", months, "frequency", "monetary", "last_purchase")
    recency = elapsed_days_floor("last_purchase", F.col("month").cast("timestamp_ntz"))
    return each.select("customer_id", "month", recency.alias("recency"), "frequency", "monetary")


def segment_migration(tx: DataFrame, bands=CODE_BANDS) -> DataFrame:
    """Customers by month, segment a month earlier and segment now; first-time customers come from "New"."""
    states = materialize(monthly_states(tx))
    quantiles = exact_quantiles(states, RFM_METRICS, RFM_PROBS, group_by=["month"])
    column = {(m, p): f"{m}_{i}" for m in RFM_METRICS for i, p in enumerate(RFM_PROBS)}
    # One row of twelve thresholds per month.
    thresholds = quantiles.groupBy("month").agg(
        *[F.max(F.when((F.col("metric") == m) & (F.col("p") == p), F.col("value"))).alias(name) for (m, p), name in column.items()])
    below = {m: count_below(m, [F.col(column[m, p]) for p in RFM_PROBS]) for m in RFM_METRICS}
    score = (5 - below["recency"]) + (1 + below["frequency"]) + (1 + below["monetary"])
    named = states.join(F.broadcast(thresholds), "month").select("customer_id", "month", band_label(score, bands).alias("to_segment"))
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = named.withColumn("from_segment", F.coalesce(before, F.lit(NEW)))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count("*").cast("bigint").alias("customers"))


# Reference SQL (DuckDB): computes every month's customers from all lines before it.
SEGMENT_MIGRATION_SQL = f"""WITH {CLEAN_LINES_CTE}, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(invoice_ts)), max(invoice_ts), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m,
         min(invoice_ts) AS earliest FROM clean
), orders AS (
  SELECT m, customer_id, invoice_no, min(invoice_ts) AS order_ts, sum(CAST(revenue AS DECIMAL(38,6))) AS value
  FROM clean JOIN months ON invoice_ts < m WHERE m > earliest GROUP BY ALL
), feat AS (
  SELECT m, customer_id, CAST(floor((epoch_us(m) - epoch_us(max(order_ts))) / 86400000000.0) AS BIGINT) AS recency,
         count(*) AS frequency, CAST(sum(value) AS DOUBLE) AS monetary
  FROM orders GROUP BY m, customer_id
), thr AS (
  SELECT m, {", ".join(f"quantile_cont({c}, {p}) AS {c[0]}{i}" for c in RFM_METRICS for i, p in enumerate(RFM_PROBS, 1))}
  FROM feat GROUP BY m
), scored AS (
  SELECT m, customer_id, 5 - ({_score('recency', 'r')}) + 1 + {_score('frequency', 'f')} + 1 + {_score('monetary', 'm')} AS rfm_score
  FROM feat JOIN thr USING (m)
), named AS (SELECT m, customer_id, {_bands_sql(CODE_BANDS)} AS segment FROM scored)
SELECT CAST(b.m AS DATE) AS month, coalesce(a.segment, 'New') AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM named b LEFT JOIN named a ON a.customer_id = b.customer_id AND a.m = b.m - INTERVAL 1 MONTH GROUP BY ALL"""
