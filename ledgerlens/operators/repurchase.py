"""When and why customers buy again: return curves, first-order products and reorder dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MICROS_PER_DAY, elapsed_days_floor, elapsed_micros, safe_ratio
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.features import GAPS_CTE, ORDERS_CTE, latest_line_ts, ntz_literal
from ledgerlens.session import materialize

RETURN_DAYS = 30
MIN_DATES = 3


def repeat_purchase_curve(gaps: DataFrame, end_ts) -> DataFrame:
    """Share of new customers who have ordered again by each day after their first order.

    ``gaps`` are the orders of :func:`ledgerlens.operators.features.order_gaps`, ``end_ts`` is the
    time of the ledger's latest line. Customers who have not returned count among those at risk
    only for as long as they could be watched (the Kaplan-Meier estimate), so that recent ones
    do not lower the share. One row per day on which somebody returned.
    """
    again = F.when(F.col("gap_days").isNotNull(), F.struct("order_ts", "invoice_no", "gap_days"))
    customers = gaps.groupBy("customer_id").agg(F.min("order_ts").alias("first"), F.min(again).alias("second"))
    watched = elapsed_days_floor("first", ntz_literal(end_ts)) if end_ts is not None else F.lit(None)
    days = customers.select(
        F.coalesce("second.gap_days", watched).cast("bigint").alias("day"), F.col("second").isNotNull().alias("back")
    ).groupBy("day").agg(F.count("*").alias("ended"), F.count_if("back").alias("returned"))
    # One row per day of the calendar: the windows stay small however many customers there are.
    at_risk = days.select("day", F.sum("ended").over(Window.orderBy(F.desc("day"))).alias("at_risk"), "returned")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day"))
    return at_risk.filter("returned > 0").select("day", "at_risk", "returned", (1 - stayed).alias("returned_share"))


def gateway_products(tx: DataFrame, orders: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """How often customers came back within ``days`` for each product on their first order.

    Customers whose first order is too recent to tell count nowhere. ``lift`` compares a
    product's return rate with that of all customers and is null when nobody returned.
    """
    end_ts = latest_line_ts(tx)
    end = ntz_literal(end_ts) if end_ts is not None else F.lit(None).cast("timestamp_ntz")
    span = days * MICROS_PER_DAY
    first = orders.groupBy("customer_id").agg(F.min(F.struct("order_ts", "invoice_no")).alias("first"))
    judged = first.filter(elapsed_micros("first.order_ts", end) >= span)
    soon = (F.col("invoice_no") != F.col("first.invoice_no")) & (elapsed_micros("first.order_ts", "order_ts") <= span)
    judged = materialize(
        orders.join(judged, "customer_id").groupBy("customer_id", F.col("first.invoice_no").alias("invoice_no"))
        .agg(F.max(soon.cast("int")).alias("returned"))
    )
    usual = judged.agg(F.avg("returned").alias("usual"))
    bought = tx.filter("stock_code IS NOT NULL").select("customer_id", "invoice_no", "stock_code").join(judged, ["customer_id", "invoice_no"])
    products = bought.distinct().groupBy("stock_code").agg(
        F.count("*").alias("new_customers"), F.sum("returned").cast("bigint").alias("returned_customers")
    )
    rate = safe_ratio("returned_customers", "new_customers")
    return products.join(F.broadcast(usual)).select(
        "stock_code", "new_customers", "returned_customers", rate.alias("return_rate"), safe_ratio(rate, "usual").alias("lift")
    )


def reorder_reminders(tx: DataFrame, min_dates: int = MIN_DATES) -> DataFrame:
    """When each customer is due to buy a product again, from the mean time between their purchase dates of it.

    Only products bought on ``min_dates`` dates or more (at least 2) count. Due dates that have passed are kept.
    """
    if min_dates < 2:
        raise ValueError("a usual gap needs at least two purchase dates")
    dates = tx.filter("stock_code IS NOT NULL").select("customer_id", "stock_code", F.to_date("invoice_ts").alias("day")).distinct()
    pairs = dates.groupBy("customer_id", "stock_code").agg(
        F.count("*").alias("purchase_dates"), F.max("day").alias("last_bought"), F.min("day").alias("first_bought")
    ).filter(F.col("purchase_dates") >= min_dates)
    return pairs.withColumn("span", F.datediff("last_bought", "first_bought")).select(
        "customer_id", "stock_code", "purchase_dates", "last_bought",
        (F.col("span") / (F.col("purchase_dates") - 1)).alias("usual_gap_days"),
        F.expr("date_add(last_bought, CAST((span + purchase_dates - 2) div (purchase_dates - 1) AS INT))").alias("due_date"),
    )


# Reference SQL (DuckDB).
REPEAT_PURCHASE_CURVE_SQL = f"""WITH {CLEAN_LINES_CTE}, {ORDERS_CTE}, {GAPS_CTE}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, invoice_no) AS nth FROM gaps
), ended AS (
  SELECT customer_id, max(gap_days) FILTER (nth = 2) AS back,
         CAST(floor((epoch_us((SELECT max(invoice_ts) FROM clean)) - epoch_us(min(order_ts))) / 86400000000.0) AS BIGINT) AS watched
  FROM numbered GROUP BY customer_id
), days AS (SELECT DISTINCT back AS day FROM ended WHERE back IS NOT NULL),
risk AS (
  SELECT day, count(*) AS at_risk, count(*) FILTER (back = day) AS returned
  FROM days JOIN ended ON coalesce(back, watched) >= day GROUP BY day
)
SELECT day, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY day) AS returned_share FROM risk"""

GATEWAY_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_CTE}, {ORDERS_CTE}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, invoice_no) AS nth,
         lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, invoice_no) AS next_ts FROM orders
), judged AS (
  SELECT customer_id, invoice_no, coalesce(next_ts <= order_ts + INTERVAL 720 HOUR, false) AS back FROM numbered
  WHERE nth = 1 AND order_ts + INTERVAL 720 HOUR <= (SELECT max(invoice_ts) FROM clean)
), bought AS (
  SELECT DISTINCT customer_id, stock_code, back FROM clean JOIN judged USING (customer_id, invoice_no) WHERE stock_code IS NOT NULL
)
SELECT stock_code, count(*) AS new_customers, count(*) FILTER (back) AS returned_customers, avg(CAST(back AS INT)) AS return_rate,
       avg(CAST(back AS INT)) / nullif((SELECT avg(CAST(back AS INT)) FROM judged), 0) AS lift
FROM bought GROUP BY stock_code"""

REORDER_REMINDERS_SQL = f"""WITH {CLEAN_LINES_CTE}, dates AS (
  SELECT DISTINCT customer_id, stock_code, CAST(invoice_ts AS DATE) AS day FROM clean WHERE stock_code IS NOT NULL
), gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, stock_code ORDER BY day) AS gap FROM dates)
SELECT customer_id, stock_code, count(*) AS purchase_dates, max(day) AS last_bought, avg(gap) AS usual_gap_days,
       max(day) + CAST(ceil(sum(gap) / count(gap)) AS INT) AS due_date
FROM gaps GROUP BY customer_id, stock_code HAVING count(*) >= 3"""
