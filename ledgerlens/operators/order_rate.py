"""Alerts for customers who order far less often than they used to.

The orders in a trailing window and those before it only change on the day of an order and
on the day when an order leaves the window. Between two such days the average before the
window falls slowly while the window stays the same, so the alert days of each stretch are
its first ones, and their last day follows from one division. The work grows with the
orders, never with customers times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.features import ORDERS_CTE

WINDOW_DAYS = 60


def order_rate_alerts(orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Unbroken runs of days on which a customer's order rate is below half of their own average.

    ``orders`` are those of :func:`ledgerlens.operators.features.order_rollup`. A day's window is
    the ``days`` days that end with it; the history runs from the customer's first order to the
    day before the window and must itself last ``days`` days. All calendar days count, up to the
    latest order of any customer. ``window_orders`` and ``usual_orders``, the orders of an
    average window in the history, are those of the first day of the run.
    """
    dated = orders.select("customer_id", F.to_date("order_ts").alias("day"))
    last = dated.agg(F.max("day").alias("last"))
    placed = dated.groupBy("customer_id", "day").agg(F.count("*").alias("n"))
    changes = F.explode(F.array(
        F.struct("day", F.col("n").alias("recent"), F.lit(0).cast("long").alias("past")),
        F.struct(F.date_add("day", days).alias("day"), (-F.col("n")).alias("recent"), F.col("n").alias("past")),
    ))
    steps = placed.select("customer_id", changes.alias("c")).groupBy("customer_id", "c.day").agg(
        F.sum("c.recent").alias("recent"), F.sum("c.past").alias("past"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.select(
        "customer_id", "day",
        F.sum("recent").over(so_far).alias("recent"),
        F.sum("past").over(so_far).alias("past"),
        F.min("day").over(so_far).alias("first"),
        F.lead("day").over(by_day).alias("next"),
    )
    # An alert needs recent * 2 * history days < past * days.
    longest = F.expr(f"CASE WHEN recent > 0 THEN (past * {days} - 1) div (2 * recent) END")
    stretch = steps.join(F.broadcast(last)).select(
        "customer_id", "recent", "past", "first",
        F.greatest("day", F.date_add("first", 2 * days - 1)).alias("start"),
        F.least("last", F.date_sub("next", 1), F.date_add("first", days - 1 + longest.cast("int"))).alias("end"),
    ).filter("past > 0 AND start <= end")
    by_start = Window.partitionBy("customer_id").orderBy("start")
    new = F.coalesce((F.date_add(F.lag("end").over(by_start), 1) < F.col("start")), F.lit(True))
    runs = stretch.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(by_start))
    history = F.datediff("start", "first") - (days - 1)
    return runs.groupBy("customer_id", "run").agg(
        F.min("start").alias("alert_start"),
        F.max("end").alias("alert_end"),
        F.min_by("recent", "start").cast("bigint").alias("window_orders"),
        F.min_by(F.col("past") * F.lit(float(days)) / history, "start").alias("usual_orders"),
    ).drop("run")


# Reference SQL (DuckDB): looks at every day of every customer.
ORDER_RATE_ALERTS_SQL = f"""WITH {CLEAN_LINES_CTE}, {ORDERS_CTE}, dated AS (
  SELECT customer_id, CAST(order_ts AS DATE) AS day, min(CAST(order_ts AS DATE)) OVER (PARTITION BY customer_id) AS first FROM orders
), days AS (
  SELECT customer_id, first, CAST(unnest(generate_series(first + 119, (SELECT max(day) FROM dated), INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT DISTINCT customer_id, first FROM dated)
), counted AS (
  SELECT customer_id, d, count(*) FILTER (day > d - 60) AS recent, count(*) FILTER (day <= d - 60) AS past, d - any_value(days.first) - 59 AS history
  FROM days JOIN dated USING (customer_id) WHERE day <= d GROUP BY customer_id, d
), alerts AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d) AS INT) AS run
  FROM counted WHERE recent * 2 * history < past * 60
)
SELECT customer_id, min(d) AS alert_start, max(d) AS alert_end, arg_min(recent, d) AS window_orders, arg_min(60.0 * past / history, d) AS usual_orders
FROM alerts GROUP BY customer_id, run"""
