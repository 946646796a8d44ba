"""Orders, order gaps and per-customer purchase features.

Lines are rolled up to orders (customer x invoice) and orders to customers,
both with partial (map-side) aggregation, so a customer holding a large share
of all lines does not concentrate the work in one task.

The gap to the previous order needs an order per customer. A window over the
whole customer would put a very large account into one task, so the order is
split by trade day: orders are numbered within (customer, day), and the first
order of a day looks back to the last order of the customer's previous trading
day, found from a small per-(customer, day) table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import elapsed_days_floor, money_sum
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal (no session time zone involved)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def latest_line_ts(tx: DataFrame):
    """The latest ``invoice_ts`` of a ledger (a scalar), or None when empty."""
    return tx.agg(F.max("invoice_ts").alias("m")).first()["m"]


def _orders(tx: DataFrame) -> DataFrame:
    """Orders with their value kept as an exact decimal (``_value``)."""
    return tx.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("order_ts"),
        money_sum("revenue").alias("_value"),
        F.sum("quantity").cast("bigint").alias("items"),
    )


def order_rollup(tx: DataFrame) -> DataFrame:
    """One row per (customer, invoice): earliest line time, value and units.

    Values are summed as decimals, so they do not depend on the order in
    which lines meet.
    """
    o = _orders(tx)
    return o.select("customer_id", "invoice_no", "order_ts", F.col("_value").cast("double").alias("order_value"), "items")


def orders_with_gaps(orders: DataFrame) -> DataFrame:
    """Orders plus ``gap_days``: floored days since the customer's previous order.

    Orders are taken in (order_ts, invoice_no) order; the first order of a
    customer has a null gap.
    """
    base = orders.withColumn("_day", F.to_date("order_ts"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("order_ts", "invoice_no")
    o = base.withColumn("_prev_in_day", F.lag("order_ts").over(in_day))
    # Derived from the windowed orders, so both branches share one shuffle of them.
    day_last = o.groupBy("customer_id", "_day").agg(F.max("order_ts").alias("_day_last"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    day_prev = day_last.select(
        "customer_id", "_day", F.lag("_day_last").over(by_day).alias("_prev_day_last")
    )
    o = o.join(day_prev, on=["customer_id", "_day"], how="inner")
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    return o.withColumn("gap_days", elapsed_days_floor(prev, F.col("order_ts"))).drop(
        "_day", "_prev_in_day", "_prev_day_last"
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    return orders_with_gaps(orders).select("customer_id", "invoice_no", "order_ts", "gap_days")


def customer_features(tx: DataFrame, end_date=None, customers: DataFrame | None = None) -> DataFrame:
    """The nine purchase features per customer, or only of those in ``customers``.

    ``end_date`` defaults to the latest line time plus one day. Recency and
    lifetime are whole elapsed 24-hour periods; the mean gap averages gaps that
    were each floored first, and is null for one-order customers.

    Orders are numbered within (customer, trade day) and reduced to one row
    per customer and day (first and last order time, sums, and the sum and
    count of the gaps inside the day). The gap from a day's first order back
    to the previous trading day's last order comes from a window over that
    small per-day table, so no step holds all orders of a customer and the
    ledger is scanned once.
    """
    if end_date is None:
        latest = latest_line_ts(tx)
        end = ntz_literal(latest + dt.timedelta(days=1)) if latest is not None else F.lit(None).cast("timestamp_ntz")
    elif isinstance(end_date, Column):
        end = end_date
    else:
        end = ntz_literal(end_date)
    orders = _orders(tx).withColumn("_day", F.to_date("order_ts"))
    if customers is not None:
        orders = orders.join(customers, on="customer_id", how="left_semi")
    in_day = Window.partitionBy("customer_id", "_day").orderBy("order_ts", "invoice_no")
    orders = orders.withColumn("_gap", elapsed_days_floor(F.lag("order_ts").over(in_day), F.col("order_ts")))
    days = orders.groupBy("customer_id", "_day").agg(
        F.min("order_ts").alias("_first"),
        F.max("order_ts").alias("_last"),
        F.count("*").alias("_orders"),
        F.sum("_value").alias("_value"),
        F.sum("items").alias("_items"),
        F.sum("_gap").alias("_gap_sum"),
        F.count("_gap").alias("_gap_n"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    days = days.withColumn("_day_gap", elapsed_days_floor(F.lag("_last").over(by_day), F.col("_first")))
    agg = days.groupBy("customer_id").agg(
        F.max("_last").alias("last_purchase"),
        F.min("_first").alias("first_purchase"),
        F.sum("_orders").cast("bigint").alias("frequency"),
        F.sum("_value").cast("double").alias("monetary"),
        F.sum("_items").cast("bigint").alias("total_items"),
        F.try_divide(
            (F.coalesce(F.sum("_gap_sum"), F.lit(0)) + F.coalesce(F.sum("_day_gap"), F.lit(0))).cast("double"),
            (F.sum("_gap_n") + F.count("_day_gap")).cast("double"),
        ).alias("avg_days_between_orders"),
    )
    return agg.select(
        "customer_id",
        "last_purchase",
        "first_purchase",
        "frequency",
        "monetary",
        "total_items",
        (F.col("monetary") / F.col("frequency")).cast("double").alias("avg_order_value"),
        elapsed_days_floor("last_purchase", end).alias("recency"),
        elapsed_days_floor("first_purchase", "last_purchase").alias("customer_lifetime_days"),
        "avg_days_between_orders",
    )


# Reference SQL (DuckDB). Days are floored elapsed microseconds / 86400e6.
ORDERS_CTE = """orders AS (
  SELECT customer_id, invoice_no, min(invoice_ts) AS order_ts,
         CAST(sum(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE) AS order_value, CAST(sum(quantity) AS BIGINT) AS items,
         sum(CAST(revenue AS DECIMAL(38,6))) AS value_dec
  FROM clean GROUP BY customer_id, invoice_no
)"""

GAPS_CTE = """gaps AS (
  SELECT *, CAST(floor((epoch_us(order_ts) - epoch_us(lag(order_ts) OVER (
           PARTITION BY customer_id ORDER BY order_ts, invoice_no))) / 86400000000.0) AS BIGINT) AS gap_days
  FROM orders
)"""


def features_cte(end_expr: str = "(SELECT max(invoice_ts) FROM clean) + INTERVAL 1 DAY", name: str = "feat") -> str:
    return f"""{name} AS (
  SELECT customer_id, max(order_ts) AS last_purchase, min(order_ts) AS first_purchase,
         count(*) AS frequency, CAST(sum(value_dec) AS DOUBLE) AS monetary,
         CAST(sum(items) AS BIGINT) AS total_items,
         CAST(sum(value_dec) AS DOUBLE) / count(*) AS avg_order_value,
         CAST(floor((epoch_us({end_expr}) - epoch_us(max(order_ts))) / 86400000000.0) AS BIGINT) AS recency,
         CAST(floor((epoch_us(max(order_ts)) - epoch_us(min(order_ts))) / 86400000000.0) AS BIGINT) AS customer_lifetime_days,
         avg(gap_days) AS avg_days_between_orders
  FROM gaps GROUP BY customer_id
)"""


FEATURES_CTES = f"{CLEAN_LINES_CTE}, {ORDERS_CTE}, {GAPS_CTE}, {features_cte()}"

ORDER_ROLLUP_SQL = (
    f"WITH {CLEAN_LINES_CTE}, {ORDERS_CTE} SELECT customer_id, invoice_no, order_ts, order_value, items FROM orders"
)
ORDER_GAPS_SQL = (
    f"WITH {CLEAN_LINES_CTE}, {ORDERS_CTE}, {GAPS_CTE} "
    "SELECT customer_id, invoice_no, order_ts, gap_days FROM gaps"
)
CUSTOMER_FEATURES_SQL = f"WITH {FEATURES_CTES} SELECT * FROM feat"
