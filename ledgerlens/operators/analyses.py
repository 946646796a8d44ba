"""Ledger analyses: totals, months, countries, products and customer rankings.

Money that is rounded afterwards is summed as an exact decimal, so rounding
never depends on the order rows were added. Data-dependent constants (totals,
the k-th largest value, the latest date) are scalar subqueries, which Spark
evaluates once inside the same plan.

Global rankings never use a window without a partition key over customers:
top-k reports find the k-th value with a distributed top-k and then rank only
the customers at or above it; full orderings use
:func:`ledgerlens.functions.ordering.with_positions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    elapsed_days_fraction,
    money_sum,
    round_half_up,
    rounded_money_avg,
    rounded_ratio,
    rounded_money_sum,
)
from ledgerlens.functions.ordering import tile_of_position, with_positions
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.features import ntz_literal
from ledgerlens.session import materialize


def total_revenue(tx: DataFrame) -> DataFrame:
    return tx.agg(money_sum("revenue").cast("double").alias("total_revenue"))


def ledger_summary(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.countDistinct("customer_id").cast("bigint").alias("unique_customers"),
        F.countDistinct("invoice_no").cast("bigint").alias("unique_orders"),
        F.countDistinct("stock_code").cast("bigint").alias("unique_products"),
        rounded_money_sum("revenue").alias("total_revenue"),
        rounded_money_avg("revenue").alias("avg_line_revenue"),
    )


def monthly_revenue(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.date_format("invoice_ts", "yyyy-MM").alias("month")).agg(
        money_sum("revenue").cast("double").alias("revenue"),
        F.countDistinct("invoice_no").cast("bigint").alias("orders"),
        F.countDistinct("customer_id").cast("bigint").alias("active_customers"),
    )


def country_revenue(tx: DataFrame) -> DataFrame:
    per = tx.groupBy("country").agg(
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        F.countDistinct("invoice_no").cast("bigint").alias("orders"),
        money_sum("revenue").alias("_rev"),
    )
    return per.select(
        "country",
        "customers",
        "orders",
        F.round("_rev", 2).cast("double").alias("revenue"),
        rounded_ratio("_rev", "customers", 2).alias("revenue_per_customer"),
    )


def customer_revenue(tx: DataFrame) -> DataFrame:
    """Per customer: distinct invoices and revenue rounded to cents."""
    return tx.groupBy("customer_id").agg(
        F.countDistinct("invoice_no").cast("bigint").alias("orders"),
        rounded_money_sum("revenue").alias("revenue"),
    )


def top_customers(tx: DataFrame, k: int = 20) -> DataFrame:
    """Customers ranked by rounded revenue, keeping ties at the k-th place.

    ``rank <= k`` holds exactly for customers whose revenue is at least the
    k-th largest revenue, and everyone above a kept customer is kept too, so
    ranks and the running share are computed on that small set. Tied customers
    share one rank and one cumulative value (a RANGE frame).
    """
    per = materialize(customer_revenue(tx))
    kth = per.orderBy(F.desc("revenue")).limit(k).agg(F.min("revenue")).scalar()
    grand = per.agg(F.sum(F.col("revenue").cast("decimal(38,2)"))).scalar()
    top = per.filter(F.col("revenue") >= kth)
    # One row per distinct revenue value among the kept customers (at most k).
    levels = top.groupBy("revenue").agg(
        F.count("*").alias("_n"), F.sum(F.col("revenue").cast("decimal(38,2)")).alias("_s")
    )
    desc = Window.orderBy(F.desc("revenue"))
    upto = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = desc.rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "revenue",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias("revenue_rank"),
        rounded_ratio(100 * F.sum("_s").over(upto), grand, 1).alias("cumulative_pct"),
    )
    return top.join(levels, on="revenue").select(
        "customer_id", "orders", "revenue", "revenue_rank", "cumulative_pct"
    )


def repeat_customers(tx: DataFrame) -> DataFrame:
    per = tx.groupBy("customer_id").agg(F.countDistinct("invoice_no").alias("_orders"))
    kinds = per.groupBy(
        F.when(F.col("_orders") > 1, "Repeat").otherwise("One-Time").alias("customer_type")
    ).agg(F.count("*").cast("bigint").alias("n_customers"))
    return kinds.withColumn(
        "pct",
        round_half_up(100.0 * F.col("n_customers") / F.sum("n_customers").over(Window.partitionBy()), 1),
    )


def _product_totals(tx: DataFrame, distinct_col: str, distinct_name: str) -> DataFrame:
    return tx.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.countDistinct(distinct_col).cast("bigint").alias(distinct_name),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        rounded_money_sum("revenue").alias("revenue"),
    )


def top_products(tx: DataFrame, k: int = 20) -> DataFrame:
    per = _product_totals(tx, "customer_id", "unique_buyers")
    return per.orderBy(F.desc("revenue"), F.asc("stock_code")).limit(k).select(
        "stock_code", "description", "unique_buyers", "total_qty", "revenue"
    )


def frequent_products(tx: DataFrame, min_orders: int = 100, k: int = 30) -> DataFrame:
    per = _product_totals(tx, "invoice_no", "order_appearances")
    return (
        per.filter(F.col("order_appearances") > min_orders)
        .orderBy(F.desc("revenue"), F.asc("stock_code"))
        .limit(k)
        .select("stock_code", "description", "order_appearances", "total_qty", "revenue")
    )


def customer_ranking(tx: DataFrame, as_of=None, k: int = 30) -> DataFrame:
    """The first k customers by revenue with rank, quintile and days since last purchase.

    The first k rows in (revenue desc, customer_id) order are found with a
    distributed top-k; their positions are 1..k, so rank and quintile follow
    from positions inside that set and the total number of customers.
    """
    if as_of is None:
        anchor = tx.agg(F.to_timestamp_ntz(F.max(F.to_date("invoice_ts")).cast("string"))).scalar()
    else:
        anchor = ntz_literal(as_of)
    per = materialize(
        tx.groupBy("customer_id").agg(
            F.countDistinct("invoice_no").cast("bigint").alias("orders"),
            rounded_money_sum("revenue").alias("total_revenue"),
            rounded_money_avg("revenue").alias("avg_revenue"),
            F.min("invoice_ts").alias("first_purchase"),
            F.max("invoice_ts").alias("last_purchase"),
        )
    )
    n = per.agg(F.count("*")).scalar()
    top = per.orderBy(F.desc("total_revenue"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("total_revenue"), F.asc("customer_id"))  # at most k rows
    return top.select(
        "customer_id",
        "orders",
        "total_revenue",
        "avg_revenue",
        "first_purchase",
        "last_purchase",
        F.rank().over(order).cast("int").alias("revenue_rank"),
        tile_of_position(F.row_number().over(order), n, 5).alias("revenue_quintile"),
        elapsed_days_fraction("last_purchase", anchor).alias("days_since_last_purchase"),
    )


def hourly_pattern(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.hour("invoice_ts").cast("int").alias("hour")).agg(
        F.count("*").cast("bigint").alias("transactions"),
        rounded_money_sum("revenue").alias("revenue"),
    )


def revenue_quintiles(tx: DataFrame, n: int = 5) -> DataFrame:
    """Customers cut into n equal-count groups by rounded revenue (1 is highest)."""
    per = materialize(customer_revenue(tx).withColumn("_rev", F.col("revenue").cast("decimal(38,2)")))
    pos = with_positions(per, [F.desc("revenue"), F.asc("customer_id")])
    grouped = pos.withColumn("quintile", tile_of_position(F.col("position"), F.col("group_size"), n))
    per_group = grouped.groupBy("quintile").agg(
        F.count("*").cast("bigint").alias("customers"), F.sum("_rev").alias("_sum")
    )
    grand = per.agg(F.sum("_rev")).scalar()
    return per_group.select(
        "quintile",
        "customers",
        F.round("_sum", 2).cast("double").alias("total_revenue"),
        rounded_ratio(100 * F.col("_sum"), grand, 1).alias("pct_revenue"),
    )


# Reference SQL (DuckDB).
_M = "CAST(revenue AS DECIMAL(38,6))"

TOTAL_REVENUE_SQL = f"WITH {CLEAN_LINES_CTE} SELECT CAST(sum({_M}) AS DOUBLE) AS total_revenue FROM clean"

LEDGER_SUMMARY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS unique_orders,
       count(DISTINCT stock_code) AS unique_products,
       CAST(round(sum({_M}), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum({_M}) / count(revenue), 2) AS DOUBLE) AS avg_line_revenue
FROM clean"""

MONTHLY_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT strftime(invoice_ts, '%Y-%m') AS month, CAST(sum({_M}) AS DOUBLE) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS active_customers
FROM clean GROUP BY 1"""

COUNTRY_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders,
       CAST(round(sum({_M}), 2) AS DOUBLE) AS revenue,
       CAST(round(sum({_M}) / count(DISTINCT customer_id), 2) AS DOUBLE) AS revenue_per_customer
FROM clean GROUP BY country"""

_PER_CUSTOMER_CTE = f"""per AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS orders,
         CAST(round(sum({_M}), 2) AS DOUBLE) AS revenue
  FROM clean GROUP BY customer_id
)"""

TOP_CUSTOMERS_SQL = f"""WITH {CLEAN_LINES_CTE}, {_PER_CUSTOMER_CTE},
ranked AS (
  SELECT customer_id, orders, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank,
         CAST(round(100 * sum(CAST(revenue AS DECIMAL(38,2))) OVER (ORDER BY revenue DESC
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              / (SELECT sum(CAST(revenue AS DECIMAL(38,2))) FROM per), 1) AS DOUBLE) AS cumulative_pct
  FROM per
)
SELECT * FROM ranked WHERE revenue_rank <= 20"""

REPEAT_CUSTOMERS_SQL = f"""WITH {CLEAN_LINES_CTE},
per AS (SELECT customer_id, count(DISTINCT invoice_no) AS o FROM clean GROUP BY customer_id),
kinds AS (SELECT CASE WHEN o > 1 THEN 'Repeat' ELSE 'One-Time' END AS customer_type, count(*) AS n_customers
          FROM per GROUP BY 1)
SELECT customer_type, n_customers, round(100.0 * n_customers / sum(n_customers) OVER (), 1) AS pct FROM kinds"""

TOP_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT stock_code, max(description) AS description, count(DISTINCT customer_id) AS unique_buyers,
       CAST(sum(quantity) AS BIGINT) AS total_qty, CAST(round(sum({_M}), 2) AS DOUBLE) AS revenue
FROM clean GROUP BY stock_code ORDER BY revenue DESC, stock_code LIMIT 20"""

FREQUENT_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT stock_code, max(description) AS description, count(DISTINCT invoice_no) AS order_appearances,
       CAST(sum(quantity) AS BIGINT) AS total_qty, CAST(round(sum({_M}), 2) AS DOUBLE) AS revenue
FROM clean GROUP BY stock_code HAVING count(DISTINCT invoice_no) > 100
ORDER BY revenue DESC, stock_code LIMIT 30"""

CUSTOMER_RANKING_SQL = f"""WITH {CLEAN_LINES_CTE},
anchor AS (SELECT CAST(CAST(max(invoice_ts) AS DATE) AS TIMESTAMP) AS a FROM clean),
per AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS orders,
         CAST(round(sum({_M}), 2) AS DOUBLE) AS total_revenue,
         CAST(round(sum({_M}) / count(revenue), 2) AS DOUBLE) AS avg_revenue,
         min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase
  FROM clean GROUP BY customer_id
)
SELECT customer_id, orders, total_revenue, avg_revenue, first_purchase, last_purchase,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INT) AS revenue_rank,
       CAST(ntile(5) OVER (ORDER BY total_revenue DESC, customer_id) AS INT) AS revenue_quintile,
       (epoch_us((SELECT a FROM anchor)) - epoch_us(last_purchase)) / 86400000000.0 AS days_since_last_purchase
FROM per ORDER BY revenue_rank, customer_id LIMIT 30"""

HOURLY_PATTERN_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(hour(invoice_ts) AS INT) AS hour, count(*) AS transactions,
       CAST(round(sum({_M}), 2) AS DOUBLE) AS revenue
FROM clean GROUP BY 1"""

REVENUE_QUINTILES_SQL = f"""WITH {CLEAN_LINES_CTE}, {_PER_CUSTOMER_CTE},
g AS (SELECT CAST(ntile(5) OVER (ORDER BY revenue DESC, customer_id) AS INT) AS quintile,
             CAST(revenue AS DECIMAL(38,2)) AS r FROM per)
SELECT quintile, count(*) AS customers, CAST(round(sum(r), 2) AS DOUBLE) AS total_revenue,
       CAST(round(100 * sum(r) / (SELECT sum(r) FROM g), 1) AS DOUBLE) AS pct_revenue
FROM g GROUP BY quintile"""
