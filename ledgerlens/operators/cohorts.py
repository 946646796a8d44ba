"""Monthly cohorts: first-purchase month, activity by month, retention.

Lines are first reduced to distinct (customer, month) pairs with partial
aggregation; the cohort of a customer is the smallest of its months. Cohort
cells are then counted from that small table. Cohorts are sparse: a month in
which no customer of a cohort returns has no cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_index
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE

DEFAULT_MATRIX_INDEXES = list(range(1, 26))


def customer_months(tx: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs, month as the first day of the month."""
    return tx.select("customer_id", F.trunc(F.to_date("invoice_ts"), "month").alias("month")).distinct()


def cohort_sizes(tx: DataFrame) -> DataFrame:
    firsts = tx.groupBy("customer_id").agg(F.min("invoice_ts").alias("_first"))
    return firsts.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month")).agg(
        F.count("*").cast("bigint").alias("cohort_size")
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active customers / cohort size by cohort month and 1-based month index."""
    cm = customer_months(tx)
    # A customer has at most one row per calendar month, so this window is
    # small even for the largest account.
    cm = cm.withColumn("_cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = cm.groupBy("_cohort", month_index("month", "_cohort").alias("cohort_index")).agg(
        F.count("*").cast("bigint").alias("active_customers")
    )
    # One row per cohort and month index.
    first = F.max(F.when(F.col("cohort_index") == 1, F.col("active_customers"))).over(Window.partitionBy("_cohort"))
    return cells.withColumn("base", first).select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        "cohort_index",
        "active_customers",
        "base",
        (F.col("active_customers") / F.col("base")).cast("double").alias("retention"),
    )


def cohort_matrix(cohorts: DataFrame, indexes: Sequence[int] = DEFAULT_MATRIX_INDEXES) -> DataFrame:
    """One row per cohort month and one ``m<i>`` column per month index."""
    idx = list(indexes)
    wide = (
        cohorts.filter(F.col("cohort_index").isin(idx))
        .groupBy("cohort_month")
        .pivot("cohort_index", idx)
        .agg(F.first("retention"))
    )
    # Cohorts whose cells all fall outside the indexes still get a row.
    months = cohorts.select("cohort_month").distinct()
    wide = months.join(wide, on="cohort_month", how="left")
    return wide.select(
        "cohort_month", *[F.col(f"`{i}`").cast("double").alias(f"m{i}") for i in idx]
    )


def retention_curve(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort_index").agg(
        F.avg("retention").cast("double").alias("retention"),
        F.count("*").cast("bigint").alias("cohorts"),
    )


# Reference SQL (DuckDB).
COHORT_CTES = f"""{CLEAN_LINES_CTE},
cm AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_ts) AS month FROM clean),
co AS (SELECT customer_id, min(month) AS cohort FROM cm GROUP BY customer_id),
cells AS (
  SELECT co.cohort, CAST((year(cm.month) - year(co.cohort)) * 12 + month(cm.month) - month(co.cohort) + 1 AS INT) AS cohort_index,
         count(*) AS active_customers
  FROM cm JOIN co USING (customer_id) GROUP BY 1, 2
),
ret AS (
  SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.cohort_index, c.active_customers, b.active_customers AS base,
         c.active_customers / b.active_customers AS retention
  FROM cells c JOIN cells b ON b.cohort = c.cohort AND b.cohort_index = 1
)"""

COHORT_SIZES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT strftime(f, '%Y-%m') AS cohort_month, count(*) AS cohort_size
FROM (SELECT customer_id, min(invoice_ts) AS f FROM clean GROUP BY customer_id) GROUP BY 1"""

COHORT_RETENTION_SQL = f"WITH {COHORT_CTES} SELECT * FROM ret"

RETENTION_CURVE_SQL = f"""WITH {COHORT_CTES}
SELECT cohort_index, avg(retention) AS retention, count(*) AS cohorts FROM ret GROUP BY cohort_index"""

COHORT_MATRIX_SQL = f"""WITH {COHORT_CTES}
SELECT cohort_month, {", ".join(f"max(retention) FILTER (cohort_index = {i}) AS m{i}" for i in DEFAULT_MATRIX_INDEXES)}
FROM ret GROUP BY cohort_month"""
