"""From the raw ledger to clean sale lines.

A line is kept when it has a customer, a positive price (null and NaN fail), a
positive quantity, and an invoice number that does not mark a cancellation.
Lines equal in all eight ledger columns count once. Text is kept exactly.

The row rules are applied before de-duplication: both are row-wise, so the
result is the same, the filters reach the Parquet scan, and the
de-duplication shuffle only moves lines that survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import is_cancellation, positive
from ledgerlens.schema import LEDGER_COLUMNS


def line_is_sale():
    """The row rules of a clean sale line, as one filter condition.

    Written as plain comparisons (null compares as unknown, which a filter
    drops) so that the customer, price and quantity rules are pushed into the
    Parquet scan.
    """
    return (
        F.col("customer_id").isNotNull()
        & (F.col("unit_price") > 0)
        & ~F.isnan("unit_price")
        & (F.col("quantity") > 0)
        & ~is_cancellation("invoice_no")
    )


def by_invoice(lines: DataFrame) -> DataFrame:
    """Lines dealt out by customer and invoice, in ``spark.sql.shuffle.partitions`` parts.

    Few lines repeat, so looking for repeats where the lines are read only fills memory.
    Lines of one invoice meet here once, for the repeats as well as for the order. The
    number of parts is given, as an adaptive plan would join them until one part
    no longer fits in a task's memory.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(parts, "customer_id", "invoice_no")


def clean_transactions(raw: DataFrame, dealt: bool = False) -> DataFrame:
    """Clean sale lines with ``revenue = quantity * unit_price``.

    ``dealt`` deals them out by invoice first, which is faster when the lines are written
    or rolled up to orders. Without it, uses that repeats don't change need no shuffle of lines.
    """
    kept = raw.select(*LEDGER_COLUMNS).filter(line_is_sale())
    if dealt:
        kept = by_invoice(kept)
    return kept.dropDuplicates(LEDGER_COLUMNS).withColumn(
        "revenue", (F.col("quantity") * F.col("unit_price")).cast("double")
    )


_STEPS = ["duplicates", "missing_customer", "price", "quantity", "cancelled"]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows removed and left after each cleaning step, in cleaning order.

    One shuffle: lines are grouped on all eight columns (so repeated lines
    collapse with a count), then one aggregate counts how many distinct lines
    pass each cumulative rule. Lines are dealt out before they are grouped: few
    repeat, so grouping them where they are read would only hold them in memory.
    """
    distinct = raw.select(*LEDGER_COLUMNS).repartition(*LEDGER_COLUMNS).groupBy(*LEDGER_COLUMNS).agg(F.count("*").alias("_n"))
    has_customer = F.col("customer_id").isNotNull()
    price_ok = has_customer & positive("unit_price")
    qty_ok = price_ok & positive("quantity")
    sale = qty_ok & ~is_cancellation("invoice_no")
    totals = distinct.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("left0"),
        F.count("*").alias("left1"),
        F.count_if(has_customer).alias("left2"),
        F.count_if(price_ok).alias("left3"),
        F.count_if(qty_ok).alias("left4"),
        F.count_if(sale).alias("left5"),
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("step_no"),
                    F.lit(name).alias("step"),
                    (F.col(f"left{i}") - F.col(f"left{i + 1}")).cast("bigint").alias("rows_removed"),
                    F.col(f"left{i + 1}").cast("bigint").alias("rows_left"),
                )
                for i, name in enumerate(_STEPS)
            ]
        )
    )
    return totals.select(rows.alias("s")).select("s.*")


def null_profile(raw: DataFrame) -> DataFrame:
    """Total rows and missing values per column; NaN prices count as missing."""
    def missing(c: str):
        cond = F.col(c).isNull()
        if c == "unit_price":
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    cols = raw.columns
    counts = raw.agg(F.count("*").alias("_rows"), *[missing(c) for c in cols])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("_rows").cast("bigint").alias("rows"),
                    F.col(f"`{c}`").cast("bigint").alias("missing"),
                )
                for c in cols
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


# Reference SQL (DuckDB) over a view named invoice_lines.
CLEAN_LINES_CTE = """clean AS (
  SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_ts,
         unit_price, customer_id, country,
         CAST(quantity * unit_price AS DOUBLE) AS revenue
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price)
    AND quantity > 0 AND NOT (invoice_no LIKE 'C%' OR invoice_no LIKE 'c%')
)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

CLEANING_AUDIT_SQL = """
WITH d AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
         customer_id, country, count(*) AS n
  FROM invoice_lines GROUP BY ALL
), f AS (
  SELECT n, customer_id IS NOT NULL AS c1,
         coalesce(unit_price > 0 AND NOT isnan(unit_price), false) AS c2,
         coalesce(quantity > 0, false) AS c3,
         NOT coalesce(invoice_no LIKE 'C%' OR invoice_no LIKE 'c%', false) AS c4
  FROM d
), t AS (
  SELECT sum(n) AS l0, count(*) AS l1, count(*) FILTER (c1) AS l2,
         count(*) FILTER (c1 AND c2) AS l3, count(*) FILTER (c1 AND c2 AND c3) AS l4,
         count(*) FILTER (c1 AND c2 AND c3 AND c4) AS l5
  FROM f
)
SELECT 1 AS step_no, 'duplicates' AS step, l0 - l1 AS rows_removed, l1 AS rows_left FROM t
UNION ALL SELECT 2, 'missing_customer', l1 - l2, l2 FROM t
UNION ALL SELECT 3, 'price', l2 - l3, l3 FROM t
UNION ALL SELECT 4, 'quantity', l3 - l4, l4 FROM t
UNION ALL SELECT 5, 'cancelled', l4 - l5, l5 FROM t
"""

NULL_PROFILE_SQL = """
SELECT * FROM (
  SELECT 'invoice_no' AS column_name, count(*) AS rows, count(*) FILTER (invoice_no IS NULL) AS missing FROM invoice_lines
  UNION ALL SELECT 'stock_code', count(*), count(*) FILTER (stock_code IS NULL) FROM invoice_lines
  UNION ALL SELECT 'description', count(*), count(*) FILTER (description IS NULL) FROM invoice_lines
  UNION ALL SELECT 'quantity', count(*), count(*) FILTER (quantity IS NULL) FROM invoice_lines
  UNION ALL SELECT 'invoice_ts', count(*), count(*) FILTER (invoice_ts IS NULL) FROM invoice_lines
  UNION ALL SELECT 'unit_price', count(*), count(*) FILTER (unit_price IS NULL OR isnan(unit_price)) FROM invoice_lines
  UNION ALL SELECT 'customer_id', count(*), count(*) FILTER (customer_id IS NULL) FROM invoice_lines
  UNION ALL SELECT 'country', count(*), count(*) FILTER (country IS NULL) FROM invoice_lines
  UNION ALL SELECT 'ingest_ts', count(*), count(*) FILTER (ingest_ts IS NULL) FROM invoice_lines
)
"""
