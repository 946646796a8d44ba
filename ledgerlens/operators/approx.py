"""Approximate variants for very large ledgers and customer tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
the Greenwald-Khanna summaries of ``percentile_approx``. Both merge small
per-partition sketches instead of shuffling values, so their cost stays flat
as keys grow. Sums and means stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import money_sum, rounded_money_avg, rounded_money_sum
from ledgerlens.schema import RFM_METRICS, RFM_PROBS

# Relative standard deviation of the distinct-count sketches. At 1% the
# error stays well inside a 5% bound for all but vanishingly rare cases.
DEFAULT_RSD = 0.01
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def approx_ledger_summary(tx: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return tx.agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("unique_customers"),
        F.approx_count_distinct("invoice_no", rsd).cast("bigint").alias("unique_orders"),
        F.approx_count_distinct("stock_code", rsd).cast("bigint").alias("unique_products"),
        rounded_money_sum("revenue").alias("total_revenue"),
        rounded_money_avg("revenue").alias("avg_line_revenue"),
    )


def approx_monthly_active(tx: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return tx.groupBy(F.date_format("invoice_ts", "yyyy-MM").alias("month")).agg(
        money_sum("revenue").cast("double").alias("revenue"),
        F.approx_count_distinct("invoice_no", rsd).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers"),
    )


def approx_rfm_thresholds(
    feat: DataFrame, probs: Sequence[float] = RFM_PROBS, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """RFM thresholds as observed values within ``n / accuracy`` ranks of the target."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in RFM_METRICS])
    ).alias("kv")
    long = feat.select(pairs).select("kv.metric", "kv.value")
    q = long.groupBy("metric").agg(F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    return q.select("metric", F.posexplode("_q").alias("_i", "threshold")).select(
        "metric", F.element_at(prob_array, F.col("_i") + 1).alias("p"), F.col("threshold").cast("double")
    )
