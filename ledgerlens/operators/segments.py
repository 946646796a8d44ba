"""RFM scores, score bands, rule-based segments and segment reports.

Scores compare each customer with the 20/40/60/80% quantiles of all customers.
The twelve thresholds are computed exactly and distributed (see
:mod:`ledgerlens.functions.ordering`), brought to the driver as twelve numbers,
and compiled into the scoring expression, so scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    band_label,
    count_below,
    elapsed_days_trunc,
    first_match,
    round_half_up,
    rounded_money_sum,
    safe_ratio,
)
from ledgerlens.functions.ordering import exact_quantiles
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.features import FEATURES_CTES, ntz_literal
from ledgerlens.schema import FEATURE_COLUMNS, RFM_METRICS, RFM_PROBS

# Default score bands (inclusive). Scores run from 3 to 15, so "Champion"
# never occurs with these bands.
CODE_BANDS = [
    (3, 7, "At Risk/Lost"),
    (8, 10, "Low Value"),
    (11, 12, "Potential Loyalist"),
    (13, 15, "Loyal Customer"),
    (16, 18, "Champion"),
]

# Alternative score bands (inclusive) that use all five names over 3 to 15.
DOCUMENTED_BANDS = [
    (3, 6, "At Risk/Lost"),
    (7, 9, "Low Value"),
    (10, 12, "Potential Loyalist"),
    (13, 14, "Loyal Customer"),
    (15, 15, "Champion"),
]


def rfm_thresholds(feat: DataFrame, probs=RFM_PROBS) -> DataFrame:
    """One row per metric and probability with the interpolated quantile."""
    q = exact_quantiles(feat, RFM_METRICS, probs)
    return q.select("metric", F.col("p").cast("double"), F.col("value").cast("double").alias("threshold"))


def collect_thresholds(thresholds: DataFrame) -> dict[str, list[float]]:
    """Twelve thresholds as ``{metric: [t_0.2, t_0.4, t_0.6, t_0.8]}``."""
    rows = thresholds.collect()
    out: dict[str, list[tuple[float, float]]] = {}
    for r in rows:
        out.setdefault(r["metric"], []).append((r["p"], r["threshold"]))
    return {m: [t for _, t in sorted(v)] for m, v in out.items()}


def rfm_scores(feat: DataFrame, thresholds: dict[str, list[float]] | None = None) -> DataFrame:
    """R, F, M scores from 1 to 5 and their sum.

    F and M are 1 plus the number of thresholds strictly below the value; R is
    6 minus that, so recent customers score high.
    """
    t = thresholds or collect_thresholds(rfm_thresholds(feat))
    if not all(t.get(m) for m in RFM_METRICS):
        # No customers: nothing to score.
        t = {m: [] for m in RFM_METRICS}
    r = (F.lit(6) - (F.lit(1) + count_below("recency", t["recency"]))).cast("int")
    f = (F.lit(1) + count_below("frequency", t["frequency"])).cast("int")
    m = (F.lit(1) + count_below("monetary", t["monetary"])).cast("int")
    return (
        feat.withColumn("r", r)
        .withColumn("f", f)
        .withColumn("m", m)
        .withColumn("rfm_score", (F.col("r") + F.col("f") + F.col("m")).cast("int"))
    )


def rfm_segments(feat: DataFrame, bands=CODE_BANDS, thresholds=None) -> DataFrame:
    """Features, scores and the segment named by the score bands."""
    scored = rfm_scores(feat, thresholds)
    return scored.select(
        *FEATURE_COLUMNS, "r", "f", "m", "rfm_score", band_label("rfm_score", bands).alias("segment")
    )


def rfm_segments_documented(feat: DataFrame, thresholds=None) -> DataFrame:
    """Scores with the segment named by the documented bands."""
    scored = rfm_scores(feat, thresholds)
    return scored.select(
        "customer_id", "r", "f", "m", "rfm_score",
        band_label("rfm_score", DOCUMENTED_BANDS).alias("segment"),
    )


def default_as_of(tx: DataFrame):
    """Midnight starting the latest calendar date of the ledger."""
    d = tx.agg(F.max(F.to_date("invoice_ts")).alias("d")).first()["d"]
    return d


def rule_segments(tx: DataFrame, as_of=None) -> DataFrame:
    """First-match segments from recency, frequency and spend thresholds."""
    anchor = ntz_literal(as_of if as_of is not None else default_as_of(tx))
    per = tx.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("_last"),
        F.countDistinct("invoice_no").cast("bigint").alias("frequency"),
        rounded_money_sum("revenue", 2).alias("monetary"),
    )
    rec = F.col("recency_days")
    seg = first_match(
        [
            ((rec <= 30) & (F.col("frequency") >= 10) & (F.col("monetary") >= 1000), "Champion"),
            ((rec <= 60) & (F.col("frequency") >= 5), "Loyal"),
            (rec <= 90, "Potential Loyalist"),
            (rec <= 180, "At Risk"),
        ],
        "Lost",
    )
    return per.select(
        "customer_id",
        elapsed_days_trunc("_last", anchor).alias("recency_days"),
        "frequency",
        "monetary",
    ).withColumn("segment", seg)


def segment_revenue(rfm: DataFrame) -> DataFrame:
    """Customers, mean and total spend, and customer and revenue shares per segment."""
    per = rfm.groupBy("segment").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.avg("monetary").cast("double").alias("avg_revenue"),
        F.sum("monetary").cast("double").alias("total_revenue"),
    )
    everything = Window.partitionBy()  # a handful of segment rows
    return per.select(
        "segment",
        "customers",
        "avg_revenue",
        "total_revenue",
        round_half_up(100.0 * F.col("customers") / F.sum("customers").over(everything), 1).alias("pct_customers"),
        round_half_up(safe_ratio(100.0 * F.col("total_revenue"), F.sum("total_revenue").over(everything)), 1).alias("pct_revenue"),
    )


def segment_profile(rfm: DataFrame, digits: int = 2) -> DataFrame:
    """Size, mean recency, frequency and spend, revenue and revenue share per segment."""
    per = rfm.groupBy("segment").agg(
        F.count("*").cast("bigint").alias("customers"),
        round_half_up(F.avg("recency"), digits).alias("avg_recency"),
        round_half_up(F.avg("frequency"), digits).alias("avg_frequency"),
        round_half_up(F.avg("monetary"), digits).alias("avg_monetary"),
        rounded_money_sum("monetary", digits).alias("total_revenue"),
    )
    everything = Window.partitionBy()
    return per.withColumn(
        "pct_revenue",
        round_half_up(safe_ratio(100.0 * F.col("total_revenue"), F.sum("total_revenue").over(everything)), 1),
    )


def segment_radar(rfm: DataFrame) -> DataFrame:
    """Segment means of recency, frequency and spend, min-max scaled across segments."""
    per = rfm.groupBy("segment").agg(
        F.avg("recency").alias("recency"),
        F.avg("frequency").alias("frequency"),
        F.avg("monetary").alias("monetary"),
    )
    everything = Window.partitionBy()

    def scaled(c: str):
        lo, hi = F.min(c).over(everything), F.max(c).over(everything)
        return F.when(hi == lo, F.lit(None).cast("double")).otherwise(
            (F.col(c) - lo) / (hi - lo)
        ).cast("double").alias(f"{c}_scaled")

    return per.select("segment", scaled("recency"), scaled("frequency"), scaled("monetary"))


# Reference SQL (DuckDB).
THRESHOLDS_CTE = """thr AS (
  SELECT quantile_cont(recency, 0.2) AS r1, quantile_cont(recency, 0.4) AS r2,
         quantile_cont(recency, 0.6) AS r3, quantile_cont(recency, 0.8) AS r4,
         quantile_cont(frequency, 0.2) AS f1, quantile_cont(frequency, 0.4) AS f2,
         quantile_cont(frequency, 0.6) AS f3, quantile_cont(frequency, 0.8) AS f4,
         quantile_cont(monetary, 0.2) AS m1, quantile_cont(monetary, 0.4) AS m2,
         quantile_cont(monetary, 0.6) AS m3, quantile_cont(monetary, 0.8) AS m4
  FROM feat
)"""


def _below(v: str, t: str) -> str:
    return f"CAST(({t} < {v} AND abs({v} - {t}) > 1e-9 * greatest(abs({t}), abs({v}))) AS INT)"


def _score(v: str, prefix: str) -> str:
    return " + ".join(_below(v, f"{prefix}{i}") for i in range(1, 5))


SCORES_CTE = f"""scores AS (
  SELECT feat.*,
         CAST(6 - (1 + {_score('recency', 'r')}) AS INT) AS r,
         CAST(1 + {_score('frequency', 'f')} AS INT) AS f,
         CAST(1 + {_score('monetary', 'm')} AS INT) AS m
  FROM feat, thr
)"""


def _bands_sql(bands) -> str:
    whens = " ".join(f"WHEN rfm_score BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in bands)
    return f"CASE {whens} END"


RFM_CTES = f"{FEATURES_CTES}, {THRESHOLDS_CTE}, {SCORES_CTE}, rfm AS (SELECT *, r + f + m AS rfm_score FROM scores)"

RFM_THRESHOLDS_SQL = f"""WITH {FEATURES_CTES}, {THRESHOLDS_CTE}
SELECT 'recency' AS metric, 0.2 AS p, r1 AS threshold FROM thr UNION ALL SELECT 'recency', 0.4, r2 FROM thr
UNION ALL SELECT 'recency', 0.6, r3 FROM thr UNION ALL SELECT 'recency', 0.8, r4 FROM thr
UNION ALL SELECT 'frequency', 0.2, f1 FROM thr UNION ALL SELECT 'frequency', 0.4, f2 FROM thr
UNION ALL SELECT 'frequency', 0.6, f3 FROM thr UNION ALL SELECT 'frequency', 0.8, f4 FROM thr
UNION ALL SELECT 'monetary', 0.2, m1 FROM thr UNION ALL SELECT 'monetary', 0.4, m2 FROM thr
UNION ALL SELECT 'monetary', 0.6, m3 FROM thr UNION ALL SELECT 'monetary', 0.8, m4 FROM thr"""

RFM_SCORES_SQL = f"""WITH {RFM_CTES}
SELECT customer_id, recency, frequency, monetary, r, f, m, rfm_score FROM rfm"""

SEGMENTS_CTE = f"seg AS (SELECT *, {_bands_sql(CODE_BANDS)} AS segment FROM rfm)"

RFM_SEGMENTS_SQL = f"""WITH {RFM_CTES}, {SEGMENTS_CTE}
SELECT customer_id, last_purchase, first_purchase, frequency, monetary, total_items,
       avg_order_value, recency, customer_lifetime_days, avg_days_between_orders,
       r, f, m, rfm_score, segment FROM seg"""

RFM_SEGMENTS_DOCUMENTED_SQL = f"""WITH {RFM_CTES}
SELECT customer_id, r, f, m, rfm_score, {_bands_sql(DOCUMENTED_BANDS)} AS segment FROM rfm"""

RULE_SEGMENTS_SQL = f"""WITH {CLEAN_LINES_CTE},
anchor AS (SELECT CAST(CAST(max(invoice_ts) AS DATE) AS TIMESTAMP) AS a FROM clean),
per AS (
  SELECT customer_id,
         CAST(trunc((epoch_us((SELECT a FROM anchor)) - epoch_us(max(invoice_ts))) / 86400000000.0) AS BIGINT) AS recency_days,
         count(DISTINCT invoice_no) AS frequency, CAST(round(sum(CAST(revenue AS DECIMAL(38,6))), 2) AS DOUBLE) AS monetary
  FROM clean GROUP BY customer_id
)
SELECT *, CASE
  WHEN recency_days <= 30 AND frequency >= 10 AND monetary >= 1000 THEN 'Champion'
  WHEN recency_days <= 60 AND frequency >= 5 THEN 'Loyal'
  WHEN recency_days <= 90 THEN 'Potential Loyalist'
  WHEN recency_days <= 180 THEN 'At Risk'
  ELSE 'Lost' END AS segment
FROM per"""

SEGMENT_REVENUE_SQL = f"""WITH {RFM_CTES}, {SEGMENTS_CTE},
per AS (SELECT segment, count(*) AS customers, avg(monetary) AS avg_revenue, sum(monetary) AS total_revenue FROM seg GROUP BY segment)
SELECT segment, customers, avg_revenue, total_revenue,
       round(100.0 * customers / sum(customers) OVER (), 1) AS pct_customers,
       round(100.0 * total_revenue / sum(total_revenue) OVER (), 1) AS pct_revenue
FROM per"""

SEGMENT_PROFILE_SQL = f"""WITH {RFM_CTES}, {SEGMENTS_CTE},
per AS (SELECT segment, count(*) AS customers, round(avg(recency), 2) AS avg_recency,
               round(avg(frequency), 2) AS avg_frequency, round(avg(monetary), 2) AS avg_monetary,
               CAST(round(sum(CAST(monetary AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_revenue FROM seg GROUP BY segment)
SELECT *, round(100.0 * total_revenue / sum(total_revenue) OVER (), 1) AS pct_revenue FROM per"""

SEGMENT_RADAR_SQL = f"""WITH {RFM_CTES}, {SEGMENTS_CTE},
per AS (SELECT segment, avg(recency) AS r, avg(frequency) AS f, avg(monetary) AS m FROM seg GROUP BY segment)
SELECT segment,
  CASE WHEN max(r) OVER () = min(r) OVER () THEN NULL ELSE (r - min(r) OVER ()) / (max(r) OVER () - min(r) OVER ()) END AS recency_scaled,
  CASE WHEN max(f) OVER () = min(f) OVER () THEN NULL ELSE (f - min(f) OVER ()) / (max(f) OVER () - min(f) OVER ()) END AS frequency_scaled,
  CASE WHEN max(m) OVER () = min(m) OVER () THEN NULL ELSE (m - min(m) OVER ()) / (max(m) OVER () - min(m) OVER ()) END AS monetary_scaled
FROM per"""
