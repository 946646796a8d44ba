"""Report tables behind the dashboard and the exploratory analysis.

Each function returns a small table. The heavy work (line and customer
aggregation, quantiles, histograms) is distributed; windows without a
partition key only ever run over tables bounded by the calendar (days,
months) or by a handful of segments, countries or clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import money_sum, round_half_up, rounded_money_sum, safe_ratio
from ledgerlens.functions.histogram import cap_at_quantile, histogram, histogram_sql, to_long
from ledgerlens.functions.ordering import exact_quantiles, with_positions
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.features import FEATURES_CTES
from ledgerlens.schema import PROFILE_FEATURES
from ledgerlens.session import materialize

# --- ledger-level dashboard figures -------------------------------------------------


def kpi_summary(tx: DataFrame) -> DataFrame:
    """Revenue, customers, orders, mean invoice value and countries.

    The mean over invoices of each invoice's revenue equals total revenue
    divided by the number of distinct invoices, so no second aggregation over
    invoices is needed.
    """
    row = tx.agg(
        money_sum("revenue").alias("_rev"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        F.countDistinct("invoice_no").cast("bigint").alias("orders"),
        F.countDistinct("country").cast("bigint").alias("countries"),
    )
    return row.select(
        F.col("_rev").cast("double").alias("revenue"),
        "customers",
        "orders",
        safe_ratio(F.col("_rev"), F.col("orders")).alias("avg_order_value"),
        "countries",
    )


def top_countries(tx: DataFrame, k: int = 10) -> DataFrame:
    per = tx.groupBy("country").agg(
        money_sum("revenue").cast("double").alias("revenue"),
        F.countDistinct("customer_id").cast("double").alias("customers"),
    )
    long = per.select(
        "country",
        F.explode(
            F.array(
                F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value")),
                F.struct(F.lit("customers").alias("metric"), F.col("customers").alias("value")),
            )
        ).alias("kv"),
    ).select("country", "kv.metric", "kv.value")
    w = Window.partitionBy("metric").orderBy(F.desc("value"), F.asc("country"))
    return (
        long.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("metric", "position", "country", "value")
    )


def country_share(tx: DataFrame) -> DataFrame:
    per = tx.groupBy("country").agg(
        money_sum("revenue").alias("_rev"),
        F.countDistinct("invoice_no").cast("bigint").alias("orders"),
    )
    grand = F.sum("_rev").over(Window.partitionBy())  # one row per country
    return per.select(
        "country",
        F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev").cast("double") * 100.0 / grand.cast("double")).alias("revenue_pct"),
        "orders",
        (F.col("_rev").cast("double") / F.col("orders")).alias("avg_order_value"),
    )


def daily_activity(tx: DataFrame, window: int = 7) -> DataFrame:
    """Every calendar day between the first and last trade, with a moving average."""
    daily = materialize(
        tx.groupBy(F.to_date("invoice_ts").alias("day")).agg(
            F.countDistinct("invoice_no").cast("bigint").alias("_tx"),
            money_sum("revenue").cast("double").alias("_rev"),
        )
    )
    calendar = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    days = calendar.join(daily, on="day", how="left").select(
        "day",
        F.coalesce("_tx", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("_rev", F.lit(0.0)).cast("double").alias("revenue"),
    )
    # One row per calendar day: bounded by the time span, not the data volume.
    trailing = Window.orderBy("day").rowsBetween(-(window - 1), 0)
    return days.withColumn(
        "revenue_ma",
        F.when(F.count("*").over(trailing) == window, F.avg("revenue").over(trailing)).cast("double"),
    )


def monthly_series(tx: DataFrame) -> DataFrame:
    monthly = materialize(
        tx.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("_m")).agg(
            money_sum("revenue").cast("double").alias("_rev")
        )
    )
    months = monthly.agg(
        F.explode(F.sequence(F.min("_m"), F.max("_m"), F.expr("INTERVAL 1 MONTH"))).alias("_m")
    )
    return months.join(monthly, on="_m", how="left").select(
        F.last_day("_m").alias("month_end"), F.coalesce("_rev", F.lit(0.0)).cast("double").alias("revenue")
    )


def top_product_variants(tx: DataFrame, k: int = 20) -> DataFrame:
    per = (
        tx.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            money_sum("revenue").cast("double").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("qty"),
        )
    )
    return per.orderBy(F.desc("revenue"), "stock_code", "description").limit(k)


# --- revenue concentration ------------------------------------------------------------


def pareto_curve(tx: DataFrame) -> DataFrame:
    """Cumulative revenue share against customer share, largest customers first.

    Running sums are exact decimals, so the last row's share is exactly 1.
    """
    per = materialize(tx.groupBy("customer_id").agg(money_sum("revenue").alias("_rev")))
    pos = with_positions(per, [F.desc("_rev"), F.asc("customer_id")], running=["_rev"])
    grand = per.agg(F.sum("_rev")).scalar()
    return pos.select(
        "customer_id",
        F.col("_rev").cast("double").alias("revenue"),
        "position",
        (F.col("running__rev").cast("double") / grand.cast("double")).alias("cum_revenue_share"),
        (F.col("position") / F.col("group_size")).cast("double").alias("customer_share"),
    )


def pareto_threshold(tx: DataFrame, share: float = 0.8) -> DataFrame:
    curve = pareto_curve(tx)
    return curve.filter(F.col("cum_revenue_share") >= share).agg(
        F.lit(float(share)).alias("revenue_share"),
        F.min("position").cast("bigint").alias("position"),
        F.min_by("customer_share", "position").alias("customer_share"),
    )


def pareto_split(tx: DataFrame, top: float = 0.2) -> DataFrame:
    per = materialize(tx.groupBy("customer_id").agg(money_sum("revenue").alias("_rev")))
    pos = with_positions(per, [F.desc("_rev"), F.asc("customer_id")])
    cut = F.floor(F.lit(float(top)) * F.col("group_size"))
    grouped = pos.groupBy(F.when(F.col("position") <= cut, "top").otherwise("rest").alias("group_name")).agg(
        F.count("*").cast("bigint").alias("customers"), F.sum("_rev").alias("_sum")
    )
    grand = per.agg(F.sum("_rev")).scalar()
    return grouped.select(
        "group_name",
        "customers",
        F.col("_sum").cast("double").alias("revenue"),
        (F.col("_sum").cast("double") * 100.0 / grand.cast("double")).alias("revenue_pct"),
    )


# --- distributions --------------------------------------------------------------------

LINE_CAPS = {"revenue": 500.0, "quantity": 100.0, "unit_price": 50.0}


def line_histograms(tx: DataFrame, caps: dict | None = None, bins: int = 80) -> DataFrame:
    caps = caps or LINE_CAPS
    long = to_long(tx, list(caps), name="metric")
    capped = long.withColumn(
        "value",
        F.least(
            F.col("value"),
            F.element_at(F.create_map(*[x for m, c in caps.items() for x in (F.lit(m), F.lit(float(c)))]), F.col("metric")),
        ),
    )
    return histogram(capped, ["metric"], bins)


def feature_histograms(feat: DataFrame, features: Sequence[str] = PROFILE_FEATURES, bins: int = 50) -> DataFrame:
    long = to_long(feat, features)
    medians = exact_quantiles(long, ["value"], [0.5], group_by=["feature"]).select(
        "feature", F.col("value").alias("median")
    )
    hist = histogram(cap_at_quantile(long, ["feature"], 0.95), ["feature"], bins)
    return hist.join(medians, on="feature").select("feature", "bin", "bin_lo", "bin_hi", "count", "median")


def _moments(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    return long.groupBy(*keys).agg(
        F.count("*").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _summary(long: DataFrame, quartiles: DataFrame) -> DataFrame:
    wide = quartiles.groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    def r(c: str):
        return round_half_up(c, 2).alias(c)

    return _moments(long, ["feature"]).join(wide, on="feature").select(
        "feature", "count", r("mean"), r("std"), r("min"), r("p25"), r("p50"), r("p75"), r("max")
    )


def feature_summary(feat: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    long = to_long(feat, features)
    q = exact_quantiles(long, ["value"], [0.25, 0.5, 0.75], group_by=["feature"]).select("feature", "p", "value")
    return _summary(long, q)


def approx_feature_summary(
    feat: DataFrame, features: Sequence[str] = PROFILE_FEATURES, accuracy: int = 10_000
) -> DataFrame:
    """As :func:`feature_summary`, with quartiles from ``percentile_approx``.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``; the
    quartiles are observed values and never decrease.
    """
    long = to_long(feat, features)
    q = long.groupBy("feature").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    q = q.select("feature", F.posexplode("_q").alias("_i", "value")).select(
        "feature",
        F.element_at(F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_i") + 1).alias("p"),
        "value",
    )
    return _summary(long, q)


def feature_correlation(feat: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Pearson correlations for every ordered pair; null for a constant feature."""
    feats = list(features)
    aggs = [F.stddev_samp(F.col(f).cast("double")).alias(f"_sd_{i}") for i, f in enumerate(feats)]
    for i in range(len(feats)):
        for j in range(i + 1, len(feats)):
            aggs.append(F.covar_samp(F.col(feats[i]).cast("double"), F.col(feats[j]).cast("double")).alias(f"_cv_{i}_{j}"))
    row = feat.agg(*aggs)
    cells = []
    for i, x in enumerate(feats):
        for j, y in enumerate(feats):
            if i == j:
                corr = F.when(F.col(f"_sd_{i}") > 0, F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                corr = F.try_divide(F.col(f"_cv_{a}_{b}"), F.col(f"_sd_{a}") * F.col(f"_sd_{b}"))
                corr = F.when((F.col(f"_sd_{a}") > 0) & (F.col(f"_sd_{b}") > 0), corr)
            cells.append(F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), corr.cast("double").alias("corr")))
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


# --- churn reports ----------------------------------------------------------------------


def _status(churn_col: str = "churn"):
    return F.when(F.col(churn_col) == 1, "Inactive").otherwise("Active")


def churn_summary(churn: DataFrame) -> DataFrame:
    rate = churn.agg(F.avg(F.col("churn").cast("double"))).scalar()
    return churn.groupBy(_status().alias("status")).agg(
        F.count("*").cast("bigint").alias("customers")
    ).withColumn("churn_rate", rate.cast("double"))


def churn_histograms(churn: DataFrame, bins: int = 40) -> DataFrame:
    long = to_long(churn.withColumn("status", _status()), ["recency", "frequency", "monetary"], group_by=["status"])
    capped = cap_at_quantile(long, ["status", "feature"], 0.95)
    return histogram(capped, ["feature", "status"], bins)


def churn_histograms_global_cap(churn: DataFrame, bins: int = 40) -> DataFrame:
    """Recency, frequency and spend by churn status on shared bins.

    Each feature is capped at its 95th percentile over all customers, and the
    bins span the capped values of all customers, so the active and inactive
    histograms of a feature can be overlaid bin by bin.
    """
    long = to_long(churn.withColumn("status", _status()), ["recency", "frequency", "monetary"], group_by=["status"])
    capped = cap_at_quantile(long, ["feature"], 0.95)
    return histogram(capped, ["feature", "status"], bins, edge_keys=["feature"])


def churn_profile(churn: DataFrame) -> DataFrame:
    return churn.groupBy(F.col("churn").cast("int").alias("churn")).agg(
        F.count("*").cast("bigint").alias("customers"),
        F.avg("recency").cast("double").alias("avg_recency"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.avg("monetary").cast("double").alias("avg_monetary"),
        F.avg("customer_lifetime_days").cast("double").alias("avg_lifetime_days"),
    )


# --- cluster reports --------------------------------------------------------------------


def cluster_profile(clusters: DataFrame, digits: int = 2) -> DataFrame:
    per = clusters.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count("*").cast("bigint").alias("customers"),
        round_half_up(F.avg("recency"), digits).alias("avg_recency"),
        round_half_up(F.avg("frequency"), digits).alias("avg_frequency"),
        round_half_up(F.avg("monetary"), digits).alias("avg_monetary"),
        round_half_up(F.avg("avg_order_value"), digits).alias("avg_aov"),
        rounded_money_sum("monetary", digits).alias("total_revenue"),
    )
    everything = Window.partitionBy()  # k rows
    return per.select(
        "*",
        round_half_up(100.0 * F.col("customers") / F.sum("customers").over(everything), 1).alias("pct_customers"),
        round_half_up(safe_ratio(100.0 * F.col("total_revenue"), F.sum("total_revenue").over(everything)), 1).alias("pct_revenue"),
    )


def cluster_boxplot(clusters: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    long = to_long(clusters.withColumn("cluster", F.col("cluster").cast("int")), features, group_by=["cluster"])
    capped = cap_at_quantile(long, ["cluster", "feature"], 0.95)
    q = exact_quantiles(capped, ["value"], [0.25, 0.5, 0.75], group_by=["cluster", "feature"])
    wide = q.groupBy("cluster", "feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    ends = capped.groupBy("cluster", "feature").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return ends.join(wide, on=["cluster", "feature"]).select("cluster", "feature", "min", "q1", "median", "q3", "max")


def cluster_histograms(clusters: DataFrame, features: Sequence[str] = PROFILE_FEATURES, bins: int = 40) -> DataFrame:
    long = to_long(clusters.withColumn("cluster", F.col("cluster").cast("int")), features, group_by=["cluster"])
    capped = cap_at_quantile(long, ["cluster", "feature"], 0.95)
    return histogram(capped, ["cluster", "feature"], bins)


# --- reference SQL (DuckDB) -------------------------------------------------------------
_M = "CAST(revenue AS DECIMAL(38,6))"

KPI_SUMMARY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(sum({_M}) AS DOUBLE) AS revenue, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS orders,
       CAST(sum({_M}) AS DOUBLE) / count(DISTINCT invoice_no) AS avg_order_value,
       count(DISTINCT country) AS countries
FROM clean"""

TOP_COUNTRIES_SQL = f"""WITH {CLEAN_LINES_CTE},
per AS (SELECT country, CAST(sum({_M}) AS DOUBLE) AS revenue, CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers
        FROM clean GROUP BY country),
long AS (SELECT 'revenue' AS metric, country, revenue AS value FROM per
         UNION ALL SELECT 'customers', country, customers FROM per),
r AS (SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, country) AS INT) AS position,
             country, value FROM long)
SELECT * FROM r WHERE position <= 10"""

COUNTRY_SHARE_SQL = f"""WITH {CLEAN_LINES_CTE},
per AS (SELECT country, sum({_M}) AS rev, count(DISTINCT invoice_no) AS orders FROM clean GROUP BY country)
SELECT country, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) * 100.0 / CAST((SELECT sum({_M}) FROM clean) AS DOUBLE) AS revenue_pct,
       orders, CAST(rev AS DOUBLE) / orders AS avg_order_value
FROM per"""

DAILY_ACTIVITY_SQL = f"""WITH {CLEAN_LINES_CTE},
daily AS (SELECT CAST(invoice_ts AS DATE) AS day, count(DISTINCT invoice_no) AS tx, CAST(sum({_M}) AS DOUBLE) AS rev
          FROM clean GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(CAST(invoice_ts AS DATE)), max(CAST(invoice_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM clean),
d AS (SELECT cal.day, coalesce(tx, 0) AS transactions, coalesce(rev, 0.0) AS revenue FROM cal LEFT JOIN daily USING (day))
SELECT day, transactions, revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS revenue_ma
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

MONTHLY_SERIES_SQL = f"""WITH {CLEAN_LINES_CTE},
m AS (SELECT date_trunc('month', invoice_ts) AS m, CAST(sum({_M}) AS DOUBLE) AS rev FROM clean GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(date_trunc('month', invoice_ts)), max(date_trunc('month', invoice_ts)), INTERVAL 1 MONTH)) AS m FROM clean)
SELECT last_day(cal.m) AS month_end, coalesce(rev, 0.0) AS revenue FROM cal LEFT JOIN m USING (m)"""

TOP_PRODUCT_VARIANTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT stock_code, description, CAST(sum({_M}) AS DOUBLE) AS revenue, CAST(sum(quantity) AS BIGINT) AS qty
FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code, description ORDER BY revenue DESC, stock_code, description LIMIT 20"""

_CURVE_CTE = f"""per AS (SELECT customer_id, sum({_M}) AS rev FROM clean GROUP BY customer_id),
curve AS (
  SELECT customer_id, CAST(rev AS DOUBLE) AS revenue,
         row_number() OVER (ORDER BY rev DESC, customer_id) AS position,
         CAST(sum(rev) OVER (ORDER BY rev DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              / (SELECT sum(rev) FROM per) AS DOUBLE) AS cum_revenue_share,
         row_number() OVER (ORDER BY rev DESC, customer_id) / (SELECT count(*) FROM per) AS customer_share,
         rev
  FROM per
)"""

PARETO_CURVE_SQL = f"""WITH {CLEAN_LINES_CTE}, {_CURVE_CTE}
SELECT customer_id, revenue, position, cum_revenue_share, customer_share FROM curve"""

PARETO_THRESHOLD_SQL = f"""WITH {CLEAN_LINES_CTE}, {_CURVE_CTE}
SELECT 0.8 AS revenue_share, min(position) AS position, arg_min(customer_share, position) AS customer_share
FROM curve WHERE cum_revenue_share >= 0.8"""

PARETO_SPLIT_SQL = f"""WITH {CLEAN_LINES_CTE}, {_CURVE_CTE}
SELECT CASE WHEN position <= floor(0.2 * (SELECT count(*) FROM per)) THEN 'top' ELSE 'rest' END AS group_name,
       count(*) AS customers, CAST(sum(rev) AS DOUBLE) AS revenue,
       CAST(sum(rev) AS DOUBLE) * 100.0 / CAST((SELECT sum(rev) FROM per) AS DOUBLE) AS revenue_pct
FROM curve GROUP BY 1"""

LINE_HISTOGRAMS_SQL = f"""WITH {CLEAN_LINES_CTE},
long AS (SELECT 'revenue' AS metric, least(revenue, 500.0) AS value FROM clean
         UNION ALL SELECT 'quantity', least(CAST(quantity AS DOUBLE), 100.0) FROM clean
         UNION ALL SELECT 'unit_price', least(unit_price, 50.0) FROM clean)
{histogram_sql('long', ['metric'], 80)}"""

_FEATURE_LONG = "flong AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM feat" for f in PROFILE_FEATURES
) + ")"

FEATURE_HISTOGRAMS_SQL = f"""WITH {FEATURES_CTES}, {_FEATURE_LONG},
caps AS (SELECT feature, quantile_cont(value, 0.95) AS cap, quantile_cont(value, 0.5) AS median FROM flong GROUP BY feature),
capped AS (SELECT flong.feature, least(value, cap) AS value FROM flong JOIN caps USING (feature)),
hist AS ({histogram_sql('capped', ['feature'], 50).lstrip().lstrip(',').replace('h_stats AS', 'WITH h_stats AS', 1)})
SELECT hist.*, caps.median FROM hist JOIN caps USING (feature)"""

FEATURE_SUMMARY_SQL = f"""WITH {FEATURES_CTES}, {_FEATURE_LONG}
SELECT feature, count(*) AS count, round(avg(value), 2) AS mean, round(stddev_samp(value), 2) AS std,
       round(min(value), 2) AS min, round(quantile_cont(value, 0.25), 2) AS p25,
       round(quantile_cont(value, 0.5), 2) AS p50, round(quantile_cont(value, 0.75), 2) AS p75,
       round(max(value), 2) AS max
FROM flong GROUP BY feature"""

FEATURE_CORRELATION_SQL = f"""WITH {FEATURES_CTES}
""" + " UNION ALL ".join(
    f"SELECT '{x}' AS feature_x, '{y}' AS feature_y, "
    + (
        f"CASE WHEN stddev_samp({x}) > 0 THEN 1.0 END AS corr FROM feat"
        if x == y
        else f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN corr({x}, {y}) END AS corr FROM feat"
    )
    for x in PROFILE_FEATURES
    for y in PROFILE_FEATURES
)
