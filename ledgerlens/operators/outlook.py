"""What to expect of customers: who may leave, by segment and for outreach, and what they will spend."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import finite_or_null, money_sum, month_index, month_start
from ledgerlens.operators.churn import load_churn_model, ordered_split, score
from ledgerlens.operators.features import customer_features, ntz_literal
from ledgerlens.operators.segments import rfm_segments
from ledgerlens.schema import CHURN_FEATURES
from ledgerlens.session import materialize

HIGH_RISK = 0.7
FORECAST_MONTHS = 3
SPEND_FEATURES = ["frequency", "monetary", "recency", "customer_lifetime_days"]


def churn_scores_by_segment(rfm: DataFrame, scores: DataFrame, high_risk: float = HIGH_RISK) -> DataFrame:
    """Customers, mean churn probability and customers above ``high_risk`` for each RFM segment.

    Customers without a score, as those first seen after the churn cutoff, only count among all.
    """
    joined = rfm.select("customer_id", "segment").join(scores.select("customer_id", "churn_probability"), "customer_id", "left")
    return joined.groupBy("segment").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count("churn_probability").cast("bigint").alias("scored_customers"),
        F.avg("churn_probability").alias("mean_probability"),
        F.count_if(F.col("churn_probability") > high_risk).cast("bigint").alias("high_risk_customers"),
    )


def churn_outreach(tx: DataFrame, model_path: str, end_date=None, high_risk: float = HIGH_RISK, agent_from: float = 500.0) -> DataFrame:
    """Score every customer as of ``end_date`` with a saved model and say who should contact them.

    Customers above ``high_risk`` go to an agent if they have spent ``agent_from`` or more, else to
    an automated campaign; the others have a null route. A missing model is an error.
    """
    model = load_churn_model(model_path)
    known = tx if end_date is None else tx.filter(F.col("invoice_ts") < ntz_literal(end_date))
    current = materialize(customer_features(known, end_date))
    rows = current.select("customer_id", *[finite_or_null(c).alias(c) for c in CHURN_FEATURES])
    scored = score(model, rows).join(current.select("customer_id", "monetary"), "customer_id")
    route = F.when(F.col("churn_probability") > high_risk, F.when(F.col("monetary") >= agent_from, "agent").otherwise("automated"))
    return scored.select("customer_id", "monetary", "churn_probability", route.alias("route"))


def customer_value_forecast(tx: DataFrame, churn: DataFrame, cutoff, fraction: float = 0.8) -> DataFrame:
    """Each customer's revenue from ``cutoff`` on, and what a model expected of it from earlier purchases.

    ``churn`` is the churn dataset of the same cutoff; its first customers by id train the model.
    A Poisson regression with a log link fits spend that is often zero and never negative, and
    without a penalty its predictions add up to the revenue of the training customers.
    """
    future = tx.filter(F.col("invoice_ts") >= ntz_literal(cutoff)).groupBy("customer_id").agg(money_sum("revenue").cast("double").alias("later"))
    inputs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in SPEND_FEATURES]
    rows = churn.select("customer_id", *inputs).join(ordered_split(churn, fraction), "customer_id").join(future, "customer_id", "left")
    rows = rows.withColumn("future_revenue", F.coalesce("later", F.lit(0.0))).drop("later")
    rows = materialize(VectorAssembler(inputCols=SPEND_FEATURES, outputCol="features").transform(rows))
    train = rows.filter("split = 'train'")
    result = [F.col(c) for c in ("customer_id", "split", "future_revenue")]
    usual = train.agg(F.avg("future_revenue")).first()[0]
    if not usual:
        return rows.select(*result, F.lit(0.0).alias("predicted_revenue"))
    # Measured in the usual revenue, so that the fit starts near its end.
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="relative", predictionCol="expected", maxIter=100, tol=1e-8)
    fitted = model.fit(train.withColumn("relative", F.col("future_revenue") / usual))
    return fitted.transform(rows).select(*result, (F.col("expected") * usual).alias("predicted_revenue"))


def _months_before(day: dt.date, months: int) -> dt.date:
    at = day.year * 12 + day.month - 1 - months
    return dt.date(at // 12, at % 12 + 1, 1)


def segment_revenue_forecast(tx: DataFrame, lessons: int = 3) -> DataFrame:
    """Monthly revenue of each RFM segment for three months from two origins: the latest month and three months earlier.

    Segments are those at the origin, from earlier lines alone. A segment is expected to earn its
    mean monthly revenue of the three months before, times a share: halfway between 1 and the share of such
    a mean that it went on to earn after up to ``lessons`` earlier origins, as so few lessons mislead if
    taken in full. The later origin has no actual revenue yet.
    """
    span, schema = FORECAST_MONTHS, "origin date, segment string, month date, actual_revenue double, predicted_revenue double"
    first, last = tx.agg(F.min(month_start("invoice_ts")), F.max(month_start("invoice_ts"))).first()
    if last is None:
        return tx.sparkSession.createDataFrame([], schema)
    origins = [o for k in range(lessons + 2) if (o := _months_before(last, span * k)) > first]
    if not origins:
        return tx.sparkSession.createDataFrame([], schema)
    monthly = materialize(tx.groupBy("customer_id", month_start("invoice_ts").alias("month")).agg(money_sum("revenue").alias("revenue")))

    def at(origin: dt.date) -> DataFrame:
        known = tx.filter(F.col("invoice_ts") < ntz_literal(origin))
        named = rfm_segments(materialize(customer_features(known, origin))).select("customer_id", "segment")
        # Months count from the origin: 1 to 3 follow it, 0 to -2 come before.
        near = monthly.withColumn("ahead", month_index("month", F.lit(origin))).filter(F.col("ahead").between(1 - span, span))
        earned = [F.sum(F.when(F.col("ahead") == k, F.col("revenue"))).alias(f"m{k}") for k in range(1, span + 1)]
        before = F.sum(F.when(F.col("ahead") < 1, F.col("revenue"))).alias("before")
        totals = named.join(near, "customer_id", "left").groupBy("segment").agg(before, *earned)
        amounts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in totals.columns[1:]]
        return totals.select(F.lit(origin).alias("origin"), "segment", *amounts)

    segments = materialize(reduce(DataFrame.unionByName, map(at, origins)))
    earlier = Window.partitionBy("segment").orderBy("origin").rowsBetween(-lessons, -1)
    after = sum((F.col(f"m{k}") for k in range(2, span + 1)), F.col("m1"))
    kept = (1 + F.coalesce(F.try_divide(F.sum(after).over(earlier), F.sum("before").over(earlier)), F.lit(1.0))) / 2
    months = F.explode(F.array(*[F.struct(F.lit(k - 1).alias("n"), F.col(f"m{k}").alias("revenue")) for k in range(1, span + 1)]))
    return segments.withColumn("kept", kept).filter(F.col("origin").isin(origins[:2])).select("*", months.alias("m")).select(
        "origin", "segment", F.add_months("origin", F.col("m.n")).alias("month"),
        F.when(F.col("origin") < F.lit(last), F.col("m.revenue")).alias("actual_revenue"),
        (F.col("before") / span * F.col("kept")).alias("predicted_revenue"),
    )
