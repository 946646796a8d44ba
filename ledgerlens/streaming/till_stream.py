"""Structured Streaming over the till feed.

The feed is read from a landing folder of Parquet files carrying
(msg_id, till_id, received_ts, payload). Files may land in any order, and a
message may be delivered again at any later time; every message counts once, on
its trading day.

Each job appends the sale lines of a micro-batch to a clean table partitioned by
trade month. A message delivered again has the same payload and so the same trade
month: an anti-join on msg_id with the months that the batch touches drops it, and
no state has to be kept for every message ever seen. Messages that can't be parsed
go to a quarantine table with a reason, once each.

:func:`stream_daily_revenue` and :func:`stream_customer_totals` also write partial
totals of each batch's new lines, tagged with the batch id. Readers fold them;
late messages simply add partials to an earlier day. A batch that is replayed
after a failure finds the same new lines (lines of its own id don't count as
known), appends only those missing from the clean table, and writes the same
partials again, which readers collapse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MONEY_TYPE, elapsed_days_floor, finite_or_null, month_key
from ledgerlens.operators.churn import load_churn_model, score
from ledgerlens.operators.cleaning import line_is_sale
from ledgerlens.operators.features import customer_features
from ledgerlens.schema import CHURN_FEATURES, LEDGER_COLUMNS, TILL_FEED_SCHEMA
from ledgerlens.session import materialize
from ledgerlens.sources.ledger import read_or_empty
from ledgerlens.sources.till_feed import KEYS, check_payloads

CLEAN_COLUMNS = ["msg_id", *LEDGER_COLUMNS, "revenue"]
CLEAN_SCHEMA = (
    "msg_id bigint, invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string, revenue double, "
    "batch_id bigint, trade_month string"
)
QUARANTINE_COLUMNS = ["msg_id", "till_id", "received_ts", "payload", "reason"]
QUARANTINE_SCHEMA = "msg_id bigint, till_id string, received_ts timestamp_ntz, payload string, reason string"


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TILL_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def clean_sales(checked: DataFrame) -> DataFrame:
    valid = checked.filter(F.col("reason").isNull()).filter(line_is_sale())
    return valid.select(
        "msg_id", *LEDGER_COLUMNS, (F.col("quantity") * F.col("unit_price")).cast("double").alias("revenue")
    )


def write_batch(
    batch: DataFrame, batch_id: int, out_root: str, on_new: Callable[[DataFrame], None] | None = None
) -> None:
    """Append a batch's new sale lines and new invalid messages to the tables under ``out_root``.

    ``on_new`` gets the new sale lines first; it gets the same ones if the batch is replayed.
    """
    spark = batch.sparkSession
    messages = batch.select("msg_id", "till_id", "received_ts", "payload").dropDuplicates(["msg_id"])
    checked = check_payloads(messages).select(*QUARANTINE_COLUMNS, *KEYS).persist()
    try:
        sales = clean_sales(checked).withColumn("trade_month", month_key("invoice_ts"))
        months = [r["trade_month"] for r in sales.select("trade_month").distinct().collect()]
        if months:
            clean = read_or_empty(spark, f"{out_root}/clean", CLEAN_SCHEMA).filter(F.col("trade_month").isin(months))
            new = sales.join(clean.filter(F.col("batch_id") != batch_id).select("msg_id"), "msg_id", "left_anti")
            if on_new is not None:
                on_new(new)
            missing = new.join(clean.filter(F.col("batch_id") == batch_id).select("msg_id"), "msg_id", "left_anti")
            rows = missing.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "trade_month")
            rows.write.mode("append").partitionBy("trade_month").parquet(f"{out_root}/clean")
        known = read_or_empty(spark, f"{out_root}/quarantine", QUARANTINE_SCHEMA).select("msg_id")
        invalid = checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        invalid.join(known, "msg_id", "left_anti").write.mode("append").parquet(f"{out_root}/quarantine")
    finally:
        checked.unpersist()


def _run(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    max_files_per_trigger: int | None,
    partials: Callable[[DataFrame], DataFrame] | None = None,
    on_partials: Callable[[int], None] | None = None,
) -> None:
    """Work through everything landed since the last run with the same ``out_root``.

    ``on_partials`` is called with the batch id after the partials of a batch are written.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write_partials(new: DataFrame) -> None:
            tagged = partials(new).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            tagged.write.mode("append").parquet(f"{out_root}/partials")
            if on_partials is not None:
                on_partials(batch_id)

        write_batch(batch, batch_id, out_root, write_partials if partials else None)

    query = (
        read_feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_feed_clean(
    spark: SparkSession, landing_dir: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the cleaning stream over everything landed so far; returns the clean table.

    Calling it again with the same ``out_root`` resumes from the saved
    progress and only processes newly landed files.
    """
    _run(spark, landing_dir, out_root, max_files_per_trigger)
    return read_or_empty(spark, f"{out_root}/clean", CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def stream_daily_revenue(
    spark: SparkSession, landing_dir: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily invoices, lines, customers and revenue of the clean feed."""

    def partials(new: DataFrame) -> DataFrame:
        return new.groupBy(F.to_date("invoice_ts").alias("day"), "invoice_no", "customer_id").agg(
            F.count("*").alias("lines"), F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("revenue")
        )

    _run(spark, landing_dir, out_root, max_files_per_trigger, partials)
    schema = f"day date, invoice_no string, customer_id bigint, lines bigint, revenue {MONEY_TYPE}, batch_id bigint"
    return read_or_empty(spark, f"{out_root}/partials", schema).distinct().groupBy("day").agg(
        F.countDistinct("invoice_no").cast("bigint").alias("invoices"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def stream_customer_totals(
    spark: SparkSession, landing_dir: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-customer invoices, spend, units and first and last purchase times."""

    def partials(new: DataFrame) -> DataFrame:
        return new.groupBy("customer_id", "invoice_no").agg(
            F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )

    _run(spark, landing_dir, out_root, max_files_per_trigger, partials)
    schema = (
        f"customer_id bigint, invoice_no string, revenue {MONEY_TYPE}, quantity bigint, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz, batch_id bigint"
    )
    return read_or_empty(spark, f"{out_root}/partials", schema).distinct().groupBy("customer_id").agg(
        F.countDistinct("invoice_no").cast("bigint").alias("frequency"),
        F.sum("revenue").cast("double").alias("monetary"),
        F.sum("quantity").cast("bigint").alias("total_items"),
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
    )


ORDER_SCHEMA = f"customer_id bigint, invoice_no string, invoice_ts timestamp_ntz, revenue {MONEY_TYPE}, quantity bigint, last_ts timestamp_ntz"
STATE_SCHEMA = (
    "customer_id bigint, last_purchase timestamp_ntz, first_purchase timestamp_ntz, frequency bigint, monetary double, "
    "total_items bigint, avg_order_value double, customer_lifetime_days bigint, avg_days_between_orders double, batch_id bigint"
)


def _as_orders(lines: DataFrame) -> DataFrame:
    """Lines added up to one row per order, which again serves as a line."""
    return lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.sum(F.col("revenue").cast(MONEY_TYPE)).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.max("invoice_ts").alias("last_ts"),
    )


def stream_churn_scores(
    spark: SparkSession, landing_dir: str, out_root: str, history: DataFrame, model_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the churn probability of customers who buy at the tills current.

    ``history`` holds the clean lines from before the feed, the same in every run with one
    ``out_root``. Each batch renews the purchase features of the customers it touches, from
    their earlier orders and all messages so far, and leaves the others alone. Recency depends
    on today's end of the ledger, so it and the saved model are applied on reading, to everyone.
    A missing model is an error before anything is read.
    """
    model = load_churn_model(model_path)
    past = materialize(_as_orders(history))

    def arrived() -> DataFrame:
        return read_or_empty(spark, f"{out_root}/partials", f"{ORDER_SCHEMA}, batch_id bigint").distinct()

    def renew(batch_id: int) -> None:
        partials = arrived()
        touched = partials.filter(F.col("batch_id") == batch_id).select("customer_id").distinct()
        orders = past.unionByName(partials.drop("batch_id")).join(touched, "customer_id", "left_semi")
        states = customer_features(orders, end_date=F.lit(None).cast("timestamp_ntz")).drop("recency")
        states.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out_root}/states")

    _run(spark, landing_dir, out_root, max_files_per_trigger, _as_orders, renew)
    states = read_or_empty(spark, f"{out_root}/states", STATE_SCHEMA)
    latest = F.max_by(F.struct(*states.columns[1:-1]), "batch_id").alias("state")
    current = states.groupBy("customer_id").agg(latest).select("customer_id", "state.*")
    end = past.select("last_ts").union(arrived().select("last_ts")).agg(F.max("last_ts").alias("end"))
    tomorrow = F.col("end") + F.expr("interval 1 day")
    current = current.join(F.broadcast(end)).withColumn("recency", elapsed_days_floor("last_purchase", tomorrow))
    scored = score(model, current.select("customer_id", *[finite_or_null(c).alias(c) for c in CHURN_FEATURES]))
    return current.select("customer_id", "last_purchase", "frequency", "monetary", "recency").join(
        scored.select("customer_id", "churn_probability"), "customer_id")
