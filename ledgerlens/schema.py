"""Explicit schemas and fixed column lists of the ledger tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight columns of a ledger line, in export order.
LEDGER_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

LEDGER_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoice_ts", TimestampNTZType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

INVOICE_LINES_SCHEMA = StructType(
    LEDGER_SCHEMA.fields + [StructField("ingest_ts", TimestampNTZType())]
)

LEDGER_TEXT_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

TILL_FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("till_id", StringType()),
        StructField("received_ts", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

CLEAN_COLUMNS = LEDGER_COLUMNS + ["revenue"]

FEATURE_COLUMNS = [
    "customer_id",
    "last_purchase",
    "first_purchase",
    "frequency",
    "monetary",
    "total_items",
    "avg_order_value",
    "recency",
    "customer_lifetime_days",
    "avg_days_between_orders",
]

# The six features used for clustering and the descriptive reports.
PROFILE_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "total_items",
    "customer_lifetime_days",
]

# The seven churn model inputs, in model order.
CHURN_FEATURES = [
    "frequency",
    "monetary",
    "total_items",
    "avg_order_value",
    "recency",
    "customer_lifetime_days",
    "avg_days_between_orders",
]

RFM_METRICS = ["recency", "frequency", "monetary"]
RFM_PROBS = [0.2, 0.4, 0.6, 0.8]
