"""Till feed messages: one JSON payload per invoice line.

Payloads are parsed with Spark's variant functions (``try_parse_json``,
``variant_get``, ``schema_of_variant``), which keep the JSON type of every
value. That makes validation exact: a quantity written as a string, a missing
price or a truncated text is rejected, while extra keys (such as a nested
promotion object) are ignored. A message delivered several times counts once;
its first arrival time is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import compute_once

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

@dataclass
class ParsedFeed:
    """Typed rows, quarantined messages, and ``checked``: every message with
    its reason (null when valid), from which both are filtered."""

    rows: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def _type_of(v: Column, key: str) -> Column:
    """JSON type of a top-level key: null when absent, VOID for a JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _absent_or_null(type_name: Column) -> Column:
    return type_name.isNull() | (type_name == "VOID")


KEYS = ["invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country"]


def check_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``df`` plus ``reason`` (null when valid) and the eight typed values.

    The payload is parsed once per row, and the JSON type of each key is read
    once, however many checks use it.
    """
    parsed = compute_once(df, _v=F.try_parse_json(F.col(payload)))
    v = F.col("_v")
    typed = compute_once(
        parsed,
        _top=F.schema_of_variant(v),
        _ts_text=F.try_variant_get(v, "$.invoice_ts", "string"),
        **{f"_t_{k}": _type_of(v, k) for k in KEYS},
    )
    reason, values = payload_checks(F.col("_v"), F.col("_top"), F.col("_ts_text"), {k: F.col(f"_t_{k}") for k in KEYS})
    out = typed.withColumn("reason", reason)
    for k, c in values.items():
        out = out.withColumn(k, c)
    return out.drop("_v", "_top", "_ts_text", *[f"_t_{k}" for k in KEYS])


def payload_checks(v: Column, top: Column, ts_text: Column, t: dict[str, Column]) -> tuple[Column, dict[str, Column]]:
    """(reason, typed values) from a parsed payload and the JSON type of each key.

    ``reason`` is null for a valid payload.
    """
    reason = (
        F.when(v.isNull(), "invalid_json")
        .when(~top.startswith("OBJECT"), "not_an_object")
        .when(F.coalesce(t["invoice_no"] != "STRING", F.lit(True)), "bad_invoice_no")
        .when(F.coalesce(t["stock_code"] != "STRING", F.lit(True)), "bad_stock_code")
        .when(F.coalesce(t["country"] != "STRING", F.lit(True)), "bad_country")
        .when(~F.coalesce(t["quantity"].isin(INTEGER_TYPES), F.lit(False)), "bad_quantity")
        .when(
            ~F.coalesce(
                (t["invoice_ts"] == "STRING")
                & ts_text.rlike(TS_PATTERN)
                & F.try_to_timestamp(ts_text, F.lit(TS_FORMAT)).isNotNull(),
                F.lit(False),
            ),
            "bad_invoice_ts",
        )
        .when(~F.coalesce(t["unit_price"].rlike(NUMBER_TYPE_PATTERN), F.lit(False)), "bad_unit_price")
        .when(~(_absent_or_null(t["description"]) | (t["description"] == "STRING")), "bad_description")
        .when(~(_absent_or_null(t["customer_id"]) | t["customer_id"].isin(INTEGER_TYPES)), "bad_customer_id")
    )
    values = {
        "invoice_no": F.try_variant_get(v, "$.invoice_no", "string"),
        "stock_code": F.try_variant_get(v, "$.stock_code", "string"),
        "description": F.try_variant_get(v, "$.description", "string"),
        "quantity": F.try_variant_get(v, "$.quantity", "bigint"),
        "invoice_ts": F.when(
            F.coalesce(ts_text.rlike(TS_PATTERN), F.lit(False))
            & F.try_to_timestamp(ts_text, F.lit(TS_FORMAT)).isNotNull(),
            F.to_timestamp_ntz(ts_text, F.lit(TS_FORMAT)),
        ),
        "unit_price": F.try_variant_get(v, "$.unit_price", "double"),
        "customer_id": F.try_variant_get(v, "$.customer_id", "bigint"),
        "country": F.try_variant_get(v, "$.country", "string"),
    }
    return reason, values


def parse_till_feed(feed: DataFrame) -> ParsedFeed:
    """One typed row per valid message id; invalid ids quarantined once.

    Redeliveries are collapsed first (one shuffle on msg_id, with partial
    aggregation), so each payload is parsed once.
    """
    msgs = feed.groupBy("msg_id").agg(
        F.min("received_ts").alias("first_received_ts"),
        F.min("till_id").alias("till_id"),
        F.min("payload").alias("payload"),
    )
    checked = check_payloads(msgs)
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "msg_id", "till_id", "first_received_ts", "payload", "reason"
    )
    good = checked.filter(F.col("reason").isNull())
    rows = good.select(
        "msg_id",
        "till_id",
        "first_received_ts",
        *KEYS,
    )
    return ParsedFeed(rows, quarantine, checked)
