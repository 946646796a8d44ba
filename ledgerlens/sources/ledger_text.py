"""Branch CSV exports, landed one text line per row.

Each export file starts with a header naming the eight ledger fields. Lines
are parsed with native string functions only: a field is either a quoted
string (inner quotes doubled) or a run of characters without commas and
quotes, and a line is accepted only when its fields rebuild it exactly, which
rejects stray quotes. Field values are then validated and typed; every line
that cannot be parsed, and every line of a file whose header is wrong, goes
to a quarantine table with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import compute_once

# Header names of the export format, in field order.
EXPORT_HEADER = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# One CSV field after a comma; the line is given a leading one, so that no match is
# empty. The possessive quantifiers keep the matcher from recursing on long fields.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
QUANTITY_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
CUSTOMER_PATTERN = r"^[0-9]+(\.0)?\z"

@dataclass
class ParsedText:
    """Typed rows, quarantined lines, and ``checked``: every line with its
    reason (null when accepted), from which both are filtered."""

    rows: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\\r\\z", "")


def _header_names(text: Column) -> Column:
    no_bom = F.regexp_replace(text, "^\\x{FEFF}", "")
    return F.transform(F.split(no_bom, ","), lambda x: F.trim(x))


def _is_header(text: Column) -> Column:
    return F.coalesce(_header_names(text) == F.array(*[F.lit(h) for h in EXPORT_HEADER]), F.lit(False))


def _unquote(field: Column) -> Column:
    """The value of a raw CSV field: quotes removed and doubled quotes undone."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_ledger_text(text: DataFrame) -> ParsedText:
    """Typed ledger rows keyed by (file_name, line_no), plus quarantined lines."""
    lines = text.select("file_name", "line_no", "line").withColumn("_t", _strip_cr(F.col("line")))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", _is_header(F.col("_t")).alias("_header_ok")
    )
    lines = lines.join(headers, on="file_name", how="left").withColumn(
        "_header_ok", F.coalesce("_header_ok", F.lit(False))
    )
    body = lines.filter(~(F.col("_header_ok") & (F.col("line_no") == 1)))
    skipped = F.col("_header_ok") & ((F.trim(F.col("_t")) == "") | _is_header(F.col("_t")))
    body = body.filter(~skipped)

    body = compute_once(body, _raw=F.regexp_extract_all(F.concat(F.lit(","), "_t"), F.lit(FIELD_PATTERN), 1))
    rebuilt = F.concat_ws(",", F.col("_raw")) == F.col("_t")
    body = compute_once(body, _f=F.transform(F.col("_raw"), _unquote))
    f = [F.get(F.col("_f"), i) for i in range(8)]
    customer_digits = F.regexp_replace(f[6], "\\.0\\z", "")
    qty_ok = f[3].rlike(QUANTITY_PATTERN) & f[3].try_cast("bigint").isNotNull()
    date_ok = f[4].rlike(DATE_PATTERN) & F.try_to_timestamp(f[4], F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    price_ok = (f[5] == "") | f[5].rlike(PRICE_PATTERN)
    cust_ok = (f[6] == "") | (f[6].rlike(CUSTOMER_PATTERN) & customer_digits.try_cast("bigint").isNotNull())
    reason = (
        F.when(~F.col("_header_ok"), "invalid_header")
        .when(~F.coalesce(rebuilt, F.lit(False)), "malformed_csv")
        .when(F.size("_raw") != 8, "field_count")
        .when(~F.coalesce(qty_ok, F.lit(False)), "bad_quantity")
        .when(~F.coalesce(date_ok, F.lit(False)), "bad_invoice_date")
        .when(~F.coalesce(price_ok, F.lit(False)), "bad_unit_price")
        .when(~F.coalesce(cust_ok, F.lit(False)), "bad_customer_id")
    )
    checked = body.withColumn("reason", reason)
    quarantine = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good = checked.filter(F.col("reason").isNull())
    # Conversions never raise, so filters that the optimizer moves below the
    # validity check cannot fail on rejected lines.
    rows = good.select(
        "file_name",
        "line_no",
        f[0].alias("invoice_no"),
        f[1].alias("stock_code"),
        F.when(f[2] == "", F.lit(None)).otherwise(f[2]).alias("description"),
        f[3].try_cast("bigint").alias("quantity"),
        F.when(date_ok, F.to_timestamp_ntz(f[4], F.lit("yyyy-MM-dd HH:mm:ss"))).alias("invoice_ts"),
        F.when(f[5] == "", F.lit(None)).otherwise(f[5]).try_cast("double").alias("unit_price"),
        F.when(f[6] == "", F.lit(None)).otherwise(customer_digits).try_cast("bigint").alias("customer_id"),
        f[7].alias("country"),
    )
    return ParsedText(rows, quarantine, checked)
