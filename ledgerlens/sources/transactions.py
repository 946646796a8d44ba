"""The clean ledger as files for other tools, and as the SQL table ``transactions``.

Each save writes a folder of its own and then adds a line to a small log; readers follow
the latest line. So a save replaces the earlier files as a whole, also if it stops half-way,
and a table being read is never pulled away.

CSV files keep every value: null is an empty field and empty text a quoted one, numbers are
written in full and times to the microsecond. A field may hold line breaks, so a CSV file is
read by one task; files are cut at a number of rows to keep them small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerlens.schema import CLEAN_COLUMNS, LEDGER_SCHEMA
from ledgerlens.sources.ledger import read_or_empty

# Export names of the clean columns, in order.
EXPORT_NAMES = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country", "Revenue"]
EXPORT_SCHEMA = StructType(
    [StructField(name, field.dataType) for name, field in zip(EXPORT_NAMES, [*LEDGER_SCHEMA.fields, LEDGER_SCHEMA["unit_price"]])]
)
ROWS_PER_FILE = 1_000_000
CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": "\0",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
LOG_SCHEMA = "version bigint, format string, folder string"


def save_transactions(tx: DataFrame, path: str, fmt: str = "csv") -> str:
    """Save clean lines as ``csv`` or ``parquet`` under ``path``, in place of what was saved there; returns the new folder."""
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unsupported format {fmt!r}")
    spark = tx.sparkSession
    folder = f"{path.rstrip('/')}/{fmt}-{uuid.uuid4().hex}"
    writer = tx.select(*CLEAN_COLUMNS).toDF(*EXPORT_NAMES).write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.options(**(CSV if fmt == "csv" else {})).format(fmt).save(folder)
    log = f"{path.rstrip('/')}/log"
    version = (read_or_empty(spark, log, LOG_SCHEMA).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(version, fmt, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    return folder


def load_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The lines last saved under ``path``, with fixed column types. A path without saved lines is an error."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{path.rstrip('/')}/log")
    latest = log.orderBy(F.desc("version")).first()
    reader = spark.read.schema(EXPORT_SCHEMA)
    if latest["format"] == "csv":
        # An empty field stands for null under a name that no text can have, so empty text is not taken for it.
        reader = reader.options(**CSV | {"emptyValue": "", "nullValue": uuid.uuid4().hex, "multiLine": "true", "mode": "FAILFAST"})
    return reader.format(latest["format"]).load(latest["folder"])


def transactions_table(tx: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Save clean lines, load them again and offer them to SQL as ``transactions``; returns that table."""
    save_transactions(tx, path, fmt)
    spark = tx.sparkSession
    load_transactions(spark, path).createOrReplaceTempView("transactions")
    return spark.table("transactions")
