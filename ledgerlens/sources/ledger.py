"""Reading and writing ledger tables.

Tables are read with explicit schemas so that types never depend on inference,
and column projection and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.schema import (
    INVOICE_LINES_SCHEMA,
    LEDGER_COLUMNS,
    LEDGER_TEXT_SCHEMA,
    TILL_FEED_SCHEMA,
)

_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "ledger_text": LEDGER_TEXT_SCHEMA,
    "till_feed": TILL_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the landed tables (``invoice_lines``, ``ledger_text``,
    ``till_feed``) with its declared schema."""
    schema = _SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that a job fills over time: no rows while its folder is missing.

    Every other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Name the ledger for SQL users: ``invoice_lines`` as landed, ``transactions`` cleaned."""
    raw = read_invoice_lines(spark, data_dir)
    raw.createOrReplaceTempView("invoice_lines")
    clean_transactions(raw).createOrReplaceTempView("transactions")


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a raw ledger from a Parquet folder or from headed CSV files.

    CSV files must carry the eight export columns (InvoiceNo, StockCode,
    Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country). Header
    names are trimmed, and CustomerID values such as ``12345.0`` are read through
    a decimal. For raw branch exports with dirt in them use
    :func:`ledgerlens.sources.ledger_text.parse_ledger_text` instead.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select(*LEDGER_COLUMNS)
    if fmt != "csv":
        raise ValueError(f"unsupported ledger format {fmt!r}")
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    raw = raw.toDF(*[c.strip().lstrip("\ufeff").strip() for c in raw.columns])
    return raw.select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").cast("bigint").alias("quantity"),
        F.to_timestamp_ntz(F.col("InvoiceDate"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("invoice_ts"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        F.col("CustomerID").cast("decimal(20,1)").cast("bigint").alias("customer_id"),
        F.col("Country").alias("country"),
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a result table to a new folder; returns the path.

    Paths are expected to be fresh (see :func:`ledgerlens.session.new_work_dir`);
    the write fails rather than replacing an existing folder.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)
    return path
