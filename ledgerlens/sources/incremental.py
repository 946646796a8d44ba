"""Nightly loads into a clean ledger table and a customer feature table.

Lines land in loads, one per calendar date of ``ingest_ts``. Each load adds
the lines that pass the cleaning rules and are not yet in the table, so
repeated, late and redelivered lines are stored once, tagged with the date of
the first load that carried them.

Layout under the table root:

* ``lines/`` - the clean table, partitioned by trade month. A line's repeats
  share its trade time, so checking a load against the table only reads the
  trade months that the load touches.
* ``loads_log/`` - one row per completed load date. It is appended after the
  lines of a load were written, and a load is idempotent (lines already in
  the table are skipped), so a stop at any point followed by a restart ends
  with the same table and no load applied twice or skipped.
* ``features/`` - versions of the customer feature table, each in a fresh
  folder, and ``features/versions_log`` naming the current one.

When several loads are pending they can be applied in one commit; each line
still gets the earliest load date among them, which is what applying them one
by one would give.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import elapsed_days_floor
from ledgerlens.operators.cleaning import line_is_sale
from ledgerlens.operators.features import customer_features, ntz_literal
from ledgerlens.schema import FEATURE_COLUMNS, LEDGER_COLUMNS
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.ledger import read_or_empty

CLEAN_WITH_LOAD = LEDGER_COLUMNS + ["revenue", "load_date"]
LINES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz, "
    "unit_price double, customer_id bigint, country string, revenue double, load_date date, trade_month string"
)
LOADS_SCHEMA = "load_date date, committed_at timestamp"
VERSIONS_SCHEMA = "version long, path string, through_load date"


class IncrementalLedger:
    """A clean ledger table fed by nightly loads, restartable after a stop."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/lines"
        self.loads_path = f"{self.root}/loads_log"

    # -- state -------------------------------------------------------------------------
    def completed_loads(self) -> set[dt.date]:
        log = read_or_empty(self.spark, self.loads_path, LOADS_SCHEMA)
        return {r["load_date"] for r in log.select("load_date").distinct().collect()}

    def table(self) -> DataFrame:
        return read_or_empty(self.spark, self.lines_path, LINES_SCHEMA).select(*CLEAN_WITH_LOAD)

    @staticmethod
    def load_dates(raw: DataFrame) -> list[dt.date]:
        """Distinct ingest dates, oldest first (one row per calendar day)."""
        rows = raw.select(F.to_date("ingest_ts").alias("d")).distinct().orderBy("d").collect()
        return [r["d"] for r in rows]

    def pending_loads(self, raw: DataFrame) -> list[dt.date]:
        done = self.completed_loads()
        return [d for d in self.load_dates(raw) if d not in done]

    # -- one commit ----------------------------------------------------------------------
    def apply(self, raw: DataFrame, dates: Iterable[dt.date]) -> None:
        """Append the new clean lines of the given loads, then log the loads."""
        dates = sorted(set(dates))
        if dates:
            self.write_lines(raw, dates)
            self.log_loads(dates)

    def lines_of(self, dates: Iterable[dt.date]) -> DataFrame:
        """The table's lines that came with the given loads, whichever run wrote them."""
        return self.table().filter(F.col("load_date").isin(list(dates)))

    def write_lines(self, raw: DataFrame, dates: list[dt.date]) -> None:
        """Append the clean lines of the given loads that the table doesn't hold yet."""
        landed = F.col("ingest_ts")
        since, until = ntz_literal(dates[0]), ntz_literal(dates[-1] + dt.timedelta(days=1))
        month = F.date_format("invoice_ts", "yyyy-MM").alias("trade_month")
        batch = (
            raw.filter((landed >= since) & (landed < until))
            .filter(F.to_date("ingest_ts").isin(dates))
            .filter(line_is_sale())
            .select(*LEDGER_COLUMNS, F.to_date("ingest_ts").alias("load_date"), F.lit(False).alias("known"))
        )
        existing = read_or_empty(self.spark, self.lines_path, LINES_SCHEMA)
        months = [r["trade_month"] for r in batch.select(month).distinct().collect()]
        current = existing.filter(F.col("trade_month").isin(months)).select(*LEDGER_COLUMNS, "load_date", F.lit(True).alias("known"))
        # Repeats in the loads and in the table are found in one shuffle. It keeps the lines of an
        # invoice together, also in the files, so that they can be rolled up where they are read.
        batch = (
            batch.unionByName(current)
            .repartition("customer_id", "invoice_no")
            .groupBy(*LEDGER_COLUMNS)
            .agg(F.min("load_date").alias("load_date"), F.max("known").alias("known"))
            .filter("not known")
            .select("*", (F.col("quantity") * F.col("unit_price")).cast("double").alias("revenue"), month)
        )
        checkpoint_root(self.spark)
        added = batch.select(*CLEAN_WITH_LOAD, "trade_month").checkpoint(eager=True)
        added.write.mode("append").partitionBy("trade_month").parquet(self.lines_path)

    def log_loads(self, dates: list[dt.date]) -> None:
        log = self.spark.createDataFrame([(d, dt.datetime.now()) for d in dates], LOADS_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self.loads_path)

    def run(self, raw: DataFrame, loads_per_commit: int = 1, on_commit=None) -> DataFrame:
        """Apply every pending load, oldest first; returns the whole table."""
        pending = self.pending_loads(raw)
        for i in range(0, len(pending), max(1, loads_per_commit)):
            chunk = pending[i : i + loads_per_commit]
            self.apply(raw, chunk)
            if on_commit is not None:
                on_commit(chunk)
        return self.table()


class FeatureTable:
    """Customer features kept current by merging the customers of each load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/") + "/features"
        self.versions_path = f"{self.root}/versions_log"

    def current_path(self) -> str | None:
        log = read_or_empty(self.spark, self.versions_path, VERSIONS_SCHEMA)
        row = log.orderBy(F.desc("version")).first()
        return row["path"] if row else None

    def merged_through(self) -> dt.date | None:
        """The latest load date whose lines are merged into the current version."""
        log = read_or_empty(self.spark, self.versions_path, VERSIONS_SCHEMA)
        row = log.orderBy(F.desc("version")).first()
        return row["through_load"] if row else None

    def current_version(self) -> int:
        log = read_or_empty(self.spark, self.versions_path, VERSIONS_SCHEMA)
        return int(log.agg(F.max("version")).first()[0] or 0)

    def table(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path).select(*FEATURE_COLUMNS) if path else None

    def merge(self, clean: DataFrame, added: DataFrame, through_load: dt.date) -> None:
        """Replace the rows of customers with new lines; refresh every recency.

        The touched customers' features are recomputed from their full clean
        history (a semi-join of their orders), all other rows are carried over,
        and recency is measured from the latest clean line so far plus a day.
        """
        latest = clean.agg(F.max("invoice_ts")).first()[0]
        if latest is None:
            return
        end = ntz_literal(latest + dt.timedelta(days=1))
        touched = added.select("customer_id").distinct()
        fresh = customer_features(clean, end_date=end, customers=touched)
        old = self.table()
        merged = fresh if old is None else old.join(touched, on="customer_id", how="left_anti").unionByName(fresh)
        merged = merged.withColumn("recency", elapsed_days_floor("last_purchase", end))
        version = self.current_version() + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        merged.select(*FEATURE_COLUMNS).write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame(
            [(version, path, through_load)], VERSIONS_SCHEMA
        ).coalesce(1).write.mode(
            "append"
        ).parquet(self.versions_path)


def incremental_load(spark: SparkSession, raw: DataFrame, root: str, loads_per_commit: int = 1) -> DataFrame:
    """Load ``raw`` (invoice lines with ingest_ts) into the clean table at ``root``."""
    return IncrementalLedger(spark, root).run(raw, loads_per_commit).drop("trade_month")


def incremental_features(spark: SparkSession, raw: DataFrame, root: str, loads_per_commit: int = 1) -> DataFrame:
    """Load ``raw`` and keep the feature table at ``root`` current after each commit."""
    ledger = IncrementalLedger(spark, root)
    features = FeatureTable(spark, root)
    # A stop between a ledger commit and its merge leaves loads to catch up on.
    done = ledger.completed_loads()
    through = features.merged_through()
    behind = sorted(d for d in done if through is None or d > through)
    if behind:
        features.merge(ledger.table(), ledger.lines_of(behind), behind[-1])

    def on_commit(dates):
        # Read from the table: a run that stopped before it logged a load has written some of its lines.
        features.merge(ledger.table(), ledger.lines_of(dates), max(dates))

    ledger.run(raw, loads_per_commit, on_commit)
    table = features.table()
    if table is None:
        return customer_features(ledger.table())
    return table
