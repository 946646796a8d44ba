"""The end-to-end jobs: the retail batch, the dashboard tables made from its results, and the temporal churn job.

Each run writes its tables into a new folder under the output root and, once
everything is written, appends one row to ``<root>/runs_log`` naming that folder.
Readers follow the latest row, so a run either replaces the published results
as a whole or, if it stops part way, leaves them untouched; a rerun on the same
input writes the same tables again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import money_sum
from ledgerlens.operators import analyses, cohorts, reports, segments
from ledgerlens.operators.churn import (
    FOREST,
    LOGISTIC,
    ChurnDataError,
    ChurnExperiment,
    churn_dataset,
    churn_matrix,
    feature_importance,
    resolve_cutoff,
)
from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.operators.clustering import cluster_features, customer_clusters
from ledgerlens.operators.cohorts import cohort_retention
from ledgerlens.operators.features import customer_features
from ledgerlens.operators.segments import rfm_segments
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.ledger import read_or_empty

RUNS_SCHEMA = "job string, run_id string, path string, finished_at timestamp"

BATCH_TABLES = [
    "clean_transactions",
    "customer_features",
    "rfm_segments",
    "customer_clusters",
    "cohort_retention",
    "churn_dataset",
    "feature_importance",
]


@dataclass
class RunFolder:
    root: str
    run_id: str

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/run-{self.run_id}"

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def model(self) -> str:
        return f"{self.path}/churn_model"


def new_run(root: str) -> RunFolder:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return RunFolder(root, f"{stamp}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, run: RunFolder, job: str) -> None:
    spark.createDataFrame(
        [(job, run.run_id, run.path, dt.datetime.now())], RUNS_SCHEMA
    ).coalesce(1).write.mode("append").parquet(f"{run.root.rstrip('/')}/runs_log")


def latest_run(spark: SparkSession, root: str, job: str) -> str | None:
    runs = read_or_empty(spark, f"{root.rstrip('/')}/runs_log", RUNS_SCHEMA)
    row = runs.filter(F.col("job") == job).orderBy(F.desc("finished_at")).first()
    return row["path"] if row else None


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def retail_batch_job(
    spark: SparkSession, raw: DataFrame, out_root: str, ks=range(2, 7), restarts: int = 10
) -> DataFrame:
    """Clean, features, RFM, clusters, cohorts, churn data and model; one totals row.

    Every table is written once and read back before the next step uses it,
    which cuts the lineage of the iterative steps (K-means, model fitting).
    The churn features (as of the cutoff) are a separate table and never
    replace the full-history customer features.
    """
    checkpoint_root(spark)
    run = new_run(out_root)
    tx = _save(clean_transactions(raw, dealt=True), run.table("clean_transactions"))
    feat = _save(customer_features(tx), run.table("customer_features"))
    rfm = _save(rfm_segments(feat), run.table("rfm_segments"))
    zf = cluster_features(feat).checkpoint(eager=True)
    _save(customer_clusters(rfm, zf, ks=ks, restarts=restarts), run.table("customer_clusters"))
    _save(cohort_retention(tx), run.table("cohort_retention"))
    churn = _save(churn_dataset(tx, resolve_cutoff(tx)), run.table("churn_dataset"))
    experiment = ChurnExperiment(churn_matrix(churn).checkpoint(eager=True))
    experiment.save(run.model)
    _save(feature_importance(experiment.refit(), spark), run.table("feature_importance"))
    publish(spark, run, "retail_batch_job")
    return tx.agg(
        F.count("*").cast("bigint").alias("clean_lines"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        money_sum("revenue").cast("double").alias("revenue"),
    )


class MissingResultsError(RuntimeError):
    """The batch job has not left the results that the dashboard needs."""


def dashboard_refresh(spark: SparkSession, batch_root: str, out_root: str) -> DataFrame:
    """Compute and save the dashboard's tables from the latest batch results; returns each table's name and rows.

    A refresh replaces all tables of the one before as a whole. Missing results are an error,
    except that without a churn dataset the two churn tables are left out.
    """
    source = latest_run(spark, batch_root, "retail_batch_job")
    if source is None:
        raise MissingResultsError(f"no finished batch run under {batch_root}")

    def saved(name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{source}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    found = {name: saved(name) for name in ("clean_transactions", "rfm_segments", "customer_clusters", "cohort_retention", "churn_dataset")}
    missing = [name for name, df in found.items() if df is None and name != "churn_dataset"]
    if missing:
        raise MissingResultsError(f"{source} lacks {', '.join(missing)}")
    tx, rfm, clusters, retention, churn = found.values()
    tables = {
        "kpi_summary": reports.kpi_summary(tx),
        "monthly_revenue": analyses.monthly_revenue(tx),
        "top_countries": reports.top_countries(tx),
        "daily_activity": reports.daily_activity(tx),
        "top_product_variants": reports.top_product_variants(tx),
        "segment_revenue": segments.segment_revenue(rfm),
        "segment_profile": segments.segment_profile(rfm, digits=1),
        "segment_radar": segments.segment_radar(rfm),
        "cluster_profile": reports.cluster_profile(clusters, digits=1),
        "cluster_boxplot": reports.cluster_boxplot(clusters),
        "cohort_matrix": cohorts.cohort_matrix(retention),
        "retention_curve": cohorts.retention_curve(retention),
    }
    if churn is not None:
        tables |= {"churn_summary": reports.churn_summary(churn), "churn_histograms": reports.churn_histograms_global_cap(churn)}
    run = new_run(out_root)
    counts = [(name, _save(df, run.table(name)).count()) for name, df in tables.items()]
    publish(spark, run, "dashboard_refresh")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def temporal_churn_job(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Cutoff, labelled data, split, two models, evaluation, selection, refit, save.

    Returns one row per model with its test ROC-AUC and whether it was
    selected. Raises :class:`ChurnDataError` for an empty observation window or
    a single-class training set.
    """
    checkpoint_root(spark)
    run = new_run(out_root)
    cutoff = resolve_cutoff(clean_transactions(raw))
    churn = _save(churn_dataset(clean_transactions(raw, dealt=True), cutoff), run.table("churn_dataset"))
    experiment = ChurnExperiment(churn_matrix(churn).checkpoint(eager=True))
    selected = experiment.selected()
    experiment.save(run.model)
    _save(experiment.report(), run.table("classification_report"))
    _save(feature_importance(experiment.refit(), spark), run.table("feature_importance"))
    publish(spark, run, "temporal_churn_job")
    rows = [(m, experiment.auc(m), m == selected) for m in (LOGISTIC, FOREST)]
    return spark.createDataFrame(rows, "model string, roc_auc double, selected boolean")


__all__ = [
    "BATCH_TABLES",
    "ChurnDataError",
    "MissingResultsError",
    "RunFolder",
    "dashboard_refresh",
    "latest_run",
    "publish",
    "retail_batch_job",
    "temporal_churn_job",
]
