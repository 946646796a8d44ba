"""Churn: a time-based holdout, a labelled customer table and two models.

The cutoff is the trading day three quarters of the way through the distinct
trading days. Features are computed from purchases before the cutoff only;
a customer churns when they have no invoice on or after it.

The logistic model is an MLlib pipeline: a ``SQLTransformer`` that fills missing
values with training medians and standardizes with training moments, a
``VectorAssembler`` that fixes the feature order, and the classifier. The random
forest is a :class:`~ledgerlens.operators.forest.Forest`. The fitted statistics are
literals inside the saved model, so a reloaded model scores exactly like the one
that was saved.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import finite_or_null
from ledgerlens.functions.ordering import exact_quantiles, with_positions
from ledgerlens.operators.features import GAPS_CTE, ORDERS_CTE, customer_features, features_cte, ntz_literal
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.forest import Forest, fit_forest
from ledgerlens.schema import CHURN_FEATURES, FEATURE_COLUMNS
from ledgerlens.session import materialize

LOGISTIC = "logistic"
FOREST = "random_forest"


class ChurnDataError(ValueError):
    """The churn inputs cannot support the requested step."""


# --- cutoff and labelled table ----------------------------------------------------------


def churn_cutoff(tx: DataFrame, fraction: float = 0.75) -> DataFrame:
    """One row: the cutoff (midnight of the chosen trading day), its 0-based
    position among the sorted distinct trading days, and the number of days."""
    days = tx.select(F.to_date("invoice_ts").alias("day")).distinct()
    # One row per trading day: bounded by the calendar, not the data volume.
    ranked = days.select(
        "day",
        (F.row_number().over(Window.orderBy("day")) - 1).cast("bigint").alias("_pos"),
        F.count("*").over(Window.partitionBy()).cast("bigint").alias("_n"),
    )
    return ranked.filter(F.col("_pos") == F.floor(F.lit(float(fraction)) * F.col("_n"))).select(
        F.col("day").cast("timestamp_ntz").alias("cutoff"),
        F.col("_pos").alias("position"),
        F.col("_n").alias("trading_days"),
    )


def resolve_cutoff(tx: DataFrame, fraction: float = 0.75):
    """The cutoff as a Python datetime; raises when the observation window is empty."""
    row = churn_cutoff(tx, fraction).first()
    if row is None:
        raise ChurnDataError("no trading day at the requested fraction; the ledger may be empty")
    if row["position"] == 0:
        raise ChurnDataError("the observation window before the cutoff is empty")
    return row["cutoff"]


def churn_dataset(tx: DataFrame, cutoff=None, fraction: float = 0.75) -> DataFrame:
    """Features as of the cutoff for customers seen before it, with the label."""
    cut = cutoff if cutoff is not None else resolve_cutoff(tx, fraction)
    cut_lit = ntz_literal(cut)
    observed = tx.filter(F.col("invoice_ts") < cut_lit)
    future = tx.filter(F.col("invoice_ts") >= cut_lit)
    feats = customer_features(observed, end_date=cut_lit)
    fut = future.groupBy("customer_id").agg(F.countDistinct("invoice_no").cast("bigint").alias("_fo"))
    out = feats.join(fut, on="customer_id", how="left").withColumn(
        "future_orders", F.coalesce("_fo", F.lit(0)).cast("bigint")
    )
    return out.select(
        *FEATURE_COLUMNS,
        "future_orders",
        (F.col("future_orders") == 0).cast("int").alias("churn"),
    )


def churn_matrix(churn: DataFrame) -> DataFrame:
    """The seven model inputs as doubles (infinities become null) and the label."""
    return churn.select(
        "customer_id", *[finite_or_null(c).alias(c) for c in CHURN_FEATURES], F.col("churn").cast("int")
    )


def ordered_split(matrix: DataFrame, fraction: float = 0.8, key: str = "customer_id") -> DataFrame:
    """The first ``floor(fraction * n)`` rows by ``key`` train, the rest test."""
    pos = with_positions(matrix.select(key), [F.asc(key)])
    cut = F.floor(F.lit(float(fraction)) * F.col("group_size"))
    return pos.select(key, F.when(F.col("position") <= cut, "train").otherwise("test").alias("split"))


def with_split(matrix: DataFrame, fraction: float = 0.8) -> DataFrame:
    return matrix.join(ordered_split(matrix, fraction), on="customer_id")


# --- fitted preprocessing -----------------------------------------------------------------


@dataclass
class Preprocessing:
    """Training statistics: medians for missing values and optional z-scoring."""

    medians: dict[str, float | None]
    means: dict[str, float] | None = None
    stds: dict[str, float] | None = None
    features: list[str] = field(default_factory=lambda: list(CHURN_FEATURES))

    def expressions(self) -> dict[str, str]:
        """SQL expression per feature (double literals, so nothing is rounded)."""
        out = {}
        for c in self.features:
            med = self.medians.get(c)
            e = f"coalesce(`{c}`, {float(med)!r}D)" if med is not None else f"`{c}`"
            if self.means is not None:
                sd = self.stds[c] if self.stds[c] else 1.0
                e = f"(({e}) - {float(self.means[c])!r}D) / {float(sd)!r}D"
            out[c] = e
        return out

    def apply(self, df: DataFrame) -> DataFrame:
        ex = self.expressions()
        return df.select(*[F.expr(ex[c]).alias(c) if c in ex else F.col(c) for c in df.columns])

    def transformer(self, prefix: str = "x_") -> SQLTransformer:
        ex = self.expressions()
        cols = ", ".join(f"{e} AS {prefix}{c}" for c, e in ex.items())
        return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def training_medians(train: DataFrame, features=CHURN_FEATURES) -> dict[str, float | None]:
    rows = exact_quantiles(train, list(features), [0.5]).collect()
    found = {r["metric"]: r["value"] for r in rows}
    return {c: found.get(c) for c in features}


def training_moments(imputed_train: DataFrame, features=CHURN_FEATURES) -> tuple[dict, dict]:
    row = imputed_train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]
    ).first()
    means = {c: row[f"m_{c}"] for c in features}
    stds = {c: row[f"s_{c}"] for c in features}
    return means, stds


def fit_preprocessing(train: DataFrame, standardize: bool) -> Preprocessing:
    prep = Preprocessing(training_medians(train))
    if standardize:
        means, stds = training_moments(prep.apply(train.select(*CHURN_FEATURES)))
        prep = Preprocessing(prep.medians, means, stds)
    return prep


def median_impute(matrix: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Features with nulls filled by the medians of the training rows."""
    split = with_split(matrix, fraction)
    prep = Preprocessing(training_medians(split.filter(F.col("split") == "train")))
    return prep.apply(split).select("customer_id", "split", *CHURN_FEATURES, "churn")


def churn_standardize(matrix: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Imputed features z-scored with training means and population deviations."""
    split = with_split(matrix, fraction)
    prep = fit_preprocessing(split.filter(F.col("split") == "train"), standardize=True)
    return prep.apply(split).select("customer_id", "split", *CHURN_FEATURES, "churn")


def class_weight_table(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy(F.col("churn").cast("int").alias("churn")).agg(F.count("*").cast("bigint").alias("rows"))
    total = rows.agg(F.count("*")).scalar()
    return counts.withColumn("weight", (total / (2.0 * F.col("rows"))).cast("double"))


def class_weights(matrix: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` on the training rows."""
    return class_weight_table(with_split(matrix, fraction).filter(F.col("split") == "train"))


def _weights(rows: DataFrame) -> dict[int, float]:
    got = {r["churn"]: r["weight"] for r in class_weight_table(rows).collect()}
    if len(got) < 2:
        raise ChurnDataError("the training rows hold a single churn class")
    return got


# --- models -------------------------------------------------------------------------------


@dataclass
class ForestSettings:
    num_trees: int = 250
    max_depth: int = 20
    max_bins: int = 32
    seed: int = 42
    # Most customers that the trees are grown from, drawn by a hash of their id; all are scored.
    max_rows: int = 2_000_000


def fit_churn_model(
    rows: DataFrame, kind: str, forest: ForestSettings | None = None, prep: Preprocessing | None = None
) -> PipelineModel | Forest:
    """Fit preprocessing and a class-weighted classifier on ``rows``.

    The logistic model is a pipeline whose stages are the preprocessing transformer,
    the assembler (which records the feature order) and the fitted classifier.
    """
    if kind not in (LOGISTIC, FOREST):
        raise ValueError(f"unknown churn model {kind!r}")
    weights = _weights(rows)
    prep = prep or fit_preprocessing(rows, standardize=(kind == LOGISTIC))
    if kind == FOREST:
        fs = forest or ForestSettings()
        if rows.count() > fs.max_rows:
            rows = rows.orderBy(F.xxhash64("customer_id"), "customer_id").limit(fs.max_rows)
        return fit_forest(rows, prep.features, prep.expressions(), weights, fs)
    sql = prep.transformer()
    assembler = VectorAssembler(
        inputCols=[f"x_{c}" for c in prep.features], outputCol="features", handleInvalid="keep"
    )
    weighted = rows.withColumn(
        "weight", F.when(F.col("churn") == 1, F.lit(weights[1])).otherwise(F.lit(weights[0]))
    )
    prepared = assembler.transform(sql.transform(weighted))
    total_weight = prepared.agg(F.sum("weight")).first()[0]
    clf = LogisticRegression(
        featuresCol="features",
        labelCol="churn",
        weightCol="weight",
        regParam=1.0 / total_weight,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=2000,
        tol=1e-12,
        family="binomial",
    )
    return PipelineModel(stages=[sql, assembler, clf.fit(prepared)])


def score(model: PipelineModel | Forest, rows: DataFrame) -> DataFrame:
    """customer_id, churn_probability and prediction (1 when probability > 0.5)."""
    if isinstance(model, Forest):
        out, p = model.probabilities(rows), F.col("p")
    else:
        out, p = model.transform(rows), vector_to_array(F.col("probability")).getItem(1).cast("double")
    return out.select(
        "customer_id", p.alias("churn_probability"), (p > 0.5).cast("int").alias("prediction")
    )


def model_kind(model: PipelineModel | Forest) -> str:
    return FOREST if isinstance(model, Forest) else LOGISTIC


def model_features(model: PipelineModel | Forest) -> list[str]:
    """The saved feature order."""
    if isinstance(model, Forest):
        return list(model.features)
    cols = model.stages[1].getInputCols()
    return [c[2:] if c.startswith("x_") else c for c in cols]


def logistic_coefficients(model: PipelineModel, spark) -> DataFrame:
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(model_features(model), lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_importance(model: PipelineModel | Forest, spark) -> DataFrame:
    """Forest: normalized mean impurity decrease; logistic: |coefficient| on
    standardized inputs. Largest first, ties by feature name."""
    values = model.importances() if isinstance(model, Forest) else model.stages[-1].coefficients.toArray()
    rows = sorted(
        ((f, abs(float(v))) for f, v in zip(model_features(model), values)), key=lambda t: (-t[1], t[0])
    )
    return spark.createDataFrame(rows, "feature string, importance double")


# --- evaluation ---------------------------------------------------------------------------


def roc_auc(scored: DataFrame, label: str = "churn", score_col: str = "churn_probability") -> DataFrame:
    """Exact area under the ROC curve (ties count one half), null for one class.

    Rows are grouped by score; each positive gains the negatives with lower
    scores plus half of the negatives with an equal score. The running count
    of negatives uses the distributed ordering helper.
    """
    levels = scored.groupBy(score_col).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"), F.sum((F.col(label) == 0).cast("long")).alias("_neg")
    )
    ranked = with_positions(levels, [F.asc(score_col)], running=["_neg"])
    below = F.col("running__neg") - F.col("_neg")
    return ranked.agg(
        F.try_divide(
            F.sum(F.col("_pos") * (below + 0.5 * F.col("_neg"))),
            (F.sum("_pos") * F.sum("_neg")).cast("double"),
        ).cast("double").alias("roc_auc")
    )


def report_rows(model_name: str, counts: dict[tuple[int, int], int]) -> list[tuple]:
    """Classification report rows from confusion counts {(label, prediction): n}."""
    total = sum(counts.values())

    def div(a, b):
        return a / b if b else 0.0

    rows, per = [], {}
    for c in (0, 1):
        tp = counts.get((c, c), 0)
        predicted = sum(v for (lbl, pr), v in counts.items() if pr == c)
        actual = sum(v for (lbl, pr), v in counts.items() if lbl == c)
        p, r = div(tp, predicted), div(tp, actual)
        f1 = div(2 * p * r, p + r)
        per[c] = (p, r, f1, actual)
        rows.append((model_name, str(c), p, r, f1, actual))
    acc = div(counts.get((0, 0), 0) + counts.get((1, 1), 0), total)
    rows.append((model_name, "accuracy", acc, acc, acc, total))
    rows.append((model_name, "macro avg", *[(per[0][i] + per[1][i]) / 2 for i in range(3)], total))
    rows.append(
        (model_name, "weighted avg", *[div(per[0][i] * per[0][3] + per[1][i] * per[1][3], total) for i in range(3)], total)
    )
    return rows


REPORT_SCHEMA = "model string, label string, precision double, recall double, f1 double, support bigint"


def churn_backtest(tx: DataFrame, days: int = 90) -> DataFrame:
    """How well the churn model would have ranked customers at past cutoffs, ``days`` apart.

    Customers churn when they buy nothing in the ``days`` after a cutoff. The logistic model that
    scores a cutoff is fitted on the cutoff before it, whose outcome was known by then, and a
    feature without any value there is left out. ``roc_auc`` is null when either has one class only.
    """
    spark = tx.sparkSession
    first, last = tx.agg(F.min("invoice_ts"), F.max("invoice_ts")).first()
    rows, earlier = [], None
    if last is not None:
        end = dt.datetime.combine(last.date(), dt.time()) + dt.timedelta(days=1)
        # The cutoffs after the first line, oldest first; their number depends on the calendar alone.
        steps = range(-((first - end) // dt.timedelta(days=days)) - 1, 0, -1)
        for cutoff in (end - dt.timedelta(days=days * k) for k in steps):
            known = tx.filter(F.col("invoice_ts") < ntz_literal(cutoff + dt.timedelta(days=days)))
            current = materialize(churn_matrix(churn_dataset(known, cutoff)))
            customers, rate = current.agg(F.count("*"), F.avg("churn")).first()
            if earlier is not None and customers:
                rows.append((cutoff, customers, rate, _later_auc(earlier, current)))
            earlier = current if customers else None
    return spark.createDataFrame(rows, "cutoff timestamp_ntz, customers bigint, churn_rate double, roc_auc double")


def _later_auc(earlier: DataFrame, current: DataFrame) -> float | None:
    """Area under the ROC curve on ``current`` of the logistic model fitted on ``earlier``."""
    if earlier.select("churn").distinct().count() < 2:
        return None
    medians = training_medians(earlier)
    features = [c for c in CHURN_FEATURES if medians[c] is not None]
    means, stds = training_moments(Preprocessing(medians).apply(earlier.select(*features)), features)
    model = fit_churn_model(earlier, LOGISTIC, prep=Preprocessing(medians, means, stds, features))
    scored = score(model, current).join(current.select("customer_id", "churn"), "customer_id")
    return roc_auc(scored).first()["roc_auc"]


# --- the experiment -----------------------------------------------------------------------


class ChurnExperiment:
    """Split, fit, evaluate and select churn models over one churn matrix.

    Results are computed on first use and kept, so one experiment serves
    several reports without refitting.
    """

    def __init__(self, matrix: DataFrame, fraction: float = 0.8, forest: ForestSettings | None = None):
        self.spark = matrix.sparkSession
        self.matrix = matrix
        self.forest = forest or ForestSettings()
        self.rows = materialize(with_split(matrix, fraction))
        self.train = self.rows.filter(F.col("split") == "train").drop("split")
        self.test = self.rows.filter(F.col("split") == "test").drop("split")
        self._models: dict[str, PipelineModel | Forest] = {}
        self._prep: dict[str, dict] = {}
        self._aucs: dict[str, float | None] = {}
        self._refit: PipelineModel | Forest | None = None

    def _both(self, step) -> list:
        """``step`` for the logistic model and the forest at the same time: many of their jobs are too small to use all cores."""
        self._train_medians()
        with ThreadPoolExecutor(max_workers=2) as pool:
            return list(pool.map(step, (LOGISTIC, FOREST)))

    def model(self, kind: str) -> PipelineModel | Forest:
        if kind not in self._models:
            self._models[kind] = fit_churn_model(self.train, kind, self.forest, self._train_prep(kind))
        return self._models[kind]

    def _train_medians(self) -> dict[str, float | None]:
        if "medians" not in self._prep:
            self._prep["medians"] = training_medians(self.train)
        return self._prep["medians"]

    def _train_prep(self, kind: str) -> Preprocessing:
        """Training medians are shared; the logistic model also z-scores."""
        medians = self._train_medians()
        if kind != LOGISTIC:
            return Preprocessing(medians)
        means, stds = training_moments(Preprocessing(medians).apply(self.train.select(*CHURN_FEATURES)))
        return Preprocessing(medians, means, stds)

    def test_scores(self, kind: str) -> DataFrame:
        return score(self.model(kind), self.test)

    def labelled_test_scores(self, kind: str) -> DataFrame:
        return self.test_scores(kind).join(self.test.select("customer_id", "churn"), on="customer_id")

    def auc(self, kind: str) -> float | None:
        if kind not in self._aucs:
            self._aucs[kind] = roc_auc(self.labelled_test_scores(kind)).first()["roc_auc"]
        return self._aucs[kind]

    def roc_table(self) -> DataFrame:
        return self.spark.createDataFrame(
            list(zip((LOGISTIC, FOREST), self._both(self.auc))), "model string, roc_auc double"
        )

    def report(self) -> DataFrame:
        def rows(kind: str) -> list[tuple]:
            counts = {
                (r["churn"], r["prediction"]): r["n"]
                for r in self.labelled_test_scores(kind).groupBy("churn", "prediction").agg(F.count("*").alias("n")).collect()
            }
            return report_rows(kind, counts)

        return self.spark.createDataFrame(sum(self._both(rows), []), REPORT_SCHEMA)

    def selected(self) -> str:
        lr, rf = self._both(self.auc)
        if rf is not None and (lr is None or rf > lr):
            return FOREST
        return LOGISTIC

    def selection_table(self) -> DataFrame:
        kind = self.selected()
        return self.spark.createDataFrame(
            [(kind, self.auc(LOGISTIC), self.auc(FOREST), self.auc(kind))],
            "selected string, logistic_auc double, forest_auc double, selection_auc double",
        )

    def refit(self) -> PipelineModel | Forest:
        """The selected model refit on all rows, with statistics recomputed."""
        if self._refit is None:
            self._refit = fit_churn_model(self.matrix, self.selected(), self.forest)
        return self._refit

    def save(self, path: str) -> str:
        model = self.refit()
        if isinstance(model, Forest):
            model.save(path)
        else:
            model.write().save(path)
        return path


def load_churn_model(path: str) -> PipelineModel | Forest:
    """Load a saved churn model; a missing or unreadable one is an error."""
    try:
        try:
            return Forest.load(SparkSession.active(), path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        return PipelineModel.load(path)
    except Exception as exc:
        raise ChurnDataError(f"cannot load churn model from {path}: {exc}") from exc


def score_with_saved(path: str, matrix: DataFrame) -> DataFrame:
    model = load_churn_model(path)
    cols = ["customer_id", *model_features(model), "churn"]
    return score(model, matrix.select(*[c for c in cols if c in matrix.columns]))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_DAYS_CTE = """days AS (SELECT DISTINCT CAST(invoice_ts AS DATE) AS day FROM clean),
ranked AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS pos, count(*) OVER () AS n FROM days),
cut AS (SELECT CAST(day AS TIMESTAMP) AS cutoff, pos AS position, n AS trading_days FROM ranked
        WHERE pos = CAST(floor(0.75 * n) AS BIGINT))"""

CHURN_CUTOFF_SQL = f"WITH {CLEAN_LINES_CTE}, {_DAYS_CTE} SELECT * FROM cut"

CHURN_CTES = f"""{CLEAN_LINES_CTE}, {_DAYS_CTE},
obs AS (SELECT * FROM clean WHERE invoice_ts < (SELECT cutoff FROM cut)),
{ORDERS_CTE.replace("FROM clean", "FROM obs")}, {GAPS_CTE}, {features_cte("(SELECT cutoff FROM cut)")},
fut AS (SELECT customer_id, count(DISTINCT invoice_no) AS fo FROM clean
        WHERE invoice_ts >= (SELECT cutoff FROM cut) GROUP BY customer_id),
churn AS (SELECT feat.*, CAST(coalesce(fut.fo, 0) AS BIGINT) AS future_orders,
                 CAST(coalesce(fut.fo, 0) = 0 AS INT) AS churn
          FROM feat LEFT JOIN fut USING (customer_id))"""

CHURN_DATASET_SQL = f"WITH {CHURN_CTES} SELECT * FROM churn"

CHURN_MATRIX_SQL = f"""WITH {CHURN_CTES}
SELECT customer_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CHURN_FEATURES)}, churn FROM churn"""

_SPLIT_CTE = """sp AS (SELECT customer_id, CASE WHEN row_number() OVER (ORDER BY customer_id)
                     <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split FROM churn)"""

ORDERED_SPLIT_SQL = f"WITH {CHURN_CTES}, {_SPLIT_CTE} SELECT * FROM sp"

CLASS_WEIGHTS_SQL = f"""WITH {CHURN_CTES}, {_SPLIT_CTE},
tr AS (SELECT churn FROM churn JOIN sp USING (customer_id) WHERE split = 'train')
SELECT churn, count(*) AS rows, (SELECT count(*) FROM tr) / (2.0 * count(*)) AS weight FROM tr GROUP BY churn"""

_MEDIANS = ", ".join(
    f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM churn JOIN sp USING (customer_id) WHERE split = 'train') AS med_{c}"
    for c in CHURN_FEATURES
)

MEDIAN_IMPUTE_SQL = f"""WITH {CHURN_CTES}, {_SPLIT_CTE}, med AS (SELECT {_MEDIANS})
SELECT customer_id, split, {", ".join(f"coalesce(CAST({c} AS DOUBLE), med_{c}) AS {c}" for c in CHURN_FEATURES)}, churn
FROM churn JOIN sp USING (customer_id), med"""

CHURN_STANDARDIZE_SQL = f"""WITH {CHURN_CTES}, {_SPLIT_CTE}, med AS (SELECT {_MEDIANS}),
imp AS (SELECT customer_id, split, {", ".join(f"coalesce(CAST({c} AS DOUBLE), med_{c}) AS {c}" for c in CHURN_FEATURES)}, churn
        FROM churn JOIN sp USING (customer_id), med),
mo AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}" for c in CHURN_FEATURES)}
       FROM imp WHERE split = 'train')
SELECT customer_id, split, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in CHURN_FEATURES)}, churn FROM imp, mo"""

CHURN_SUMMARY_SQL = f"""WITH {CHURN_CTES}
SELECT CASE WHEN churn = 1 THEN 'Inactive' ELSE 'Active' END AS status, count(*) AS customers,
       (SELECT avg(churn) FROM churn) AS churn_rate
FROM churn GROUP BY 1"""

CHURN_PROFILE_SQL = f"""WITH {CHURN_CTES}
SELECT churn, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary, avg(customer_lifetime_days) AS avg_lifetime_days
FROM churn GROUP BY churn"""

