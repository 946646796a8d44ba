"""The distributed ordering helpers agree with plain windows and NumPy."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import exact_quantiles, tile_of_position, with_positions


@pytest.fixture(scope="module")
def tied(spark):
    rng = np.random.default_rng(7)
    # Many repeated values, so ties straddle range boundaries.
    values = rng.integers(0, 25, size=1500).astype(float)
    groups = rng.integers(0, 3, size=1500)
    rows = [(int(i), int(g), float(v)) for i, (g, v) in enumerate(zip(groups, values))]
    return spark.createDataFrame(rows, "id long, g int, v double")


@pytest.fixture(params=[None, "2"], autouse=True)
def range_sample(spark, request):
    """Runs each test also with range boundaries from so small a sample that two divisions would differ."""
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    if request.param:
        spark.conf.set(key, request.param)
    yield
    spark.conf.unset(key)


def test_positions_equal_row_number(tied):
    order = [F.desc("v"), F.asc("id")]
    got = with_positions(tied, order, running=["v"], num_ranges=7).select("id", "position", "running_v")
    w = Window.orderBy(*order)
    expected = tied.select(
        "id",
        F.row_number().over(w).alias("position"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_v"),
    )
    assert sorted(got.collect()) == sorted(expected.collect())


def test_grouped_positions(tied):
    got = with_positions(tied, [F.asc("v"), F.asc("id")], group_by=["g"], num_ranges=5).select(
        "id", "position", "group_size"
    )
    w = Window.partitionBy("g").orderBy("v", "id")
    expected = tied.select("id", F.row_number().over(w).alias("position"), F.count("*").over(Window.partitionBy("g")).alias("group_size"))
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("n", [1, 2, 4, 5, 7, 23, 100])
def test_tiles_equal_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "position")
    got = df.select("position", tile_of_position(F.col("position"), F.lit(n), 5).alias("t"))
    expected = df.select("position", F.ntile(5).over(Window.orderBy("position")).alias("t"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_quantiles_equal_numpy(tied):
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 0.95, 1.0]
    result = exact_quantiles(tied, ["v"], probs, group_by=["g"])
    got = {(r["g"], r["p"]): r["value"] for r in result.collect()}
    pdf = tied.toPandas()
    for g, part in pdf.groupby("g"):
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(part["v"].to_numpy(), p, method="linear"))


def test_quantile_of_one_value(spark):
    df = spark.createDataFrame([(3.5,)], "x double")
    (row,) = exact_quantiles(df, ["x"], [0.2, 0.8]).orderBy("p").collect()[:1]
    assert row["value"] == 3.5


def test_shared_edge_histogram_equals_numpy(spark):
    from ledgerlens.functions.histogram import histogram

    rng = np.random.default_rng(5)
    rows = [("f", "a" if i % 3 else "b", float(v)) for i, v in enumerate(rng.gamma(2.0, 10.0, 500))]
    long = spark.createDataFrame(rows, "feature string, status string, value double")
    got = histogram(long, ["feature", "status"], 40, edge_keys=["feature"]).toPandas()
    values = np.array([r[2] for r in rows])
    edges = np.linspace(values.min(), values.max(), 41)
    for status in ("a", "b"):
        part = got[got.status == status].sort_values("bin")
        want, _ = np.histogram(np.array([r[2] for r in rows if r[1] == status]), bins=edges)
        assert part["count"].tolist() == want.tolist()
        assert np.allclose(part["bin_lo"], edges[:-1]) and np.allclose(part["bin_hi"], edges[1:])


def test_small_tables_stay_in_few_partitions(tied, spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = with_positions(tied, [F.asc("v"), F.asc("id")]).select("id", "v", "position")
        assert got.rdd.getNumPartitions() <= 8
        rows = sorted(got.collect(), key=lambda r: r["position"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["position"] for r in rows] == list(range(1, 1501))
    assert [(r["v"], r["id"]) for r in rows] == sorted((r["v"], r["id"]) for r in rows)
