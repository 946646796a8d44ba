"""Equal-width histograms and descriptive statistics over long (key, value) data.

A histogram spans the minimum to the maximum of its values. Bin ``i`` covers
``[lo + i*w, lo + (i+1)*w)`` with ``w = (hi - lo) / bins``, the last bin ends at
``hi`` and includes it. A value's bin is computed arithmetically and then
corrected against those edges, so a value exactly on an edge always lands in
the bin whose ``bin_lo`` equals it. When all values are equal there is a
single bin 0 with ``bin_lo = bin_hi``. Every bin is reported, empty ones with
a zero count: the bins come from ``sequence`` on the per-key statistics row and
are joined to the counts on (key, bin). Keys are features, segments and the like: few
enough that their edges and caps, one row for each, travel to the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import exact_quantiles


def to_long(df: DataFrame, value_cols: Sequence[str], group_by: Sequence[str] = (), name: str = "feature") -> DataFrame:
    """Unpivot ``value_cols`` into ``(group..., name, value)`` rows, dropping nulls."""
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in value_cols]
        )
    ).alias("_kv")
    return (
        df.select(*group_by, pairs)
        .select(*group_by, f"_kv.{name}", "_kv.value")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def cap_at_quantile(long: DataFrame, keys: Sequence[str], p: float = 0.95) -> DataFrame:
    """Replace each value by ``min(value, p-quantile of its key)``."""
    caps = exact_quantiles(long, ["value"], [p], group_by=list(keys)).select(
        *keys, F.col("value").alias("_cap")
    )
    # One row per key; the values stay where they are.
    return long.join(F.broadcast(caps), on=list(keys)).withColumn(
        "value", F.least(F.col("value"), F.col("_cap"))
    ).drop("_cap")


def _edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    return i * ((hi - lo) / F.lit(float(bins))) + lo


def histogram(
    long: DataFrame, keys: Sequence[str], bins: int, edge_keys: Sequence[str] | None = None
) -> DataFrame:
    """``(keys..., bin, bin_lo, bin_hi, count)`` for each key's values.

    Bin edges come from the values of each key, or, with ``edge_keys`` (a
    subset of ``keys``), are shared by all keys with the same ``edge_keys`` so
    that their histograms can be overlaid.
    """
    keys = list(keys)
    edges = list(edge_keys) if edge_keys is not None else keys
    stats = long.groupBy(*edges).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    raw = F.floor(F.try_divide(F.col("value") - lo, hi - lo) * F.lit(float(bins))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when(hi == lo, F.lit(0))
        .when(F.col("value") < _edge(raw, lo, hi, bins), raw - 1)
        .when((raw < bins - 1) & (F.col("value") >= _edge(raw + 1, lo, hi, bins)), raw + 1)
        .otherwise(raw)
    )
    counts = (
        long.join(F.broadcast(stats), on=edges)
        .withColumn("bin", fixed.cast("int"))
        .groupBy(*keys, "bin")
        .agg(F.count("*").cast("bigint").alias("count"))
    )
    last = F.when(hi == lo, F.lit(0)).otherwise(F.lit(bins - 1))
    present = long.select(*keys).distinct() if edges != keys else None
    base = stats if present is None else present.join(stats, on=edges)
    grid = base.withColumn("bin", F.explode(F.sequence(F.lit(0), last)))
    i = F.col("bin")
    grid = grid.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        F.when(hi == lo, lo).otherwise(_edge(i, lo, hi, bins)).alias("bin_lo"),
        F.when((hi == lo) | (i == bins - 1), hi).otherwise(_edge(i + 1, lo, hi, bins)).alias("bin_hi"),
    )
    return grid.join(counts, on=[*keys, "bin"], how="left").select(
        *keys, "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def histogram_sql(source: str, keys: Sequence[str], bins: int) -> str:
    """DuckDB SQL equal to :func:`histogram` over a relation ``source(keys..., value)``."""
    k = ", ".join(keys)
    on = " AND ".join(f"v.{x} = s.{x}" for x in keys)
    on_g = " AND ".join(f"g.{x} = c.{x}" for x in keys)
    sel = ", ".join(f"g.{x}" for x in keys)

    def edge(i: str) -> str:
        return f"(({i}) * ((hi - lo) / {float(bins)}) + lo)"

    return f"""
, h_stats AS (SELECT {k}, min(value) AS lo, max(value) AS hi FROM {source} GROUP BY {k})
, h_raw AS (
  SELECT v.*, s.lo, s.hi,
         least(greatest(CAST(floor((value - lo) / (hi - lo) * {float(bins)}) AS INT), 0), {bins - 1}) AS raw
  FROM {source} v JOIN h_stats s ON {on}
)
, h_counts AS (
  SELECT {k}, CAST(CASE WHEN hi = lo THEN 0
              WHEN value < {edge('raw')} THEN raw - 1
              WHEN raw < {bins - 1} AND value >= {edge('raw + 1')} THEN raw + 1
              ELSE raw END AS INT) AS bin, count(*) AS cnt
  FROM h_raw GROUP BY ALL
)
, h_grid AS (
  SELECT {k}, lo, hi, CAST(b.bin AS INT) AS bin
  FROM h_stats, LATERAL (SELECT unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE {bins} END)) AS bin) b
)
SELECT {sel}, g.bin,
       CASE WHEN hi = lo THEN lo ELSE {edge('g.bin')} END AS bin_lo,
       CASE WHEN hi = lo OR g.bin = {bins - 1} THEN hi ELSE {edge('g.bin + 1')} END AS bin_hi,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM h_grid g LEFT JOIN h_counts c ON {on_g} AND g.bin = c.bin"""
