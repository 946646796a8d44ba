"""Global order without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition key moves every row
into one task. The helpers here produce the same positions and running sums by
range-partitioning the rows on the sort key, numbering rows inside each range,
and adding the row counts (and sums) of all earlier ranges. The per-range
offsets table has at most one row per range and group, so it is small and
bounded by the number of ranges when there are no groups.

Exact quantiles, equal-count tiles (``ntile``) and running totals are built on
top of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    running: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based within each group) over a total order.

    ``order_by`` must make the order total (add a unique tie-breaker) when
    positions of tied rows matter. For each column in ``running`` a
    ``running_<col>`` column holds the sum of that column over positions 1 to
    the current one, row by row. ``group_size`` is the number of rows in the
    group.

    The rows are written with the number of their range to the shared checkpoint
    folder first. Range boundaries come from a sample, so the counts and the rows
    must be read from one and the same division. Without ``num_ranges`` their number
    follows the size of the table: neighbouring small ranges are read as one.
    """
    group_cols = list(group_by)
    sort = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_by)
    dealt = df.repartitionByRange(num_ranges, *sort) if num_ranges else df.repartitionByRange(*sort)
    ranged = materialize(dealt.withColumn("_range", F.spark_partition_id()))

    local_key = ["_range", *group_cols]
    w_pos = Window.partitionBy(*local_key).orderBy(*order_by)
    w_run = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_lpos", F.row_number().over(w_pos))
    for r in running:
        local = local.withColumn(f"_lrun_{r}", F.sum(F.col(r)).over(w_run))

    stats = local.groupBy(*local_key).agg(
        F.max("_lpos").alias("_cnt"),
        *[F.max_by(f"_lrun_{r}", "_lpos").alias(f"_tot_{r}") for r in running],
    )
    w_prev = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    w_all = Window.partitionBy(*group_cols)
    offsets = stats.select(
        *local_key,
        F.coalesce(F.sum("_cnt").over(w_prev), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(w_all).alias("group_size"),
        *[
            F.coalesce(F.sum(f"_tot_{r}").over(w_prev), F.lit(0)).alias(f"_off_{r}")
            for r in running
        ],
    )
    # Without groups the offsets table has one row per range.
    offsets = F.broadcast(offsets) if not group_cols else offsets
    out = local.join(offsets, on=local_key, how="inner")
    out = out.withColumn("position", (F.col("_lpos") + F.col("_off")).cast("bigint"))
    for r in running:
        out = out.withColumn(f"running_{r}", F.col(f"_lrun_{r}") + F.col(f"_off_{r}"))
    drop = ["_range", "_lpos", "_off", "_cnt"] + [
        c for r in running for c in (f"_lrun_{r}", f"_off_{r}")
    ]
    return out.drop(*drop)


def tile_of_position(position: Column, n: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based position among ``n`` rows.

    Tiles are consecutive, sizes differ by at most one, and larger tiles come
    first: with ``n = q * tiles + r`` the first ``r`` tiles hold ``q + 1`` rows.
    """
    q = F.floor(n / F.lit(tiles)).cast("bigint")
    r = (n - q * F.lit(tiles)).cast("bigint")
    big = r * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = r + F.floor(F.try_divide(position - big - 1, q)) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    group_by: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of several columns, computed exactly.

    For sorted non-null values ``v_0 .. v_(n-1)`` of a column, quantile ``p`` is
    ``v_j + g * (v_(j+1) - v_j)`` with ``j + g = p * (n - 1)``. Returns one row
    per group, column (``metric``) and ``p`` with ``value`` and ``n``.

    Equal values are counted before they are ordered, so a value that many rows
    share is one row, and no task has to hold a whole group.
    """
    group_cols = list(group_by)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                for c in value_cols
            ]
        )
    ).alias("_kv")
    long = (
        df.select(*group_cols, pairs)
        .select(*group_cols, "_kv.metric", "_kv.value")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    )
    keys = [*group_cols, "metric"]
    counted = long.groupBy(*keys, "value").agg(F.count("*").alias("_c"))
    pos = with_positions(counted, [F.col("value").asc()], group_by=keys, running=["_c"], num_ranges=num_ranges)
    sizes = pos.groupBy(*keys).agg(F.max("running__c").alias("n"))
    h = F.col("p") * (F.col("n") - 1)
    targets = (
        sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_j", F.floor(h).cast("bigint"))
        .withColumn("_g", h - F.col("_j"))
        .withColumn("_which", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_at", F.least(F.col("_j") + 1 + F.col("_which"), F.col("n")))
    )
    reached = F.col("_at").between(F.col("running__c") - F.col("_c") + 1, F.col("running__c"))
    picked = pos.select(*keys, "value", "_c", "running__c").join(targets, on=keys).filter(reached)
    lo = F.max(F.when(F.col("_which") == 0, F.col("value")))
    hi = F.max(F.when(F.col("_which") == 1, F.col("value")))
    return picked.groupBy(*keys, "p", "n").agg((lo + F.first("_g") * (hi - lo)).alias("value"))
