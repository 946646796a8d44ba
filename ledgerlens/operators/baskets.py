"""Which products are bought together, and what to offer to whom.

Both questions rest on counting pairs of products in sets: the products of an invoice, or
those of a customer. Sets of any size count in full. A large set is cut into blocks, and
every two blocks are paired by themselves, so that the pairs of one set spread over many
tasks; equal pairs are added up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import with_positions
from ledgerlens.operators.cleaning import CLEAN_LINES_CTE
from ledgerlens.operators.features import ntz_literal
from ledgerlens.session import materialize

BLOCK = 500


def pair_counts(sets: DataFrame, owner: str, item: str, more_than: int = 0) -> DataFrame:
    """(a, b, together): in how many sets two different items a < b occur, if in more than ``more_than``.

    ``sets`` holds distinct (owner, item) rows; items are integers.
    """
    items = sets.groupBy(owner).agg(F.sort_array(F.collect_list(item)).alias("items"))
    last = F.floor((F.size("items") - 1) / BLOCK).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice("items", k * BLOCK + 1, BLOCK))
    left = items.select(owner, cut.alias("blocks")).select(owner, "blocks", F.posexplode("blocks").alias("i", "left"))
    both = left.select(owner, "i", "left", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("apart", "right"))
    # Blocks follow each other in order; within one block only what comes later is paired.
    first = both.repartition(owner, "i", "apart").select("apart", "right", F.posexplode("left").alias("place", "a"))
    start = F.when(F.col("apart") == 0, F.col("place") + 2).otherwise(1)
    pairs = first.select("a", F.explode(F.slice("right", start, BLOCK)).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together")).filter(F.col("together") > more_than)


def _numbered(items: DataFrame, column: str) -> DataFrame:
    return materialize(with_positions(items, [F.col(column)]).withColumn("item", F.col("position").cast("int")).drop("position", "group_size"))


def product_affinity(tx: DataFrame, min_orders: int = 100) -> DataFrame:
    """How often, and how much more than by chance, two products are on the same invoice.

    One row for each direction of every pair found on more than ``min_orders`` invoices.
    ``confidence`` is the share of the invoices with ``stock_code`` that also hold
    ``other_code``; ``lift`` compares it with the share among all invoices. Repeated lines and
    quantities don't matter; lines without a product code are left out.
    """
    lines = tx.select("invoice_no", "stock_code").filter("stock_code is not null").distinct()
    lines = materialize(lines)
    everything = lines.agg(F.countDistinct("invoice_no").alias("all_orders"))
    # A pair can't be on more invoices than either of its products.
    codes = _numbered(lines.groupBy("stock_code").agg(F.count("*").alias("orders")).filter(F.col("orders") > min_orders), "stock_code")
    pairs = pair_counts(lines.join(codes, "stock_code").select("invoice_no", "item"), "invoice_no", "item", min_orders)
    one, other = (codes.select(F.col("item").alias(k), F.col("stock_code").alias(f"{k}_code"), F.col("orders").alias(f"{k}_orders")) for k in "ab")
    found = pairs.join(one, "a").join(other, "b").join(F.broadcast(everything))
    lift = F.col("together") / F.col("a_orders") / (F.col("b_orders") / F.col("all_orders"))
    ways = [
        F.struct(F.col(f"{x}_code").alias("stock_code"), F.col(f"{y}_code").alias("other_code"), F.col("together").alias("orders_together"),
                 (F.col("together") / F.col(f"{x}_orders")).alias("confidence"), lift.alias("lift"))
        for x, y in ("ab", "ba")
    ]
    return found.select(F.inline(F.array(*ways)))


def product_recommendations(tx: DataFrame, cutoff, k: int = 10, neighbours: int = 20) -> DataFrame:
    """The ``k`` products each customer is most likely to want next among those not bought before ``cutoff``.

    Two products are alike when the same customers, two at least, buy them (cosine of their buyers). A product's
    score for a customer adds its likeness to all that they bought, over the ``neighbours`` nearest
    products of each. The products with the most buyers fill the places that remain, and more
    buyers break ties, then the code. Only lines before the cutoff count. Returns
    (customer_id, position, stock_code) with positions from 1; there are fewer than ``k`` only if a
    customer has bought all other products.
    """
    lines = tx.filter(F.col("invoice_ts") < ntz_literal(cutoff)).filter("stock_code is not null").select("customer_id", "stock_code").distinct()
    lines = materialize(lines)
    buyers = lines.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    # Products are numbered by their number of buyers, so the number is also their rank.
    ranked = with_positions(buyers, [F.desc("buyers"), F.asc("stock_code")])
    codes = materialize(ranked.select("stock_code", "buyers", F.col("position").cast("int").alias("item")))
    bought = materialize(lines.join(codes, "stock_code").select("customer_id", "item"))

    pairs = pair_counts(bought, "customer_id", "item", more_than=1)
    size = codes.select("item", "buyers")
    alike = pairs.join(size.toDF("a", "na"), "a").join(size.toDF("b", "nb"), "b")
    alike = alike.withColumn("likeness", F.col("together") / F.sqrt(F.col("na").cast("double") * F.col("nb")))
    near = alike.select("a", "b", "likeness").union(alike.select("b", "a", "likeness"))
    nearest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("likeness"), "b"))
    near = materialize(near.withColumn("n", nearest).filter(F.col("n") <= neighbours).drop("n"))

    liked = bought.join(near, bought["item"] == near["a"]).groupBy("customer_id", F.col("b").alias("item")).agg(F.sum("likeness").alias("score"))
    # Among the first n + k products there are k that a customer with n products lacks.
    owned = bought.groupBy("customer_id").agg(F.count("*").cast("int").alias("n"))
    most = codes.agg(F.max("item").alias("most"))
    popular = owned.join(F.broadcast(most)).select(
        "customer_id", F.explode(F.sequence(F.lit(1), F.least("most", F.col("n") + k))).alias("item"), F.lit(0.0).alias("score"))
    offers = liked.union(popular).groupBy("customer_id", "item").agg(F.round(F.sum("score"), 9).alias("score"))
    offers = offers.join(bought, ["customer_id", "item"], "left_anti")
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "item"))
    best = offers.withColumn("position", position).filter(F.col("position") <= k)
    return best.join(codes.select("item", "stock_code"), "item").select("customer_id", "position", "stock_code")


# Reference SQL (DuckDB): joins the invoices with themselves.
PRODUCT_AFFINITY_SQL = f"""WITH {CLEAN_LINES_CTE}, b AS (
  SELECT DISTINCT invoice_no, stock_code FROM clean WHERE stock_code IS NOT NULL
), n AS (SELECT stock_code, count(*) AS orders FROM b GROUP BY stock_code),
pairs AS (
  SELECT x.stock_code, y.stock_code AS other_code, count(*) AS together
  FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code
  GROUP BY ALL HAVING count(*) > 100
)
SELECT p.stock_code, other_code, together AS orders_together, together / n1.orders AS confidence,
       together / n1.orders / (n2.orders / (SELECT count(DISTINCT invoice_no) FROM b)) AS lift
FROM pairs p JOIN n n1 ON n1.stock_code = p.stock_code JOIN n n2 ON n2.stock_code = other_code"""
