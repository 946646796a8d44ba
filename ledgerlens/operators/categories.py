"""Product categories learned from the words of the descriptions, as the ledger has none."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

CATEGORIES = 20
WHITE_SPACE = r"(?U)\s+"


def product_categories(tx: DataFrame, k: int = CATEGORIES, vocabulary: int = 1 << 16, seed: int = 7) -> DataFrame:
    """Sort products into ``k`` categories by the words they share, each with its most common word as theme.

    A product's words are those of all its descriptions in lower case. Rare words weigh more than
    common ones, at most ``vocabulary`` different words count, and products with the same words share
    a category. With fewer than ``k`` different sets of words there are fewer categories.
    """
    typed = tx.filter("stock_code IS NOT NULL AND description IS NOT NULL").select("stock_code", F.lower("description").alias("text")).distinct()
    words = typed.select("stock_code", F.explode(F.split("text", WHITE_SPACE)).alias("word")).filter("word <> ''")
    products = materialize(words.groupBy("stock_code").agg(F.array_sort(F.collect_set("word")).alias("words")))
    sets = products.select("words").distinct()
    if sets.isEmpty():
        return products.select("stock_code", F.lit(0).alias("category"), F.lit("").alias("theme"))
    weighed = Pipeline(stages=[
        CountVectorizer(inputCol="words", outputCol="counts", binary=True, vocabSize=vocabulary),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]).fit(sets)
    points = weighed.transform(sets).select("words", "features").persist()
    model = KMeans(k=k, seed=seed, maxIter=50, predictionCol="category").fit(points) if k > 1 else None
    points.unpersist()
    sorted_in = weighed.transform(products)
    sorted_in = model.transform(sorted_in) if model else sorted_in.withColumn("category", F.lit(0))
    sorted_in = materialize(sorted_in.select("stock_code", "category", "words"))
    common = sorted_in.select("category", F.explode("words").alias("word")).groupBy("category", "word").agg(F.count("*").alias("n"))
    themes = common.groupBy("category").agg(F.min(F.struct(-F.col("n"), "word")).getField("word").alias("theme"))
    return sorted_in.join(F.broadcast(themes), "category").select("stock_code", "category", "theme")
