"""Quality rules for documents, compiled from a threshold table into one projection.

Every measure is a built-in Spark expression over the text of a row: no shuffle,
no user function. A document is kept if all its measures lie within the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import SPACES, bind, words

WINDOW = 8
# Frequent function words of English, German, French and Spanish; texts in other languages need none of them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the be to of and that have with is in it for on was as at by this are from "
    "der die das und ist nicht mit ein zu den von sich auf für "
    "le la les des et est une que dans pour un du de en "
    "el los las y por con para del se no"
).split()

# measure: (lowest, highest) value of a document that is kept
THRESHOLDS = {
    "mean_word_chars": (2.5, 12.0),
    "symbols_per_word": (0.0, 0.1),
    "exclamations_per_word": (0.0, 0.3),
    "lettered_words": (0.7, 1.0),
    "stop_words": (0.01, 1.0),
    "doubled_words": (0.0, 0.3),
    "duplicate_lines": (0.0, 0.5),
    "bullet_lines": (0.0, 0.9),
    "ellipsis_lines": (0.0, 0.5),
}


def repeated_words(tokens: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in the text, its first place included.

    Windows are compared by 64-bit hashes. Only texts with an equal pair of windows
    are sorted to find where they are.
    """

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(ordered: Column) -> Column:
            def again(x: Column, k: Column) -> Column:
                return F.coalesce(
                    (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]),
                    F.get(ordered, k + 1)["h"] == x["h"], F.get(ordered, k - 1)["h"] == x["h"], F.lit(False),
                )

            return F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(
            bind(placed, twice),
            start,
            lambda acc, i: F.struct(
                (i + WINDOW).alias("end"), (acc["total"] + i + WINDOW - F.greatest(acc["end"], i)).alias("total")
            ),
            lambda acc: acc["total"],
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) > WINDOW, bind(bind(hashes, windows), count)).otherwise(0).cast("long")


def quality_measures(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add a struct column ``quality`` with the counts and ratios of each text.

    A null text has no words; ratios over no words or lines are 0. The share of stop words is 1
    for a text whose language is known to have others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    other_language = F.coalesce(~F.col(lang_col).isin(*STOP_WORD_LANGUAGES), F.lit(False))

    def measure(tokens: Column, lines: Column) -> Column:
        n, n_lines = F.size(tokens), F.size(lines)

        def per(part: Column, whole: Column) -> Column:
            return F.when(whole > 0, part / whole).otherwise(0.0)

        def share(test) -> Column:
            return per(F.size(F.filter(lines, test)), n_lines)

        def characters(listed: str) -> Column:
            return F.length(text) - F.length(F.translate(text, listed, ""))

        word_chars = F.length(F.translate(text, SPACES, ""))
        symbols = characters("#*$%&|<>")
        duplicates = n_lines - F.size(F.array_distinct(lines))
        return F.struct(
            n.cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            duplicates.cast("long").alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"),
            per(word_chars, n).alias("mean_word_chars"),
            per(symbols, n).alias("symbols_per_word"),
            per(characters("!"), n).alias("exclamations_per_word"),
            per(F.size(F.filter(tokens, lambda w: w.rlike(r"\p{L}"))), n).alias("lettered_words"),
            F.when(other_language, 1.0).otherwise(
                per(F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))), n)).alias("stop_words"),
            per(F.size(F.filter(tokens, lambda w, i: F.get(tokens, i - 1) == w)), n).alias("doubled_words"),
            per(duplicates, n_lines).alias("duplicate_lines"),
            share(lambda line: line.rlike(r"^\s*[-*•‣]")).alias("bullet_lines"),
            share(lambda line: line.rlike(r"(\.\.\.|…)\s*$")).alias("ellipsis_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    both = F.struct(words(text).alias("tokens"), lines.alias("lines"))
    return docs.withColumn("quality", bind(both, lambda b: measure(b["tokens"], b["lines"])))


def quality_verdicts(
    docs: DataFrame, thresholds: dict[str, tuple[float, float]] | None = None, id_col: str = "doc_id", text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Measure every document and say whether it is kept, and by which rules not.

    Returns the id, the counts, base_failed (fewer than 20 words, or more than 30% of
    the words in repeated windows), kept, and failed_rules. A null or empty text has no
    words and is not kept. Repeated rows and null ids are judged like any other row.
    """
    q = quality_measures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))).select("id", "quality.*")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    limits = THRESHOLDS if thresholds is None else thresholds
    failed = F.array_compact(
        F.array(*(F.when(~F.col(name).between(low, high), F.lit(name)) for name, (low, high) in limits.items()))
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return q.select(
        F.col("id").alias(id_col), *counts, base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"),
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass the rules, with their columns as they were."""
    given = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    q = quality_measures(given)
    good = (F.col("quality.n_words") >= 20) & (100 * F.col("quality.n_repeat_words") <= 30 * F.col("quality.n_words"))
    for name, (low, high) in THRESHOLDS.items():
        good &= F.col(f"quality.{name}").between(low, high)
    return q.filter(good).select("row.*")
