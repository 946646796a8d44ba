"""Mixes sources to target weights along a tree, such as domain, language, source.

Weights are shared out from the root. A node that has too few tokens for its share,
even when repeated for the allowed epochs, passes the rest to its siblings; only what
a whole branch cannot take goes to the branches beside it. Each leaf then takes its
documents as often as whole epochs fit, and a prefix of one more seeded epoch.

Within a leaf, documents have a seeded place in one of 4,096 buckets, and every epoch
starts at another bucket. Only the bucket in which the prefix ends has to be sorted,
so a source that holds a third of all rows needs no task of that size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import words

BUCKETS = 4096
Path = tuple[str, ...]


def share_out(budget: float, supplies: dict[Path, float], weights: dict[Path, float], epochs: int) -> dict[Path, float]:
    """Tokens for each leaf. ``weights`` may name any node by its path; others weigh 1 among their siblings."""

    def divide(node: Path, amount: float) -> dict[Path, float]:
        if node in supplies:
            return {node: amount}
        room: dict[Path, float] = {}
        for leaf, supply in supplies.items():
            if leaf[: len(node)] == node:
                child = leaf[: len(node) + 1]
                room[child] = room.get(child, 0.0) + supply * epochs
        given, open_ = dict.fromkeys(room, 0.0), {c for c in room if weights.get(c, 1.0) > 0}
        left = min(amount, sum(room[c] for c in open_))
        while open_ and left > 1e-9 * max(amount, 1.0):
            total = sum(weights.get(c, 1.0) for c in open_)
            shares = {c: left * weights.get(c, 1.0) / total for c in open_}
            full = {c for c in open_ if given[c] + shares[c] >= room[c]}
            for c in full or open_:
                taken = min(shares[c], room[c] - given[c])
                given[c] += taken
                left -= taken
            open_ = open_ - full if full else set()
        return {leaf: part for c, part_ in given.items() for leaf, part in divide(c, part_).items()}

    return divide((), budget) if supplies else {}


def mix_sources(
    docs: DataFrame, levels: dict, weights: Callable[[dict[Path, float]], dict[Path, float]], budget: int | None = None, epochs: int = 2, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", mix_col: str = "mix",
) -> DataFrame:
    """Select documents so that the nodes of the tree hold their target share of the words.

    ``levels`` maps names to the columns or expressions of the tree from the top; null
    stands for a node "unknown". ``weights`` makes the weights of the words in each leaf. ``budget`` is in words and defaults to all that is there.
    The number of leaves must fit the driver. Returns the given columns and ``mix_col``, a struct
    of the levels, the epoch (from 0) and n_tokens; a document stands once for each epoch that
    takes it. A given column of that name is replaced. A null or empty text has no words and goes with
    its bucket. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    leaf = F.array(*(F.coalesce(F.expr(e) if isinstance(e, str) else e, F.lit("unknown")) for e in levels.values()))
    place = F.xxhash64(F.lit(seed), F.col(id_col), text)
    given = docs.select(
        F.struct("*").alias("row"), leaf.alias("leaf"), F.size(words(text)).cast("long").alias("n_tokens"),
        place.alias("place"), F.pmod(place, F.lit(BUCKETS)).cast("int").alias("bucket"),
    )
    sums = given.groupBy("leaf", "bucket").agg(F.sum("n_tokens").alias("tokens"))
    supplies = {tuple(r["leaf"]): float(r["tokens"]) for r in sums.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    total = sum(supplies.values()) if budget is None else budget
    takes = []
    for path, tokens in share_out(total, supplies, weights(supplies), epochs).items():
        supply = supplies[path]
        whole = int(tokens / supply + 1e-9) if supply else 0
        takes.append((list(path), whole, int(tokens - whole * supply + 1e-6)))
    plan = docs.sparkSession.createDataFrame(takes, "leaf array<string>, whole int, rest long")
    plan = plan.withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "leaf", "whole"), F.lit(BUCKETS)).cast("int"))

    turn = F.pmod(F.col("bucket") - F.col("start"), F.lit(BUCKETS))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("leaf").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = sums.join(F.broadcast(plan), "leaf").withColumn("turn", turn).withColumn("before", before)
    ends = ends.filter("before + tokens > rest").groupBy("leaf").agg(F.min(F.struct("turn", "before")).alias("end"))
    plan = plan.join(ends, "leaf", "left").select(
        "leaf", "whole", "rest", "start", F.coalesce("end.turn", F.lit(BUCKETS)).alias("end"), F.coalesce("end.before", F.lit(0)).alias("before")
    )
    placed = given.join(F.broadcast(plan), "leaf").withColumn("turn", turn)
    so_far = F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("place", f"row.{id_col}"))
    split = placed.filter("turn = end").withColumn("more", (F.col("before") + so_far <= F.col("rest")).cast("int"))
    rest = placed.filter("turn != end").withColumn("more", (F.col("turn") < F.col("end")).cast("int"))
    taken = rest.unionByName(split).withColumn("times", F.col("whole") + F.col("more")).filter("times > 0")
    taken = taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    names = [F.get("leaf", F.lit(i)).alias(name) for i, name in enumerate(levels)]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != mix_col.lower()]
    return taken.select(*kept, F.struct(*names, "epoch", "n_tokens").alias(mix_col))


# A source's family (the name without its number) is its domain.
DOCUMENT_LEVELS = {"domain": "nullif(regexp_extract(source, '^[^0-9]+', 0), '')", "lang": "lang", "source": "source"}


def language_weights(supplies: dict[Path, float], shares: dict[str, float]) -> dict[Path, float]:
    """The same language shares below every domain. Languages without a share keep the part of the words they have."""
    words_of: dict[str, dict[str, float]] = {}
    for (domain, lang, *_), tokens in supplies.items():
        of_domain = words_of.setdefault(domain, {})
        of_domain[lang] = of_domain.get(lang, 0.0) + tokens
    weights = {}
    for domain, tokens in words_of.items():
        listed = [lang for lang in tokens if lang in shares and tokens[lang]]
        share, held = sum(shares[lang] for lang in listed), sum(tokens[lang] for lang in listed)
        per_word = share / held if share else 1.0
        weights |= {(domain, lang): shares.get(lang, n * per_word) for lang, n in tokens.items()}
    return weights


def mix_documents(docs: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Mix documents to language shares, with equal weight for the sources of a language."""
    return mix_sources(docs, DOCUMENT_LEVELS, lambda supplies: language_weights(supplies, shares))
