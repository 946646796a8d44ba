"""How far the sources of a corpus differ in their words, language by language.

1. Terms that enough documents of a language hold make up its vocabulary, in byte order.
2. The texts are read again and their terms streamed through the vocabulary, a minimal
   acyclic transducer, which gives each kept term its place in that order. A large
   vocabulary is cut into parts, and the terms of the texts go to the part they fall into.
3. Counts are compared by blocks of terms: each block adds its share to the divergence of
   every two sources and names the terms that stand out most. Places break ties.

All arithmetic is in whole numbers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import with_positions
from ledgerlens.llm.chunks import small_batches
from ledgerlens.llm.vocabulary import Transducer
from ledgerlens.session import materialize, new_work_dir

# Letters are A-Z, a-z and everything beyond ASCII; all other bytes separate terms.
LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
TERMS_PER_PART = 200_000
BYTES_PER_SLICE = 48_000_000
CELLS_PER_BLOCK = 1_000_000
# Distinct terms that a worker holds before it passes them on.
HELD = 400_000
UNIT = 1_000_000_000


def terms(text: str) -> list[bytes]:
    """The runs of letters in a text, A-Z in lower case."""
    return text.encode().translate(LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch], groups: int, values) -> Iterator[dict[tuple, Counter]]:
    """Counters for each combination of the first ``groups`` columns, handed on before they grow too large."""
    counters: dict[tuple, Counter] = defaultdict(Counter)
    for batch in small_batches(batches, text_column=groups):
        *keys, texts = (c.to_pylist() for c in batch.columns)
        for key, text in zip(zip(*keys), texts):
            counters[key].update(values(text))
        if sum(map(len, counters.values())) > HELD:
            yield counters
            counters = defaultdict(Counter)
    yield counters


def _term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for counters in _counted(batches, 1, lambda text: set(terms(text))):
        for (lang,), found in counters.items():
            names = pa.array(list(found), pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * len(found), pa.string()), names, pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])


def _term_stream(starts: dict[str, list[bytes]]):
    """Sends the terms of each language and source to the vocabulary parts that begin with ``starts``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counters in _counted(batches, 2, terms):
            rows = []
            for (lang, source), found in counters.items():
                names = sorted(found)
                cuts = [bisect_left(names, start) for start in starts.get(lang, [])] + [len(names)]
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        rows.append((lang, source, part, b" ".join(names[a:b]), [found[t] for t in names[a:b]]))
            if rows:
                kinds = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "terms", "counts"])

    return send


COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("place", pa.int64()), ("n", pa.int64())])


def _recount(stream: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Streams the terms that came to one vocabulary part through its transducer; counts those it knows."""
    if not stream.num_rows:
        return COUNTS.empty_table()
    words = [w.encode() for w in vocabulary.sort_by("place")["term"].to_pylist()]
    transducer, first = Transducer.build(words), vocabulary["place"].to_numpy().min()
    counts: dict[str, np.ndarray] = {}
    for source, names, found in zip(*(stream[c].to_pylist() for c in ("source", "terms", "counts"))):
        places = transducer.places(names.split())
        known = places >= 0
        counts.setdefault(source, np.zeros(len(words), np.int64))[places[known]] += np.array(found)[known]
    lang, parts = stream["lang"][0].as_py(), []
    for source, row in counts.items():
        seen = np.flatnonzero(row)
        names = [pa.array([value] * len(seen), pa.string()) for value in (lang, source)]
        parts.append(pa.table([*names, pa.array(seen + first), pa.array(row[seen])], schema=COUNTS))
    return pa.concat_tables(parts)


def share(count: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * kept)), three digits at a time so that nothing overflows."""
    whole = total + 2 * kept
    result, rest = np.divmod(count + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """Compares all sources of a language over one block of terms."""

    def compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
        names, totals, kept = sources["source"].to_pylist(), sources["total"].to_numpy(), sources["kept"][0].as_py()
        row_of = {name: i for i, name in enumerate(names)}
        places, column = np.unique(counts["place"].to_numpy(), return_inverse=True)
        matrix = np.zeros((len(names), len(places)), dtype=np.int64)
        matrix[[row_of[s] for s in counts["source"].to_pylist()], column] = counts["n"].to_numpy()
        p, q = share(matrix, totals[:, None], kept), share(matrix.sum(axis=0), totals.sum(), kept)
        rows = []
        for i, name in enumerate(names):
            apart = gap(p[i], p[i + 1 :]).sum(axis=1).tolist()
            for other, value in zip(names[i + 1 :], apart):
                rows += [(name, other, None, value), (other, name, None, value)]
            typical = np.flatnonzero((matrix[i] > 0) & (p[i] > q))
            values = gap(p[i][typical], q[typical])
            best = np.lexsort((typical, -values))[:top]
            rows += [(name, None, int(places[t]), int(v)) for t, v in zip(typical[best], values[best])]
        lang = sources["language"][0].as_py()
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 4, kinds)]
        return pa.table([pa.array([lang] * len(rows), pa.string()), *columns], ["lang", "source", "other", "place", "value"])

    return compare


def vocabularies(texts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, place, part): the terms in ``min_docs`` documents of a language, numbered from 0 in byte order."""
    found = texts.select("lang", "text").mapInArrow(_term_documents, "lang string, term string, n long")
    kept = found.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_docs).drop("n")
    place = F.col("position") - 1
    part = F.floor(place / TERMS_PER_PART).alias("part")
    return materialize(with_positions(kept, [F.col("term")], group_by=["lang"]).select("lang", "term", place.alias("place"), part))


def term_counts(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, place, n): how often each kept term occurs in each source."""
    spark = texts.sparkSession
    # The first term of each part: one row for every 200,000 terms.
    starts: dict[str, list[bytes]] = {}
    for r in kept.filter(F.col("place") % TERMS_PER_PART == 0).orderBy("lang", "place").collect():
        starts.setdefault(r["lang"], []).append(r["term"].encode())
    folder = new_work_dir(spark, "term_stream")
    schema = "lang string, source string, part long, terms binary, counts array<long>"
    texts.select("lang", "source", "text").mapInArrow(_term_stream(starts), schema).write.parquet(folder)
    stream = spark.read.parquet(folder)
    # What comes to one part is dealt over slices of bounded size, each with the vocabulary of the part.
    slices = materialize(stream.groupBy("lang", "part").agg(F.ceil(F.sum(F.length("terms")) / BYTES_PER_SLICE).alias("slices")))
    dealt = stream.join(F.broadcast(slices), ["lang", "part"]).withColumn("slice", F.pmod(F.xxhash64("source", "terms"), "slices"))
    words = kept.join(F.broadcast(slices), ["lang", "part"]).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    keys = ["lang", "part", "slice"]
    counted = dealt.drop("slices").groupBy(*keys).cogroup(words.drop("slices").groupBy(*keys)).applyInArrow(
        _recount, "lang string, source string, place long, n long")
    return counted.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    Terms are runs of letters, with A-Z in lower case. A language keeps the terms that at
    least ``min_docs`` of its documents hold. Returns (lang, source, part, item, value, rank):
    with part "pair", item is another source of the language and value their divergence over
    all kept terms; with part "term", item is a term that the source uses more than its
    language does, the ``top`` most telling ones. Rank 1 has the highest value; items in byte
    order break ties.

    Null in text, language or source counts as empty text, and such a source or language is a
    group like any other. Repeated rows all count. A source without terms is compared too.
    """
    names = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    texts = docs.select(*names)
    kept = vocabularies(texts, min_docs)
    counts = materialize(term_counts(texts, kept))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = materialize(groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "kept"))

    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    block = F.floor(F.col("place") / max(1, CELLS_PER_BLOCK // most)).alias("block")
    placed = counts.select("*", block)
    everyone = placed.select("lang", "block").distinct().join(groups, "lang").withColumnsRenamed({"lang": "language", "block": "number"})
    compared = materialize(placed.groupBy("lang", "block").cogroup(everyone.groupBy("language", "number")).applyInArrow(
        _compare(top), "lang string, source string, other string, place long, value long"))

    apart = compared.filter("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source != item").join(apart, ["lang", "source", "item"], "left")
    in_group = Window.partitionBy("lang", "source")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(in_group.orderBy(F.desc("value"), "item")))
    telling = compared.filter("place is not null").withColumn("rank", F.row_number().over(in_group.orderBy(F.desc("value"), "place")))
    telling = telling.filter(F.col("rank") <= top).join(kept, ["lang", "place"])
    return pairs.union(telling.select("lang", "source", F.lit("term"), F.col("term"), "value", "rank"))
