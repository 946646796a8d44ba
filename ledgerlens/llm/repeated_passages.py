"""Removes passages of 50 words that an earlier document already holds.

Every run of 50 consecutive words is a window. Windows are compared exactly and across
the whole corpus, by partitions of super-k-mers:

1. The minimiser of a window is the smallest hash among its runs of eight words.
   Neighbouring windows mostly share it. Equal windows have equal minimisers, so only
   minimisers that occur in two documents can lead to a repeat; most do not.
2. Consecutive windows with the same shared minimiser travel as one piece of text to the
   bucket of that minimiser. There their words are numbered, and sorting finds equal
   windows and the smallest id among their documents.
3. A minimiser inside a passage that very many documents hold would fill its bucket. Its
   windows travel alone instead, as fingerprints of 128 bits that Spark combines before
   the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.chunks import small_batches
from ledgerlens.session import materialize, new_work_dir

WINDOW = 50
MINIMISER = 8
# A minimiser in more places than this is compared by fingerprints.
COMMON = 10_000
PIECES_PER_BUCKET = 40_000
SPACE = 32


def _mix(a: np.ndarray, b: np.ndarray, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """One hash for each pair of hashes; the order within the pair counts."""
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(factor) + b
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _run_hashes(words: np.ndarray, length: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Hashes of all runs of ``length`` words, from those of runs half as long."""
    width, runs = 1, words
    while width < length:
        step = min(width, length - width)
        runs = _mix(runs[:-step], runs[step:], factor)
        width += step
    return runs


def _sliding_least(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class Words:
    """The words of some texts, laid end to end with one space between them."""

    def __init__(self, texts: list[str]):
        split = [t.encode().split() for t in texts]  # of bytes: only ASCII white space separates
        self.data = b" ".join(b" ".join(s) for s in split if s)
        buffer = np.frombuffer(self.data, dtype=np.uint8)
        spaces = np.flatnonzero(buffer == SPACE)
        self.begins = np.r_[0, spaces + 1] if len(buffer) else spaces
        self.ends = np.r_[spaces, len(buffer)] if len(buffer) else spaces
        self.sizes = np.array([len(s) for s in split], dtype=np.int64)
        self.text_of = np.repeat(np.arange(len(texts)), self.sizes)
        self.first_of = np.cumsum(self.sizes) - self.sizes

    def hashes(self) -> np.ndarray:
        """A polynomial over the bytes of each word, a megabyte at a time."""
        buffer = np.frombuffer(self.data, dtype=np.uint8)
        lengths = self.ends - self.begins
        powers = np.cumprod(np.full(lengths.max(), 0xC2B2AE3D27D4EB4F, dtype=np.uint64))
        cuts = np.unique(np.searchsorted(self.begins, np.arange(0, len(buffer), 1 << 20)))
        parts = []
        for a, b in zip(cuts, [*cuts[1:], len(lengths)]):
            if b > a:
                start, end = self.begins[a], self.ends[b - 1]
                place = np.arange(start, end) - np.repeat(self.begins[a:b], np.minimum(lengths[a:b] + 1, end - self.begins[a:b]))
                known = powers[np.minimum(place, len(powers) - 1)] * (buffer[start:end] + np.uint64(1))
                known[self.ends[a : b - 1] - start] = 0
                parts.append(np.add.reduceat(known, self.begins[a:b] - start))
        return _mix(np.concatenate(parts), lengths.astype(np.uint64))

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of consecutive windows with one minimiser: (word hashes, first window, last window, minimiser)."""
        if len(self.begins) < WINDOW:
            return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)
        words = self.hashes()
        least = _sliding_least(_run_hashes(words, MINIMISER), WINDOW - MINIMISER + 1).view(np.int64)
        starts = np.flatnonzero(self.text_of[: len(least)] == self.text_of[WINDOW - 1 :])
        keys, texts = least[starts], self.text_of[starts]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])][: len(keys)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(keys)][: len(first)] - 1
        return words, starts[first], starts[last], keys[first]


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = Words(batch.column(1).to_pylist())
        _, first, _, keys = words.windows()
        ids = batch.column(0).take(pa.array(words.text_of[first]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(keys)], ["doc_id", "minimiser"])


PIECES = "doc_id long, tag long, begin long, minimiser long, words string, low long, high long"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts out what has to be compared: the text of a run of windows, or the fingerprints of its windows."""
    for batch in small_batches(batches):
        words = Words(batch.column(1).to_pylist())
        hashes, first, last, keys = words.windows()
        rare, common = (np.unique(batch.column(c).flatten().to_numpy()) for c in (3, 4))
        sent = np.isin(keys, rare)
        cut = zip(words.begins[first[sent]].tolist(), words.ends[last[sent] + WINDOW - 1].tolist())
        texts = [words.data[a:b] for a, b in cut]
        # Common minimisers: every window by itself.
        alone = np.isin(keys, common)
        lengths = (last - first + 1)[alone]
        single = np.repeat(first[alone] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        low, high = (
            _run_hashes(hashes, WINDOW, f)[single].view(np.int64) if len(single) else np.empty(0, np.int64)
            for f in (0x9E3779B97F4A7C15, 0xA0761D6478BD642F)
        )
        places = np.r_[first[sent], single]
        owner = words.text_of[places]
        nothing = [pa.nulls(len(texts), pa.int64()), pa.nulls(len(single), pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(owner)),
                batch.column(2).take(pa.array(owner)),
                pa.array(places - words.first_of[owner]),
                pa.concat_arrays([pa.array(keys[sent]), nothing[1]]),
                pa.concat_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.nulls(len(single), pa.string())]),
                pa.concat_arrays([nothing[0], pa.array(low)]),
                pa.concat_arrays([nothing[0], pa.array(high)]),
            ],
            [f.split()[0] for f in PIECES.split(", ")],
        )


def repeated_ranges(pieces: pa.Table) -> pa.Table:
    """Ranges of words [begin, end) in the pieces of one bucket that a document with a smaller id holds too."""
    texts = pieces["words"].combine_chunks().dictionary_encode()
    which, doc = texts.indices.to_numpy(), pieces["doc_id"].to_numpy()
    words = pc.split_pattern(texts.dictionary, " ")
    offsets = words.offsets.to_numpy().astype(np.int64)
    # Numbers of longer and longer runs of words, equal only for equal runs.
    width, runs = 1, words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    while width < WINDOW:
        step = min(width, WINDOW - width)
        runs = np.unique(runs[:-step] * (runs.max() + 1) + runs[step:], return_inverse=True)[1]
        width += step
    held_by = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
    np.minimum.at(held_by, which, doc)

    def windows(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window of these texts: the place in ``of``, and that of the window."""
        counts = offsets[of + 1] - offsets[of] - WINDOW + 1
        owner = np.repeat(np.arange(len(of)), counts)
        return owner, offsets[of][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)

    text, place = windows(np.arange(len(held_by)))
    first_doc = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, runs[place], held_by[text])
    row, place = windows(which)
    repeated = first_doc[runs[place]] < doc[row]
    row, place = row[repeated], place[repeated]
    new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(place) != 1)][: len(row)])
    last = np.r_[new[1:], len(row)][: len(new)] - 1
    shift = pieces["begin"].to_numpy()[row[new]] - offsets[which[row[new]]]
    found = pieces.select(["doc_id", "tag"]).take(pa.array(row[new]))
    return found.append_column("begin", pa.array(place[new] + shift)).append_column("end", pa.array(place[last] + shift + WINDOW))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.large_string())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for doc, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.encode().split()
            kept, size = words, len(words)
            if ranges:
                keep = np.ones(size, dtype=bool)
                for r in ranges:
                    keep[r["begin"] : r["end"]] = False
                kept = [words[i] for i in np.flatnonzero(keep).tolist()]
            rows.append((doc, size, size - len(kept), b" ".join(kept).decode()))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT)]
        yield pa.RecordBatch.from_arrays(columns, schema=RESULT)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of windows that also start in a document with a smaller id.

    Returns (doc_id, n_words, n_removed, text); the words of text are joined by one space.
    Windows are judged on the given texts, not on what is left of them. A null text has no
    words. Rows without an id keep all their words and take none from others; rows with the
    same id do not take words from each other. Ids are integers; other columns are ignored.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = given.filter("doc_id is not null")
    seeds = materialize(named.mapInArrow(_minimisers, "doc_id long, minimiser long"))
    found = seeds.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    shared = materialize(found.filter("a < b").select("minimiser", "n"))
    rare, common = F.col("n") <= COMMON, F.col("n") > COMMON
    wanted = seeds.join(shared, "minimiser").groupBy("doc_id").agg(
        F.collect_set(F.when(rare, F.col("minimiser"))).alias("rare"),
        F.collect_set(F.when(common, F.col("minimiser"))).alias("common"),
    )
    tagged = named.withColumn("tag", F.xxhash64("text"))
    folder = new_work_dir(spark, "passages")
    tagged.join(wanted, "doc_id").select("doc_id", "text", "tag", "rare", "common").mapInArrow(_pieces, PIECES).write.option(
        "compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)

    buckets = 1 + (shared.filter(rare).agg(F.sum("n")).first()[0] or 0) // PIECES_PER_BUCKET
    bucket = F.pmod(F.xxhash64("minimiser"), F.lit(buckets)).alias("bucket")
    rows = pieces.filter("words is not null").select(bucket, "doc_id", "tag", "begin", "words")
    ranges = rows.groupBy("bucket").applyInArrow(repeated_ranges, "doc_id long, tag long, begin long, end long")

    alone = pieces.filter("words is null").select("doc_id", "tag", "begin", "low", "high")
    first = alone.groupBy("low", "high").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("b")).filter("first < b")
    again = alone.join(materialize(first.drop("b")), ["low", "high"]).filter("first < doc_id")
    ranges = ranges.union(again.select("doc_id", "tag", "begin", (F.col("begin") + WINDOW).alias("end")))

    per_text = ranges.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    joined = given.withColumn("tag", F.xxhash64("text")).join(per_text, ["doc_id", "tag"], "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string").withColumnRenamed("doc_id", id_col)
