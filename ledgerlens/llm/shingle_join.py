"""Near-duplicate documents: all pairs whose word shingles have a Jaccard similarity of 0.75 or more.

The documents' shingles form a sparse document-by-shingle matrix, which is multiplied
with itself in blocks:

1. Each input batch sends its part of the matrix to the blocks of columns, as sorted
   and packed arrays. A block counts in how many documents each shingle occurs and
   sends back the shared ones.
2. Two documents can only reach the similarity if they share one of their rarest
   shingles, a quarter of them. Most documents have enough unique ones to be done here.
3. Documents that share such a shingle form families. Within a family the overlaps of
   whole shingle sets are accumulated, and pairs below the overlap that their sizes
   call for are discarded. A family too large for one task is multiplied block by block.

Documents with equal shingle sets count once until the end. What leaves a task is one
link per document at most, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.chunks import small_batches
from ledgerlens.llm.components import components
from ledgerlens.session import materialize

SHINGLE = 5
COLUMN_BITS = 40
SHINGLES_PER_BLOCK = 2_000_000
_word_hashes: dict[bytes, int] = {}


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles; of the whole text if it is shorter."""
    words = text.encode().lower().split()  # of bytes: only A-Z change, and only ASCII white space separates
    if len(_word_hashes) > 150_000:
        _word_hashes.clear()
    for word in set(words).difference(_word_hashes):
        _word_hashes[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(words))
    if not width:
        return hashes
    mixed = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : len(hashes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def set_hash(shingles: np.ndarray) -> np.uint64:
    """One number for a whole shingle set."""
    return np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1))) if len(shingles) else np.uint64(0)


def _pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, ordered so that the empty high bytes lie together and compress away."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"block": pa.int32(), "source": pa.int64(), "header": pa.bool_()}
    columns = [pa.array(c, kinds.get(n, pa.large_binary())).cast(kinds.get(n, pa.binary())) for n, c in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names)


FIELDS = ["block", "source", "header", "a", "b", "c"]


def _incidence(blocks: int):
    """Cuts the matrix rows of each batch of documents into blocks of columns."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(small_batches(batches)):
            source = TaskContext.get().partitionId() << 24 | number
            sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
            sizes = np.array([len(s) for s in sets], dtype=np.uint64)
            totals = np.array([set_hash(s) for s in sets], dtype=np.uint64)
            rows = [(source % blocks, source, True, _pack(batch.column(0).to_numpy()), _pack(sizes), _pack(totals))]
            columns = np.concatenate([*sets, np.empty(0, np.uint64)]) >> np.uint64(64 - COLUMN_BITS)
            owners = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
            order = np.argsort(columns, kind="stable")
            columns, owners = columns[order], owners[order]
            edges = np.searchsorted(columns, np.array([(k << COLUMN_BITS) // blocks for k in range(blocks + 1)], dtype=np.uint64))
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                if b > a:
                    rows.append((k, source, False, _pack(np.diff(columns[a:b], prepend=np.uint64(0))), _pack(owners[a:b]), b""))
            yield _rows(rows, FIELDS)

    return cut


def _shared_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the documents of each column; sends back the entries of columns with several."""
    entries = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["header"]:
                yield _rows([tuple(row.values())], FIELDS)
            else:
                entries.append((row["source"], np.cumsum(_unpack(row["a"]), dtype=np.uint64), row["b"]))
    if not entries:
        return
    columns = np.concatenate([c for _, c, _ in entries])
    order = np.argsort(columns, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(columns[order]) != 0])
    runs = np.diff(np.r_[starts, len(columns)])
    counts = np.empty(len(columns), dtype=np.uint64)
    counts[order] = np.repeat(runs, runs)
    at = 0
    for source, found, owners in entries:
        count = counts[at : at + len(found)]
        at += len(found)
        if (shared := count > 1).any():
            yield _rows([(0, source, False, _pack(found[shared]), _pack(_unpack(owners)[shared]), _pack(count[shared]))], FIELDS)


def _rare_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, and one for each shared column among its rarest quarter."""
    headers: dict[int, tuple] = {}
    parts: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            values = tuple(_unpack(row[k]) for k in "abc")
            if row["header"]:
                headers[row["source"]] = values
            else:
                parts.setdefault(row["source"], []).append(values)
    for source, (ids, sizes, totals) in headers.items():
        found = parts.pop(source, [])
        columns, owners, counts = (np.concatenate([p[k] for p in found] or [np.empty(0, np.uint64)]) for k in range(3))
        owners = owners.astype(np.int64)
        order = np.lexsort((columns, counts, owners))
        columns, owners = columns[order], owners[order]
        shared = np.bincount(owners, minlength=len(ids))
        rank = np.arange(len(owners)) - np.repeat(np.cumsum(shared) - shared, shared)
        size = sizes.astype(np.int64)
        # One place more than the bound, should two shingles of a document fall into one column.
        room = size - (3 * size + 3) // 4 + 2 - (size - shared)
        rare = rank < room[owners]
        rows = np.concatenate([np.arange(len(ids)), owners[rare]])
        column = pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(columns[rare].astype(np.int64))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)[rows]), pa.array(size[rows]), pa.array(totals.view(np.int64)[rows]), column],
            ["doc_id", "n_shingles", "node", "column"],
        )


def overlap_links(nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (a, b) that connect all sets with a Jaccard similarity of 0.75 or more.

    Row by row of the product: the overlaps of a set with all earlier ones are the counts
    of their entries in its columns. Only the first link into each group already connected is kept.
    """
    sizes = np.array([len(s) for s in sets])
    flat, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    by_column = owners[np.argsort(inverse, kind="stable")]
    ends = np.cumsum(np.bincount(inverse, minlength=len(flat)))
    begins = np.r_[0, ends[:-1]]
    group, links, at = np.arange(len(sets)), [], 0
    for i, size in enumerate(sizes):
        columns = inverse[at : at + size]
        at += size
        lengths = ends[columns] - begins[columns]
        places = np.repeat(begins[columns] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        overlap = np.bincount(by_column[places], minlength=len(sets))[:i]
        near = np.flatnonzero(100 * overlap >= 75 * (size + sizes[:i] - overlap))
        for g in np.unique(group[near]):
            links.append((int(nodes[i]), int(nodes[near[np.argmax(group[near] == g)]])))
            group[group == g] = group[i]
    return links


def _multiply_block(pdf: pd.DataFrame) -> pd.DataFrame:
    sets: dict[int, np.ndarray] = {}
    for node, text in zip(pdf["node"].tolist(), pdf["text"]):
        # Rows that repeat an id may hold other texts than the one meant.
        if node not in sets and int(set_hash(shingles := shingle_set(text)).view(np.int64)) == node:
            sets[node] = shingles
    nodes = sorted(sets)
    links = overlap_links(np.array(nodes), [sets[n] for n in nodes]) if nodes else []
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        yield pa.RecordBatch.from_arrays([pa.array([len(shingle_set(t)) for t in batch.column(1).to_pylist()], pa.int64())], ["n_shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns per row: the id, n_shingles (distinct five-word shingles; a shorter text is
    one shingle) and component_id, the smallest id reachable by links of similarity 0.75
    or more. Words are compared with A-Z lower-cased. A document without words, or with a null
    text, has no shingles and is alone. A row without an id can't be named: its component
    is null. Ids are integers; rows that repeat an id stay as they are.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), text)
    named = given.filter("doc_id is not null")
    blocks = 2 * max(4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = "block int, source long, header boolean, a binary, b binary, c binary"
    matrix = named.mapInArrow(_incidence(blocks), schema).repartition(blocks, "block")
    shared = matrix.mapInArrow(_shared_columns, schema).repartition(blocks, "source")
    rare = materialize(shared.mapInArrow(_rare_columns, "doc_id long, n_shingles long, node long, column long"))

    sized = rare.filter("column is null").drop("column")
    entries = rare.filter("column is not null").select("column", "node", "n_shingles").distinct()
    first = entries.groupBy("column").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    families = components(entries.join(first, "column").select(F.col("node").alias("a"), F.col("first").alias("b")))
    families = families.withColumnRenamed("component", "family")

    members = families.join(sized.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n")), "node")
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / SHINGLES_PER_BLOCK).cast("int").alias("parts"), F.count("*").alias("size"))
    placed = members.join(parts.filter("size > 1"), "family").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    # Every pair of parts meets in one task; a family of one part is one task.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("doc_id", "node", "family", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("col"))
    texts = placed.join(named.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id")
    links = texts.select("node", "text", "family", "row", "col").groupBy("family", "row", "col").applyInPandas(_multiply_block, "a long, b long")

    linked = components(links)
    grouped = sized.join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
    named_groups = grouped.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    result = grouped.join(named_groups, "group", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce(alone, "component_id").alias("component_id")
    )
    unnamed = given.filter("doc_id is null").mapInArrow(_count_shingles, "n_shingles long")
    nothing = F.lit(None).cast("long")
    return result.unionByName(unnamed.select(nothing.alias(id_col), "n_shingles", nothing.alias("component_id")))
