"""Packs tokenized documents into fixed-length training sequences.

Each partition first packs its own pieces best-fit. Sequences that are nearly
full are done. The others become items themselves: they are dealt to fewer tasks
and packed again, round after round, until one task has seen all that is left or
a round hardly joins any. Only lengths and checksums travel; no task ever holds
more than its share of open sequences, and every round is written to the shared
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.chunks import ChunkTable, mark_chunks, segments, small_batches, special_tokens
from ledgerlens.session import materialize

SEPARATOR = np.array([0], dtype="<u4").tobytes()
OPEN_PER_TASK = 200_000
JOINED = 200
ENCODED_AT_ONCE = 50
_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {s: np.array([i], dtype="<u4").tobytes() for s, i in special_tokens(tokenizer_json).items()}
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        for token, number in vocab.items():  # in the byte alphabet, a character stands for a byte
            self.token_bytes[number] = len(token)
        self.table = ChunkTable(self._encode_chunks)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # The tokenizer's results take some hundred bytes a token, so only a few exist at a time.
        groups = (texts[start : start + ENCODED_AT_ONCE] for start in range(0, len(texts), ENCODED_AT_ONCE))
        return [np.array(e.ids, dtype="<u4") for g in groups for e in self.tokenizer.encode_batch_fast(g, add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # Chunks that start with a space and a visible character are encoded some hundred at a time and cut by their bytes.
        out = [b""] * len(chunks)
        joinable = [i for i, c in enumerate(chunks) if c[:1] == " " and not c[1:2].isspace() and len(c) > 1]
        alone = list(set(range(len(chunks))).difference(joinable))
        for i, ids in zip(alone, self._ids([chunks[i] for i in alone])):
            out[i] = ids.tobytes()
        parts = ["".join([chunks[i] for i in joinable[start : start + JOINED]]) for start in range(0, len(joinable), JOINED)]
        ids = b"".join(map(np.ndarray.tobytes, self._ids(parts)))
        ends = np.cumsum(self.token_bytes[np.frombuffer(ids, dtype="<u4")])
        begins = np.cumsum([0] + [len(chunks[i].encode()) for i in joinable])
        cuts = (4 * np.searchsorted(ends, begins, side="right")).tolist()
        for i, start, end in zip(joinable, cuts, cuts[1:]):
            out[i] = ids[start:end]
        return out

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """Encodes each distinct chunk once, then gathers the ids of all chunks from one array."""
        # A part with NUL characters is one chunk, as they mark where chunks begin.
        whole = ["\0" in p for p in parts]
        marked = ["" if alone else mark_chunks(p) for p, alone in zip(parts, whole)]
        chunks = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        words = chunks.flatten().dictionary_encode()
        coded = self.table.of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        word = words.indices.to_numpy()
        lengths = sizes[word]
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[word] - ends + lengths, lengths) + np.arange(lengths.sum())
        ids = np.frombuffer(b"".join(coded), dtype="<u4")[places]
        cuts = np.r_[0, ends][chunks.offsets.to_numpy()].tolist()
        for part, alone, start, end in zip(parts, whole, cuts, cuts[1:]):
            yield self._ids([part])[0].tobytes() if alone else ids[start:end].tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        cut = [segments(t, self.special) for t in texts]
        coded = self._encode_parts([s for parts in cut for s in parts[::2]])
        for parts in cut:
            yield b"".join(self.special[p] if i % 2 else next(coded) for i, p in enumerate(parts))


def _encoder(source: str) -> Encoder:
    key = hashlib.sha1(source.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(source)
    return _encoders[key]


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize every document, end it with id 0 and cut it where it exceeds ``capacity``.

    Returns per piece: the document's id, piece (from 0), start (the document's ids
    before it), length, ids_crc32 (of the unsigned 32-bit ids) and, if asked for, ids.
    All pieces but the first are full. A null text counts as empty: one piece of length 1.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    given = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    fields = ["doc_id " + given.schema["doc_id"].dataType.simpleString(), "piece int", "start long", "length long", "ids_crc32 long"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in small_batches(batches, most=2_000_000):
            texts, out = batch.column(1).to_pylist(), []
            for row, ids in enumerate(encoder.encode(texts)):
                ids += SEPARATOR
                total = len(ids) // 4
                end = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    part = ids[4 * start : 4 * end]
                    out.append((row, piece, start, end - start, zlib.crc32(part), part if with_ids else None))
                    start, end, piece = end, end + capacity, piece + 1
            row, piece, start, length, crc, parts = zip(*out) if out else [()] * 6
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(c, pa.int64()) for c in (start, length, crc)]
            if with_ids:
                columns.append(pa.array([np.frombuffer(p, dtype="<u4").astype("int32") for p in parts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema])

    schema = fields + ["ids array<int>"] * with_ids
    return given.mapInArrow(pieces, ", ".join(schema))


def best_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Best-fit decreasing: for each size, the index of the item that opened its bin, and its place there.

    ``sizes`` must fall. Bins with equal room are kept in one list, and the set of
    rooms that have bins is the bits of one integer, so an item takes constant time.
    """
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    free, placed = 0, []
    for i, size in enumerate(sizes):
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            first, used = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, first, used = capacity, i, 0
        placed.append((first, used))
        if left := room - size:
            rooms[left].append((first, used + size))
            free |= 1 << left
    return placed


def _pack_partition(capacity: int):
    """Packs the open sequences of one partition; a sequence is named by the item that opened it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        items, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        sizes = np.bincount(item, weights=table["length"].to_numpy()).astype(np.int64)
        order = np.argsort(-sizes, kind="stable")
        placed = np.array(best_fit(sizes[order].tolist(), capacity), dtype=np.int64).reshape(-1, 2)
        opened, shift = np.empty_like(order), np.empty_like(order)
        opened[order], shift[order] = order[placed[:, 0]], placed[:, 1]
        filled = np.bincount(opened, weights=sizes, minlength=len(items)).astype(np.int64)
        new = {"sequence_id": items[opened[item]], "offset": table["offset"].to_numpy() + shift[item], "filled": filled[opened[item]]}
        for name, values in new.items():
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield from table.to_batches()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048, nearly_full: float = 0.99) -> DataFrame:
    """Assign pieces (with a ``length`` from 1 to ``capacity``) to as few sequences as best-fit finds.

    Adds sequence_id, offset (gapless from 0) and filled (the sequence's total length).
    No piece is dropped; repeated rows are packed each on their own; an empty table
    gives an empty result.
    """
    given = pieces.withColumn("sequence_id", F.monotonically_increasing_id())
    given = given.withColumn("offset", F.lit(0).cast("long")).withColumn("filled", F.lit(0).cast("long"))
    pack, schema = _pack_partition(capacity), given.schema
    # Written first, so that a task does not run the workers of both steps at once.
    packed = materialize(materialize(given).mapInArrow(pack, schema))
    done, before = [], None
    while True:
        is_open = F.col("filled") < nearly_full * capacity
        waiting = packed.filter(is_open)
        count = waiting.filter("offset = 0").count()
        if count < 2 or before is not None and (before[1] == 1 or count > 0.99 * before[0]):
            return _union([*done, packed])
        done.append(packed.filter(~is_open))
        tasks = math.ceil(count / OPEN_PER_TASK)
        packed = materialize(waiting.repartition(tasks, "sequence_id").mapInArrow(pack, schema))
        before = (count, tasks)


def _union(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, **columns) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return pack_pieces(tokenized_pieces(docs, tokenizer_path, capacity, **columns), capacity).drop("filled")


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """The sequences themselves: sequence_id and ids, ready to be written as training files.

    ``placed`` is what pack_documents returned for the same documents; ids of documents must be unique.
    """
    ids = tokenized_pieces(docs, tokenizer_path, capacity, with_ids=True).select("doc_id", "piece", "ids")
    whole = placed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id")
    return whole.agg(F.flatten(F.sort_array(F.collect_list(F.struct("offset", "ids"))).getField("ids")).alias("ids"))
