"""Token counts of whole texts by rank-synchronous merging of numpy arrays.

The pre-tokens of many texts are held as one flat array of symbols with a
sequence number for each. In every round, each sequence merges all places of its
lowest-ranked pair at once; a sequence ends when no pair of it is in the merge
table. What counts is how many symbols survive. This gives the counts of the
tokenizer's own sequential merging, because a merged symbol only takes part in
pairs of a higher rank.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.chunks import ChunkTable, segments, slices, special_tokens

NO_PAIR = np.iinfo(np.int32).max
_counters: dict[str, "TokenCounter"] = {}


class MergeTable:
    """The merges of a byte-level BPE as sorted arrays."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        self.size = max(vocab.values()) + 1
        self.symbol = np.full(0x10000, -1, dtype=np.int64)
        for token, number in vocab.items():
            if len(token) == 1:
                self.symbol[ord(token)] = number
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def surviving(self, pretokens: list[str]) -> np.ndarray:
        """How many symbols each pre-token (in the byte alphabet) has after all merges."""
        lengths = np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens))
        counts = lengths.copy()
        symbols = self.symbol[np.frombuffer("".join(pretokens).encode("utf-16-le"), dtype=np.uint16)]
        sequence = np.repeat(np.arange(len(pretokens)), lengths)
        rank = self._pair_ranks(symbols, sequence)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            if (done := lowest == NO_PAIR).any():
                counts[sequence[starts[done]]] = sizes[done]
                live = np.repeat(~done, sizes)
                symbols, sequence, rank = symbols[live], sequence[live], rank[live]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run of one repeated symbol the pairs overlap: every other one merges, from the left.
            begins = np.r_[True, np.diff(hits) != 1]
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))
            symbols, sequence, rank = symbols[keep], sequence[keep], rank[keep]
            changed = np.concatenate([moved, np.maximum(moved - 1, 0)])
            after = np.minimum(changed + 1, len(symbols) - 1)
            joined = (after > changed) & (sequence[after] == sequence[changed])
            rank[changed] = np.where(joined, self.rank(symbols[changed], symbols[after]), NO_PAIR)
        return counts

    def _pair_ranks(self, symbols: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        rank = np.full(len(symbols), NO_PAIR, dtype=np.int32)
        if len(symbols) > 1:
            rank[:-1] = np.where(sequence[1:] == sequence[:-1], self.rank(symbols[:-1], symbols[1:]), NO_PAIR)
        return rank


class TokenCounter:
    """Counts tokens of texts; chunks met before are looked up."""

    def __init__(self, tokenizer_json: str):
        self.split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.merges = MergeTable(tokenizer_json)
        self.special = special_tokens(tokenizer_json)
        self.table = ChunkTable(self._count_chunks)

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        # Chunks that start with a space and a visible character can stand in one text; the others are split alone.
        sizes = [0] * len(chunks)
        joinable = [i for i, c in enumerate(chunks) if c[0] == " " and not c[1:2].isspace() and len(c) > 1]
        alone = set(range(len(chunks))).difference(joinable)
        pretokens, owners = [], []
        if joinable:
            found = self.split("".join([chunks[i] for i in joinable]))
            pretokens = [token for token, _ in found]
            begins = np.cumsum([0] + [len(chunks[i]) for i in joinable])
            at = np.fromiter((span[0] for _, span in found), dtype=np.int64, count=len(found))
            owners = [np.asarray(joinable)[np.searchsorted(begins, at, side="right") - 1]]
        for i in alone:
            found = self.split(chunks[i])
            pretokens += [token for token, _ in found]
            owners.append(np.full(len(found), i))
        if pretokens:
            counts = self.merges.surviving(pretokens)
            sizes = np.bincount(np.concatenate(owners), weights=counts, minlength=len(chunks)).astype(int).tolist()
        return sizes

    def count(self, texts: list[str]) -> list[int]:
        out = []
        for start, end in slices(map(len, texts)):
            cut = [segments(t, self.special) for t in texts[start:end]]
            sums = map(sum, self.table.values([s for parts in cut for s in parts[::2]]))
            out += [len(parts) // 2 + sum(next(sums) for _ in parts[::2]) for parts in cut]
        return out


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens that a byte-level BPE tokenizer makes of every whole text.

    Returns one row per input row: the id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). Begin and end tokens are not added; special strings
    inside a text count as one token each, as the tokenizer has it by default.
    A null or empty text has 0 bytes and 0 tokens; a null id stays null; repeated rows
    stay repeated; other columns are not read, whatever their names.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    key = hashlib.sha1(source.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(source)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _counters:
            _counters[key] = TokenCounter(shared.value)
        for texts in batches:
            yield pd.Series(_counters[key].count(texts.tolist()), dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
