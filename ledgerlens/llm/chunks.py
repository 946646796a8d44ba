"""Cuts text into small repeating chunks that a byte-level tokenizer treats alone.

A byte-level BPE never merges across a space that follows a visible character
or stands before one, so every text is a sequence of chunks whose tokens do not
depend on their neighbours. Most chunks are common words: what a tokenizer
makes of them is worked out once per worker and looked up afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc

SPACE_IN_RUN = re.compile(r"\s \s|\s \Z")
BOUNDARY = re.compile(r"(?<=\S)(?= )|(?= \S)")
LONGEST_KEPT = 64
MOST_KEPT = 400_000


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Text and id of the added tokens that the tokenizer finds inside texts."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json).get("added_tokens", [])}


def split_chunks(text: str) -> list[str]:
    """Cut ``text`` before its word-separating spaces; the parts join to the text again."""
    if "\0" in text:
        return [c for c in BOUNDARY.split(text) if c]
    chunks = mark_chunks(text).split("\0")
    return chunks if chunks[0] else chunks[1:]


def mark_chunks(text: str) -> str:
    """``text``, which holds no NUL character, with one between its chunks."""
    return "\0".join(BOUNDARY.split(text)) if SPACE_IN_RUN.search(text) else text.replace(" ", "\0 ")


class ChunkTable:
    """Remembers a value for each chunk; unseen chunks are worked out in batches.

    ``compute`` takes a list of distinct chunks and returns one value for each.
    Only chunks up to 64 characters are kept, and a full table keeps those that the
    next texts need again, so its memory is bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[list[str]], list]):
        self.compute = compute
        self.known: dict = {}

    def of(self, distinct: list[str]) -> list:
        """The values of these distinct chunks."""
        if len(self.known) > MOST_KEPT:
            self.known = {chunk: self.known[chunk] for chunk in distinct if chunk in self.known}
        unseen = [chunk for chunk in distinct if chunk not in self.known]
        if unseen:
            self.known.update(zip(unseen, self.compute(unseen)))
        found = list(map(self.known.__getitem__, distinct))
        for chunk in unseen:
            if len(chunk) > LONGEST_KEPT:
                del self.known[chunk]
        return found

    def values(self, texts: list[str]) -> Iterator[list]:
        """The values of the chunks of each text, in order."""
        chunked = [split_chunks(t) for t in texts]
        distinct = list(set(chain.from_iterable(chunked)))
        get = dict(zip(distinct, self.of(distinct))).__getitem__
        for chunks in chunked:
            yield list(map(get, chunks))


def slices(lengths: Iterable[int], most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts of these lengths that together hold ``most`` characters or bytes, one text at least."""
    start = size = end = 0
    for end, length in enumerate(lengths, 1):
        if end - 1 > start and size + length > most:
            yield start, end - 1
            start, size = end - 1, 0
        size += length
    if end > start:
        yield start, end


def small_batches(batches: Iterator[pa.RecordBatch], text_column: int = 1, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that only some megabytes of text become Python strings at a time."""
    for batch in batches:
        for start, end in slices(pc.binary_length(batch.column(text_column)).to_pylist(), most):
            yield batch.slice(start, end - start)


def segments(text: str, special: dict[str, int]) -> list[str]:
    """Cut ``text`` at special strings; they stand at the odd places."""
    if not any(s in text for s in special):
        return [text]
    longest_first = sorted(map(re.escape, special), key=len, reverse=True)
    return re.split(f"({'|'.join(longest_first)})", text)
