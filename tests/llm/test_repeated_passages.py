"""Removal of repeated passages against brute force on made-up texts."""

import re

import numpy as np
import pytest

from ledgerlens.llm import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - 49 if i is not None else 0):
            first[tuple(w[k : k + 50])] = min(first.get(tuple(w[k : k + 50]), i), i)
    result = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - 49 if i is not None else 0) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        result.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    prose = lambda n: " ".join(f"w{x}é" for x in rng.integers(0, 500, n))
    passage, edge = prose(70), prose(50)
    texts = [f"{prose(30)} {passage}\n\t{prose(40)}" for _ in range(12)]
    texts += [edge, edge + " more", "less " + edge.replace(" ", "  ", 1), edge[:-1], passage, "the " * 400, "the " * 120, "\x1c \x85 " * 60]
    texts += ["x" * 300_000 + " " + passage, prose(6000) + " " + edge, "", None, " \n ", "one two"]
    rows = [(i * 7 % len(texts), t) for i, t in enumerate(texts)]
    # Repeated rows, an id with two texts, and texts without an id.
    return rows + [rows[0], (rows[3][0], passage), (None, passage), (None, edge), (-5, edge)]


@pytest.mark.parametrize("common", [10_000, 2])
def test_equals_brute_force(spark, monkeypatch, rows, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "PIECES_PER_BUCKET", 20)
    docs = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], "doc_id long, text string, words string, tag int, begin int").repartition(4)
    got = sorted(map(tuple, repeated_passages.remove_repeats(docs).collect()), key=str)
    assert got == expected(rows) and sum(r[2] for r in got) > 700


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
