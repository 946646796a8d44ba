"""The source audit against brute force, and its vocabulary, on made-up texts."""

import collections
import itertools
import re

import numpy as np
import pytest

from ledgerlens.llm import source_audit
from ledgerlens.llm.vocabulary import Transducer

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, place string, value string"


def expected(rows, min_docs):
    holders, counts = collections.defaultdict(collections.Counter), {}
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        holders[lang or ""].update(set(found))
        counts.setdefault((lang or "", source or ""), collections.Counter()).update(found)
    result = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // total for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        typical = shares(sum(own.values(), collections.Counter()))
        for source, c in own.items():
            p = shares(c)
            pairs = [(sum(gap(p[t], q[t]) for t in kept), o) for o, q in ((o, shares(d)) for o, d in own.items() if o != source)]
            telling = [(gap(p[t], typical[t]), t) for t in kept if c[t] and p[t] > typical[t]]
            for part, found, most in (("pair", pairs, None), ("term", telling, 10)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                result += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # several vocabulary parts, slices and blocks
        for name, value in (("TERMS_PER_PART", 7), ("BYTES_PER_SLICE", 100), ("CELLS_PER_BLOCK", 30), ("HELD", 20)):
            monkeypatch.setattr(source_audit, name, value)
    rng = np.random.default_rng(0)
    words = ["Tea", "tea", "cup", "ßtraße", "日本", "don't", "Éa", "x" * 3000, "a1b2", "\x7f", "zz", "za", "az", "ÿ", "\U0001f600"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 9))), ["en", "de", "fr"][i % 3], f"s{i % 7}") for i in range(150)]
    rows += [(None, "en", None), ("Tea", None, None), ("rare words", "it", "s1"), ("1 2 3", "it", "s2"), rows[0], rows[0], ("", "en", "silent")]
    docs = spark.createDataFrame([(i, *r, "clash", "clash") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    assert sorted(map(tuple, source_audit.audit_sources(docs, min_docs=4).collect())) == expected(rows, 4)


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_stay_exact_for_huge_counts():
    counts = np.array([0, 3, 10**14 + 7])
    want = [1 + 1_000_000_000 * (int(c) + 2) // (10**15 + 11 + 2 * 3) for c in counts]
    assert source_audit.share(counts, np.int64(10**15 + 11), 3).tolist() == want


def test_vocabulary_numbers_its_words_and_no_others():
    rng = np.random.default_rng(1)
    for size in (0, 1, 40, 4000):
        words = sorted({bytes(rng.choice(list(b"ab\xc3\xff"), rng.integers(0, 8)).tolist()) for _ in range(size)})
        built = Transducer.build(words)
        asked = words + [w + b"b" for w in words] + [b"zz", b""]
        place = {w: i for i, w in enumerate(words)}
        assert built.places(asked).tolist() == [place.get(w, -1) for w in asked]


def test_words_share_their_endings():
    every = ["".join(letters).encode() for letters in itertools.product("ab", repeat=8)]
    assert len(Transducer.build(every).final) == 9
