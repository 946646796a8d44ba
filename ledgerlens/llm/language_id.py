"""Labels the language of texts word by word, also where a text changes its language.

Each word gets a score in every language from the letter groups it is made of. The
scripts of its letters first narrow the languages that come into question. A Viterbi
pass over the words then finds the best labelling of the whole text, where every
change of language costs a fixed penalty; the spans it yields are the languages of a mixed text.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.chunks import slices

WORD = regex.compile(r"\p{L}[\p{L}\p{M}'’]*")
SLOTS = 1 << 16
SWITCH_PENALTY = 12.0


@lru_cache(maxsize=10_000)
def script(letter: str) -> str:
    """The script of a letter, as the first word of its Unicode name."""
    return unicodedata.name(letter, "OTHER").split(" ")[0].split("-")[0]


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words' groups of one to four letters, edges marked, and the word that each belongs to."""
    marked = [f" {w.lower()} " for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    slots, owners, mixed = [], [], np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, 5):
        mixed = (mixed[: len(letters) - n + 1] ^ letters[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        inside = owner[: len(mixed)] == owner[n - 1 :]
        slots.append((mixed[inside] % np.uint64(SLOTS)).astype(np.int64))
        owners.append(owner[: len(mixed)][inside])
    return np.concatenate(slots), np.concatenate(owners)


class LanguageModel:
    """Log-probabilities of letter groups per language, and the scripts each language uses."""

    def __init__(self, texts: list[str], langs: list[str]):
        self.langs = sorted(set(langs))
        counts, self.scripts = np.full((SLOTS, len(self.langs)), 0.5), {}
        for number, lang in enumerate(self.langs):
            words = Counter(w for text, given in zip(texts, langs) if given == lang for w in WORD.findall(text))
            if not words:
                continue
            slots, owners = letter_groups(list(words))
            counts[:, number] += np.bincount(slots, weights=np.fromiter(words.values(), float)[owners], minlength=SLOTS)
            used = Counter()
            for word, n in words.items():
                used[script(word[0])] += n
            for name, n in used.items():
                self.scripts.setdefault(name, np.zeros(len(self.langs), bool))[number] = n > 0.01 * used.total()
        self.logs = np.log(counts / counts.sum(0))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.langs)))

    def _learn(self, words: list[str]) -> None:
        """Score new words; languages that do not use a word's script are ruled out for it."""
        slots, owners = letter_groups(words)
        sizes = np.bincount(owners, minlength=len(words))
        scores = np.stack([np.bincount(owners, weights=column[slots], minlength=len(words)) for column in self.logs.T], axis=1)
        scores /= np.sqrt(sizes)[:, None]
        scores -= scores.max(1, keepdims=True)
        every = np.ones(len(self.langs), bool)
        allowed = np.array([self.scripts.get(script(w[0]), every) for w in words])
        scores[~allowed & allowed.any(1, keepdims=True)] -= 50.0
        self.known.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate([self.scores, scores])

    def label(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """The words of each text and the language number of each word."""
        cut = [WORD.findall(t) for t in texts]
        if len(self.known) > 300_000:
            self.forget()
        if unseen := list(set(chain.from_iterable(cut)).difference(self.known)):
            self._learn(unseen)
        for words in cut:
            places = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
            yield words, viterbi(self.scores[places], SWITCH_PENALTY) if words else places


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling with the highest sum of scores less ``penalty`` for each change of label.

    If no stretch of words gains more than the penalty by leaving the best single
    label, that label alone is the answer; this settles most texts without the full pass.
    """
    best = int(scores.sum(0).argmax())
    others = np.delete(scores, best, axis=1)
    if not others.size:
        return np.full(len(scores), best)
    gain = np.r_[0.0, np.cumsum(others.max(1) - scores[:, best])]
    if (gain - np.minimum.accumulate(gain)).max() <= penalty:
        return np.full(len(scores), best)
    total, came = scores[0].copy(), np.empty(scores.shape, dtype=np.int32)
    stay = np.arange(scores.shape[1])
    for t in range(1, len(scores)):
        top = int(total.argmax())
        change = total[top] - penalty > total
        came[t] = np.where(change, top, stay)
        total = np.where(change, total[top] - penalty, total) + scores[t]
    labels = np.empty(len(scores), dtype=int)
    labels[-1] = int(total.argmax())
    for t in range(len(scores) - 1, 0, -1):
        labels[t - 1] = came[t, labels[t]]
    return labels


def fit_languages(docs: DataFrame, sample: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from at most ``sample`` labelled texts of each language, drawn by a hash of their id and text.

    The number of languages must be small.
    """
    labelled = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    langs = [r[0] for r in labelled.select(lang_col).distinct().collect()]
    texts, names = [], []
    for lang in sorted(langs):
        chosen = labelled.filter(F.col(lang_col) == lang).select(order.alias("o"), F.col(text_col).alias("t"))
        rows = [r["t"] for r in chosen.filter(F.pmod("o", F.lit(max(1, chosen.count() // sample))) == 0).limit(sample).collect()]
        texts += rows
        names += [lang] * len(rows)
    return LanguageModel(texts, names) if texts else None


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """A struct column of lang_pred, score (its share of the letters) and spans (start word, end word, language)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(model: LanguageModel, words: list[str], labels: np.ndarray) -> tuple:
        if not words:
            return "und", 0.0, []
        sizes = np.bincount(labels, weights=np.fromiter(map(len, words), float), minlength=len(model.langs))
        best = int(sizes.argmax())
        cuts = np.flatnonzero(np.diff(labels)) + 1
        spans = zip([0, *cuts.tolist()], [*cuts.tolist(), len(words)])
        return model.langs[best], float(sizes[best] / sizes.sum()), [(a, b, model.langs[labels[a]]) for a, b in spans]

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            given = [t or "" for t in texts] if model else [""] * len(texts)
            parts = slices(map(len, given), 1_000_000)
            rows = [describe(model, *found) for a, b in parts for found in (model.label(given[a:b]) if model else [([], None)] * (b - a))]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])

    return predict(F.col(text_col))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id's text falls into the fold that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn from four fifths of the labelled documents and predict the language of all of them.

    Returns the id, held_out, lang_pred, score and spans. A null text, or one without a
    letter, is "und" with score 0; so is everything if no document has a label.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    given = given.withColumn("held_out", held_out("id", 5, 0))
    model = fit_languages(given.filter("not held_out"), id_col="id")
    found = given.select("id", "held_out", predict_language(given, model).alias("p"))
    return found.select(F.col("id").alias(id_col), "held_out", "p.lang_pred", "p.score", "p.spans")
