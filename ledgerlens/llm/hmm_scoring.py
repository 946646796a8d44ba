"""Scores texts with a hidden Markov language model that is trained on the corpus itself.

Hidden states emit words, and every word of the training texts has an emission of its
own in every state. Each round of Baum-Welch runs over all training texts from their first
token to their last. A text's score is its exact likelihood by the scaled forward recursion.

The vocabulary may be larger than a task's memory. The most frequent words travel to the
tasks with the model. Of the others, those that only one batch of texts holds keep their
expected counts with that batch. The rest are added up by word and sent back to the batches
that hold them. Counts travel as packed arrays, many words to a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.chunks import slices
from ledgerlens.llm.expressions import lower_ascii, words
from ledgerlens.llm.language_id import held_out
from ledgerlens.session import materialize

STATES = 8
SENT_WORDS = 500_000
BATCH_CHARACTERS = 16_000_000
TOKENS_AT_ONCE = 300_000
PICKED_AT_ONCE = 50_000
# Words in a row of expected counts on their way to the model, rows added up by one task, and rare words in a group.
ROW_WORDS = 1 << 14
ROWS_AT_ONCE = 64
GROUP_WORDS = 1_000_000
END = b""
# Rows of expected counts: of words that travel with the model (sent), of a batch's own words, and of those that
# training batches share or held-out ones ask for (own, shared, asked).
COUNTS = "kind string, part long, batch long, places binary, numbers binary, counts binary"


def tokenize(text: str) -> list[bytes]:
    """Words with A-Z lower-cased, then one end token."""
    return [*text.encode().lower().split(), END]


def pack(values: np.ndarray, kind: type) -> bytes:
    """Compressed numbers: the first bytes of all, then the second bytes, and so on, as these are alike."""
    raw = np.ascontiguousarray(values, dtype=kind).reshape(-1, 1).view(np.uint8)
    return zstandard.compress(raw.T.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).reshape(-1).view(kind)


def row(kind: str, part: int, batch: int, places: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> dict:
    packed = {"places": pack(places, np.int32), "numbers": pack(numbers, np.int32), "counts": pack(counts, np.float32)}
    return {"kind": kind, "part": part, "batch": batch} | packed


def table(rows: list[dict]) -> pa.Table:
    kinds = {"kind": pa.string(), "part": pa.int64(), "batch": pa.int64()}
    return pa.Table.from_pylist(rows, pa.schema(kinds | {c: pa.binary() for c in ("places", "numbers", "counts")}))


class Model:
    """Start and transition probabilities, and the expected counts of the frequent words in each state.

    ``totals`` are the expected counts of all words. Every word, and one that was never seen,
    gets one more count, spread over the states.
    """

    def __init__(self, start: np.ndarray, moves: np.ndarray, counts: np.ndarray, totals: np.ndarray, distinct: int):
        self.start, self.moves, self.counts = start, moves, counts
        self.sizes = totals + (distinct + 1) / STATES

    @staticmethod
    def first(counts: np.ndarray, n: int, distinct: int) -> "Model":
        moves = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return Model(np.full(STATES, 1 / STATES), moves, counts, np.full(STATES, n / STATES), distinct)

    def emissions(self, rare: np.ndarray, sent: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Emission probabilities of the frequent words ``sent`` and then of those with the expected counts ``rare``."""
        out = np.vstack([self.counts[sent], rare], dtype=np.float64)
        out += 1 / STATES
        out /= self.sizes
        return out


class Texts:
    """Sequences of symbols side by side: first the first token of each, then the second tokens, and so on."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        begins, lengths = (np.cumsum(lengths) - lengths)[self.order], lengths[self.order]
        # The longest texts stand first, so those that go on at step t are the first active[t].
        self.active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        self.at = np.cumsum(self.active) - self.active
        self.text = np.arange(len(symbols)) - np.repeat(self.at, self.active)
        self.symbols = symbols[begins[self.text] + np.repeat(np.arange(len(self.active)), self.active)]

    def forward(self, model: Model, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities after each token, and the probability of each token given those before it."""
        ahead, scale, ones = np.empty_like(seen), np.empty((len(seen), 1)), np.ones((STATES, 1))
        before = 0
        for t, (a, m) in enumerate(zip(self.at.tolist(), self.active.tolist())):
            state, size = ahead[a : a + m], scale[a : a + m]
            if t:
                np.matmul(ahead[before : before + m], model.moves, out=state)
            else:
                state[:] = model.start
            state *= seen[a : a + m]
            np.matmul(state, ones, out=size)
            state /= size
            before = a
        return ahead, scale

    def likelihoods(self, model: Model, emissions: np.ndarray) -> np.ndarray:
        """log10 likelihood of each text."""
        _, scale = self.forward(model, emissions[self.symbols])
        out = np.empty(len(self.order))
        out[self.order] = np.bincount(self.text, weights=np.log10(scale[:, 0]), minlength=len(out))
        return out

    def expected(
        self, model: Model, emissions: np.ndarray, emitted: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions; the last are added to ``emitted``, if given."""
        later = emissions[self.symbols]
        ahead, scale = self.forward(model, later)
        later /= scale
        back, turned = np.ones_like(later), np.ascontiguousarray(model.moves.T)
        at, active = self.at.tolist(), self.active.tolist()
        for t in range(len(at) - 1, 0, -1):
            a, m, before = at[t], active[t], at[t - 1]
            later[a : a + m] *= back[a : a + m]
            np.matmul(later[a : a + m], turned, out=back[before : before + m])
        first = active[0]
        previous = np.arange(first, len(later)) - np.repeat(self.active[:-1], self.active[1:])
        moves = np.zeros((STATES, STATES))
        # In pieces, as picking the tokens before copies them.
        for a in range(0, len(previous), PICKED_AT_ONCE):
            moves += ahead[previous[a : a + PICKED_AT_ONCE]].T @ later[first + a : first + a + PICKED_AT_ONCE]
        moves *= model.moves
        ahead *= back
        emitted = np.zeros(emissions.shape) if emitted is None else emitted
        for k in range(STATES):
            emitted[:, k] += np.bincount(self.symbols, weights=ahead[:, k], minlength=len(emissions))
        return ahead[:first].sum(0), moves, emitted


def encode_texts(given: DataFrame, known: list[bytes]) -> DataFrame:
    """Batches of texts as numbers, with the words that they stand for.

    Numbers begin with the batch's words that are in ``known``; ``sent`` holds their places there.
    The words after those are in ``rare``, and ``times`` says how often they occur. Training and
    held-out texts go to batches of their own.
    """
    shared = given.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(known)})
    kind = given.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place = TaskContext.get().partitionId() << 24, shared.value
        for batch in batches:
            for flag in (False, True):
                part = batch.filter(pc.equal(batch["held_out"], flag))
                for a, b in slices(pc.binary_length(part["text"]).to_pylist(), BATCH_CHARACTERS):
                    local: dict[bytes, int] = {}
                    lengths, symbols = [], []
                    for text in part["text"][a:b]:
                        found = [local.setdefault(t, len(local)) for t in tokenize(text.as_py())]
                        lengths.append(len(found))
                        symbols.append(np.array(found, dtype=np.int32))
                    places = np.array([place.get(w, len(place)) for w in local])
                    order = np.argsort(places, kind="stable")
                    flat = np.argsort(order)[np.concatenate(symbols)]
                    n_sent, names = int((places < len(place)).sum()), list(local)
                    columns = {
                        "batch": number, "held_out": flag, "lengths": pack(lengths, np.int64), "symbols": pack(flat, np.int32),
                        "sent": pack(places[order[:n_sent]], np.int32),
                        "rare": zstandard.compress(b"\n".join(names[i] for i in order[n_sent:])),
                        "times": pack(np.bincount(flat, minlength=len(local))[n_sent:], np.int64),
                    }
                    ids = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), part["id"][a:b])
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array([v]) for v in columns.values())], ["ids", *columns])
                    number += 1

    schema = f"ids array<{kind}>, batch long, held_out boolean, lengths binary, symbols binary, sent binary, rare binary, times binary"
    # Dealt by batch once, so that the counts can come to the texts in every round. An adaptive plan
    # would not tell the later ones how the rows are dealt, and each round would move all texts again.
    conf = given.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(given.mapInArrow(encode, schema).repartition(int(conf.get("spark.sql.shuffle.partitions")), "batch"))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def spread_by_chance(names: list[bytes], times: np.ndarray) -> np.ndarray:
    """How often each word occurs, spread over the states in shares that depend on the word alone."""
    drawn = np.frombuffer(b"".join(blake2b(w, digest_size=2 * STATES).digest() for w in names), dtype=np.uint16)
    chance = -np.log((drawn.reshape(-1, STATES) + 0.5) / (1 << 16))
    return chance / chance.sum(1, keepdims=True) * np.asarray(times)[:, None]


def link_rare_words(encoded: DataFrame, groups: int) -> DataFrame:
    """First expected counts of each batch's rare words, apart for words of its own and for those shared with other batches.

    Held-out batches ask for their words without a count of their own. Words that training has not seen are left out.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for given in batch.to_pylist():
                names = np.array(zstandard.decompress(given["rare"]).split(b"\n"), dtype=object)
                times = unpack(given["times"], np.int64)
                group = np.fromiter(map(crc32, names), np.int64, len(names)) % groups
                order = np.argsort(group, kind="stable")[: len(times)]
                for places in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                    if len(times):
                        columns = {
                            "part": int(group[places[0]]), "batch": given["batch"], "held_out": given["held_out"],
                            "rare": zstandard.compress(b"\n".join(names[places])),
                            "places": pack(places, np.int32), "times": pack(times[places], np.int64),
                        }
                        yield pa.RecordBatch.from_pylist([columns])

    def link(dealt: pa.Table) -> pa.Table:
        number: dict[bytes, int] = {}
        rows, numbers = dealt.to_pylist(), []
        for r in rows:
            numbers.append(np.array([number.setdefault(w, len(number)) for w in zstandard.decompress(r["rare"]).split(b"\n")]))
        batches, trained = np.zeros(len(number), np.int64), np.zeros(len(number), bool)
        for r, n in zip(rows, numbers):
            batches[n] += 1
            trained[n] |= not r["held_out"]
        shares, out = spread_by_chance(list(number), np.ones(len(number))), []
        for r, n in zip(rows, numbers):
            places, times = unpack(r["places"], np.int32), unpack(r["times"], np.int64) * (not r["held_out"])
            for kind, chosen in (("own", batches[n] == 1), ("asked" if r["held_out"] else "shared", batches[n] > 1)):
                chosen &= trained[n]
                if chosen.any():
                    counts = shares[n[chosen]] * times[chosen, None]
                    out.append(row(kind, r["part"], r["batch"], places[chosen], n[chosen], counts))
        return table(out)

    dealt = encoded.select("batch", "held_out", "rare", "times").mapInArrow(
        deal, "part long, batch long, held_out boolean, rare binary, places binary, times binary"
    )
    return materialize(dealt.groupBy("part").applyInArrow(link, COUNTS))


def add_up(given: pa.Table) -> tuple[list[dict], list[np.ndarray], np.ndarray, np.ndarray]:
    """Rows of counts, the places of their words among the distinct numbers, those numbers and their sums."""
    rows = given.to_pylist()
    numbers = [unpack(r["numbers"], np.int32) for r in rows]
    distinct, at = np.unique(np.concatenate(numbers), return_inverse=True)
    counts = np.concatenate([unpack(r["counts"], np.float32) for r in rows]).reshape(-1, STATES)
    sums = np.stack([np.bincount(at, weights=counts[:, k], minlength=len(distinct)) for k in range(STATES)], axis=1)
    return rows, np.split(at, np.cumsum([len(n) for n in numbers])[:-1]), distinct, sums


def return_sums(counted: DataFrame) -> DataFrame:
    """Give every batch the sums over all batches for the words it shares; its own words stay as they are."""

    def answer(given: pa.Table) -> pa.Table:
        rows, at, _, sums = add_up(given)
        return table([r | {"counts": pack(sums[a], np.float32)} for r, a in zip(rows, at)])

    shared = counted.filter("kind = 'shared'").groupBy("part").applyInArrow(answer, COUNTS)
    return counted.filter("kind = 'own'").unionByName(shared)


def gather_sent(counted: DataFrame, batches: int, size: int) -> np.ndarray:
    """Sums of the rows that go to the model, merged a bounded number of rows at a time."""

    def merge(given: pa.Table) -> pa.Table:
        rows, _, numbers, sums = add_up(given)
        return table([row("sent", rows[0]["part"], rows[0]["batch"], np.empty(0), numbers, sums)])

    sent = counted.filter("kind = 'sent'")
    while batches > 1:
        batches = math.ceil(batches / ROWS_AT_ONCE)
        sent = sent.groupBy("part", F.pmod(F.xxhash64("batch", F.lit(batches)), F.lit(batches))).applyInArrow(merge, COUNTS)
    sums = np.zeros((size, STATES))
    for r in sent.select("numbers", "counts").toArrow().to_pylist():
        sums[unpack(r["numbers"], np.int32)] = unpack(r["counts"], np.float32).reshape(-1, STATES)
    return sums


def open_batch(batch: pa.Table, counted: pa.Table) -> tuple[np.ndarray, np.ndarray, list[dict], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """A batch's frequent words, the expected counts of its rare ones, their rows, and its texts in parts: symbols and lengths."""
    given, rows = batch.to_pylist()[0], counted.to_pylist()
    counts = np.zeros((len(unpack(given["times"], np.int64)), STATES))
    for r in rows:
        counts[unpack(r["places"], np.int32)] = unpack(r["counts"], np.float32).reshape(-1, STATES)
    lengths, symbols = unpack(given["lengths"], np.int64), unpack(given["symbols"], np.int32)
    ends = np.r_[0, np.cumsum(lengths)]
    parts = ((symbols[ends[a] : ends[b]], lengths[a:b]) for a, b in slices(lengths.tolist(), TOKENS_AT_ONCE))
    return unpack(given["sent"], np.int32), counts, rows, parts


def train(encoded: DataFrame, first: Model, counted: DataFrame, distinct: int, rounds: int = 4) -> tuple[Model, DataFrame]:
    """Baum-Welch over all batches; returns the model and what each batch counted for its rare words."""
    context, model, size, batches = encoded.sparkSession.sparkContext, first, len(first.counts), encoded.count()
    for _ in range(rounds):
        current = context.broadcast(model)

        def count(batch: pa.Table, counted: pa.Table) -> pa.Table:
            model, number = current.value, batch["batch"][0].as_py()
            sent, rare, rows, parts = open_batch(batch, counted)
            emissions = model.emissions(rare, sent)
            del rare  # as large as the emissions
            start, moves, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros(emissions.shape)
            for symbols, lengths in parts:
                for total, part in zip((start, moves), Texts(symbols, lengths).expected(model, emissions, emitted)):
                    total += part
            del emissions
            # The moves, starts and totals follow the frequent words.
            numbers = np.r_[sent, size : size + STATES + 2]
            sums, rare = np.vstack([emitted[: len(sent)], moves, start, emitted.sum(0)]), emitted[len(sent) :]
            out = [r | {"counts": pack(rare[unpack(r["places"], np.int32)], np.float32)} for r in rows]
            for chosen in np.split(np.arange(len(numbers)), np.flatnonzero(np.diff(numbers // ROW_WORDS)) + 1):
                part = int(numbers[chosen[0]]) // ROW_WORDS
                out.append(row("sent", part, number, np.empty(0), numbers[chosen], sums[chosen]))
            return table(out)

        pairs = encoded.groupBy("batch").cogroup(return_sums(counted).groupBy("batch"))
        result = pairs.applyInArrow(count, COUNTS).persist(StorageLevel.MEMORY_AND_DISK)
        sums = gather_sent(result, batches, size + STATES + 2)
        counted = materialize(result.filter("kind <> 'sent'"))
        result.unpersist()
        current.unpersist()
        # Spark drops the files of finished rounds once nothing on the driver refers to them any more.
        del pairs, result
        context._jvm.System.gc()
        moves, start = sums[size:-2] + 0.1, sums[-2] + 0.1
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), sums[:size].astype(np.float32), sums[-1], distinct)
    return model, counted


def frequent_words(counts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """At most SENT_WORDS words, all those above some count, and the end token; the most frequent first."""
    level = F.floor(F.log("c") * 10)
    room, lowest = SENT_WORDS, math.inf
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        lowest = r["level"]
    found = counts.filter((level >= F.lit(float(lowest))) & (F.col("word") != "")).toArrow()
    ends = counts.filter("word = ''").first()
    times = np.r_[ends["c"] if ends else 0, found["c"].to_numpy()].astype(np.float64)
    names = [END, *(w.encode() for w in found["word"].to_pylist())]
    order = np.argsort(-times, kind="stable")
    return [names[i] for i in order], times[order]


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, fold: int = 2) -> DataFrame:
    """Train on the documents outside one fold and score all of them.

    Returns the id, held_out, n_tokens (words and one end), n_known (tokens that training
    has seen), train_tokens, base_score (log10 probability by add-one word counts) and score
    (log10 probability by the model). A null text is empty: it has only the end token. Repeated
    rows count and are scored each. Without training documents every word is unseen.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), text.alias("text"), held_out(id_col, folds, fold).alias("held_out"))
    training = given.filter("not held_out").select("text")
    tokens = training.select(F.explode(F.concat(words(lower_ascii(F.col("text"))), F.array(F.lit("")))).alias("word"))
    counts = tokens.groupBy("word").agg(F.count("*").alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    n, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    known, frequent = frequent_words(counts)
    counts.unpersist()

    encoded = encode_texts(given, known)
    first = Model.first(spread_by_chance(known, frequent).astype(np.float32), n, distinct)
    links = link_rare_words(encoded, 1 + int(n - frequent.sum()) // GROUP_WORDS)
    model, counted = train(encoded.filter("not held_out"), first, links.filter("kind <> 'asked'"), distinct)
    asked = links.filter("kind = 'asked'").withColumn("kind", F.lit("shared"))
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))

    def score(batch: pa.Table, counted: pa.Table) -> pa.Table:
        model, frequent = shared.value
        sent, rare, _, parts = open_batch(batch, counted)
        emissions = model.emissions(rare, sent)
        # A word's expected counts in all states add up to its count.
        occurs = np.r_[frequent[sent], np.rint(rare.sum(1))]
        logs, out = np.log10(occurs + 1), []
        for symbols, lengths in parts:
            text = np.repeat(np.arange(len(lengths)), lengths)
            seen, base = (np.bincount(text, weights=w[symbols], minlength=len(lengths)) for w in (occurs > 0, logs))
            out.append(np.stack([lengths, seen, base, Texts(symbols, lengths).likelihoods(model, emissions)]))
        n_tokens, seen, base, forward = np.concatenate(out, axis=1)
        ids = batch["ids"].combine_chunks().flatten()
        return pa.table({
            "id": ids, "held_out": pa.array(np.full(len(ids), batch["held_out"][0].as_py())),
            "n_tokens": n_tokens.astype(np.int64), "n_known": seen.astype(np.int64), "base": base, "score": forward,
        })

    kind = given.schema["id"].dataType.simpleString()
    pairs = encoded.groupBy("batch").cogroup(return_sums(counted.unionByName(asked)).groupBy("batch"))
    scored = pairs.applyInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double")
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(n + distinct + 1)).alias("base_score"), "score",
    )
