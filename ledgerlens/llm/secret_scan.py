"""Finds secrets in texts: fixed patterns, and random-looking strings by a test battery.

Patterns catch assigned passwords and tokens, access key ids and long hex strings.
Any other long run of letters and digits is put through randomness tests for the
encoding it seems to be in (hex, base32 or base64):

* chi-squared: are the characters spread evenly over the alphabet?
* runs: do characters from the lower and upper half of the alphabet alternate by chance?
* serial correlation: does a character say anything about the next one?

A string that fails one of them has structure and is left alone. For the others, a
p-value says how likely ordinary writing of that length would look as random: by
how rarely characters coincide and how often the kind of character changes. The
p-values of the whole corpus are held against a false-discovery rate, separately
for short, middle and long strings, since short ones can look random by chance.

All of it is built-in Spark functions. Positions come from splitting the text by
the pattern that found the matches. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import bind

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ["assign", "access", "hex", "random"]
LENGTH_CLASSES = (32, 48)
LOG_STEP = 0.1

ALPHABETS = {
    16: "0123456789abcdef",
    32: "abcdefghijklmnopqrstuvwxyz234567",
    64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
TEXT_COINCIDENCE = 0.065  # chance that two letters of written text are equal
TEXT_CHANGES = 0.1  # chance that case or digit changes from one character to the next


def _span(kind: str, start: Column, end: Column) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.struct(start.cast("int").alias("start"), rank.alias("rank"), end.cast("int").alias("end"))


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` as (start, text), in order."""

    def place(gaps: Column, found: Column) -> Column:
        pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"))
        empty = F.array().cast("array<struct<start:int,match:string>>")
        grown = F.aggregate(
            pairs,
            F.struct(F.lit(0).alias("end"), empty.alias("out")),
            lambda acc, x: F.struct(
                (acc["end"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                F.concat(
                    acc["out"],
                    F.array(F.struct((acc["end"] + F.length(x["gap"])).alias("start"), x["match"].alias("match"))),
                ).alias("out"),
            ),
        )
        return grown["out"]

    both = F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    return F.when(text.rlike(pattern), bind(both, lambda b: place(b["gaps"], b["found"])))


def _pattern_spans(text: Column, kind: str, pattern: str, keep=None) -> Column:
    found = _matches(text, pattern)
    if keep:
        found = F.filter(found, lambda m: keep(m["match"]))
    spans = F.transform(found, lambda m: _span(kind, m["start"], m["start"] + F.length(m["match"])))
    return F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,end:int>>"))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns: assigned values of 6 characters or more, access key ids, long hex."""
    return F.concat(
        _pattern_spans(text, "assign", ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6),
        _pattern_spans(text, "access", "AKIA[A-Z0-9]{16,}"),
        _pattern_spans(text, "hex", "[0-9a-f]{24,}"),
    )


def text_likelihood(value: Column) -> Column:
    """-log10 of the chance that ordinary writing looks as random as ``value``; null if a test finds structure."""
    body = F.regexp_replace(value, "=+$", "")
    size = F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(body.rlike("^([a-z2-7]+|[A-Z2-7]+)$"), 32).otherwise(64)
    coded = F.when(size == 64, body).otherwise(F.lower(body))
    alphabet = F.when(size == 16, ALPHABETS[16]).when(size == 32, ALPHABETS[32]).otherwise(ALPHABETS[64])
    given = F.struct(coded.alias("s"), size.alias("k"), F.length(body).cast("double").alias("n"), alphabet.alias("alphabet"), body.alias("body"))

    def numbers(g: Column) -> Column:
        chars = F.split(g["s"], "")
        places = F.transform(F.filter(chars, lambda c: c != ""), lambda c: F.instr(g["alphabet"], c).cast("double"))
        squares = F.aggregate(
            F.array_distinct(chars), F.lit(0.0), lambda acc, c: acc + F.pow(g["n"] - F.length(F.replace(g["s"], c, F.lit(""))), F.lit(2))
        )
        kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(g["body"], "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A"), "[+/]", "+")
        changes = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
        mean = F.aggregate(places, F.lit(0.0), lambda acc, x: acc + x) / g["n"]
        return F.struct(
            g["n"].alias("n"), g["k"].alias("k"), squares.alias("squares"), changes.alias("changes"),
            bind(mean, lambda m: F.transform(places, lambda x: x - m)).alias("off"),
            F.transform(places, lambda x: (x > g["k"] / 2).cast("int")).alias("upper"),
        )

    def tests(v: Column) -> Column:
        n, k = v["n"], v["k"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        chi = (k * v["squares"] / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        high = total(v["upper"])
        runs = 1 + total(F.transform(v["upper"], lambda x, i: F.when((i > 0) & (F.get(v["upper"], i - 1) != x), 1.0).otherwise(0.0)))
        expected = 2 * high * (n - high) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
        lagged = total(F.transform(v["off"], lambda x, i: x * F.coalesce(F.get(v["off"], i + 1), F.lit(0.0))))
        variance = F.greatest(total(F.transform(v["off"], lambda x: x * x)), F.lit(1e-9))
        random = (chi < 4) & (F.abs(runs - expected) / spread < 3.5) & (F.abs(lagged / variance) * F.sqrt(n) < 3.5)
        pairs = n * (n - 1) / 2
        rarer = (TEXT_COINCIDENCE * pairs - (v["squares"] - n) / 2) / F.sqrt(TEXT_COINCIDENCE * pairs)
        livelier = (v["changes"] - TEXT_CHANGES * (n - 1)) / F.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) * (n - 1))
        z = F.greatest((rarer + livelier) / F.sqrt(F.lit(2.0)), F.lit(0.0))
        # Upper bound of the normal tail: exp(-z*z/2) / (z * sqrt(2 pi)).
        tail = z * z / 2 * 0.4342944819 + F.log10(F.greatest(z, F.lit(1.0)) * 2.50662827)
        return F.when(random & (z > 1), tail)

    return bind(bind(given, numbers), tests)


def random_candidates(text: Column) -> Column:
    """Long strings of mixed letters and digits: start, end, length class and their -log10 p-value."""
    long = _matches(text, "[A-Za-z0-9+/]{20,}={0,2}")
    mixed = F.filter(long, lambda m: m["match"].rlike("[0-9]") & m["match"].rlike("[A-Za-z]"))
    n_class = lambda m: sum(((F.length(m["match"]) >= n).cast("int") for n in LENGTH_CLASSES), F.lit(0))
    return F.transform(
        mixed,
        lambda m: F.struct(
            m["start"].alias("start"), (m["start"] + F.length(m["match"])).alias("end"), n_class(m).alias("size"),
            text_likelihood(m["match"]).alias("surprise"),
        ),
    )


def discovery_limits(docs: DataFrame, text_col: str = "text", false_share: float = 0.001) -> dict[int, float]:
    """For each length class, the least -log10 p-value at which at most ``false_share`` of the finds are false.

    Benjamini-Hochberg over every candidate of the corpus, on p-values binned to a tenth
    of a power of ten, so that one row per bin and class is all that is gathered.
    """
    found = docs.select(F.explode(random_candidates(F.col(text_col))).alias("c")).select("c.size", "c.surprise")
    step = F.floor(F.least(F.coalesce("surprise", F.lit(0.0)), F.lit(60.0)) / LOG_STEP)
    bins = found.groupBy("size", step.alias("step")).agg(F.count("*").alias("n"))
    whole, above = Window.partitionBy("size"), Window.partitionBy("size").orderBy(F.desc("step"))
    p = F.pow(F.lit(10.0), -F.col("step") * LOG_STEP)
    good = bins.withColumns({"all": F.sum("n").over(whole), "reached": F.sum("n").over(above)})
    good = good.filter((p * F.col("all") <= false_share * F.col("reached")) & (F.col("step") > 0))
    return {r["size"]: r["step"] * LOG_STEP for r in good.groupBy("size").agg(F.min("step").alias("step")).collect()}


def secret_spans(text: Column, limits: dict[int, float]) -> Column:
    """All spans of a text in order of start, then kind; random strings only where no pattern has matched."""
    least = F.lit(None).cast("double")

    def limit(c: Column) -> Column:
        value = least
        for size, bound in limits.items():
            value = F.when(c["size"] == size, bound).otherwise(value)
        return value

    def add(base: Column) -> Column:
        free = lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        chosen = F.filter(random_candidates(text), lambda c: (c["surprise"] >= limit(c)) & free(c))
        spans = F.transform(chosen, lambda c: _span("random", c["start"], c["end"]))
        return F.sort_array(F.concat(base, F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,end:int>>"))))

    return bind(base_spans(text), add)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (start, rank of the kind, end).

    A null or empty text has no secrets. Repeated rows and null ids are scanned like any other.
    """
    given = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("scanned"))
    return given.select(id_col, secret_spans(F.col("scanned"), discovery_limits(given, "scanned")).alias("secrets"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts per kind of pattern, all spans as text, and a digest of the pattern spans."""
    found = find_secrets(docs, id_col, text_col)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["rank"] < KINDS.index("random"))
    return found.select(
        id_col, count("assign"), count("access"), count("hex"),
        F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("secrets")).alias("spans"), count("random"),
    )


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every secret in the text replaced by ``mark``; overlapping spans become one mark."""
    limits = discovery_limits(docs, text_col)

    def rewrite(spans: Column) -> Column:
        text = F.col(text_col)
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
        cut = F.aggregate(
            spans,
            start,
            lambda acc, s: F.struct(
                F.greatest(acc["end"], s["end"]).alias("end"),
                F.when(s["start"] < acc["end"], acc["out"])
                .otherwise(F.concat(acc["out"], F.array(F.substring(text, acc["end"] + 1, s["start"] - acc["end"]), F.lit(mark))))
                .alias("out"),
            ),
        )
        return bind(cut, lambda c: F.concat(F.array_join(c["out"], ""), F.substring(text, c["end"] + 1, F.length(text))))

    clean = bind(secret_spans(F.col(text_col), limits), lambda s: F.when(F.size(s) > 0, rewrite(s)).otherwise(F.col(text_col)))
    return docs.withColumn(text_col, clean)
