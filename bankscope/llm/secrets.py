"""Secrets in whole texts: known forms, and strings that are random in their own alphabet.

Keys and tokens are random draws from an alphabet; words, names and paths are not. For every long string
with letters and digits the encoding is inferred, and three tests ask whether it could be random: a
chi-squared test of how evenly the symbols are used, a runs test of its high and low symbols, and the
correlation of neighbouring symbols. Their p-values are combined. Short strings give weak evidence, so
false discoveries are controlled within each class of length: the strings that the tests call
not random are those of the step-up procedure at a fixed rate, and the others are reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms in the order in which spans at one place are listed. Shorter matches are dropped.
KINDS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
RANDOM = "[A-Za-z0-9+/_-]{20,}"
LEAST_VALUE = 6

#: Alphabets in the order in which they are tried, each with its symbols in order.
ALPHABETS = {
    "[0-9a-f]+": "0123456789abcdef",
    "[0-9A-F]+": "0123456789ABCDEF",
    "[A-Z2-7]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "[0-9a-z]+": "0123456789abcdefghijklmnopqrstuvwxyz",
    "[0-9A-Z]+": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[0-9A-Za-z]+": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    ".*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
#: Share of wrong calls among the strings called not random, and the lengths at which classes begin.
RATE = 0.05
LENGTHS = (20, 28, 40, 64, 128)
#: p-values are counted in bins that each span a twentieth of a power of ten.
BINS = 20


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern, left to right, as (start, end, kind, value); code points, end exclusive."""
    found = _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: _with(
        F.split(text, pattern, -1), lambda gaps: F.aggregate(
            F.zip_with(F.slice(gaps, 1, F.size(m)), m, lambda g, v: F.struct(F.length(g).alias("gap"), v.alias("value"))),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("spans")),
            lambda s, x: F.struct(
                (s["at"] + x["gap"] + F.length(x["value"])).alias("at"),
                F.concat(s["spans"], F.array(F.struct(
                    (s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                    F.lit(kind).alias("kind"), x["value"].alias("value")))).alias("spans")))["spans"]))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, within 1e-4 for all z."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    tail = poly * F.exp(-x * x) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(value: Column) -> Column:
    """The combined p-value of the three tests: small if the string is no random draw from its alphabet."""
    alphabet = reduce(lambda c, p: c.when(value.rlike(f"^{p}$"), F.lit(ALPHABETS[p])), ALPHABETS, F.when(F.lit(False), ""))

    def tests(ranks: Column, k: Column) -> Column:
        n = F.size(ranks).cast("double")
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(F.array_distinct(ranks), lambda r: F.pow(
            F.size(F.filter(ranks, lambda x: x == r)).cast("double"), F.lit(2.0))))
        chi = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        after = F.slice(ranks, 2, F.size(ranks) - 1)
        before = F.slice(ranks, 1, F.size(ranks) - 1)
        high = lambda r: r * 2 > k
        share = F.floor(k / 2) / k
        change = 2 * share * (1 - share)
        runs = total(F.zip_with(before, after, lambda a, b: (high(a) != high(b)).cast("double")))
        z_runs = (runs - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change) + 1e-9)
        middle = (k + 1) / 2
        product = total(F.zip_with(before, after, lambda a, b: (a - middle) * (b - middle)))
        z_serial = product / F.sqrt(n - 1) / ((k * k - 1) / 12)
        # Fisher's method: twice the sum of logs is chi-squared with 6 degrees of freedom.
        logs = reduce(lambda a, p: a - F.log(F.greatest(p, F.lit(1e-300))), (
            _upper_tail(chi), F.least(2 * _upper_tail(F.abs(z_runs)), F.lit(1.0)), F.least(2 * _upper_tail(F.abs(z_serial)), F.lit(1.0))), F.lit(0.0))
        return _with(logs, lambda s: F.exp(-s) * (1 + s + s * s / 2))

    place = lambda a: F.transform(F.split(value, ""), lambda c: F.position(c, a).cast("double"))
    return _with(alphabet, lambda a: _with(place(a), lambda r: tests(r, F.length(a).cast("double"))))


def _length_class(value: Column) -> Column:
    return reduce(lambda c, n: c + (F.length(value) >= n).cast("int"), LENGTHS[1:], F.lit(0))


def _candidates(text: Column) -> Column:
    """Long strings with both letters and digits, with their p-value and class of length."""
    mixed = F.filter(_matches(text, RANDOM, "random"), lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]"))
    return F.transform(mixed, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"),
        randomness(m["value"]).alias("p"), _length_class(m["value"]).alias("length_class")))


def limits(texts: DataFrame, text_col: str = "text") -> list[float]:
    """For each class of length the p-value up to which strings are called not random.

    Step-up control over all strings of all documents. They are counted in bins of their p-value, each bin
    taken at its upper end, so that only a few hundred counts leave the workers.
    """
    found = texts.select(F.explode(_candidates(F.coalesce(F.col(text_col).cast("string"), F.lit("")))).alias("c"))
    bins = found.select("c.length_class", F.greatest(F.floor(F.log10(F.greatest("c.p", F.lit(1e-30))) * BINS), F.lit(-30 * BINS)).alias("bin")) \
        .groupBy("length_class", "bin").count().collect()
    out = []
    for k in range(len(LENGTHS)):
        counts = sorted((r["bin"], r["count"]) for r in bins if r["length_class"] == k)
        total, seen, limit = sum(n for _, n in counts), 0, 0.0
        for at, n in counts:
            seen += n
            p = 10 ** ((at + 1) / BINS)
            if p <= RATE * seen / total:
                limit = p
        out.append(limit)
    return out


def secret_spans(text: Column, random_limits: list[float]) -> Column:
    """All secrets of a text as (start, end, kind), by start and then by kind in the order of ``KINDS``.

    Random strings that overlap a known form are not listed again.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    value = lambda m: F.regexp_extract(m["value"], ASSIGN, 2)
    assign = F.filter(_matches(text, ASSIGN, "assign"), lambda m: F.length(value(m)) >= LEAST_VALUE)
    known = F.concat(assign, *(_matches(text, p, k) for k, p in KINDS.items() if k != "assign"))
    order = F.create_map(*(F.lit(x) for i, k in enumerate([*KINDS, "random"]) for x in (k, i)))
    limit = F.array(*map(F.lit, random_limits))
    part = lambda m: F.struct(m["start"].alias("start"), order[m["kind"]].alias("order"), m["end"].alias("end"), m["kind"].alias("kind"))
    return _with(known, lambda base: F.transform(F.sort_array(F.concat(
        F.transform(base, part),
        F.transform(F.filter(_candidates(text), lambda c: (c["p"] > F.get(limit, c["length_class"])) & ~F.exists(
            base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))), part))),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id and its secrets, an array of (start, end, kind) in code points, end exclusive.

    Null and empty texts have none. Texts are read twice, without any shuffle: once for the limits that all
    documents share, once for the spans.
    """
    found = limits(docs, text_col)
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col), found).alias("secrets"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts by known form, SHA-256 of their spans, and all spans as text."""
    known = F.filter("secrets", lambda m: m["kind"] != "random")
    text = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(text(known), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """The documents, all columns as they are, with every secret in their text replaced by ``mark``."""
    spans = secret_spans(F.col(text_col), limits(docs, text_col))
    text = F.col(text_col)
    clean = _with(spans, lambda found: _with(F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda s, m: F.when(m["start"] < s["at"], F.struct(
            F.greatest(s["at"], m["end"]).alias("at"), s["text"].alias("text"))).otherwise(F.struct(m["end"].alias("at"), F.concat(
                s["text"], F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit(mark)).alias("text")))),
        lambda s: F.when(F.size(found) == 0, text).otherwise(F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))))
    return docs.withColumn(text_col, clean)
