"""Quality rules that are learned as an ordered list of threshold conditions.

Whole texts are reduced to a few counts with Spark's own functions. From the counts of labelled
documents, rules such as "repeated words >= 31 % and symbols <= 2 %" are learned one after the other:
each grows by the condition that separates best, is pruned on other documents, and covers its documents
for the rules that follow. The list becomes one Spark expression that anybody can read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankscope.llm.words import WORD
from bankscope.session import shared_dir

SYMBOLS = "[#*$%&|<>]"
#: What rules look at, from the counts of a text.
FEATURES = {
    "words": "cast(n_words as double)",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "cast(n_dup_lines as double)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
#: Thresholds tried for each feature: so many quantiles of the documents still uncovered.
QUANTILES = 24
MOST_RULES, MOST_CONDITIONS = 8, 3
#: A rule must be right for this part of the pruning documents that it meets, and meet so many.
LEAST_RIGHT, LEAST_MET = 0.95, 5


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    windows = _with(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at"))))
    again = _with(F.sort_array(windows), lambda s: F.filter(s, lambda x, i: (
        F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
    covered = F.flatten(F.transform(again, lambda x: F.sequence(x["at"], x["at"] + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(F.size(F.array_distinct(covered)))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts of a whole text, all long; null counts as empty.

    n_words; word_chars: code points in words; n_symbols; n_dup_lines: lines with a word that equal an
    earlier line; n_repeat_words: words in three-word windows found twice or more, the first included.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    return {"counts": counts, "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")}


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the counts of each document's text."""
    return docs.select(F.col(id_col).alias("doc_id"), *(c.alias(n) for n, c in text_counts(F.col(text_col)).items())).select(
        "doc_id", *(F.col(f"counts.{n}").cast("long").alias(n) for n in ("n_words", "word_chars")),
        "n_symbols", "n_dup_lines", F.col("counts.n_repeat_words").cast("long").alias("n_repeat_words"))


def _met(rule: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _grow(rows: DataFrame) -> list[Condition]:
    """Add the condition with the largest information gain until only bad documents are left."""
    cuts = rows.agg(*(F.percentile_approx(F.expr(e), [i / QUANTILES for i in range(1, QUANTILES)], 10000).alias(n)
                      for n, e in FEATURES.items())).first()
    tried = [Condition(n, above, t) for n in FEATURES for t in sorted(set(cuts[n] or [])) for above in (True, False)]
    bad = F.col("quality") == 0
    rule: list[Condition] = []
    p, n = rows.agg(F.count_if(bad), F.count_if(~bad)).first()
    while tried and p and n and len(rule) < MOST_CONDITIONS:
        found = rows.where(_met(rule)).agg(*(F.count_if(kind & c.column()).alias(f"{k}{i}") for i, c in enumerate(tried)
                                             for k, kind in (("p", bad), ("n", ~bad)))).first()
        before = log2(p / (p + n))
        gain, best = max((found[f"p{i}"] * (log2(found[f"p{i}"] / (found[f"p{i}"] + found[f"n{i}"])) - before)
                          if found[f"p{i}"] else 0.0, -i) for i in range(len(tried)))
        if gain <= 0:
            break
        rule.append(tried[-best])
        p, n = found[f"p{-best}"], found[f"n{-best}"]
    return rule


def _prune(rule: list[Condition], rows: DataFrame) -> tuple[list[Condition], int, int]:
    """The start of the rule that is right most often on other documents, with its hits and misses."""
    bad = F.col("quality") == 0
    counts = rows.agg(*(F.count_if(kind & _met(rule[:k])).alias(f"{name}{k}") for k in range(1, len(rule) + 1)
                        for name, kind in (("p", bad), ("n", ~bad)))).first()
    worth = {k: (counts[f"p{k}"] - counts[f"n{k}"]) / max(1, counts[f"p{k}"] + counts[f"n{k}"]) for k in range(1, len(rule) + 1)}
    best = max(worth, key=lambda k: (worth[k], -k))
    return rule[:best], counts[f"p{best}"], counts[f"n{best}"]


def learn_rules(counts: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Rules that reject documents, in order, from counts of texts and labels (doc_id, quality 0 or 1).

    Labels of one id that disagree count as 1. A third of the documents prunes, chosen by a hash.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    left = counts.join(known, "doc_id").checkpoint()
    prunes = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        rule = _grow(left.where(~prunes))
        if not rule:
            break
        rule, right, wrong = _prune(rule, left.where(prunes))
        if right < LEAST_MET or right < LEAST_RIGHT * (right + wrong):
            break
        rules.append(rule)
        left = left.where(~_met(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a document is kept: false at the first rule that it meets."""
    listed = reduce(lambda chain, rule: chain.when(_met(rule), False), rules, F.when(F.lit(False), True))
    return listed.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: doc_id, the counts, base_failed, and kept.

    base_failed: under 50 words, or more than half of them in repeated windows. kept is false for those and
    for documents that meet a learned rule. Null, empty and blank texts have no words and fail. Without
    labels only the base decides.
    """
    shared_dir(docs.sparkSession)
    counts = describe(docs).checkpoint()
    rules = learn_rules(counts, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
