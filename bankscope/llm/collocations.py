"""Phrases whose words occur together more often than their parts suggest.

Every run of words is fingerprinted: prefix sums of a polynomial over the words of many texts give the fingerprint
of any run as a difference. Only fingerprints and their counts are shuffled, in three rounds, since a run can only be
frequent if what it consists of is: first single words, then pairs of frequent ones, then longer runs of frequent
pairs. Frequent runs alone are then cut out of the texts, at a pointer to one of their occurrences in each task, and
counted again by their text, so that two phrases with one fingerprint come apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankscope.llm import filters
from bankscope.llm.words import in_blocks, mix
from bankscope.session import shared_dir

#: Words of a phrase at most, and how often it must occur.
MOST_WORDS, LEAST_COUNT = 5, 100
PER_LANGUAGE = 2000
UNKNOWN = "und"
#: Bits of the filters (8 MB), as a power of two, and fingerprints that a task counts at a time.
FILTER_BITS, HELD = 26, 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", 10, 11, 12, 13]] = True
_WORD = ~_STOP
_WORD[[9, 32]] = False
#: Bases of the two fingerprints: one finds phrases, both together tell those of one task apart.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(max(n, 0), base, np.uint64)))


class Words:
    """The words of some texts in order, and the fingerprints of all runs of them."""

    def __init__(self, block: list[bytes], languages: np.ndarray, bases: Sequence[int] = BASES[:1]) -> None:
        self.texts = len(block)
        self.good: dict[int, np.ndarray] = {}
        self.data = _LOWER[np.frombuffer(b"\n".join([b"", *block, b""]), np.uint8)]
        inside = _WORD[self.data]
        edges = np.flatnonzero(np.diff(inside)) + 1
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(_STOP[self.data])[self.start]
        self.text = np.searchsorted(np.cumsum([len(b) + 1 for b in block]), self.start, "right")
        length = self.end - self.start
        first = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(first, length)
        letters = self.data[inside].astype(np.uint64) + np.uint64(1)
        self.sums = []
        for base in bases if len(first) else ():
            words = mix(np.add.reduceat(letters * _powers(base, int(length.max()))[place], first))
            back = _powers(pow(base, -1, 1 << 64), len(words))
            self.sums.append((np.append(np.uint64(0), np.cumsum(words * _powers(base, len(words))[:-1], dtype=np.uint64)), back))
        self.salt = mix(languages + np.uint64(1))[self.text] if len(first) else np.zeros(0, np.uint64)

    def runs(self, width: int) -> np.ndarray:
        """Where runs of so many words begin that no punctuation mark or line end cuts."""
        n = max(0, len(self.start) - width + 1)
        return np.flatnonzero(self.piece[:n] == self.piece[width - 1 :])

    def fingerprints(self, at: np.ndarray, width: int, which: int = 0) -> np.ndarray:
        """The fingerprints of the given runs in their language."""
        if not len(at):
            return np.zeros(0, np.uint64)
        total, back = self.sums[which]
        return mix(((total[at + width] - total[at]) * back[at] + np.uint64(width)) ^ self.salt[at])


def _hashes(fingerprints: np.ndarray) -> np.ndarray:
    return np.stack([fingerprints, mix(fingerprints ^ np.uint64(BASES[1]))], axis=1)


def _hopeful(words: Words, width: int, known: Sequence[Broadcast]) -> np.ndarray:
    """The runs that consist of frequent words or, from three words on, of frequent pairs."""
    at, parts = words.runs(width), min(width - 1, 2)
    if parts and parts not in words.good:
        runs = words.runs(parts)
        words.good[parts] = np.zeros(len(words.start) + 1, bool)
        words.good[parts][runs[filters.passes(known[parts - 1].value, _hashes(words.fingerprints(runs, parts)))]] = True
    for i in range(width - parts + 1 if parts else 0):
        at = at[words.good[parts][at + i]]
    return at


def _blocks(batch: pd.DataFrame, bases: Sequence[int] = BASES[:1]) -> Iterator[Words]:
    done, languages = 0, batch["language"].to_numpy(np.int64).view(np.uint64)
    for block in in_blocks(batch["text"]):
        yield Words(block, languages[done : done + len(block)], bases)
        done += len(block)


def _frequent(texts: DataFrame, widths: Sequence[int], known: Sequence[Broadcast], least: int) -> Broadcast:
    """A filter that passes the fingerprints of all runs of these widths that occur ``least`` times."""

    def counted(found: list[np.ndarray]) -> pd.DataFrame:
        prints, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
        return pd.DataFrame({"print": prints.view(np.int64), "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[np.ndarray] = []
        for batch in batches:
            for words in _blocks(batch):
                found += [words.fingerprints(_hopeful(words, k, known), k) for k in widths]
                if sum(map(len, found)) > HELD:
                    yield counted(found)
                    found = []
        yield counted(found)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield filters.partial_filters(_hashes(batch["print"].to_numpy(np.int64).view(np.uint64)), FILTER_BITS)

    counts = texts.mapInPandas(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least).select("print")
    return texts.sparkSession.sparkContext.broadcast(filters.joined(frequent.mapInPandas(keep, filters.SCHEMA), 1, FILTER_BITS))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = MOST_WORDS,
                     least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, words, n): all runs of 1 to ``most_words`` words that occur ``least`` times in a language.

    The row of a language with 0 words has the number of all its words. Runs end at ``.,;:!?`` and line ends and may
    overlap; A-Z count as a-z. Texts without a language are in the language ``und``. Null, empty and blank texts
    have no words.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col(text_col).cast("string").alias("text")) \
        .where("text is not null")
    short = texts.select("language", "text")
    known = [_frequent(short, [1], [], least)]
    if most_words > 1:
        known.append(_frequent(short, [2], known, least))
    if most_words > 2:
        known.append(_frequent(short, range(3, most_words + 1), known, least))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, done = batch["lang"].to_numpy(), 0
            for words in _blocks(batch, BASES):
                rows = [(lang, "", 0, n) for lang, n in pd.Series(names[done + words.text]).value_counts().items()]
                for width in range(1, most_words + 1):
                    at = _hopeful(words, width, known)
                    prints = words.fingerprints(at, width)
                    good = filters.passes(known[min(width, 3) - 1].value, _hashes(prints))
                    at, prints = at[good], prints[good]
                    others = words.fingerprints(at, width, 1)
                    order = np.lexsort((others, prints))
                    new = np.flatnonzero((np.diff(prints[order], prepend=0) != 0) | (np.diff(others[order], prepend=0) != 0))
                    for p, times in zip(at[order[new]].tolist(), np.diff(new, append=len(at)).tolist(), strict=True):
                        phrase = b" ".join(words.data[words.start[p] : words.end[p + width - 1]].tobytes().split())
                        rows.append((names[done + words.text[p]], phrase.decode("utf-8", "surrogatepass"), width, times))
                yield pd.DataFrame(rows, columns=["lang", "phrase", "words", "n"])
                done += words.texts

    return texts.mapInPandas(cut_out, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(
        F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = MOST_WORDS,
                 least: int = LEAST_COUNT, top: int = PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 or more words that occurs a times is cut in two after each of its words. With l and r occurrences
    of the two parts among n words, the cut scores 1000 * a * n / (l * r), rounded down, and the lowest cut counts.
    Phrases that only occur within one longer phrase are left out for it. Order: score, a (both falling), phrase.
    """
    shared_dir(docs.sparkSession)
    found = frequent_phrases(docs, text_col, lang_col, most_words, least).checkpoint()
    counts = found.where("words > 0").select("lang", "phrase", "n")
    totals = found.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = found.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(since: Column, n: Column) -> Column:
        return F.array_join(F.slice("words", since, n), " ")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = [F.col(c).cast("decimal(38,0)") for c in ("a", "total", "l", "r")]
    score = F.call_function("div", whole[0] * 1000 * whole[1], whole[2] * whole[3]).cast("long")
    scored = cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))

    # The next longer phrase is the commonest of all that hold a phrase.
    held = phrases.where("size(words) > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("longer").alias("longer"))
    free = scored.join(held, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")
