"""Spelling variants of words, found by a dictionary of pairs of trie nodes.

All words are entered in a trie from the left and in one from the right, whose nodes are numbered. A word cut
at any place is then a pair of integers, the node of what lies before and the node of what lies behind. Leaving
out one letter at the cut gives another pair. Two words of one length that differ in one letter share the pair
that leaves it out; a word with one letter more than another shares the pair of that other word, cut where the
letter was. Equal pairs thus give the exact neighbours, and no two words are ever compared.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankscope.llm import filters
from bankscope.llm.words import mix
from bankscope.session import shared_dir

#: Shorter and rarer words are left out, and how many times commoner than a word its usual form must be.
LEAST_POINTS, LEAST_COUNT, LEAD = 7, 2, 10
#: Cells of the table of nodes that a task fills at a time.
CELLS = 1 << 20


def word_counts(docs: DataFrame, text_col: str = "text", least_points: int = LEAST_POINTS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all texts: runs of the letters A-Z, a-z and \\u00C0-\\u00FF, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(rf"[A-Za-z\u00C0-\u00FF]{{{least_points},}}"), F.lit(0))
    as_written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return as_written.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Trie:
    """Numbers the nodes of sorted words as they are first met; those of the first word have their depth as number."""

    def __init__(self) -> None:
        self.first, self.last, self.path, self.size = None, "", np.zeros(0, np.int64), 0

    def add(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The nodes from the root to each word's end, end to end, and how many each word has."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.array(words).view(np.uint32).reshape(len(words), -1)
        same = (letters[1:] == letters[:-1]) & (letters[1:] != 0)
        common = np.append(len(commonprefix([self.last, words[0]])) if self.first else -1,
                           np.where(same.all(axis=1), letters.shape[1], same.argmin(axis=1)))
        # A node is new where the word leaves the one before; else it is the last that was new at its depth.
        depth = np.arange(letters.shape[1] + 1)
        before = self.size + np.cumsum(length + 1) - length - 1
        nodes = np.where(depth > common[:, None], before[:, None] + depth, -1)
        known = min(len(self.path), len(depth))
        nodes[0, :known] = np.maximum(nodes[0, :known], np.where(depth[:known] > common[0], -1, self.path[:known]))
        nodes = np.maximum.accumulate(nodes, axis=0)
        self.first, self.last, self.size = self.first or words[0], words[-1], int(before[-1] + length[-1] + 1)
        self.path = nodes[-1, : length[-1] + 1]
        return nodes[depth <= length[:, None]], length + 1


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``word`` and more, cut so that the longest word times their number stays small."""
    for batch in batches:
        length, start = pc.utf8_length(batch["word"]).to_numpy(), 0
        while start < len(length):
            rows = np.maximum.accumulate(length[start:]) * np.arange(1, len(length) - start + 1)
            n = max(1, int(np.searchsorted(rows, CELLS)))
            yield batch.slice(start, n)
            start += n


def _joined_to(nodes: np.ndarray, offset: int, common: np.ndarray) -> np.ndarray:
    """Nodes of one range with the numbers that they have among all ranges."""
    return np.where(nodes < len(common), np.append(common, 0)[np.minimum(nodes, len(common))], nodes + offset)


def trie_nodes(words: DataFrame) -> DataFrame:
    """(word, n, nodes): the trie nodes of each word's beginnings, the empty one first, from distinct words.

    Words are sorted into ranges, and each range is numbered by itself. Of a range only its first and its last
    word, with the latter's nodes, reach the driver: they tell which nodes the next range has in common with it.
    The end node of a word is its own, and end nodes grow in the order of the words.
    """
    ranges = words.select("word", "n").repartitionByRange("word").sortWithinPartitions("word").checkpoint()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for rows in _portions(batches):
            trie.add(rows["word"].to_pylist())
        if trie.first:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "first": [trie.first],
                                              "last": [trie.last], "size": [trie.size], "path": [trie.path]})

    joints, offset, last, path = {}, 0, "", np.zeros(0, np.int64)
    outlines = ranges.mapInArrow(outline, "part int, first string, last string, size long, path array<long>").toPandas()
    for r in outlines.sort_values("part").itertuples():
        joints[r.part] = offset, path[: len(commonprefix([last, r.first])) + 1]
        last, path, offset = r.last, _joined_to(np.asarray(r.path), *joints[r.part]), offset + r.size

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for rows in _portions(batches):
            nodes, n = trie.add(rows["word"].to_pylist())
            nodes = _joined_to(nodes, *joints[TaskContext.get().partitionId()])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(nodes))
            yield pa.RecordBatch.from_arrays([rows["word"], rows["n"], lists], names=["word", "n", "nodes"])

    return ranges.mapInArrow(number, "word string, n long, nodes array<long>")


def _pairs(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Every cut of each word, as it is (``left_out`` 0) and with the next letter left out (1 or 2).

    Of equal letters in a row any can go with the same result; 2 marks the last of them, which stands for all.
    """
    count = np.diff(rows["before"].offsets.to_numpy())
    start = np.cumsum(count) - count
    before, behind = rows["before"].flatten().to_numpy(), rows["behind"].flatten().to_numpy()
    at = np.arange(len(before))
    mirror = np.repeat(2 * start + count - 1, count) - at
    word = np.repeat(np.arange(len(count)), count)
    # Each word is followed by a sign that is no letter, so that letters and cuts have the same places.
    letters = np.frombuffer("\0".join([*rows["word"].to_pylist(), ""]).encode("utf-32-le"), np.uint32)
    inner = np.flatnonzero(letters)
    ends, n = before[start + count - 1], rows["n"].to_numpy()
    owner = np.append(word, word[inner])
    return {"before": np.append(before, before[inner]), "behind": np.append(behind[mirror], behind[mirror[inner] - 1]), "id": ends[owner],
            "n": n[owner], "left_out": np.append(np.zeros(len(at), np.int32), 1 + (letters[inner] != letters[inner + 1])).astype(np.int32)}


def _hashes(pairs: dict[str, np.ndarray]) -> np.ndarray:
    one = mix(mix(pairs["before"].view(np.uint64)) + pairs["behind"].view(np.uint64))
    return np.stack([one, mix(one + np.uint64(1))], axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, id, n_near, best): how many words are one letter away from each, and the commonest of them.

    ``words`` has distinct words and their counts n. Words without a near one have null in the last two columns.
    ``best`` holds n and the negative id; of equally common words the first in the order of code points counts.
    """
    mirrored = trie_nodes(words.select(F.reverse("word").alias("word"), "n"))
    cut = trie_nodes(words).withColumnRenamed("nodes", "before").join(
        mirrored.select(F.reverse("word").alias("word"), F.col("nodes").alias("behind")), "word").checkpoint()

    # Most pairs occur once; a filter of those that do not spares the shuffle of the others.
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            yield pa.RecordBatch.from_pandas(filters.partial_filters(_hashes(_pairs(rows))).astype({"slice": "int32"}), preserve_index=False)

    sent = words.sparkSession.sparkContext.broadcast(filters.joined(cut.mapInArrow(mark, filters.SCHEMA), 2))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            pairs = _pairs(rows)
            keep = filters.passes(sent.value, _hashes(pairs))
            yield pa.RecordBatch.from_pydict({name: column[keep] for name, column in pairs.items()})

    pairs = cut.mapInArrow(pair, "before long, behind long, id long, n long, left_out int")
    # A pair has at most one whole word and one word for each letter that can be left out.
    entry = F.struct("n", (-F.col("id")).alias("id"), (F.col("left_out") == 2).alias("last"))
    groups = pairs.groupBy("before", "behind").agg(
        F.sort_array(F.collect_list(F.when(F.col("left_out") > 0, entry)), asc=False).alias("longer"),
        F.max(F.when(F.col("left_out") == 0, entry)).alias("whole")).where(F.size("longer") + F.col("whole").isNotNull().cast("int") > 1)
    most = F.get("longer", F.lit(0))
    inserted = F.filter("longer", lambda x: x["last"])

    def found(own: Column, n_near: Column, best: Column) -> Column:
        return F.struct((-own["id"]).alias("id"), n_near.cast("long").alias("n_near"), F.struct(best["n"], best["id"]).alias("best"))

    def of_longer(x: Column) -> Column:
        other = F.when(most["id"] != x["id"], most).otherwise(F.get("longer", F.lit(1)))
        shorter = F.when(x["last"], F.col("whole"))
        return found(x, F.size("longer") - 1 + shorter.isNotNull().cast("int"), F.greatest(other, shorter))

    of_whole = F.when(F.size(inserted) > 0, found(F.col("whole"), F.size(inserted), F.get(inserted, F.lit(0))))
    near = groups.select(F.explode(F.concat(F.transform("longer", of_longer), F.array(of_whole))).alias("x")).select("x.*") \
        .where("id is not null and n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    return cut.select("word", "n", F.element_at("before", -1).alias("id")).join(near, "id", "left")


def usual_forms(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """Per word: its count n, its usual form and that form's count, and the root that forms lead to.

    Two words are near if one inserted, deleted or replaced letter tells them apart. A word's form is its commonest
    near word, if that is at least ``lead`` (2 or more) times as common; otherwise form and form_n are null and the word
    is its own root. ``words`` has distinct words and their counts n. Columns: word, form, root, n, n_near, form_n.
    """
    shared_dir(words.sparkSession)
    near = near_words(words.checkpoint()).checkpoint()
    led = near.where(F.col("best.n") >= lead * F.col("n")).select("id", (-F.col("best.id")).alias("form"), F.col("best.n").alias("form_n"))
    # Each step looks twice as far ahead. Counts grow by the lead with every form, so that paths are short.
    ahead = led.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.join(ahead.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left").checkpoint()
        ahead = further.select("id", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            break
    names = near.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    roots = names.toDF("root", "root_word")
    named = led.join(ahead, "id").join(names, "form").join(roots, "root").select("id", "form_word", "form_n", "root_word")
    return near.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
