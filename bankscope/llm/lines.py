"""Removal of passages that an earlier document already has, with their original places.

Lines are cut into units of whole sentences, and each unit is normalised and hashed. A passage may begin and
end within long sentences, so some runs of words inside them are hashed too. The earliest occurrence of every
hash, by document id and place, is kept; the others are marked. Where the word before or after a marked one is the
same as at the kept one, both texts are compared word by word, to both sides as far as they agree. What is marked
and overlaps or touches forms a passage, and passages of enough words are reported for removal. Short lines that many documents share, such as greetings, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankscope.llm.filters import with_ids
from bankscope.llm.words import in_blocks, mix, word_edges, word_hashes
from bankscope.session import new_run_dir

#: A sentence of fewer words belongs to the next unit, unless its line ends.
UNIT_WORDS = 8
#: Passages of fewer words are left alone.
PASSAGE_WORDS = 25
#: Of so many words in a row within one unit, at least one run of ``RUN_WORDS`` is hashed. A passage of over 50
#: words has a whole unit or that many words of one.
LONG_WORDS, RUN_WORDS = 22, 7


def _chosen_runs(words: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs inside long units that have the least hash among their neighbours."""
    if len(words) < LONG_WORDS:
        return np.zeros(0, np.int64), words[:0]
    factor = np.multiply.accumulate(np.full(RUN_WORDS, 0x9E3779B97F4A7C15, np.uint64))
    runs = mix(sum(words[j : len(words) - RUN_WORDS + 1 + j] * factor[j] for j in range(RUN_WORDS)))
    since = np.flatnonzero(unit[: len(unit) - LONG_WORDS + 1] == unit[LONG_WORDS - 1 :])
    near = np.lib.stride_tricks.sliding_window_view(runs, LONG_WORDS - RUN_WORDS + 1)
    at = np.unique(since + near[since].argmin(axis=1))
    return at, runs[at]


def _seeds(texts: pd.Series) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
    """For each block of texts: the text of every unit and chosen run, and a table of them.

    It has their hash, first word, words, start and end (code points), and short hashes of the words
    before and after, 0 where the text begins or ends.
    """
    done = 0
    for block in in_blocks(texts):
        data, start, end = word_edges(block)
        hashes, first = word_hashes(block)
        owner = np.repeat(np.arange(len(block)), np.diff(first))
        # A line ends where a line feed lies before the next word; a sentence, at . ! or ?
        feeds = np.cumsum(data == 10)
        last_of_text = np.diff(owner, append=-1) != 0
        line = last_of_text | (feeds[end - 1] != feeds[np.append(start[1:], len(data))[: len(end)] - 1])
        stop = line | np.isin(data[end - 1], np.frombuffer(b".!?", np.uint8))
        stops = np.flatnonzero(stop)
        cut = np.flatnonzero(line[stops] | (np.diff(stops, prepend=-1) >= UNIT_WORDS))
        to = stops[cut]
        since = np.append(0, to[:-1] + 1)[: len(to)]
        # The hash of a unit: its words' hashes, each turned by its place.
        place = np.arange(len(hashes)) - np.repeat(since, to - since + 1)
        turned = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        total = np.append(np.uint64(0), np.cumsum(turned, dtype=np.uint64))
        at, runs = _chosen_runs(hashes, np.repeat(np.arange(len(to)), to - since + 1))
        at, last = np.append(since, at), np.append(to, at + RUN_WORDS - 1)
        text = owner[at]
        points = np.cumsum((data & 0xC0) != 0x80)  # code points up to each byte
        base = points[np.cumsum([0, *(len(b) + 1 for b in block[:-1])])]
        short = np.append((hashes >> np.uint64(33)).astype(np.int32) | 1, 0)
        yield done + text, pd.DataFrame({
            "seed": np.append(mix(total[to + 1] - total[since]), runs).view(np.int64), "place": at - first[text], "words": last - at + 1,
            "start": points[start[at]] - 1 - base[text], "end": points[end[last] - 1] - base[text],
            "before": np.where(at > first[text], short[at - 1], 0), "after": np.where(last + 1 < first[text + 1], short[last + 1], 0)})
        done += len(block)


def _common_spans(text: str, kept: str, places: np.ndarray, kept_places: np.ndarray, same: bool) -> Iterator[tuple[int, int, int, int]]:
    """Word and code point bounds of what ``text`` has in common with ``kept`` around the given places."""
    block = [text.encode("utf-8", "surrogatepass"), kept.encode("utf-8", "surrogatepass")]
    hashes, first = word_hashes(block)
    _, start, end = word_edges(block)
    own, other = hashes[: first[1]], hashes[first[1] :]
    shifts = places - kept_places
    for shift in np.unique(shifts):
        if same and shift < PASSAGE_WORDS:  # a text that goes on repeating a few words would lose them all
            continue
        low, high = max(0, shift), min(len(own), len(other) + shift)
        differ = np.concatenate([[low - 1], low + np.flatnonzero(own[low:high] != other[low - shift : high - shift]), [high]])
        for i in np.unique(np.searchsorted(differ, places[shifts == shift], "right")):
            since, to = int(differ[i - 1]) + 1, int(differ[min(i, len(differ) - 1)])
            if since < to:
                a, b = (len(block[0][: n - 1].decode("utf-8", "surrogatepass")) for n in (start[since], end[to - 1]))
                yield since, to, a, b


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each passage to remove: doc_id, start, end, n_words, kept_doc_id.

    ``start`` and ``end`` are code points of the original text, end exclusive; kept_doc_id has the
    passage's first words and keeps them. Comparison ignores the case of A-Z and the amount of white space.
    Documents without such passages have no row; nor have null, empty and blank texts. Of repeated rows
    with one id, a passage is kept in all or in none.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for owner, found in _seeds(batch["text"]):
                yield found.assign(doc_id=ids[owner])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(r.doc_id, r.kept_id, *span) for r in batch.itertuples() for span in _common_spans(
                r.text, r.kept_text, np.asarray(r.places), np.asarray(r.kept_places), r.doc_id == r.kept_id)]
            yield pd.DataFrame(rows, columns=["doc_id", "kept_id", "since", "to", "start", "end"])

    out = new_run_dir(docs.sparkSession, "passages")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .where("doc_id is not null")
    seeds = texts.mapInPandas(cut, "doc_id long, seed long, place int, words int, start int, end int, before int, after int")
    first = seeds.groupBy("seed").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "before", "after")).alias("kept")) \
        .where("n > 1").select("seed", "kept")
    # Within one document, a run must not overlap the one that it repeats.
    again = seeds.join(first, "seed").where((F.col("doc_id") > F.col("kept.doc_id")) | (
        (F.col("doc_id") == F.col("kept.doc_id")) & (F.col("place") - F.col("kept.place") >= F.col("words"))))
    # There may be nearly as many as units, and Parquet keeps them in far less space than a checkpoint.
    again.select("doc_id", "kept", "place", "words", "start", "end", "before", "after").write.parquet(out)
    again = docs.sparkSession.read.parquet(out)
    marked = again.select("doc_id", F.col("kept.doc_id").alias("kept_id"), F.col("place").alias("since"),
                          (F.col("place") + F.col("words")).alias("to"), F.col("start").cast("long"), F.col("end").cast("long"))
    further = [(F.col(side) != 0) & (F.col(side) == F.col(f"kept.{side}")) for side in ("before", "after")]
    pairs = again.where(further[0] | further[1]).groupBy("doc_id", F.col("kept.doc_id").alias("kept_id")).agg(
        F.collect_set(F.struct("place", F.col("kept.place").alias("kept_place"))).alias("at")) \
        .select("doc_id", "kept_id", F.col("at.place").alias("places"), F.col("at.kept_place").alias("kept_places")).checkpoint()

    # Only texts that are compared leave their task.
    texts = with_ids(texts.where("text is not null"), pairs.select(F.explode(F.array("doc_id", "kept_id")).alias("id")).distinct())
    kept_texts = texts.select(F.col("doc_id").alias("kept_id"), F.col("text").alias("kept_text"))
    longer = pairs.join(texts, "doc_id").join(kept_texts, "kept_id").mapInPandas(
        compare, "doc_id long, kept_id long, since int, to int, start long, end long")
    spans = marked.union(longer)

    # Spans that overlap or touch are one passage.
    order = Window.partitionBy("doc_id").orderBy("since", "to", "kept_id")
    reached = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("new", F.coalesce((F.col("since") > reached).cast("int"), F.lit(1))) \
        .withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("to") - F.min("since")).cast("long").alias("n_words"),
        F.min_by("kept_id", F.struct("since", "kept_id")).alias("kept_doc_id")
    ).where(F.col("n_words") >= PASSAGE_WORDS).drop("passage")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents, all columns as they are, without the given passages in their ``text``."""
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    kept = F.aggregate("_cut", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), lambda s, c: F.struct(
        c["end"].alias("at"), F.concat(s["text"], F.substring("text", s["at"] + 1, c["start"] - s["at"])).alias("text")))
    rest = F.concat(kept["text"], F.substring("text", kept["at"] + 1, F.length("text")))
    return docs.join(spans, docs["doc_id"] == spans["_id"], "left").withColumn(
        "text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(rest)).drop("_id", "_cut")
