"""Text quality by a vote of the most similar labelled documents.

Documents are described by the forms of their words (case, digits, punctuation, length, repetition), so
that the description works in any language. Latent semantic analysis of a bounded labelled sample
turns the counts of forms into short vectors. The labelled vectors are sent to every worker, and each
document is compared with all of them in blocks; the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bankscope.llm.samples import first_ids, held_out, labelled_ids, texts_of
from bankscope.llm.words import in_blocks, word_edges, word_hashes

#: Labelled documents of each class that are compared with; the vectors take under 1 MB.
PER_CLASS = 2000
DIMENSIONS = 32
NEIGHBOURS = 25
#: How fast a neighbour's vote falls with its distance.
SHARPNESS = 4
#: Held-out fold: documents whose crc32 leaves this remainder never teach.
FOLDS, FOLD = 4, 2

# Kinds of bytes: small letters and all of other alphabets, capitals, digits, punctuation, symbols.
_KIND = np.full(256, 4, np.int64)
_KIND[97:123], _KIND[128:], _KIND[65:91], _KIND[48:58] = 0, 0, 1, 2
_KIND[list(b".,;:!?'\"()")] = 3
_FORMS = 5**4 * 4
#: After the forms: whether a word repeats the one before or the one before that, and the text's length.
TERMS = _FORMS + 4 + 24


def form_counts(texts: pd.Series) -> Iterator[np.ndarray]:
    """For each block of texts, how often each has every term, as the root of the share of its words."""
    for block in in_blocks(texts, least=1 << 11):
        data, start, end = word_edges(block)
        hashes, first = word_hashes(block)
        kind = _KIND[data]
        form = 0
        for at in (start, np.minimum(start + 1, end - 1), np.maximum(end - 2, start), end - 1):
            form = form * 5 + kind[at]
        form = form * 4 + np.minimum(np.log2(end - start).astype(np.int64), 3)
        repeats = np.full(len(hashes), _FORMS)
        repeats[1:] += hashes[1:] == hashes[:-1]
        repeats[2:] += 2 * (hashes[2:] == hashes[:-2])
        n = np.diff(first)
        doc = np.repeat(np.arange(len(block)), n) * TERMS
        counts = np.bincount(np.concatenate([doc + form, doc + repeats]), minlength=len(block) * TERMS)
        shares = counts.reshape(-1, TERMS) / np.maximum(n, 1)[:, None]
        shares[np.arange(len(block)), _FORMS + 4 + np.minimum(np.log2(n + 1).astype(int), 23)] = 0.05
        yield np.sqrt(shares).astype(np.float32)


class Voters:
    """Labelled vectors, and the projection that makes such vectors."""

    def __init__(self, shares: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        rarity = np.log(2 / ((shares > 0).mean(axis=0) + 1e-3))
        rarity[~(shares > 0).any(axis=0)] = 0
        _, _, axes = np.linalg.svd(shares[:, rarity != 0] * rarity[rarity != 0], full_matrices=False)
        self.projection = np.zeros((shares.shape[1], min(DIMENSIONS, len(axes))), np.float32)
        self.projection[rarity != 0] = axes[:DIMENSIONS].T * rarity[rarity != 0, None]
        self.vectors, self.labels, self.weights = self.embed(shares), labels, weights

    def embed(self, shares: np.ndarray) -> np.ndarray:
        vectors = shares @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def vote(self, shares: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among each document's nearest labelled documents."""
        products = self.embed(shares) @ self.vectors.T
        k = min(NEIGHBOURS, products.shape[1])
        nearest = np.argpartition(-products, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(products, nearest, axis=1), 1e-3, 1) ** SHARPNESS * self.weights[nearest]
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)


def learn_quality(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function that scores a text column from 0 to 1: how likely its quality label is 1.

    ``labels`` has doc_id and quality. At most ``PER_CLASS`` documents of each label teach, chosen by a
    hash, none of them held out; votes are weighted so that both labels count as often as they occur.
    Null and empty texts are scored like the shortest labelled ones. Without any labelled text every
    score is 0.5.
    """
    known = labelled_ids(labels, "quality", FOLDS, FOLD).checkpoint()
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = first_ids(known.where("label = 0"), PER_CLASS).union(first_ids(known.where("label = 1"), PER_CLASS))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r.tobytes() for counts in form_counts(batch["text"]) for r in counts.astype(np.float16)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "shares": rows})

    taught = texts_of(docs, chosen).mapInPandas(describe, "doc_id long, label int, shares binary").toPandas()
    if taught.empty:
        return lambda text: F.lit(0.5)
    taught = taught.sort_values(["doc_id", "shares"])
    label = taught["label"].to_numpy()
    shares = np.frombuffer(b"".join(taught["shares"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    weights = np.array([totals.get(c, 0) / max(1, (label == c).sum()) for c in (0, 1)])[label]
    sent = docs.sparkSession.sparkContext.broadcast(Voters(shares, label, weights))

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([sent.value.vote(c) for c in form_counts(texts)] or [np.zeros(0)]))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """Per row: doc_id, whether it was held out from learning, its score, and 1 if that is ``least`` or more."""
    score = learn_quality(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"),
                       score(F.col("text").cast("string")).cast("double").alias("score")) \
        .withColumn("predicted", (F.col("score") >= least).cast("int"))
