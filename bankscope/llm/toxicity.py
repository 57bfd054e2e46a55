"""Toxicity of texts, learned from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless. The unlabelled texts hold some toxic ones, and their
expected share is taken out of the risk of calling unlabelled text toxic. That difference can turn
negative when a model fits too closely; the non-negative estimator then steps back instead of gaining from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bankscope.llm.samples import first_ids, held_out, labelled_ids, texts_of
from bankscope.llm.words import in_blocks, mix, shingle_sets, word_hashes

#: Documents that teach, confirmed toxic and unlabelled, and features of the model.
POSITIVE, UNLABELLED = 4000, 8000
FEATURES = 512
#: By how many standard errors a feature must be more frequent in confirmed examples.
LEAST_LEAD = 3.0
#: Counts of features fall with the root of the length beyond so many words, and end at ``MOST``.
USUAL_WORDS, MOST = 200, 4
STEPS, RATE, DECAY = 400, 0.05, 1e-4
#: Held-out fold: documents whose crc32 leaves this remainder never teach.
FOLDS, FOLD = 5, 0


def feature_counts(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the different hashes of its words and of their first 4 and 5 bytes, and how often each occurs.

    Word beginnings stand for a word with all of its endings.
    """
    for block in in_blocks(texts):
        kinds = []
        for i, size in enumerate((None, 4, 5)):
            hashes, first = word_hashes(block, size)
            kinds.append(mix(hashes + np.uint64(i)))
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(np.concatenate([k[a:b] for k in kinds]), return_counts=True)


def _log1pexp(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_nonnegative(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic model, the last one its constant, from the features of both kinds of text.

    Risk: ``prior`` times the loss of missing confirmed examples, plus the loss of calling unlabelled text
    toxic less the part that its toxic share explains. While that second part is negative, only it is
    reduced, in the opposite direction.
    """
    p, u = (np.c_[x, np.ones(len(x))].astype(np.float32) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        zp, zu = p @ w, u @ w
        called = _log1pexp(zu).mean() - prior * _log1pexp(zp).mean()
        slope = (u.T @ _sigmoid(zu)) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        gradient = -slope if called < 0 else slope - prior * (p.T @ _sigmoid(-zp)) / len(p)
        gradient = gradient + DECAY * np.append(w[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _without_copies(taught: DataFrame) -> DataFrame:
    """One example for each group of near copies, which would make all of their words look telling.

    Near copies mostly have the same smallest shingle; other texts do not.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for block in in_blocks(batch["text"]) for s in shingle_sets(block)]
            yield batch.assign(mark=[int(s[:1].view(np.int64).sum()) for s in sets])

    marked = taught.mapInPandas(mark, "doc_id long, label int, text string, mark long")
    first = marked.groupBy("label", "mark").agg(F.min("doc_id").alias("doc_id"))
    return marked.join(first, ["label", "mark", "doc_id"], "left_semi").drop("mark")


def _telling_features(taught: DataFrame) -> np.ndarray:
    """The features that confirmed examples have more often than unlabelled text, sorted."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [found for found, _ in feature_counts(batch["text"])]
            owner = np.repeat(batch["label"].to_numpy(), [len(s) for s in sets])
            found, at = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
            yield pd.DataFrame({"feature": found.view(np.int64),
                                "p": np.bincount(at, owner, len(found)).astype(int),
                                "u": np.bincount(at, 1 - owner, len(found)).astype(int)})

    n = {r["label"]: r["count"] for r in taught.groupBy("label").count().collect()}
    p, u = F.col("p") / max(1, n.get(1, 0)), F.col("u") / max(1, n.get(0, 0))
    lead = (p - u) / F.sqrt(p / max(1, n.get(1, 0)) + u / max(1, n.get(0, 0)))
    best = taught.mapInPandas(count, "feature long, p long, u long").groupBy("feature").agg(
        F.sum("p").alias("p"), F.sum("u").alias("u")).where(lead >= LEAST_LEAD) \
        .orderBy(lead.desc(), "feature").limit(FEATURES)
    return np.sort(best.toPandas()["feature"].to_numpy(np.int64).view(np.uint64))


def _rows(texts: pd.Series, features: np.ndarray) -> Iterator[np.ndarray]:
    """How densely each text has each feature: a rare chance match in a long text counts for little."""
    for found, n in feature_counts(texts):
        row = np.zeros(len(features), np.float32)
        if len(found):
            at = np.minimum(np.searchsorted(found, features), len(found) - 1)
            row[:] = np.where(found[at] == features, n[at], 0) * min(1, (USUAL_WORDS * 3 / n.sum()) ** 0.5)
        yield np.minimum(row, MOST)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function that scores a text column from 0 to 1: how likely its toxic label is 1.

    ``labels`` has doc_id and toxic. Confirmed examples are documents with label 1; label 0 is used only to
    estimate the share of toxic text. No held-out document teaches, not even as unlabelled text. Null and
    empty texts have no features and get the model's constant. Without a confirmed example all scores are 0.
    """
    known = labelled_ids(labels, "toxic", FOLDS, FOLD).checkpoint()
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    confirmed = first_ids(known.where("label = 1"), POSITIVE)
    others = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).alias("label")).where(
        ~held_out(F.col("doc_id"), FOLDS, FOLD)).join(confirmed.select("doc_id"), "doc_id", "left_anti")
    chosen = confirmed.union(first_ids(others, UNLABELLED)).checkpoint()
    taught = _without_copies(texts_of(docs, chosen)).checkpoint()
    features = _telling_features(taught)
    if not prior or not len(features):
        return lambda text: F.lit(0.0)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "row": [r.tobytes() for r in _rows(batch["text"], features)]})

    rows = taught.mapInPandas(describe, "doc_id long, label int, row binary").toPandas().sort_values(["doc_id", "row"])
    x = np.frombuffer(b"".join(rows["row"]), np.float32).reshape(len(rows), -1)
    toxic = rows["label"].to_numpy() == 1
    weights = fit_nonnegative(x[toxic], x[~toxic], min(max(prior, 1e-4), 0.9))
    sent = docs.sparkSession.sparkContext.broadcast((features, weights))

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known_features, w = sent.value
        return pd.Series(_sigmoid(np.array([row @ w[:-1] for row in _rows(texts, known_features)]) + w[-1]))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Per row: doc_id, whether it was held out from learning, its score, and 1 if that is ``least`` or more."""
    score = learn_toxicity(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"),
                       score(F.col("text").cast("string")).cast("double").alias("score")) \
        .withColumn("predicted", (F.col("score") >= least).cast("int"))
