"""Bounded samples of labelled documents, drawn without shuffling any text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold whose labels a model must not learn."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def labelled_ids(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """(doc_id, label) outside the held-out fold, once for each id; null ids and labels go, the larger label stays."""
    return labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"), folds, fold)).groupBy("doc_id").agg(
        F.max("label").alias("label"))


def first_ids(ids: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of their id and so the same in every run."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, label, text) of the given ids, which must be few enough to broadcast: they have a limit."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(ids), "doc_id")
