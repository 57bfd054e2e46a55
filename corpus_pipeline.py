"""From raw documents to shuffled, encoded training data in five stages.

Each stage takes (spark, docs, folder), with docs as the stage before left them, and returns a DataFrame:
documents of poor quality go, one of each group of near copies stays, secrets are blanked out, sources are
mixed to their target weights, and the texts are encoded. All stages but the last return the columns of
documents. ``run`` writes every stage's result to the shared folder, so that a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankscope.llm import bpe, jaccard, mixing, quality, secrets
from bankscope.llm.keys import content_key
from bankscope.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality vote accepts."""
    score = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(score(F.col("text")) >= 0.7)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, once; those without an id come last in their group."""
    keyed = docs.withColumn("_key", content_key())
    ids = keyed.groupBy("_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("_rows"))
    groups = jaccard.similar_groups(keyed, "_key").distinct().withColumnRenamed("doc_id", "_key").join(ids, "_key")
    first = groups.groupBy("component_id").agg(F.min_by(F.struct("_key", "_rows"), F.struct(
        F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")).select("first.*").checkpoint()
    single = keyed.join(first.where("_rows = 1"), "_key", "left_semi")
    repeated = keyed.join(first.where("_rows > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.union(repeated).drop("_key")


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark and n_chars as it then is."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes from them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids of every document of the mix."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_texts(docs, ranks).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("secret scans", blank_secrets),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
