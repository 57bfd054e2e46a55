"""The text operators applied to a folder of tables: each job takes (spark, folder) and returns a DataFrame.

The folder has documents (doc_id, text, lang, source), labels (doc_id, quality, toxic) and embeddings
(vec_id, embedding) as Parquet. Vocabulary files come from the folder in TOKENIZER_DIR unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bankscope.llm import (bpe, collocations, jaccard, lines, mixing, neighbours, quality, repeated_lines, rules, secrets,
                           spelling, token_counts, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known forms, and all spans."""
    return secrets.span_digests(secrets.find_secrets(_table(spark, folder, "documents")))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_groups(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    return bpe.digests(bpe.encode_texts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    return mixing.mix_sources(_table(spark, folder, "documents"))[0]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether fixed and learned rules keep it."""
    return rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels").select("doc_id", "quality"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document already has, with their places."""
    return lines.repeated_passages(_table(spark, folder, "documents"))


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of every word of the documents."""
    return spelling.usual_forms(spelling.word_counts(_table(spark, folder, "documents")))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that later documents repeat, as a digest with line counts."""
    return repeated_lines.digests(repeated_lines.drop_repeated_lines(_table(spark, folder, "documents")))
