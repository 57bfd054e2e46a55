"""Removal of lines that many documents share, kept only in the last document that has them.

Most lines occur once, so they need not be compared. Two Bloom filters tell lines seen once from lines seen
twice. Only lines that the second filter passes are shuffled, as hashes of 128 bits; there they are counted
exactly and the document that keeps them is chosen. Texts move at most once, to meet what they lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.llm import filters
from bankscope.session import shared_dir

#: Shorter lines stay, and so do lines of fewer documents.
LEAST_POINTS, LEAST_DOCUMENTS = 20, 3
#: Texts without an id count as documents before all others.
NO_ID = -(1 << 63)


def line_keys(text: str | None, least_points: int) -> Iterator[bytes | None]:
    """For each line the hash that equal lines share, or none if the line is too short.

    White space at both ends and the case of A-Z do not count.
    """
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip().lower()
        long = len(line) >= least_points and (line.isascii() or len(line.decode("utf-8", "surrogatepass")) >= least_points)
        yield xxhash.xxh3_128_digest(line) if long else None


def _pairs(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_points: int = LEAST_POINTS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per row: doc_id, text without repeated lines, n_lines (before), n_dropped.

    A line of at least ``least_points`` code points that ``least_documents`` rows have goes from all of them but
    those of the largest id; there it stays as often as it occurs. The rest is joined by line feeds as it was.
    Null and empty texts have one empty line. Repeated rows count as documents of their own and are treated
    alike; rows without an id come before all others.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [k for text in batch["text"] for k in {*line_keys(text, least_points)} - {None}]
            if keys:
                yield filters.partial_filters(_pairs(keys))

    sent = spark.sparkContext.broadcast(filters.joined(texts.select("text").mapInPandas(build, filters.SCHEMA), 2))

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [[*{*line_keys(text, least_points)} - {None}] for text in batch["text"]]
            flat = [k for own in keys for k in own]
            found = pd.DataFrame({"holder": np.repeat(batch["holder"].to_numpy(), [*map(len, keys)]), "line": flat})
            yield found[filters.passes(sent.value, _pairs(flat))]

    holder = F.coalesce("doc_id", F.lit(NO_ID)).alias("holder")
    suspects = texts.select(holder, "text").mapInPandas(suspect, "holder long, line binary").checkpoint()
    repeated = suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("holder").alias("keeper")).where(
        F.col("n") >= least_documents).select("line", "keeper")
    lost = suspects.join(repeated, "line").where("holder < keeper").groupBy("holder").agg(F.collect_set("line").alias("lost"))

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, before, after = [], [], []
            for text, lost in zip(batch["text"], batch["lost"], strict=True):
                lines = rest = (text or "").split("\n")
                if lost is not None:
                    gone = {*map(bytes, lost)}
                    rest = [x for x, k in zip(lines, line_keys(text, least_points), strict=True) if k not in gone]
                kept.append("\n".join(rest))
                before.append(len(lines))
                after.append(len(rest))
            yield pd.DataFrame({"holder": batch["holder"], "text": kept, "n_lines": before, "n_dropped": np.subtract(before, after)})

    return texts.select(holder, "text").join(lost, "holder", "left").select("holder", "text", "lost").mapInPandas(
        drop, "holder long, text string, n_lines long, n_dropped long").select(
        F.nullif("holder", F.lit(NO_ID)).alias("doc_id"), "text", "n_lines", "n_dropped")


def digests(kept: DataFrame) -> DataFrame:
    """Per row of ``drop_repeated_lines``: both line counts and the SHA-256 of the text that is left."""
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
