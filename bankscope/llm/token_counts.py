"""Token counts of whole texts under a byte-level BPE vocabulary, without encoding every text.

Most words of a text are single tokens. Before any text is read, each vocabulary string is encoded on
its own; those that come back as one token are known to count one wherever they are a pre-token. Only
other pre-tokens are merged, and each different one once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from bankscope.llm.pretokens import split_texts

#: A worker keeps the counts of so many merged pre-tokens, then it starts afresh, and splits texts of so many characters at a time.
REMEMBERED = 100_000
TEXT_CHARACTERS = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that the tokenizer encodes as one token when they stand alone."""
    ids = sorted(tokenizer.get_vocab().values())
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if t and "\N{REPLACEMENT CHARACTER}" not in t]
    return frozenset(t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True)
                     if len(e.ids) == 1)


class Counter:
    """Counts tokens of texts; a worker keeps it for all of its tasks."""

    def __init__(self, spec: str, whole: frozenset[str]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only take memory
        self.tokenizer, self.whole = Tokenizer.from_str(spec), whole
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merged: dict[str, int] = {}

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        # The library cuts special strings out of a text before it splits the rest.
        special = [i for i, t in enumerate(texts) if t and any(a in t for a in self.added)]
        aside = set(special)
        spans, held, pieces = split_texts(["" if i in aside or not t else t for i, t in enumerate(texts)])
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        rest = list(set(chain.from_iterable(pieces)) - self.whole - self.merged.keys())
        self.merged.update(zip(rest, self._encoded_lengths(rest), strict=True))
        lengths = np.array([sum([self.merged.get(p, 1) for p in words]) for words in pieces], np.int64)
        total = np.append(0, np.cumsum(lengths[spans])) if len(spans) else np.zeros(1, np.int64)
        counts = np.diff(total[np.append(0, np.cumsum(held))]).tolist()
        for i, n in zip(special, self._encoded_lengths([texts[i] for i in special]), strict=True):
            counts[i] = n
        return counts


@lru_cache(maxsize=1)
def _counter(spec: str, whole: frozenset[str]) -> Counter:
    return Counter(spec, whole)


def token_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A function that gives the number of tokens of a text column.

    Begin, end and other special tokens are not added, and nothing is cut off or padded; special
    strings within a text count as the tokenizer takes them by default. Null and empty texts have 0
    tokens. The file (a few MB) is read where the job starts and sent to the workers.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sent = spark.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(*sent.value)
        part = texts.str.len().fillna(0).cumsum() // TEXT_CHARACTERS
        return pd.Series([n for _, some in texts.groupby(part.to_numpy()) for n in counter.count(some.tolist())], dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: doc_id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    count = token_counter(docs.sparkSession, tokenizer_file)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       count(text).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
