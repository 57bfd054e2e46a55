"""Byte-level BPE encoding and decoding with recursive queries, one DuckDB in each worker.

A text is a sequence of words (pre-tokens). A word that is in the vocabulary is one token; any other
starts as its bytes. The query keeps one row for each token position. In every step it joins
neighbours with the merge table and contracts the leftmost pair of the smallest rank in each word,
until no pair of a word can merge. What is left, in order of position, are the ids; their bytes in
the vocabulary, end to end, are the decoded word. A task encodes each different word once and keeps
the result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.llm.pretokens import split_texts

#: Steps of one query. Longer words go on in the next query, so that the steps behind them can go.
STEPS = 64
#: Characters of words in one query, characters of texts in one batch, and words a worker keeps.
WORD_CHARACTERS = 150_000
TEXT_CHARACTERS = 1_000_000
REMEMBERED = 100_000

MERGE_SQL = f"""
CREATE OR REPLACE TEMP TABLE reached AS
WITH RECURSIVE state AS (
    SELECT 0 AS step, word, pos, next, token FROM open_words
    UNION ALL (
        WITH best AS (
            SELECT a.word,
                   min((m.merged::BIGINT << 32) | a.pos) AS rank_and_pos,
                   arg_min(b.pos, (m.merged::BIGINT << 32) | a.pos) AS absorbed,
                   arg_min(b.next, (m.merged::BIGINT << 32) | a.pos) AS next
            FROM state a
            JOIN state b ON b.pos = a.next
            JOIN merges m ON m.left_token = a.token AND m.right_token = b.token
            GROUP BY a.word)
        SELECT s.step + 1, s.word, s.pos,
               CASE WHEN s.pos = best.rank_and_pos & 4294967295 THEN best.next ELSE s.next END,
               CASE WHEN s.pos = best.rank_and_pos & 4294967295
                    THEN (best.rank_and_pos >> 32)::INTEGER ELSE s.token END
        FROM state s JOIN best USING (word)
        WHERE s.pos <> best.absorbed AND s.step < {STEPS}))
SELECT state.* FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: each line has a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Lists:
    """Many short arrays of one type, kept end to end."""

    def __init__(self, flat: np.ndarray, ends: np.ndarray) -> None:
        self.flat, self.ends = flat, ends

    def add(self, flat: np.ndarray, offsets: np.ndarray) -> None:
        self.flat = np.concatenate([self.flat, flat[offsets[0] : offsets[-1]]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + offsets[1:].astype(np.int64) - offsets[0]])

    def take(self, which: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen arrays end to end, and the offsets of groups of so many of them."""
        length = np.diff(self.ends)[which]
        ends = np.cumsum(np.append(0, length))
        at = np.repeat(self.ends[which] - ends[:-1], length) + np.arange(ends[-1])
        return self.flat[at], ends[np.cumsum(np.append(0, groups))].astype(np.int32)


class Encoder:
    """The vocabulary, and a DuckDB with the merge table; a worker keeps both for all of its tasks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.whole = {t.decode("utf-8", "ignore"): rank for t, rank in ranks.items()}
        self.whole = {t: rank for t, rank in self.whole.items() if ranks.get(t.encode()) == rank}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.merges = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                                if t[:i] in ranks and t[i:] in ranks], np.int32).reshape(-1, 3)
        length = np.zeros(max(ranks.values()) + 1, np.int64)
        length[list(ranks.values())] = [len(t) for t in ranks]
        data = b"".join(sorted(ranks, key=ranks.__getitem__))
        self.vocabulary = Lists(np.frombuffer(data, np.uint8), np.cumsum(np.append(0, length)))
        self._open()

    def _open(self) -> None:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        left, right, merged = self.merges.T.copy()
        self._store("merges", left_token=left, right_token=right, merged=merged)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.decoded = (Lists(np.zeros(0, kind), np.zeros(1, np.int64)) for kind in (np.int32, np.uint8))

    def release(self) -> None:
        """Give back what a task has gathered; the vocabulary stays for the worker's next one."""
        self.db.close()
        self._open()

    def _store(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode(self, words: list[str]) -> None:
        """Encode new words, and decode them again from their ids."""
        whole = np.fromiter(map(self.whole.get, words, repeat(-1)), np.int32, len(words))
        cut = np.flatnonzero(whole < 0)
        # One row for each byte of the words that are no token themselves. Positions leave a gap between words.
        parts = [words[i].encode() for i in cut.tolist()]
        data = np.frombuffer(b"".join(parts), np.uint8)
        word = np.repeat(np.arange(len(cut)), [len(p) for p in parts])
        pos = np.arange(len(data)) + word
        self._store("open_words", word=word, pos=pos, next=pos + 1, token=self.of_byte[data])
        self.db.execute("CREATE OR REPLACE TEMP TABLE encoded (word BIGINT, pos BIGINT, token INTEGER)")
        while self.db.execute("SELECT count(*) FROM open_words").fetchall()[0][0]:
            self.db.execute(MERGE_SQL)
            self.db.execute(f"INSERT INTO encoded SELECT word, pos, token FROM reached WHERE step < {STEPS}")
            self.db.execute("CREATE OR REPLACE TEMP TABLE open_words AS "
                            f"SELECT word, pos, next, token FROM reached WHERE step = {STEPS}")
        found = self.db.execute("SELECT word, token FROM encoded ORDER BY pos").fetchnumpy()
        word = np.append(np.flatnonzero(whole >= 0), cut[found["word"]])
        ids = np.append(whole[whole >= 0], found["token"])[np.argsort(word, kind="stable")]
        counts = np.bincount(word, minlength=len(words))
        self.ids.add(ids, np.cumsum(np.append(0, counts)))
        self.decoded.add(*self.vocabulary.take(ids, counts))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids, and bytes decoded from them, of all texts end to end, each with the texts' offsets."""
        spans, held, words = split_texts(texts)
        if len(self.known) > REMEMBERED:
            self._forget()
        new, size = [], 0
        for word in set(chain.from_iterable(words)).difference(self.known):
            new.append(word)
            size += len(word)
            if size >= WORD_CHARACTERS:
                self._encode(new)
                new, size = [], 0
        if new:
            self._encode(new)
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        return tuple(Lists(*a.take(which, counts)).take(spans, held) for a in (self.ids, self.decoded))


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> Encoder:
    return Encoder(parse_ranks(rank_lines))


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, token ids, and the bytes decoded from those ids.

    Special tokens are neither added nor recognised. Null and empty texts have no ids. Rows are encoded
    where they lie, without a shuffle; the rank file (under 1 MB) is sent to the workers.
    """
    with open(rank_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            part = np.cumsum([len(t) for t in texts]) // TEXT_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                (ids, id_ends), (data, data_ends) = encoder.encode(texts[a:b])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.ListArray.from_arrays(id_ends, pa.array(ids)),
                    pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(data_ends), pa.py_buffer(data)]),
                ], names=["doc_id", "ids", "decoded"])
        encoder.release()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def digests(encoded: DataFrame) -> DataFrame:
    """Per row of ``encode_texts``: the number of tokens, and SHA-256 of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
