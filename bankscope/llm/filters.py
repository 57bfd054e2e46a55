"""Bloom filters over a whole table: built where the rows lie, joined in slices, and of a fixed size.

A value sets two bits, taken from its two 64-bit hashes. A filter may pass values that it never saw but
loses none, so whatever it passes is checked exactly afterwards. With many more values than bits it passes nearly
everything: then it saves nothing, and still loses nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter (32 MB) unless stated, and of a slice, as powers of two.
BITS, SLICE = 28, 22
#: Bits of the filter for documents that are read again, as a power of two: 2 MB.
ID_BITS = 24
#: So many documents at a time are passed on from a batch.
PASSED = 1000
SCHEMA = "slice int, once binary, twice binary"


def _bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each row of two hashes."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _pack(places: np.ndarray) -> bytes:
    """Sorted places of set bits as compressed distances, one to two bytes for each."""
    return zlib.compress(np.diff(places, prepend=0).astype(np.uint32).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), np.uint32), dtype=np.int64)


def partial_filters(hashes: np.ndarray, bits: int = BITS) -> pd.DataFrame:
    """The filters of values seen at all and seen twice, for some values given as rows of two hashes each."""
    _, first, n = np.unique(hashes[:, 0], return_index=True, return_counts=True)
    once = np.unique(_bits(hashes[first], bits))
    twice = np.unique(_bits(hashes[first[n > 1]], bits))
    slices = np.unique(once >> SLICE)
    cut = [[p[slice(*np.searchsorted(p, [s << SLICE, (s + 1) << SLICE]))] - (s << SLICE) for s in slices.tolist()]
           for p in (once, twice)]
    return pd.DataFrame({"slice": slices, "once": [*map(_pack, cut[0])], "twice": [*map(_pack, cut[1])]})


def joined(partial: DataFrame, times: int, bits: int = BITS) -> np.ndarray:
    """The bits of all values seen at least ``times`` times, 1 or 2, from the rows of ``partial_filters``.

    One task joins a slice. A bit that two partial filters have set once counts as seen twice.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for number, one, two in zip(batch["slice"], batch["once"], batch["twice"], strict=True):
                once, twice = held.setdefault(number, (np.zeros(1 << SLICE, bool), np.zeros(1 << SLICE, bool)))
                places = _unpack(one)
                twice[places] |= once[places]
                once[places] = True
                twice[_unpack(two)] = True
        for number, seen in held.items():
            yield pd.DataFrame({"slice": [number], "bits": [np.packbits(seen[times - 1]).tobytes()]})

    out = np.zeros(1 << (bits - 3), np.uint8)
    slices = partial.repartition(1 << (bits - SLICE), "slice").mapInPandas(join, "slice int, bits binary")
    for row in slices.toPandas().itertuples():
        at = row.slice << (SLICE - 3)
        out[at : at + (1 << (SLICE - 3))] = np.frombuffer(row.bits, np.uint8)
    return out


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each row of two hashes are set."""
    at = _bits(hashes, len(sieve).bit_length() + 2)
    return ((sieve[at >> 3] >> (7 - (at & 7))) & 1).all(axis=1)


def bit_filter(places: DataFrame, bits: int) -> np.ndarray:
    """A filter of fixed size from hashes (``place``): their lowest bits. It may pass others, but loses none."""
    low = F.col("place").bitwiseAND(F.lit((1 << bits) - 1))
    words = places.select(F.shiftright(low, 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bits")) \
        .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def has_bit(sieve: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of some hashes pass a filter made by ``bit_filter``."""
    places = places.view(np.int64) & (64 * len(sieve) - 1)
    return (sieve[places >> 6] >> (places & 63)) & 1 == 1


def with_ids(docs: DataFrame, ids: DataFrame, change: Callable[[pd.DataFrame], pd.DataFrame] = lambda found: found,
             schema: str = "doc_id long, text string") -> DataFrame:
    """The documents with the given ids (``id``) and few others, without a shuffle of texts.

    ``change`` turns some of them into rows of ``schema``, in the process that picks them: a second step
    of Python would need another process for each task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bit_filter(ids.select(F.xxhash64("id").alias("place")), ID_BITS))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.flatnonzero(has_bit(sent.value, batch["place"].to_numpy(np.int64)))
            for i in range(0, len(found), PASSED):
                yield change(batch[["doc_id", "text"]].iloc[found[i : i + PASSED]])

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("place")).mapInPandas(pick, schema)
