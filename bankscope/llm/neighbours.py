"""Nearest neighbours by Euclidean distance, block by block with int8 vectors.

Vectors are scaled to int8, one scale for each vector, and packed into blocks. A block of queries times a
block of candidates is one matrix product, exact in integers. It gives every distance up to the two
vectors' known rounding errors. Whatever could still be among the nearest within those bounds is measured
again on the original vectors, so that the result is exact. Heaps keep the nearest of each tile and merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.session import shared_dir

#: Vectors in a block of candidates and of queries; a tile of both takes about 32 MB.
CANDIDATES, QUERIES = 8192, 1024


def _pack(vectors: DataFrame, size: int, n: int) -> DataFrame:
    """Blocks of about ``size`` vectors of one length: dim, block, ids and values as bytes, by id."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        return pd.DataFrame({"dim": [values.shape[1]], "block": rows["block"].iloc[:1].to_numpy(),
                             "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "values": [values.tobytes()]})

    blocks = max(1, -(-n // size))
    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(blocks)).cast("int")) \
        .groupBy("dim", "block").applyInPandas(pack, "dim int, block int, ids binary, values binary")


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127 as float32, each vector's scale, and the length of its rounding error."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(x - whole * scale[:, None], axis=1)


def _first_copies(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Places of the first k + 1 of equal vectors, by id: later ones can never be among the nearest k."""
    _, group = np.unique(x.view(np.dtype((np.void, x.itemsize * x.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    start = np.r_[True, np.diff(group[order]) != 0]
    since = np.arange(len(order)) - np.maximum.accumulate(np.where(start, np.arange(len(order)), 0))
    return np.sort(order[since <= k])


def _tile(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[int, float, int]]:
    """(query, distance, candidate) for the k nearest candidates of each query, itself excepted."""
    few = _first_copies(ids, x, k)
    ids, x = ids[few], x[few]
    (qi, qs, qe), (xi, xs, xe) = _quantised(q), _quantised(x)
    qn, xn = (qi.astype(np.float64) ** 2).sum(axis=1) * qs**2, (xi.astype(np.float64) ** 2).sum(axis=1) * xs**2
    near = np.sqrt(np.maximum(qn[:, None] + xn - 2 * (qi @ xi.T) * qs[:, None] * xs, 0))
    slack = (qe[:, None] + xe) * (1 + 1e-9) + 1e-6 * (np.sqrt(qn)[:, None] + np.sqrt(xn))
    near[query_ids[:, None] == ids] = np.inf
    most = near + slack
    last = np.partition(most, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    for i, found in enumerate(near - slack <= last[:, None]):
        at = np.flatnonzero(found & np.isfinite(near[i]))
        exact = np.sqrt(((x[at] - q[i]) ** 2).sum(axis=1))
        for distance, other in heapq.nsmallest(k, zip(exact.tolist(), ids[at].tolist(), strict=True)):
            yield int(query_ids[i]), distance, other


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every row whose id is divisible by ``every``: query_id, rank, vec_id, score.

    All rows but the query are candidates; score is the Euclidean distance in double precision, and equal
    distances are ranked by vec_id. A query with fewer candidates gets them all. Vectors that are null, empty
    or zero or hold null, infinite or undefined numbers take no part; vectors of different length are never
    compared. Of repeated rows with one id, one takes part.
    """
    shared_dir(vectors.sparkSession)
    v = F.col(vector_col)
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), F.size(v).alias("dim"), v.cast("array<double>").alias("vector")) \
        .where("vec_id is not null").dropDuplicates(["vec_id"]).checkpoint()
    n = rows.count()
    queries = rows.where(F.col("vec_id") % every == 0)
    candidates = _pack(rows, CANDIDATES, n)
    asked = _pack(queries, QUERIES, -(-n // every)).select(
        "dim", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = _tile(np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.query_values).reshape(-1, row.dim),
                              np.frombuffer(row.ids, np.int64), np.frombuffer(row.values).reshape(-1, row.dim), k)
                yield pd.DataFrame(found, columns=["query_id", "score", "vec_id"])

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(rows["score"], rows["vec_id"], strict=True))
        return pd.DataFrame([(key[0], i, v, s) for i, (s, v) in enumerate(best, 1)], columns=["query_id", "rank", "vec_id", "score"])

    tiles = candidates.join(asked, "dim").repartition("block", "query_block")
    return tiles.mapInPandas(compare, "query_id long, score double, vec_id long") \
        .groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
