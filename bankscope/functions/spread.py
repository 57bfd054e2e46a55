"""Tasks of a bounded size for work on the rows of a key.

Adaptive execution merges shuffled partitions up to a size in bytes. Narrow rows compress so well that one task may then
get many millions of them, and its hash tables and sorts take far more memory than the bytes suggest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: About so many rows go to one task.
TASK_ROWS = 1_000_000


def spread(rows: DataFrame, key: str, count: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Place ``rows``, of which there are about ``count``, by ``key`` in tasks of ``task_rows`` each.

    What fits into one task is left to Spark.
    """
    return rows.repartition(-(-count // task_rows), key) if count > task_rows else rows
