"""Writers: full refresh or append, and the lookup-friendly layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.functions.postings import month_start
from bankscope.sources.contracts import BY_NAME, Contract
from bankscope.sources.tables import conform_schema


def write_table(df: DataFrame, contract: Contract | str, target: str, mode: str = "overwrite",
                fmt: str = "parquet") -> None:
    """Write a table with its declared columns and types.

    ``overwrite`` is a repeatable full refresh: running it again leaves the
    same contents. ``append`` adds one more copy of every row per run.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    c = BY_NAME[contract] if isinstance(contract, str) else contract
    conform_schema(df, c).write.mode(mode).format(fmt).save(target)


# Columns each table is clustered on for its common lookups.
CLUSTER_KEYS = {
    "accounts": ("customer_id",),
    "loans": ("customer_id",),
    "loan_payments": ("loan_id",),
    "transactions": ("account_id",),
}


def write_clustered(df: DataFrame, contract: Contract | str, target: str,
                    partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write a table laid out for lookups on its cluster key.

    Rows are range-partitioned and sorted on the key, so each file covers a
    narrow key range and Parquet row-group statistics let a filter on the
    key skip almost everything. Postings are also partitioned into folders
    by ``posting_month`` (null dates go to the default partition), and sorted
    by account and time within each month; the range partitioning
    spans all of these and the id, so that neither a busy month nor a busy account is one task. ``mode`` is a
    Spark save mode; by default an existing target is an error, not replaced.
    """
    c = BY_NAME[contract] if isinstance(contract, str) else contract
    keys = CLUSTER_KEYS[c.name]
    df = conform_schema(df, c)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if c.name == "transactions":
        df = df.withColumn("posting_month", month_start(F.col("transaction_date")))
        (df.repartitionByRange(n, "posting_month", "account_id", "transaction_date", "transaction_id")
         .sortWithinPartitions("posting_month", "account_id", "transaction_date", "transaction_id")
         .write.mode(mode).partitionBy("posting_month").parquet(target))
        return
    (df.repartitionByRange(n, *keys, c.key).sortWithinPartitions(*keys, c.key)
     .write.mode(mode).parquet(target))


def write_clustered_tables(tables: Mapping[str, DataFrame], target: str,
                           mode: str = "errorifexists") -> dict[str, str]:
    """Write accounts, loans, loan_payments and transactions clustered for lookups; returns their paths."""
    paths = {}
    for name in CLUSTER_KEYS:
        if name in tables:
            paths[name] = f"{target}/{name}"
            write_clustered(tables[name], name, paths[name], mode=mode)
    return paths
