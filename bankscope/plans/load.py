"""Validated load of the eight raw banking tables.

A row is accepted if it breaks no rule: the row-local ones, unique values, and parent keys, which must belong to an
*accepted* parent row. A rejected customer therefore also rejects their accounts, and through them cards and postings.

Whole rows are not shuffled to find that out. Repeated values of a unique column, and parent keys without an accepted
parent, are found among the keys alone. They are few in any sound extract and are then sent to the rows; only where
there are more than ``SENT_VALUES`` of them do the rows move. Tables are judged parents before children, and just the
keys of accepted parents are stored on the way. Accepted rows are written once, to their table, and rejected ones with
all their violations to one quarantine table. With ``on_error='fail'`` a single rejected row raises
:class:`LoadRejected` before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankscope.operators.quality import local_violations_column, repeated_values
from bankscope.session import new_run_dir, shared_dir
from bankscope.sources.conform import default_columns, faults
from bankscope.sources.contracts import ALL, Contract
from bankscope.sources.delimited import NULL_TEXT, read_typed

LOCAL_RULES = ("not_null", "range", "domain", "length")
#: At most so many values (some tens of MB) are sent to all tasks.
SENT_VALUES = 500_000
#: Tables that are written at the same time.
WRITES = 4
#: What a text reader adds to the rows of a table.
TEXT_COLUMNS = ("_type_errors", "_row_key")


class LoadRejected(RuntimeError):
    """Raised in fail mode when any row of any table is rejected."""


def _at_once(write: Callable[[Any], None], tables: Iterable) -> None:
    """Write independent tables side by side, so that small ones fill the cores that the last tasks of large ones leave."""
    with ThreadPoolExecutor(WRITES) as pool:
        for _ in pool.map(write, tables):
            pass


def _marked(rows: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``, true where ``column`` is one of ``values``, a table of distinct non-null values."""
    values = values.select(column, F.lit(True).alias(flag)).checkpoint()
    few = values.limit(SENT_VALUES + 1).count() <= SENT_VALUES
    return rows.join(F.broadcast(values) if few else values, column, "left")


def _failed(rule: str, column: str, flag: str) -> Column:
    return F.when(F.col(flag), F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                        F.col(column).cast("string").alias("value")))


def validate_table(df: DataFrame, contract: Contract, accepted_parents: Mapping[str, DataFrame]) -> DataFrame:
    """The table's columns, ``_row_key``, and ``_violations``, an array of (rule, column_name, value).

    ``accepted_parents`` has the accepted keys of each parent table; references to other tables are not checked.
    Rows of a text reader bring their type errors; a value that did not convert breaks no other rule.
    """
    shared_dir(df.sparkSession)
    from_text = all(c in df.columns for c in TEXT_COLUMNS)
    rows = df = df.select(*default_columns(df, contract), *(TEXT_COLUMNS if from_text else ()))
    checks, count = [], df.count()
    for column in contract.unique:
        rows = _marked(rows, column, repeated_values(df, column, count), f"_repeated_{column}")
        checks.append(_failed("unique", column, f"_repeated_{column}"))
    for fk in contract.foreign_keys:
        if fk.parent in accepted_parents:
            parents = accepted_parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            orphans = df.select(fk.column).where(F.col(fk.column).isNotNull()).distinct().join(parents, fk.column, "left_anti")
            rows = _marked(rows, fk.column, orphans, f"_orphan_{fk.column}")
            checks.append(_failed("foreign_key", fk.column, f"_orphan_{fk.column}"))
    violations = F.concat(local_violations_column(contract, LOCAL_RULES), faults(checks))
    row_key = F.col(contract.key).cast("string").alias("_row_key")
    if from_text:
        unread = F.transform("_type_errors", lambda x: x["column_name"])
        further = F.filter(violations, lambda x: ~F.coalesce(F.array_contains(unread, x["column_name"]), F.lit(False)))
        violations = F.when(F.size("_type_errors") == 0, violations).otherwise(F.concat("_type_errors", further))
        row_key = F.col("_row_key")
    return rows.select(*contract.column_names, row_key, violations.alias("_violations"))


def validated_load(tables: Mapping[str, DataFrame], target: str, on_error: str = "fail",
                   staging: str | None = None) -> DataFrame:
    """Load the tables into ``target``, keeping rows that pass every rule with accepted parents.

    ``on_error`` is ``'fail'`` (any rejection stops the job before anything is written) or ``'quarantine'``
    (rejected rows go to ``<target>/_quarantine``, which is written last, when all tables are complete). Existing
    tables under ``target`` or ``staging`` are never replaced: the job fails instead. Returns one row per table:
    table_name, input_rows, accepted_rows, rejected_rows.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    spark: SparkSession = next(iter(tables.values())).sparkSession
    staging = staging or new_run_dir(spark, "validated_load_staging")
    sound = F.size("_violations") == 0
    parents = {fk.parent for contract in ALL for fk in contract.foreign_keys}
    judged: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}
    for contract in ALL:
        name = contract.name
        if name in tables:
            judged[name] = validate_table(tables[name], contract, accepted)
            if name in parents:
                judged[name].where(sound).select(contract.key).write.parquet(f"{staging}/{name}_keys")
                accepted[name] = spark.read.parquet(f"{staging}/{name}_keys")
    if on_error == "fail" and not all(rows.where(~sound).isEmpty() for rows in judged.values()):
        raise LoadRejected("rows were rejected; nothing was written")
    _at_once(lambda name: judged[name].where(sound).drop("_row_key", "_violations").write.parquet(f"{target}/{name}"), judged)
    reduce(DataFrame.unionByName, (rows.where(~sound).select(
        F.lit(name).alias("table_name"), F.col("_row_key").alias("row_key"),
        F.to_json(F.struct(*(c for c in rows.columns if c not in ("_row_key", "_violations")))).alias("row"),
        F.col("_violations").alias("violations")) for name, rows in judged.items())).write.parquet(f"{target}/_quarantine")

    rejected = spark.read.parquet(f"{target}/_quarantine").groupBy("table_name").agg(F.count("*").alias("rejected_rows"))
    written = reduce(DataFrame.union, (spark.read.parquet(f"{target}/{name}").agg(F.count("*").alias("accepted_rows")).select(
        F.lit(name).alias("table_name"), "accepted_rows") for name in judged))
    refused = F.coalesce("rejected_rows", F.lit(0).cast("long"))
    return written.join(rejected, "table_name", "left").select(
        "table_name", (F.col("accepted_rows") + refused).alias("input_rows"), "accepted_rows", refused.alias("rejected_rows"))


def text_load(spark: SparkSession, source: str, target: str, staging: str | None = None, delimiter: str = ",",
              null_text: str = NULL_TEXT) -> DataFrame:
    """Load ``<source>/<table>.csv``, text files with a header, into typed tables under ``target``.

    Every file is parsed and converted once. Values that cannot be read, lines with missing or surplus fields and rows that
    break a rule go to ``<target>/_quarantine``; the rest is written as in :func:`validated_load`. Returns the
    quarantine with one row per violation: table_name, rule, column_name, row_key, value.
    """
    staging = staging or new_run_dir(spark, "text_load_staging")
    _at_once(lambda contract: read_typed(spark, contract, f"{source}/{contract.name}.csv", delimiter, null_text).write.parquet(
        f"{staging}/{contract.name}"), ALL)
    tables = {contract.name: spark.read.parquet(f"{staging}/{contract.name}") for contract in ALL}
    validated_load(tables, target, "quarantine", staging)
    return spark.read.parquet(f"{target}/_quarantine").select("table_name", "row_key", F.explode("violations").alias("v")).select(
        "table_name", "v.rule", "v.column_name", "row_key", "v.value")
