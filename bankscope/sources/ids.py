"""Dense surrogate keys in load order, and their way into the tables that refer to them.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id`` leaves gaps. Here the rows
are sorted into ranges of about equal size, whose limits Spark samples from the data. The row's place in its range
plus the number of rows in all earlier ranges is its id. Only those numbers, one for each range, are summed in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankscope.functions.postings import distinct_postings
from bankscope.session import shared_dir
from bankscope.sources.contracts import ALL

#: What each table is loaded by; rows without it come last, and the key decides between equal ones.
LOAD_ORDER = {"branches": "opened_date", "customers": "join_date", "employees": "hire_date", "accounts": "opened_date",
              "transactions": "transaction_date", "cards": "issue_date", "loans": "start_date", "loan_payments": "payment_date"}


def assign_ids(df: DataFrame, key: str, order_by: Sequence[str], start: int = 1,
               out: str = "new_id") -> DataFrame:
    """Add ``out``: the row's 1-based position in ``order_by`` order plus ``start - 1``, without gaps.

    Every ``order_by`` column sorts ascending with nulls last, and ``key`` after them, so that many rows of one
    value do not end up in one range. The sorted rows are kept in the shared folder: a repeated task numbers them alike.
    """
    shared_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_last() for c in dict.fromkeys([*order_by, key])]
    # The upper bits of this id are the range's number, the lower 33 the row's place in it.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint().withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33).alias("_part")
    earlier = Window.partitionBy().orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(part).agg(F.count("*").alias("_n")).select(
        F.col("_part"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + start).alias("_from"))
    return ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        out, F.col("_from") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).select(*df.columns, out)


def assign_posting_ids(transactions: DataFrame, start: int = 1) -> DataFrame:
    """(source_id, new_id) for every distinct posting, ``new_id`` running from ``start`` without gaps.

    Load order is transaction_date ascending with nulls last, then
    account_id, then transaction_id.
    """
    t = distinct_postings(transactions.select("transaction_id", "account_id", "transaction_date"))
    numbered = assign_ids(t, "transaction_id", ["transaction_date", "account_id", "transaction_id"], start)
    return numbered.select(F.col("transaction_id").alias("source_id"), "new_id")


ASSIGN_POSTING_IDS_SQL = """
SELECT transaction_id AS source_id,
       row_number() OVER (ORDER BY transaction_date ASC NULLS LAST, account_id, transaction_id) AS new_id
FROM (SELECT DISTINCT transaction_id, account_id, transaction_date FROM transactions) t
"""


def rekey_tables(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the eight tables to ``target`` with new keys in load order, and with every reference carried over.

    Rows that are equal in a table's key are one row. A reference to a missing row becomes null. Returns, and keeps
    in ``<target>/_keys``, one row per row of each table: table_name, old_id, new_id, new_parent_id (the row named by the
    table's first reference) and new_branch_id (the branch of an account).
    """
    spark = next(iter(tables.values())).sparkSession
    keys: dict[str, DataFrame] = {}
    for contract in ALL:
        name, key, order = contract.name, contract.key, LOAD_ORDER[contract.name]
        references = [fk.column for fk in contract.foreign_keys]
        # Only keys, dates and references are numbered and matched; whole rows meet the result once.
        narrow = tables[name].groupBy(key).agg(*(F.min(c).alias(c) for c in (order, *references)))
        numbered = assign_ids(narrow, key, [order]).select(F.col(key).alias("old_id"), "new_id", *references)
        for fk, out in zip(contract.foreign_keys, ("new_parent_id", "new_branch_id"), strict=False):
            parents = keys[fk.parent].select(F.col("old_id").alias(fk.column), F.col("new_id").alias(out))
            numbered = numbered.join(parents, fk.column, "left")
        missing = [F.lit(None).cast("long").alias(c) for c in ("new_parent_id", "new_branch_id")[len(references):]]
        numbered.select("*", *missing).select("old_id", "new_id", "new_parent_id", "new_branch_id").write.parquet(f"{target}/_keys/{name}")
        keys[name] = spark.read.parquet(f"{target}/_keys/{name}")
        renamed = {key: "new_id", **dict(zip(references, ("new_parent_id", "new_branch_id"), strict=False))}
        tables[name].dropDuplicates([key]).join(keys[name], F.col(key) == F.col("old_id")).select(
            *(F.col(renamed.get(c, c)).alias(c) for c in contract.column_names)).write.parquet(f"{target}/{name}")
    return reduce(DataFrame.union, (rows.select(F.lit(name).alias("table_name"), "*") for name, rows in keys.items()))


REKEY_TABLES_SQL = """
WITH b AS (SELECT branch_id AS old_id, row_number() OVER (ORDER BY opened_date NULLS LAST, branch_id) AS new_id FROM branches),
     c AS (SELECT customer_id AS old_id, row_number() OVER (ORDER BY join_date NULLS LAST, customer_id) AS new_id FROM customers),
     e AS (SELECT employee_id AS old_id, branch_id, row_number() OVER (ORDER BY hire_date NULLS LAST, employee_id) AS new_id FROM employees),
     a AS (SELECT account_id AS old_id, customer_id, branch_id,
                  row_number() OVER (ORDER BY opened_date NULLS LAST, account_id) AS new_id FROM accounts),
     t AS (SELECT transaction_id AS old_id, account_id,
                  row_number() OVER (ORDER BY transaction_date NULLS LAST, transaction_id) AS new_id
           FROM (SELECT DISTINCT transaction_id, account_id, transaction_date FROM transactions)),
     d AS (SELECT card_id AS old_id, account_id, row_number() OVER (ORDER BY issue_date NULLS LAST, card_id) AS new_id FROM cards),
     l AS (SELECT loan_id AS old_id, customer_id, row_number() OVER (ORDER BY start_date NULLS LAST, loan_id) AS new_id FROM loans),
     p AS (SELECT payment_id AS old_id, loan_id, row_number() OVER (ORDER BY payment_date NULLS LAST, payment_id) AS new_id
           FROM (SELECT DISTINCT payment_id, loan_id, payment_date FROM loan_payments))
SELECT 'branches' AS table_name, old_id, new_id, NULL::BIGINT AS new_parent_id, NULL::BIGINT AS new_branch_id FROM b
UNION ALL SELECT 'customers', old_id, new_id, NULL, NULL FROM c
UNION ALL SELECT 'employees', e.old_id, e.new_id, b.new_id, NULL FROM e LEFT JOIN b ON b.old_id = e.branch_id
UNION ALL SELECT 'accounts', a.old_id, a.new_id, c.new_id, b.new_id FROM a LEFT JOIN c ON c.old_id = a.customer_id
          LEFT JOIN b ON b.old_id = a.branch_id
UNION ALL SELECT 'transactions', t.old_id, t.new_id, a.new_id, NULL FROM t LEFT JOIN a ON a.old_id = t.account_id
UNION ALL SELECT 'cards', d.old_id, d.new_id, a.new_id, NULL FROM d LEFT JOIN a ON a.old_id = d.account_id
UNION ALL SELECT 'loans', l.old_id, l.new_id, c.new_id, NULL FROM l LEFT JOIN c ON c.old_id = l.customer_id
UNION ALL SELECT 'loan_payments', p.old_id, p.new_id, l.new_id, NULL FROM p LEFT JOIN l ON l.old_id = p.loan_id
"""
