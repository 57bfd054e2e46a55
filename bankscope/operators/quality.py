"""Whole-table integrity checks derived from the table contracts.

Parquet tables accept NOT NULL, CHECK, PRIMARY KEY and foreign keys without
enforcing them, so the rules run as jobs that return one row per violation:
``(table_name, rule, column_name, row_key, value)``, all strings, where
``row_key`` is the row's first column as decimal text.

The row-local rules (not null, range, domain, length) are evaluated in one
scan per table: each rule yields a struct when it fails, and the failures are
exploded. Only the unique and foreign-key rules shuffle, and they aggregate
or anti-join on the key instead of comparing rows pairwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankscope.functions.spread import spread
from bankscope.sources.contracts import ALL, BY_NAME, Contract, Range
from bankscope.sources.conform import apply_defaults, faults

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key", "value")
VIOLATION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in VIOLATION_COLUMNS])
_V = T.StructType([T.StructField("rule", T.StringType()), T.StructField("column_name", T.StringType()),
                   T.StructField("value", T.StringType())])


def _violation(rule: str, column: str, value: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                    value.cast("string").alias("value"))


def _range_failed(r: Range) -> Column:
    c = F.col(r.column)
    bad = F.lit(False)
    if r.low is not None:
        bad = bad | ((c < F.lit(r.low)) if r.low_inclusive else (c <= F.lit(r.low)))
    if r.high is not None:
        bad = bad | (c > F.lit(r.high))
    return c.isNotNull() & bad


def local_rule_checks(contract: Contract, rules: Iterable[str]) -> list[tuple[Column, Column]]:
    """(failed, violation struct) pairs for the row-local rules of a contract."""
    rules = set(rules)
    out: list[tuple[Column, Column]] = []
    if "not_null" in rules:
        out += [(F.col(c).isNull(), _violation("not_null", c, F.lit(None))) for c in contract.not_null]
    if "range" in rules:
        out += [(_range_failed(r), _violation("range", r.column, F.col(r.column)))
                for r in contract.ranges]
    if "domain" in rules:
        out += [(F.col(c).isNotNull() & ~F.col(c).isin(*vals), _violation("domain", c, F.col(c)))
                for c, vals in contract.domains]
    if "length" in rules:
        # Length in code points after trailing spaces are removed; leading spaces count.
        out += [(F.col(c).isNotNull() & (F.char_length(F.rtrim(F.col(c))) > F.lit(n)),
                 _violation("length", c, F.col(c))) for c, n in contract.lengths]
    return out


def local_violations_column(contract: Contract, rules: Iterable[str]) -> Column:
    """Array of the row's failed row-local rules (empty when it passes)."""
    checks = local_rule_checks(contract, rules)
    if not checks:
        return F.array().cast(T.ArrayType(_V))
    return faults([F.when(failed, v) for failed, v in checks])


def _explode(df: DataFrame, contract: Contract, arr: Column) -> DataFrame:
    return (df.select(F.col(contract.key).cast("string").alias("row_key"), F.explode(arr).alias("v"))
            .select(F.lit(contract.name).alias("table_name"), "v.rule", "v.column_name", "row_key",
                    "v.value"))


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def _union(frames: list[DataFrame], spark) -> DataFrame:
    if not frames:
        return _empty(spark)
    return reduce(lambda a, b: a.unionByName(b), frames)


def as_tables(tables: Mapping[str, DataFrame] | DataFrame, contract: Contract | None = None
              ) -> Mapping[str, DataFrame]:
    """Accept either a mapping of table name to DataFrame, or one DataFrame with its contract."""
    if isinstance(tables, DataFrame):
        if contract is None:
            raise ValueError("a single DataFrame needs its contract")
        return {contract.name: tables}
    return tables


def _tables(tables: Mapping[str, DataFrame], names: Iterable[str]):
    for name in names:
        if name in tables:
            yield BY_NAME[name], tables[name]


def _local(tables: Mapping[str, DataFrame], rule: str) -> DataFrame:
    frames = []
    spark = None
    for contract, df in _tables(tables, BY_NAME):
        spark = df.sparkSession
        if not local_rule_checks(contract, [rule]):
            continue
        if rule == "not_null":
            df = apply_defaults(df, contract)
        frames.append(_explode(df, contract, local_violations_column(contract, [rule])))
    return _union(frames, spark or next(iter(tables.values())).sparkSession)


def check_not_null(tables: Mapping[str, DataFrame] | DataFrame, contract: Contract | None = None) -> DataFrame:
    """Nulls in columns declared NOT NULL; omitted columns are judged after defaults are filled."""
    return _local(as_tables(tables, contract), "not_null")


def check_ranges(tables: Mapping[str, DataFrame] | DataFrame, contract: Contract | None = None) -> DataFrame:
    """Values outside the declared numeric ranges; the value is reported as plain decimal text."""
    return _local(as_tables(tables, contract), "range")


def check_domains(tables: Mapping[str, DataFrame] | DataFrame, contract: Contract | None = None) -> DataFrame:
    """Code values outside the declared lists, matched exactly (case and spaces count)."""
    return _local(as_tables(tables, contract), "domain")


def check_lengths(tables: Mapping[str, DataFrame] | DataFrame, contract: Contract | None = None) -> DataFrame:
    """Text longer than its declared maximum, in code points, ignoring trailing spaces."""
    return _local(as_tables(tables, contract), "length")


def repeated_values(df: DataFrame, column: str, count: int) -> DataFrame:
    """The non-null values of ``column`` in more than one of the ``count`` rows, each once."""
    values = spread(df.select(column).where(F.col(column).isNotNull()), column, count)
    return values.groupBy(column).agg(F.count("*").alias("_n")).where("_n > 1").select(column)


def duplicate_flags(df: DataFrame, contract: Contract) -> DataFrame:
    """Add ``_dup_<column>`` flags: the row's value of a unique column occurs in more than one row.

    Repeated values are found with an aggregate over the values alone and
    joined back.
    """
    count = df.count()
    for c in contract.unique:
        dups = repeated_values(df, c, count).withColumn(f"_dup_{c}", F.lit(True))
        df = df.join(dups, c, "left").withColumn(f"_dup_{c}", F.coalesce(f"_dup_{c}", F.lit(False)))
    return df


def unique_violations_column(contract: Contract) -> Column:
    """Array of unique-rule violations from the ``_dup_`` flags of :func:`duplicate_flags`."""
    return F.filter(F.array(*[F.when(F.col(f"_dup_{c}"), _violation("unique", c, F.col(c)))
                              for c in contract.unique]), lambda x: x.isNotNull())


def check_unique(tables: Mapping[str, DataFrame] | DataFrame, contract: Contract | None = None) -> DataFrame:
    """Rows whose primary key or unique e-mail occurs more than once; every copy is reported."""
    tables = as_tables(tables, contract)
    frames = []
    for contract, df in _tables(tables, BY_NAME):
        count = df.count()
        for c in contract.unique:
            values = df.select(F.col(contract.key).cast("string").alias("row_key"), F.col(c).alias("value")).where("value is not null")
            copies = F.count("*").over(Window.partitionBy("value"))
            frames.append(spread(values, "value", count).withColumn("_n", copies).where("_n > 1").select(
                F.lit(contract.name).alias("table_name"), F.lit("unique").alias("rule"), F.lit(c).alias("column_name"),
                "row_key", F.col("value").cast("string").alias("value")))
    return _union(frames, next(iter(tables.values())).sparkSession)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null parent key matches no parent row (anti joins on the key)."""
    frames = []
    for contract, df in _tables(tables, BY_NAME):
        for fk in contract.foreign_keys:
            if fk.parent not in tables:
                continue
            parent = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            orphans = df.where(F.col(fk.column).isNotNull()).join(parent, fk.column, "left_anti")
            frames.append(orphans.select(
                F.lit(contract.name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                F.lit(fk.column).alias("column_name"),
                F.col(contract.key).cast("string").alias("row_key"),
                F.col(fk.column).cast("string").alias("value")))
    return _union(frames, next(iter(tables.values())).sparkSession)


LOCAL_RULES = ("not_null", "range", "domain", "length")


def all_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule's violations across the given tables.

    Equal to the union of the six checks, but each table is read once for
    all row-local and unique rules together (plus the unique aggregate and
    the foreign-key anti joins), instead of once per rule family.
    """
    frames = []
    for contract, df in _tables(tables, BY_NAME):
        flagged = duplicate_flags(apply_defaults(df, contract), contract)
        both = F.concat(local_violations_column(contract, LOCAL_RULES), unique_violations_column(contract))
        frames.append(_explode(flagged, contract, both))
    frames.append(check_foreign_keys(tables))
    return reduce(lambda a, b: a.unionByName(b), frames)


def data_quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation rows and distinct violating row keys per table, rule and column."""
    return (all_violations(tables).groupBy("table_name", "rule", "column_name")
            .agg(F.count(F.lit(1)).alias("violation_count"),
                 F.count_distinct("row_key").alias("row_count")))



def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts) if parts else (
        "SELECT NULL::VARCHAR table_name, NULL::VARCHAR rule, NULL::VARCHAR column_name, "
        "NULL::VARCHAR row_key, NULL::VARCHAR value WHERE false")


def _sql_row(contract: Contract, rule: str, column: str, value: str, where: str) -> str:
    return (f"SELECT '{contract.name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"CAST({contract.key} AS VARCHAR) AS row_key, CAST({value} AS VARCHAR) AS value "
            f"FROM {contract.name} WHERE {where}")


def _not_null_sql() -> str:
    return _sql_union([_sql_row(c, "not_null", col, "NULL", f"{col} IS NULL")
                       for c in ALL for col in c.not_null])


def _ranges_sql() -> str:
    parts = []
    for c in ALL:
        for r in c.ranges:
            conds = []
            if r.low is not None:
                conds.append(f"{r.column} {'<' if r.low_inclusive else '<='} {r.low}")
            if r.high is not None:
                conds.append(f"{r.column} > {r.high}")
            parts.append(_sql_row(c, "range", r.column, r.column, " OR ".join(conds)))
    return _sql_union(parts)


def _domains_sql() -> str:
    return _sql_union([
        _sql_row(c, "domain", col, col,
                 f"{col} NOT IN ({', '.join(repr(v) for v in vals)})")
        for c in ALL for col, vals in c.domains])


def _lengths_sql() -> str:
    return _sql_union([_sql_row(c, "length", col, col, f"length(rtrim({col}, ' ')) > {n}")
                       for c in ALL for col, n in c.lengths])


def _unique_sql() -> str:
    return _sql_union([
        _sql_row(c, "unique", col, col,
                 f"{col} IN (SELECT {col} FROM {c.name} WHERE {col} IS NOT NULL "
                 f"GROUP BY {col} HAVING count(*) > 1)")
        for c in ALL for col in c.unique])


def _foreign_keys_sql() -> str:
    return _sql_union([
        _sql_row(c, "foreign_key", fk.column, fk.column,
                 f"{fk.column} IS NOT NULL AND {fk.column} NOT IN "
                 f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)")
        for c in ALL for fk in c.foreign_keys])


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_RANGES_SQL = _ranges_sql()
CHECK_DOMAINS_SQL = _domains_sql()
CHECK_LENGTHS_SQL = _lengths_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
DATA_QUALITY_SUMMARY_SQL = f"""
SELECT table_name, rule, column_name, count(*) AS violation_count, count(DISTINCT row_key) AS row_count
FROM ({_sql_union([CHECK_NOT_NULL_SQL, CHECK_RANGES_SQL, CHECK_DOMAINS_SQL, CHECK_UNIQUE_SQL,
                   CHECK_FOREIGN_KEYS_SQL, CHECK_LENGTHS_SQL])}) v
GROUP BY 1, 2, 3
"""
