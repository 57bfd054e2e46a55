"""Typed scans of the banking tables.

:func:`read_table` reads one table with its declared column names and types.
Asking Spark for a schema that a file lacks silently yields a column of
nulls, so the stored schema is checked first and a missing column or a type
that cannot be read as declared is an error.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankscope.sources.contracts import BY_NAME, LOAN_RATES, Contract


class SchemaMismatch(ValueError):
    """The stored data lacks a declared column or holds a type that cannot be read as declared."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored type can be read as the declared one without loss."""
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(stored, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale == declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.DecimalType) and isinstance(stored, integral):
        digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}[type(stored)]
        return declared.precision - declared.scale >= digits
    if isinstance(declared, T.StringType) and isinstance(stored, (T.StringType, T.VarcharType,
                                                                   T.CharType)):
        return True
    return False


def conform_schema(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the declared columns in declared order and types, or raise :class:`SchemaMismatch`."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in contract.column_names if c not in stored]
    if missing:
        raise SchemaMismatch(f"{contract.name}: missing column(s) {missing}")
    bad = [(c, stored[c].simpleString(), t.simpleString())
           for c, t in contract.columns if not _readable_as(stored[c], t)]
    if bad:
        raise SchemaMismatch(f"{contract.name}: unreadable type(s) {bad}")
    return df.select([F.col(c).cast(t).alias(c) if stored[c] != t else F.col(c)
                      for c, t in contract.columns])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_part_files(df: DataFrame, contract: Contract, fmt: str = "parquet", at_once: int = 16) -> None:
    """Raise :class:`SchemaMismatch` if any part file of a table lacks a column or has it in another type.

    Spark takes the schema of a folder from one file and reads what the others lack as nulls. Executors read
    the footer of each file here, ``at_once`` files at a time; no rows are read.
    """
    files = df.inputFiles()
    if len(files) < 2:
        return

    def check(file: str) -> None:
        try:
            conform_schema(df.sparkSession.read.format(fmt).load(file), contract)
        except SchemaMismatch as mismatch:
            raise SchemaMismatch(f"{mismatch} in {file}") from None

    partitions = {f.name for f in df.schema.fields} - {f.name for f in df.sparkSession.read.format(fmt).load(files[0]).schema.fields}
    if partitions & set(contract.column_names):  # columns that folder names hold are in no file
        kept = tuple((c, t) for c, t in contract.columns if c not in partitions)
        contract = replace(contract, columns=kept)
    with ThreadPoolExecutor(at_once) as pool:
        for _ in pool.map(check, files):
            pass


def read_table(spark: SparkSession, contract: Contract | str, path: str,
               fmt: str = "parquet", check_files: bool = True) -> DataFrame:
    """Scan one banking table with its declared column names and types.

    Every stored row comes back unchanged, repeats and dirty values included.
    Filters and projections applied later still reach the Parquet scan. The schema of every part file is
    checked first; ``check_files=False`` spares that for a table that is known to be sound. Text files are
    read by :mod:`bankscope.sources.delimited`.
    """
    c = BY_NAME[contract] if isinstance(contract, str) else contract
    df = spark.read.format(fmt).load(path)
    rows = conform_schema(df, c)
    if check_files:
        check_part_files(df, c, fmt)
    return rows


@dataclass
class BankTables:
    """The eight tables of one bank, read lazily from a folder of Parquet files."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, BY_NAME[name], table_path(self.root, name))

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def cards(self) -> DataFrame:
        return self.table("cards")

    @property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @property
    def loan_payments(self) -> DataFrame:
        return self.table("loan_payments")

    @property
    def loan_rates(self) -> DataFrame:
        return read_table(self.spark, LOAN_RATES, table_path(self.root, LOAN_RATES.name))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in BY_NAME}


def load_tables(spark: SparkSession, root: str) -> BankTables:
    return BankTables(spark, root)
