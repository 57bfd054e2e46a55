"""Bring raw input to the declared column types and fill declared defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankscope.sources.contracts import Contract


#: How text must write dates and times; a cast alone would also take '2020' for the first day of that year.
WRITTEN = {T.DateType(): r"\d{4}-\d{2}-\d{2}",
           T.TimestampNTZType(): r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"}


def faults(checks: list[Column]) -> Column:
    """Array of those ``checks``, structs of (rule, column_name, value), that are not null.

    Functions with a lambda are not compiled, so the array is only built for rows that have a fault.
    """
    none = F.array().cast("array<struct<rule:string,column_name:string,value:string>>")
    return F.when(F.coalesce(*checks).isNotNull(), F.filter(F.array(*checks), lambda x: x.isNotNull())).otherwise(none)


def _converted(df: DataFrame, column: str, target: T.DataType) -> Column:
    """The column in its declared type, null where it does not convert."""
    value = F.col(column)
    if target in WRITTEN and df.schema[column].dataType == T.StringType():
        value = F.when(value.rlike(rf"^\s*{WRITTEN[target]}\s*$"), value)
    return value.try_cast(target)


def with_type_errors(df: DataFrame, contract: Contract, *further: Column) -> DataFrame:
    """The declared columns that ``df`` has, converted, with what did not convert beside them.

    Adds ``_type_errors``, an array of (rule, column_name, value) with the text as given, and ``_row_key``, the
    key as text, which is kept even where the key itself does not convert. ``further`` are structs like those of
    the array, for other faults of a row, or null where it has none.
    """
    present = [c for c in contract.column_names if c in df.columns]
    converted = {c: _converted(df, c, contract.type_of(c)) for c in present}
    checks = [F.when(F.col(c).isNotNull() & converted[c].isNull(),
                     F.struct(F.lit("type").alias("rule"), F.lit(c).alias("column_name"),
                              F.col(c).cast("string").alias("value")))
              for c in present]
    key = contract.key
    row_key = (F.coalesce(converted[key].cast("string"), F.col(key).cast("string")) if key in converted
               else F.lit(None).cast("string"))
    return df.select(*[converted[c].alias(c) for c in present],
                     faults([*checks, *further]).alias("_type_errors"), row_key.alias("_row_key"))


def conform_types(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Convert text (or any) input columns to the declared types.

    Returns ``(rows, violations)``. Decimals are rounded half-up to the
    declared scale ('1.005' becomes 1.01 in a decimal(5,2)). A non-null input
    that does not parse, or exceeds the declared precision ('1000' for
    decimal(5,2)), becomes null in ``rows`` and is reported in
    ``violations`` as ``(table_name, rule='type', column_name, row_key,
    value)`` with the input text. Both come from one scan of the input, and
    neither depends on ANSI mode because every conversion is a ``try_cast``.
    """
    judged = with_type_errors(df, contract)
    violations = (judged.select("_row_key", F.explode("_type_errors").alias("v"))
                  .select(F.lit(contract.name).alias("table_name"), "v.rule", "v.column_name",
                          F.col("_row_key").alias("row_key"), "v.value"))
    return judged.drop("_type_errors", "_row_key"), violations


def default_columns(df: DataFrame, contract: Contract) -> list[Column]:
    """The contract's columns in order; see :func:`apply_defaults`."""
    defaults = dict(contract.defaults)
    return [F.col(c) if c in df.columns else F.lit(defaults.get(c)).cast(t).alias(c) for c, t in contract.columns]


def apply_defaults(df: DataFrame, contract: Contract) -> DataFrame:
    """Fill declared defaults into columns the input omits; explicit nulls stay null.

    Omitted columns without a default arrive as typed nulls, so the NOT NULL
    check reports them. The result has the contract's columns in order.
    """
    return df.select(default_columns(df, contract))
