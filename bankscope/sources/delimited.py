"""Delimited text files with a header, one folder or file for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankscope.sources.conform import with_type_errors
from bankscope.sources.contracts import Contract

#: The text that stands for null. An empty field is null too, unless it is quoted: then it is an empty string.
NULL_TEXT = r"\N"


def read_delimited(spark: SparkSession, path: str, delimiter: str = ",", null_text: str = NULL_TEXT) -> DataFrame:
    """All columns of the header as text, and ``_line``: the whole line where it has more or fewer fields.

    White space is kept. Quotes within a quoted field are doubled; a field cannot hold a line end, so that large files
    are read in parts. A part file whose header differs from the first one's fails the read instead of being
    taken for other columns.
    """
    options = {"header": True, "sep": delimiter, "nullValue": null_text, "emptyValue": "", "quote": '"', "escape": '"'}
    names = spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "_line"]])
    return spark.read.schema(schema).options(**options, enforceSchema=False, columnNameOfCorruptRecord="_line").csv(path)


def read_typed(spark: SparkSession, contract: Contract, path: str, delimiter: str = ",", null_text: str = NULL_TEXT) -> DataFrame:
    """The rows of a text file in the declared types, with ``_row_key`` and ``_type_errors``.

    Values that do not convert are null in their column and appear in ``_type_errors`` with their text. A line with the
    wrong number of fields has one more error there, of rule ``line``. Columns that the header lacks are lacking here too.
    """
    broken = F.when(F.col("_line").isNotNull(), F.struct(
        F.lit("line").alias("rule"), F.lit(None).cast("string").alias("column_name"), F.col("_line").alias("value")))
    return with_type_errors(read_delimited(spark, path, delimiter, null_text), contract, broken)
