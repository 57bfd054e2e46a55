"""The posting feed as a stream, and the changelog sink used by the stream jobs.

Results that change as late rows arrive are written by ``foreachBatch`` to a
*changelog*: each micro-batch overwrites its own folder ``batch=<id>``, so a
batch that is retried after a failure replaces its earlier partial output
and the sink is exactly-once together with the checkpoint. Reading the
current result takes, per key, the row of the latest batch that wrote it,
an aggregate (``max_by``) that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankscope.sources.contracts import TRANSACTIONS


def posting_stream(spark: SparkSession, path: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the posting files at ``path``, a file or a folder, with the declared schema.

    Of a folder, the files matching ``pattern`` are read. A path that does not exist is an error.
    """
    spark.read.schema(TRANSACTIONS.schema).parquet(path)  # fails where there is nothing
    # A plain path must be a folder for a stream; a pattern may match a file or a folder.
    path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TRANSACTIONS.schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_changelog(spark: SparkSession, folder: str, keys: list[str], schema) -> DataFrame:
    """Current rows of a changelog: per key, the row written by the latest batch."""
    try:
        log = spark.read.schema(_with_batch(schema)).parquet(folder)
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    cols = [c for c in schema.fieldNames() if c not in keys]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_row")))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _with_batch(schema):
    from pyspark.sql import types as T

    return T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType(), True)])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
