"""Structured Streaming jobs over the posting feed.

Every job takes a streaming DataFrame of postings (see
:func:`bankscope.streaming.feed.posting_stream`), an output folder and a
checkpoint folder, and returns the started ``StreamingQuery``. Progress and
operator state live in the checkpoint, so a stopped job resumes where it
left off; outputs are exactly-once because file sinks commit through the
checkpoint and ``foreachBatch`` outputs overwrite their own batch folder on
a retry. A ``read_*`` function returns the job's current result as a batch
DataFrame. Nothing is dropped for lateness: no watermark discards rows.

Two kinds of job:

* **Native state.** De-duplication and windowed aggregation run in Spark's
  state store, partitioned by key across the executors (for very large key
  spaces, use the RocksDB state store provider).
* **Incremental recompute.** Results that depend on the order of an
  account's postings (running balance, sessions, rolling windows) change
  when a late posting arrives in the middle of the history. Each micro-batch
  is appended to a posting table, and only the accounts or account-days it
  touches are recomputed from that table with the same batch operators the
  non-streaming jobs use, so stream and batch results agree by construction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankscope.functions.postings import posting_day
from bankscope.operators import activity
from bankscope.operators.ledger import of_accounts
from bankscope.operators.quality import local_violations_column
from bankscope.sources.contracts import TRANSACTIONS
from bankscope.streaming.feed import read_changelog, write_batch


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- ingestion

def ingest_postings(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append each new posting once to the posting table at ``target``.

    Repeats of a transaction_id are dropped by streaming de-duplication,
    whose state (the ids seen so far) is kept in the checkpoint.
    """
    out = stream.dropDuplicates(["transaction_id"])
    return _start(out.writeStream.format("parquet").option("path", target).outputMode("append"),
                  checkpoint, available_now)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TRANSACTIONS.schema).parquet(target)


def large_amount_alerts(stream: DataFrame, target: str, checkpoint: str,
                        threshold: str = "100000.00", available_now: bool = True):
    """Alert once per posting whose amount is at least ``threshold``, any type or date.

    Only alerting rows reach the de-duplication state, which stays small.
    """
    out = (stream.where(F.col("amount") >= F.lit(Decimal(threshold)))
           .dropDuplicates(["transaction_id"])
           .select("transaction_id", "account_id", "transaction_date", "transaction_type", "amount"))
    return _start(out.writeStream.format("parquet").option("path", target).outputMode("append"),
                  checkpoint, available_now)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([f for f in TRANSACTIONS.schema.fields
                           if f.name in ("transaction_id", "account_id", "transaction_date",
                                         "transaction_type", "amount")])
    return spark.read.schema(schema).parquet(target)


# ------------------------------------------------------- native aggregations

BURST_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("day", T.DateType()),
                             T.StructField("withdrawal_count", T.LongType()),
                             T.StructField("withdrawal_total", T.DecimalType(24, 2))])


def withdrawal_bursts(stream: DataFrame, target: str, checkpoint: str, more_than: int = 5,
                      available_now: bool = True):
    """Keep per account-day withdrawal counts in state; flag a day once it passes ``more_than``.

    Each micro-batch emits the updated counts of days over the threshold to
    the changelog at ``target``; a later update of the same day replaces the
    earlier one when read.
    """
    counts = (stream.where((F.col("transaction_type") == F.lit("WITHDRAWAL"))
                           & F.col("transaction_date").isNotNull())
              .dropDuplicates(["transaction_id"])
              .groupBy("account_id", posting_day(F.col("transaction_date")).alias("day"))
              .agg(F.count(F.lit(1)).alias("withdrawal_count"),
                   F.sum("amount").cast("decimal(24,2)").alias("withdrawal_total")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("withdrawal_count") > F.lit(more_than))
                    .withColumn("batch", F.lit(batch_id).cast("bigint")), target, batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(emit), checkpoint, available_now)


def read_withdrawal_bursts(spark: SparkSession, target: str) -> DataFrame:
    return read_changelog(spark, target, ["account_id", "day"], BURST_SCHEMA)


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("transaction_type", T.StringType()),
                              T.StructField("posting_count", T.LongType()),
                              T.StructField("total_amount", T.DecimalType(24, 2))])


def hourly_volume(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Posting count and amount per tumbling hour and type, updated as postings arrive."""
    agg = (stream.where(F.col("transaction_date").isNotNull())
           .dropDuplicates(["transaction_id"])
           .groupBy(F.window("transaction_date", "1 hour").alias("w"), "transaction_type")
           .agg(F.count(F.lit(1)).alias("posting_count"),
                F.sum("amount").cast("decimal(24,2)").alias("total_amount"))
           .select(F.col("w.start").alias("window_start"), "transaction_type", "posting_count",
                   "total_amount"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), target, batch_id)

    return _start(agg.writeStream.outputMode("update").foreachBatch(emit), checkpoint, available_now)


def read_hourly_volume(spark: SparkSession, target: str) -> DataFrame:
    return read_changelog(spark, target, ["window_start", "transaction_type"], HOURLY_SCHEMA)


# ----------------------------------------------------- incremental recompute

_LOG_SCHEMA = T.StructType(list(TRANSACTIONS.schema.fields)
                          + [T.StructField("batch", T.LongType()), T.StructField("pyear", T.IntegerType())])


def _postings_so_far(spark: SparkSession, target: str, batch_id: int,
                     years: DataFrame | None = None, accounts: DataFrame | None = None) -> DataFrame:
    """Postings appended by batches up to ``batch_id``; with ``years`` (a ``pyear`` column), only those years.

    With ``accounts``, the distinct accounts of batch ``batch_id``, only theirs. These are all there are in the first batch.

    The log is partitioned by batch and posting year. Restricting it with a
    semi join on the partition column lets dynamic partition pruning skip the
    other years' folders without a round trip through the driver.
    """
    log = spark.read.schema(_LOG_SCHEMA).parquet(f"{target}/postings")
    log = log.where(F.col("batch") <= F.lit(batch_id))
    if years is not None:
        log = log.join(years.select("pyear").distinct(), "pyear", "left_semi")
    log = log.drop("batch", "pyear")
    return log if accounts is None or batch_id == 0 else of_accounts(log, accounts)


def _incremental(stream: DataFrame, target: str, checkpoint: str, available_now: bool,
                 recompute) -> object:
    """Append each batch to ``<target>/postings`` and write ``recompute(batch, history)`` to its changelog.

    ``history(years=None, accounts=None)`` returns the postings so far, optionally only
    those of the posting years in the ``pyear`` column of ``years``, or of
    ``accounts``, the distinct accounts of the batch.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{target}/postings/batch={batch_id}"
        (batch.withColumn("pyear", F.year("transaction_date"))
         .write.mode("overwrite").partitionBy("pyear").parquet(folder))
        # The batch's rows are re-read from the log so they are scanned from storage once.
        fresh = spark.read.schema(_LOG_SCHEMA).parquet(f"{target}/postings").where(
            F.col("batch") == F.lit(batch_id)).drop("batch", "pyear")

        def history(years=None, accounts=None):
            return _postings_so_far(spark, target, batch_id, years, accounts)

        result = recompute(fresh, history)
        write_batch(result.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{target}/result",
                    batch_id)

    return _start(stream.writeStream.foreachBatch(step), checkpoint, available_now)


BALANCE_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()),
                               T.StructField("posting_count", T.LongType()),
                               T.StructField("final_balance", T.DecimalType(24, 2))])


def running_balance(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Keep every account's floored running balance current, placing late postings by date and id.

    Each batch recomputes the accounts it touches from their full posting
    history with the bucketed ledger replay.
    """
    def recompute(fresh: DataFrame, history) -> DataFrame:
        touched = fresh.select("account_id").distinct()
        return activity.account_running_balance(history(accounts=touched))

    return _incremental(stream, target, checkpoint, available_now, recompute)


def read_running_balance(spark: SparkSession, target: str) -> DataFrame:
    return read_changelog(spark, f"{target}/result", ["account_id"], BALANCE_SCHEMA)


SESSION_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()),
                               T.StructField("session_start", T.TimestampNTZType()),
                               T.StructField("session_end", T.TimestampNTZType()),
                               T.StructField("posting_count", T.LongType())])


def account_sessions(stream: DataFrame, target: str, checkpoint: str, gap_minutes: int = 30,
                     available_now: bool = True):
    """Keep each account's activity sessions (30 minutes of silence apart) current.

    A late posting can join or split sessions, so each batch recomputes the
    sessions of the accounts it touches; the newest batch's sessions of an
    account replace all older ones when read.
    """
    def recompute(fresh: DataFrame, history) -> DataFrame:
        touched = fresh.where(F.col("transaction_date").isNotNull()).select("account_id").distinct()
        return activity.account_sessions(history(accounts=touched), gap_minutes)

    return _incremental(stream, target, checkpoint, available_now, recompute)


def read_account_sessions(spark: SparkSession, target: str) -> DataFrame:
    try:
        log = spark.read.schema(T.StructType(list(SESSION_SCHEMA.fields)
                                             + [T.StructField("batch", T.LongType())])).parquet(
            f"{target}/result")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], SESSION_SCHEMA)
        raise
    newest = log.groupBy("account_id").agg(F.max("batch").alias("batch"))
    return log.join(newest, ["account_id", "batch"], "inner").drop("batch")


ROLLING_SCHEMA = T.StructType([T.StructField("transaction_id", T.LongType()),
                               T.StructField("account_id", T.LongType()),
                               T.StructField("transaction_date", T.TimestampNTZType()),
                               T.StructField("rolling_count", T.LongType()),
                               T.StructField("rolling_total", T.DecimalType(24, 2))])


def rolling_withdrawals(stream: DataFrame, target: str, checkpoint: str, hours: int = 24,
                        available_now: bool = True):
    """For each withdrawal, the account's withdrawals over the preceding ``hours``, kept current.

    A posting changes the windows of its own day and the next, so each batch
    recomputes exactly those account-days.
    """
    def recompute(fresh: DataFrame, history) -> DataFrame:
        w = fresh.where((F.col("transaction_type") == F.lit("WITHDRAWAL"))
                        & F.col("transaction_date").isNotNull())
        day = posting_day(F.col("transaction_date"))
        touched = (w.select("account_id", F.explode(F.array(day, F.date_add(day, 1))).alias("_day"))
                   .distinct())
        # A window of day d reaches back into day d - 1.
        around = (touched.select("account_id",
                                 F.explode(F.array(F.date_sub("_day", 1), F.col("_day"))).alias("_day"))
                  .distinct())
        years = around.select(F.year("_day").alias("pyear"))
        scope = (history(years).withColumn("_day", posting_day(F.col("transaction_date")))
                 .join(around, ["account_id", "_day"], "left_semi").drop("_day"))
        rolled = activity.rolling_withdrawals(scope, hours)
        return (rolled.withColumn("_day", posting_day(F.col("transaction_date")))
                .join(touched, ["account_id", "_day"], "left_semi").drop("_day"))

    return _incremental(stream, target, checkpoint, available_now, recompute)


def read_rolling_withdrawals(spark: SparkSession, target: str) -> DataFrame:
    return read_changelog(spark, f"{target}/result", ["transaction_id"], ROLLING_SCHEMA)


# ------------------------------------------------------------- quarantine

VERDICT_RULES = ("not_null", "range", "domain", "length")


def quarantine_postings(stream: DataFrame, accounts: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True):
    """Validate postings as they arrive: clean ones to ``<target>/accepted``, bad ones to ``<target>/quarantine``.

    A posting is bad when a row-local rule of the postings contract fails or
    its account is missing from ``accounts``. A transaction_id that already
    arrived earlier in the feed is quarantined as a repeat. Every row gets a
    verdict in ``<target>/verdicts``.
    """
    account_ids = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Position in arrival order: the file, then the row within it.
        b = batch.withColumn("_pos", F.struct(F.col("_file"), F.col("_row")))
        first = b.groupBy("transaction_id").agg(F.min("_pos").alias("_first"))
        try:
            earlier = (spark.read.parquet(f"{target}/verdicts").where(F.col("batch") < batch_id)
                       .select("transaction_id").distinct().withColumn("_seen", F.lit(True)))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            earlier = spark.createDataFrame([], "transaction_id bigint, _seen boolean")
        checked = (b.join(first, "transaction_id", "left").join(earlier, "transaction_id", "left")
                   .join(account_ids, "account_id", "left"))
        repeat = F.col("_seen").isNotNull() | (F.col("_pos") != F.col("_first"))
        violations = F.concat(
            local_violations_column(TRANSACTIONS, VERDICT_RULES),
            F.filter(F.array(
                F.when(F.col("account_id").isNotNull() & F.col("_known").isNull(),
                       F.struct(F.lit("foreign_key").alias("rule"), F.lit("account_id").alias("column_name"),
                                F.col("account_id").cast("string").alias("value"))),
                F.when(repeat, F.struct(F.lit("repeat").alias("rule"),
                                        F.lit("transaction_id").alias("column_name"),
                                        F.col("transaction_id").cast("string").alias("value")))),
                lambda x: x.isNotNull()))
        judged = checked.withColumn("violations", violations).withColumn(
            "verdict", F.when(F.size("violations") == 0, F.lit("accepted")).otherwise(F.lit("quarantined")))
        staged = f"{target}/_staged/batch={batch_id}"
        judged.drop("_first", "_seen", "_known", "_pos", "_file", "_row").write.mode("overwrite").parquet(staged)
        judged = spark.read.parquet(staged)
        cols = TRANSACTIONS.column_names
        tag = F.lit(batch_id).cast("bigint").alias("batch")
        write_batch(judged.where(F.col("verdict") == "accepted").select(*cols, tag),
                    f"{target}/accepted", batch_id)
        write_batch(judged.where(F.col("verdict") == "quarantined").select(*cols, "violations", tag),
                    f"{target}/quarantine", batch_id)
        write_batch(judged.select("transaction_id", "verdict", tag), f"{target}/verdicts", batch_id)

    located = stream.select("*", F.col("_metadata.file_name").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    return _start(located.writeStream.foreachBatch(step), checkpoint, available_now)


def read_verdicts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/verdicts").select("transaction_id", "verdict")


# ------------------------------------------------- runs over a folder of tables

def _run(spark: SparkSession, root: str, job: str, start, read, **kw) -> DataFrame:
    """Run a stream job over ``<root>/transactions.parquet`` to the end of the feed and read its result."""
    from bankscope.session import new_run_dir
    from bankscope.streaming.feed import posting_stream, run_to_end

    base = new_run_dir(spark, job)
    query = start(posting_stream(spark, f"{root}/transactions.parquet"), f"{base}/out", f"{base}/checkpoint", **kw)
    run_to_end(query)
    return read(spark, f"{base}/out")


def run_ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_ingest_transactions", ingest_postings, read_ingested)


def run_withdrawal_bursts(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_withdrawal_bursts", withdrawal_bursts, read_withdrawal_bursts)


def run_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_hourly_volume", hourly_volume, read_hourly_volume)


def run_rolling_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_rolling_withdrawals", rolling_withdrawals, read_rolling_withdrawals)


def run_account_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_account_sessions", account_sessions, read_account_sessions)


def run_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_running_balance", running_balance, read_running_balance)


def run_large_amount_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_large_amount_alerts", large_amount_alerts, read_alerts)


def run_quarantine_postings(spark: SparkSession, root: str) -> DataFrame:
    from bankscope.sources.tables import load_tables

    accounts = load_tables(spark, root).accounts

    def start(stream, target, checkpoint):
        return quarantine_postings(stream, accounts, target, checkpoint)

    return _run(spark, root, "stream_quarantine_postings", start, read_verdicts)
