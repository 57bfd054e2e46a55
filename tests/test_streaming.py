"""Stream jobs: a stopped and restarted run ends where one uninterrupted run ends, and equals batch."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

import oracle
from bankscope.operators import activity, ledger, transactions
from bankscope.sources.tables import load_tables, table_path
from bankscope.streaming import jobs as sj
from bankscope.streaming.feed import posting_stream, run_to_end


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """The odd postings split into six files in stored order, in a folder of their own."""
    src = table_path(oracle.data_root("odd"), "transactions")
    whole = spark.read.parquet(src).withColumn("_pos", F.monotonically_increasing_id())
    n = whole.count()
    parts = str(tmp_path_factory.mktemp("feed_parts"))
    edges = [i * n // 6 for i in range(7)]
    rows = whole.orderBy("_pos").collect()
    cols = [c for c in whole.columns if c != "_pos"]
    for k in range(6):
        chunk = [tuple(r[c] for c in cols) for r in rows[edges[k]:edges[k + 1]]]
        df = spark.createDataFrame(chunk, spark.read.parquet(src).schema)
        df.coalesce(1).write.parquet(f"{parts}/part{k}")
    files = []
    for k in range(6):
        f = [x for x in os.listdir(f"{parts}/part{k}") if x.endswith(".parquet")][0]
        files.append(f"{parts}/part{k}/{f}")
    return files


def _stage(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        dst = f"{folder}/transactions-{i:03d}.parquet"
        if not os.path.exists(dst):
            shutil.copy(f, dst)


def _run(spark, start, read, files, base, stops, **kw):
    src = f"{base}/src"
    for upto in stops:
        _stage(files, src, upto)
        run_to_end(start(posting_stream(spark, src, "transactions-*.parquet", max_files_per_trigger=1),
                         f"{base}/out", f"{base}/ck", **kw))
    return read(spark, f"{base}/out")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


JOBS = {
    "ingest": (sj.ingest_postings, sj.read_ingested),
    "bursts": (sj.withdrawal_bursts, sj.read_withdrawal_bursts),
    "hourly": (sj.hourly_volume, sj.read_hourly_volume),
    "alerts": (sj.large_amount_alerts, sj.read_alerts),
    "balance": (sj.running_balance, sj.read_running_balance),
    "sessions": (sj.account_sessions, sj.read_account_sessions),
    "rolling": (sj.rolling_withdrawals, sj.read_rolling_withdrawals),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_restart_gives_same_result(spark, feed, scratch, name):
    start, read = JOBS[name]
    once = _run(spark, start, read, feed, f"{scratch}/once", [6])
    twice = _run(spark, start, read, feed, f"{scratch}/twice", [2, 4, 6])
    assert _rows(once) == _rows(twice)


def test_stream_equals_batch(spark, feed, scratch):
    odd = load_tables(spark, oracle.data_root("odd"))
    got = _run(spark, sj.withdrawal_bursts, sj.read_withdrawal_bursts, feed, f"{scratch}/b", [3, 6])
    assert _rows(got) == _rows(transactions.withdrawal_bursts(odd.transactions))
    got = _run(spark, sj.running_balance, sj.read_running_balance, feed, f"{scratch}/r", [3, 6])
    assert _rows(got) == _rows(activity.account_running_balance(odd.transactions))
    got = _run(spark, sj.rolling_withdrawals, sj.read_rolling_withdrawals, feed, f"{scratch}/w", [3, 6])
    assert _rows(got) == _rows(activity.rolling_withdrawals(odd.transactions))


def test_quarantine_verdicts(spark, feed, scratch):
    odd = load_tables(spark, oracle.data_root("odd"))

    def start(stream, target, checkpoint):
        return sj.quarantine_postings(stream, odd.accounts, target, checkpoint)

    once = _run(spark, start, sj.read_verdicts, feed, f"{scratch}/q1", [6])
    twice = _run(spark, start, sj.read_verdicts, feed, f"{scratch}/q2", [2, 6])
    assert _rows(once) == _rows(twice)
    assert once.count() == odd.transactions.count()
    verdicts = once.groupBy("transaction_id").agg(
        F.count_if(F.col("verdict") == "accepted").alias("a"), F.count("*").alias("n"))
    # A repeated id is never accepted twice.
    assert verdicts.where("a > 1").count() == 0
    accepted = spark.read.parquet(f"{scratch}/q1/out/accepted")
    assert accepted.join(odd.accounts, "account_id", "left_anti").count() == 0


def test_quarantine_verdicts_match_brute_force(spark, feed, scratch):
    """Replay the stored rows in order in plain Python and judge each one by the posting rules."""
    from collections import Counter
    from decimal import Decimal

    from bankscope.functions.codes import TRANSACTION_TYPES

    odd = load_tables(spark, oracle.data_root("odd"))
    known = {r.account_id for r in odd.accounts.select("account_id").collect()}
    seen, want = set(), Counter()
    for f in feed:
        for r in spark.read.parquet(f).collect():
            ok = (r.transaction_id not in seen
                  and all(v is not None for v in (r.transaction_id, r.account_id, r.transaction_date,
                                                  r.transaction_type, r.amount, r.balance_after))
                  and r.amount > Decimal(0)
                  and r.transaction_type in TRANSACTION_TYPES
                  and len(r.transaction_type.rstrip(" ")) <= 20
                  and (r.description is None or len(r.description.rstrip(" ")) <= 255)
                  and r.account_id in known)
            seen.add(r.transaction_id)
            want[(r.transaction_id, "accepted" if ok else "quarantined")] += 1

    def start(stream, target, checkpoint):
        return sj.quarantine_postings(stream, odd.accounts, target, checkpoint)

    got = _run(spark, start, sj.read_verdicts, feed, f"{scratch}/q", [3, 6])
    assert Counter(map(tuple, got.collect())) == want


def test_history_of_a_busy_account_is_spread_over_tasks(spark):
    postings = spark.range(4000).select(F.col("id").alias("transaction_id"), F.when(F.col("id") < 3000, 1).otherwise(
        F.col("id") % 10).cast("long").alias("account_id"))
    touched = spark.createDataFrame([(1,), (2,), (11,)], "account_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = ledger.of_accounts(postings, touched, slice_rows=2000)
        rows = kept.groupBy("account_id").count().collect()
        tasks = kept.where("account_id = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, rows)) == [(1, 3100), (2, 100)]
    assert max(r["count"] for r in tasks) < 1000
