"""Typed reads, conversion, defaults, dense ids, writers and the validated load."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from helpers import D, day, table
from bankscope.operators import quality
from bankscope.plans import jobs
from bankscope.plans.load import LoadRejected, validated_load
from bankscope.plans.reports import REPORTS, run_reports
from bankscope.sources import contracts, delimited, ids, sinks
from bankscope.sources.conform import apply_defaults, conform_types
from bankscope.sources.tables import SchemaMismatch, load_tables, read_table, table_path


@pytest.fixture(scope="module")
def odd(spark):
    return load_tables(spark, oracle.data_root("odd"))


def test_read_table_keeps_every_row_and_type(spark):
    root = oracle.data_root("odd")
    df = read_table(spark, "transactions", table_path(root, "transactions"))
    assert df.schema == contracts.TRANSACTIONS.schema
    assert df.count() == spark.read.parquet(table_path(root, "transactions")).count()


def test_read_table_fails_on_missing_column(spark, scratch):
    spark.read.parquet(table_path(oracle.data_root("sf0.001"), "transactions")).drop("amount") \
        .write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch):
        read_table(spark, "transactions", f"{scratch}/t")


def test_read_table_fails_on_unreadable_type(spark, scratch):
    # The amount column is deliberately rewritten as text for the test.
    spark.read.parquet(table_path(oracle.data_root("sf0.001"), "transactions")) \
        .withColumn("amount", F.col("amount").cast("string")).write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch):
        read_table(spark, "transactions", f"{scratch}/t")


def test_conform_types_rounds_and_reports(spark):
    # Made-up text values; the second row is deliberately malformed for the test.
    text = spark.createDataFrame([("1", "2", "AUTO", "10.00", "1.005", "12", "2020-01-01", "ACTIVE"),
                                  ("2", "2", "AUTO", "10.00", "1000", "x", "2020-13-01", "ACTIVE")],
                                 ",".join(f"{c} string" for c in contracts.LOANS.column_names))
    rows, bad = conform_types(text, contracts.LOANS)
    r = {x.loan_id: x for x in rows.collect()}
    assert r[1].interest_rate == D("1.01") and r[1].start_date == day("2020-01-01")
    assert r[2].interest_rate is None and r[2].term_months is None and r[2].start_date is None
    assert sorted((v.row_key, v.column_name, v.value) for v in bad.collect()) == [
        ("2", "interest_rate", "1000"), ("2", "start_date", "2020-13-01"), ("2", "term_months", "x")]


def test_conform_types_round_trips_the_stored_table(odd):
    text = odd.loans.select([F.col(c).cast("string").alias(c) for c in odd.loans.columns])
    rows, bad = conform_types(text, contracts.LOANS)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, odd.loans.collect()))
    assert bad.count() == 0


def test_defaults_fill_only_omitted_columns(spark):
    a = table(spark, "accounts", [dict(account_id=1, customer_id=1, branch_id=1, account_type="SAVINGS",
                                       opened_date=day("2020-01-01"), status=None)])
    filled = apply_defaults(a.drop("balance"), contracts.ACCOUNTS).first()
    assert filled.balance == D("0.00") and filled.status is None
    nn = quality.check_not_null({"accounts": a.drop("balance")}).collect()
    assert [(v.column_name, v.row_key) for v in nn] == [("status", "1")]


def test_quality_rules_on_small_rows(spark):
    # Made-up customers and accounts that break the rules on purpose.
    c = table(spark, "customers", [dict(customer_id=i, last_name="L", email=e, date_of_birth=day("1990-01-01"),
                                        join_date=day("2020-01-01"), credit_score=s)
                                   for i, e, s in [(1, "a@x", 299), (2, "a@x", 300), (3, "A@x", 850),
                                                   (4, "b@x", 851), (5, "c@x", None)]])
    ranges = sorted(v.value for v in quality.check_ranges({"customers": c}).collect())
    assert ranges == ["299", "851"]
    uniq = sorted(v.row_key for v in quality.check_unique({"customers": c}).collect())
    assert uniq == ["1", "2"]
    a = table(spark, "accounts", [dict(account_id=1, customer_id=1, branch_id=1, account_type="SAVINGS ",
                                       balance=D("-12.50"), opened_date=day("2020-01-01"), status="ACTIVE")])
    assert [v.value for v in quality.check_ranges({"accounts": a}).collect()] == ["-12.50"]
    assert [v.value for v in quality.check_domains({"accounts": a}).collect()] == ["SAVINGS "]
    e = table(spark, "employees", [dict(employee_id=1, branch_id=1, last_name="x" * 50 + "   ",
                                        position=" " + "p" * 50, hire_date=day("2020-01-01"))])
    assert [v.column_name for v in quality.check_lengths({"employees": e}).collect()] == ["position"]


def test_dense_ids_have_no_gaps(odd):
    got = ids.assign_posting_ids(odd.transactions, start=5).collect()
    n = odd.transactions.select("transaction_id").distinct().count()
    assert sorted(r.new_id for r in got) == list(range(5, 5 + n))


def test_validated_load_law_and_parents_first(spark, odd, scratch):
    tables = odd.as_dict()
    summary = {r.table_name: r for r in validated_load(tables, f"{scratch}/out", on_error="quarantine").collect()}
    for name, df in tables.items():
        s = summary[name]
        assert s.input_rows == df.count() == s.accepted_rows + s.rejected_rows
        assert spark.read.parquet(f"{scratch}/out/{name}").count() == s.accepted_rows
    accepted_accounts = spark.read.parquet(f"{scratch}/out/accounts")
    accepted_customers = spark.read.parquet(f"{scratch}/out/customers")
    assert accepted_accounts.join(accepted_customers, "customer_id", "left_anti").count() == 0
    q = spark.read.parquet(f"{scratch}/out/_quarantine")
    assert q.count() == sum(s.rejected_rows for s in summary.values())
    copies = tables["transactions"].groupBy("transaction_id").count().where("count > 1").count()
    assert copies > 0 and spark.read.parquet(f"{scratch}/out/transactions").join(
        tables["transactions"].groupBy("transaction_id").count().where("count > 1"),
        "transaction_id", "left_semi").count() == 0


def test_validated_load_fail_mode_writes_nothing(odd, scratch):
    with pytest.raises(LoadRejected):
        validated_load(odd.as_dict(), f"{scratch}/out", on_error="fail")
    assert not os.path.exists(f"{scratch}/out")


def test_refresh_overwrite_is_repeatable_and_append_adds(spark, odd, scratch):
    t = odd.transactions
    for _ in range(2):
        sinks.write_table(t, "transactions", f"{scratch}/o", mode="overwrite")
    back = read_table(spark, "transactions", f"{scratch}/o")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, t.collect()), key=repr)
    for _ in range(2):
        sinks.write_table(t, "transactions", f"{scratch}/a", mode="append")
    assert read_table(spark, "transactions", f"{scratch}/a").count() == 2 * t.count()


def test_clustered_layout_round_trips(spark, odd, scratch):
    paths = sinks.write_clustered_tables(odd.as_dict(), f"{scratch}/c")
    back = spark.read.parquet(paths["transactions"])
    assert back.count() == odd.transactions.count()
    bad = back.where(F.col("posting_month") != F.trunc(F.to_date("transaction_date"), "month")).count()
    assert bad == 0
    for name in ("accounts", "loans", "loan_payments"):
        got = spark.read.parquet(paths[name]).select(*contracts.BY_NAME[name].column_names)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(
            map(tuple, odd.table(name).collect()), key=repr)
    assert any(p.startswith("posting_month=") for p in os.listdir(paths["transactions"]))


def test_reports_write_every_result(spark, odd, scratch):
    counts = {r.report_name: r.row_count for r in run_reports(odd.as_dict(), f"{scratch}/r").collect()}
    assert list(counts) == list(REPORTS)
    for name in ("top_accounts", "withdrawal_bursts", "cohort_retention"):
        assert counts[name] == REPORTS[name](odd.as_dict()).count()
    again = {r.report_name: r.row_count for r in run_reports(odd.as_dict(), f"{scratch}/r").collect()}
    assert again == counts


def test_query_jobs_use_shared_folder(spark):
    out = jobs.refresh_table(spark, oracle.data_root("sf0.001"))
    assert out.count() == spark.read.parquet(table_path(oracle.data_root("sf0.001"), "transactions")).count()


@pytest.mark.parametrize("order", [["join_date", "customer_id"], ["city", "customer_id"],
                                   ["credit_score", "customer_id"]])
def test_generic_ids_follow_the_order(odd, order):
    got = ids.assign_ids(odd.customers, "customer_id", order, start=1).select(*order, "new_id").collect()
    key = lambda r: tuple((r[c] is None, r[c]) for c in order)
    want = sorted(got, key=key)
    assert [r.new_id for r in want] == list(range(1, len(got) + 1))


def test_load_and_layout_never_replace_existing_folders(spark, odd, scratch):
    from pyspark.errors import AnalysisException

    tables = odd.as_dict()
    small = {"branches": tables["branches"], "customers": tables["customers"]}
    validated_load(small, f"{scratch}/out", on_error="quarantine", staging=f"{scratch}/stage1")
    before = spark.read.parquet(f"{scratch}/out/customers").count()
    with pytest.raises(AnalysisException):
        validated_load(small, f"{scratch}/out", on_error="quarantine", staging=f"{scratch}/stage2")
    assert spark.read.parquet(f"{scratch}/out/customers").count() == before
    sinks.write_clustered(tables["accounts"], "accounts", f"{scratch}/acc")
    with pytest.raises(AnalysisException):
        sinks.write_clustered(tables["accounts"], "accounts", f"{scratch}/acc")


def test_read_table_checks_every_part_file(spark, scratch):
    stored = spark.read.parquet(table_path(oracle.data_root("sf0.001"), "transactions"))
    stored.limit(50).write.parquet(f"{scratch}/t/part=1")
    stored.limit(50).drop("amount").write.parquet(f"{scratch}/t/part=2")
    for _ in range(3):
        with pytest.raises(SchemaMismatch):
            read_table(spark, "transactions", f"{scratch}/t")
    assert read_table(spark, "transactions", f"{scratch}/t/part=1").count() == 50


def test_times_in_text_must_be_complete(spark):
    # Made-up postings; all but the first have a time that is deliberately incomplete or malformed.
    times = ["2020-01-02 03:04:05.5", "2020", "2020-01", "2020-01-02", "2020-01-02 03:04", "02.01.2020 03:04:05"]
    text = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "transaction_id string, transaction_date string")
    rows, bad = conform_types(text, contracts.TRANSACTIONS)
    assert [r.transaction_id for r in rows.where("transaction_date is not null").collect()] == [0]
    assert sorted((v.row_key, v.value) for v in bad.collect()) == [(str(i), t) for i, t in enumerate(times) if i]


def test_text_files_tell_null_from_empty_and_report_broken_lines(spark, scratch):
    # A made-up file: a null, an empty and a padded city, a doubled quote, and two lines that lack or have too many fields.
    os.makedirs(f"{scratch}/text")
    with open(f"{scratch}/text/branches.csv", "w") as file:
        file.write('branch_id,branch_name,city,opened_date,manager_name\n1,"A ""B"", C", Rome ,2020-01-01,\\N\n'
                   '2,B,,2020-01-01,""\n3,C\nx,D,Oslo,2020-02-30,M\n5,E,Oslo,2020-01-01,M,more\n')
    rows = {r._row_key: r for r in delimited.read_typed(spark, contracts.BRANCHES, f"{scratch}/text/branches.csv").collect()}
    assert (rows["1"].branch_name, rows["1"].city, rows["1"].manager_name) == ('A "B", C', " Rome ", None)
    assert (rows["2"].city, rows["2"].manager_name, rows["2"]._type_errors) == (None, "", [])
    assert [(e.rule, e.value) for e in rows["3"]._type_errors] == [("line", "3,C")]
    assert [(e.column_name, e.value) for e in rows["x"]._type_errors] == [("branch_id", "x"), ("opened_date", "2020-02-30")]
    assert [e.rule for e in rows["5"]._type_errors] == ["line"]


def test_text_files_with_another_header_fail(spark, scratch):
    os.makedirs(f"{scratch}/t")
    for i, header in enumerate(("a,b", "b,a")):
        with open(f"{scratch}/t/{i}.csv", "w") as file:
            file.write(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="header"):
        delimited.read_delimited(spark, f"{scratch}/t").collect()


def test_rekeyed_tables_keep_their_references(spark, odd, scratch):
    tables = odd.as_dict()
    ids.rekey_tables(tables, f"{scratch}/k")
    new = {name: spark.read.parquet(f"{scratch}/k/{name}") for name in tables}
    for name, df in new.items():
        key = contracts.BY_NAME[name].key
        n = tables[name].select(key).distinct().count()
        assert df.columns == contracts.BY_NAME[name].column_names and df.count() == n
        assert tuple(df.agg(F.min(key), F.max(key), F.count_distinct(key)).first()) == (1, n, n)
    # Names, which no key change touches, meet the same cards as before.
    def cards_of(t):
        return sorted(map(tuple, t["cards"].join(t["accounts"].drop("status"), "account_id").join(t["customers"], "customer_id").select(
            "email", "card_type", "issue_date", "account_type").collect()), key=repr)
    assert cards_of(new) == cards_of(tables)


def test_ids_of_one_common_value_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit(7).alias("score"), F.col("id").alias("key"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that little data is not put together again
    try:
        numbered = ids.assign_ids(rows, "key", ["score"])
        assert numbered.where("new_id <> key + 1").count() == 0
        assert max(r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()) < 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
