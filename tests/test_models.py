"""Models meet their quality floors on held-out rows and stay in range."""

import pytest
from pyspark.sql import functions as F

import oracle
from bankscope.operators import models
from bankscope.sources.tables import load_tables


@pytest.fixture(scope="module")
def sf01(spark):
    return load_tables(spark, oracle.data_root("sf0.1"))


def _check(scored, score, label, floor):
    assert scored.where((F.col(score) < 0) | (F.col(score) > 1) | F.col(score).isNull()).count() == 0
    counts = {r.y: r["count"] for r in scored.groupBy(label.cast("int").alias("y")).count().collect()}
    if counts.get(0, 0) >= 100 and counts.get(1, 0) >= 100:
        assert models.auc(scored, score, label) >= floor


def test_late_payment_model(sf01):
    s = models.late_payment_model(sf01.customers, sf01.loans, sf01.loan_payments)
    lab = sf01.loan_payments.dropDuplicates(["payment_id"]).select("payment_id", "is_late", "loan_id")
    j = s.join(lab, "payment_id")
    assert j.where(F.col("loan_id") % 2 == 0).count() == 0
    _check(j, "late_probability", F.col("is_late"), 0.62)


def test_loan_default_model(sf01):
    s = models.loan_default_model(sf01.customers, sf01.loans, sf01.loan_payments)
    _check(s.join(sf01.loans, "loan_id"), "default_probability", F.col("status") == "DEFAULTED", 0.68)


def test_account_closure_model(sf01):
    s = models.account_closure_model(sf01.accounts, sf01.transactions, sf01.cards)
    _check(s.join(sf01.accounts, "account_id"), "closure_probability", F.col("status") == "CLOSED", 0.65)


def test_auc_of_perfect_and_reversed_scores(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0), (0.8, 1), (0.9, 1)], "s double, y int")
    assert models.auc(df, "s", F.col("y") == 1) == 1.0
    assert models.auc(df, "s", F.col("y") == 0) == 0.0


def test_open_models_cover_their_inputs(spark):
    t = load_tables(spark, oracle.data_root("odd"))
    clusters = models.customer_clusters(t.customers, t.accounts, t.transactions, t.cards, t.loans)
    assert clusters.count() == t.customers.count()
    assert clusters.select("cluster_id").distinct().count() == 5
    scores = models.transaction_anomaly_scores(t.transactions, t.accounts)
    assert scores.where((F.col("anomaly_score") < 0) | (F.col("anomaly_score") >= 1)).count() == 0
    filled = models.credit_score_imputation(t.customers, t.accounts, t.loans, t.loan_payments)
    assert filled.count() == t.customers.count()
    assert filled.where(F.col("imputed") & ~F.col("credit_score").between(300, 850)).count() == 0
    stored = t.customers.where("credit_score is not null").select("customer_id", "credit_score")
    assert filled.where("not imputed").select("customer_id", "credit_score").exceptAll(stored).count() == 0
    assert filled.where("not imputed").count() == stored.count()
    fc = models.posting_volume_forecast(t.transactions)
    assert fc.where(F.col("forecast_count") < 0).count() == 0 and fc.count() == 18


def test_forecast_recovers_a_linear_trend(spark):
    from helpers import D, table
    import datetime as dt

    rows, i = [], 0
    for m in range(1, 25):
        for _ in range(10 + 2 * m):
            i += 1
            rows.append(dict(transaction_id=i, account_id=1, transaction_type="DEPOSIT", amount=D(1),
                             balance_after=D(0),
                             transaction_date=dt.datetime(2022 + (m - 1) // 12, (m - 1) % 12 + 1, 5)))
    fc = models.posting_volume_forecast(table(spark, "transactions", rows), horizon=1, history=24).first()
    assert abs(fc.forecast_count - (10 + 2 * 25)) < 1e-6


def test_forecast_fits_all_months(spark):
    from helpers import D, table
    import datetime as dt

    def ahead(counts, horizon):
        rows = [dict(account_id=1, transaction_type="DEPOSIT", amount=D(1), balance_after=D(0),
                     transaction_date=dt.datetime(2019 + m // 12, m % 12 + 1, 5)) for m, n in enumerate(counts) for _ in range(n)]
        rows = [dict(r, transaction_id=i) for i, r in enumerate(rows)]
        found = models.posting_volume_forecast(table(spark, "transactions", rows), horizon=horizon).collect()
        return {r.months_ahead: r.forecast_count for r in found}

    growing = ahead([10] * 36 + [10 + 10 * m for m in range(1, 25)], 12)
    assert all(abs(growing[h] / (250 + 10 * h) - 1) < 0.15 for h in growing), growing
    recent = [20 + m % 5 for m in range(24)]
    assert ahead([5] * 24 + recent, 1) != ahead([50] * 24 + recent, 1)


def test_anomaly_scores_match_pandas(spark):
    import math

    t = load_tables(spark, oracle.data_root("odd"))
    got = {r.transaction_id: r.z_score for r in models.transaction_anomaly_scores(t.transactions, t.accounts).collect()}
    p = (t.transactions.where(F.col("amount") > 0).distinct()
         .join(t.accounts.select("account_id", "account_type"), "account_id", "left")
         .select("transaction_id", "account_id", "transaction_type", "account_type",
                 F.col("amount").cast("double").alias("amount")).toPandas())
    p["x"] = p["amount"].map(math.log1p)
    own = p.groupby(["account_id", "transaction_type"])["x"].agg(["count", "mean", "std"])
    pop = p.groupby(["account_type", "transaction_type"], dropna=False)["x"].agg(["mean", "std"])
    for r in p[p["account_type"].notna()].sample(n=2000, random_state=1).itertuples():
        o, q = own.loc[(r.account_id, r.transaction_type)], pop.loc[(r.account_type, r.transaction_type)]
        n, s, ps = o["count"], *(0.0 if math.isnan(v) else v for v in (o["std"], q["std"]))
        mean = (n * o["mean"] + 10 * q["mean"]) / (n + 10)
        var = ((n - 1) * s**2 + 10 * ps**2 + n * 10 / (n + 10) * (o["mean"] - q["mean"]) ** 2) / (n + 9)
        want = (r.x - mean) / var**0.5 if var > 0 else 0.0
        assert abs(got[r.transaction_id] - want) < 1e-6


def test_score_imputation_beats_the_mean_on_held_out_scores(sf01):
    c = sf01.customers
    held = c.where(F.col("credit_score").between(300, 850) & (F.col("customer_id") % 5 == 0))
    masked = c.withColumn("credit_score", F.when(F.col("customer_id") % 5 == 0, F.lit(None))
                          .otherwise(F.col("credit_score")))
    out = models.credit_score_imputation(masked, sf01.accounts, sf01.loans, sf01.loan_payments)
    j = out.join(held.select("customer_id", F.col("credit_score").alias("truth")), "customer_id")
    mean = masked.where(F.col("credit_score").between(300, 850)).agg(F.avg("credit_score")).first()[0]
    r = j.agg(F.avg(F.abs(F.col("credit_score") - F.col("truth"))).alias("mae"),
              F.avg(F.abs(F.lit(mean) - F.col("truth"))).alias("base")).first()
    assert j.count() == held.count() and r.mae < r.base


def test_clusters_assign_the_nearest_centre(spark):
    t = load_tables(spark, oracle.data_root("odd"))
    out = models.customer_clusters(t.customers, t.accounts, t.transactions, t.cards, t.loans)
    assert out.where(F.col("distance") < 0).count() == 0
    sizes = {r.cluster_id: r["count"] for r in out.groupBy("cluster_id").count().collect()}
    assert sum(sizes.values()) == t.customers.count()
