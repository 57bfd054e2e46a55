"""Predictive models over the banking tables, trained and scored with Spark ML.

Features are built with ordinary aggregations (per loan, per account, per
customer, each pre-aggregated before any join), and training and scoring are
Spark ML pipelines, so both run distributed. Training rows are the labelled
rows with an even id and evaluation rows those with an odd id; the split is
a pure function of the id, so it is the same on every run and partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankscope.functions.codes import DEBIT_TYPES, TRANSACTION_TYPES
from bankscope.functions.postings import distinct_payments, distinct_postings, month_start

AS_OF = dt.date(2025, 12, 31)
#: Weight of the assumption that a month of the year is like the others; the latest month weighs 1.
OFFSET_EVIDENCE = 0.25


def _d(c: str | Column) -> Column:
    """Numeric feature as double; nulls stay null and are filled by the assembler step."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def _days(c: str) -> Column:
    return F.datediff(F.lit(AS_OF), F.col(c)).cast("double")


def _is_train(id_col: str) -> Column:
    return (F.col(id_col) % 2) == 0


def _classifier(categorical: list[str], numeric: list[str], label: str, seed: int = 7,
                max_iter: int = 40, max_depth: int = 4) -> Pipeline:
    """Categoricals indexed and one-hot encoded, numerics passed with nulls as -1 plus a null flag."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                        outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        seed=seed)
    return Pipeline(stages=[*idx, ohe, asm, gbt])


def _fill(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Replace null numerics by -1 and add ``<c>_missing`` flags; tree models split on both."""
    return df.select("*", *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in numeric]
                     ).fillna(-1.0, subset=numeric)


def _fit_and_score(labelled: DataFrame, id_col: str, categorical: list[str], numeric: list[str],
                   out: str, split_col: str | None = None) -> DataFrame:
    """Train on rows whose ``split_col`` (default ``id_col``) is even, score the odd ones."""
    split = split_col or id_col
    data = _fill(labelled, numeric)
    feats = numeric + [f"{c}_missing" for c in numeric]
    model = _classifier(categorical, feats, "label").fit(data.where(_is_train(split)))
    scored = model.transform(data.where(~_is_train(split)))
    return scored.select(id_col, vector_to_array("probability")[1].alias(out))


def _customer_features(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", _d("credit_score").alias("credit_score"),
                            _days("join_date").alias("customer_age_days"),
                            (F.datediff(F.lit(AS_OF), F.col("date_of_birth")) / 365.25).alias("age_years"))


def _payment_history(loan_payments: DataFrame) -> DataFrame:
    return distinct_payments(loan_payments).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("is_late")).alias("late_payments"),
        F.sum("amount_paid").cast("double").alias("paid_total"),
        F.max("payment_date").alias("_last_payment"))


def late_payment_model(customers: DataFrame, loans: DataFrame, loan_payments: DataFrame) -> DataFrame:
    """Probability that a loan payment is late, for held-out payments (those of loans with an odd id).

    Features: the loan (type, status, rate, term, principal), its customer
    (credit score, tenure, age) and the payment itself (how far into the
    loan it falls, its instalment number and whether it is partial).
    """
    p = distinct_payments(loan_payments).where(F.col("is_late").isNotNull())
    loan = loans.select("loan_id", "customer_id", "loan_type", "status",
                        _d("interest_rate").alias("interest_rate"), _d("term_months").alias("term_months"),
                        _d("principal_amount").alias("principal"), "start_date")
    rows = (p.join(loan, "loan_id", "inner").join(_customer_features(customers), "customer_id", "left")
            .withColumn("days_into_loan", F.datediff("payment_date", "start_date").cast("double"))
            .withColumn("instalment_ratio", F.try_divide(
                F.col("amount_paid").cast("double") * F.col("term_months"), F.col("principal")))
            .withColumn("label", F.col("is_late").cast("double")))
    numeric = ["interest_rate", "term_months", "principal", "credit_score", "customer_age_days",
               "age_years", "days_into_loan", "instalment_ratio"]
    return _fit_and_score(rows, "payment_id", ["loan_type", "status"], numeric, "late_probability",
                          split_col="loan_id")


def loan_default_model(customers: DataFrame, loans: DataFrame, loan_payments: DataFrame) -> DataFrame:
    """Probability that a loan defaults, for held-out loans (odd loan id).

    Features: the loan's own columns except status, its customer, and its
    repayment history (payments made against instalments due, lateness,
    time since the last payment).
    """
    labelled = loans.where(F.col("status").isin("ACTIVE", "PAID_OFF", "DEFAULTED"))
    hist = _payment_history(loan_payments)
    due = F.greatest(F.lit(0), F.least(F.col("term_months"),
                                       F.floor(F.datediff(F.lit(AS_OF), F.col("start_date")) / 30)))
    rows = (labelled.join(hist, "loan_id", "left").join(_customer_features(customers), "customer_id", "left")
            .select("loan_id", "loan_type", _d("interest_rate").alias("interest_rate"),
                    _d("term_months").alias("term_months"), _d("principal_amount").alias("principal"),
                    _days("start_date").alias("loan_age_days"), "credit_score", "customer_age_days",
                    "age_years",
                    F.coalesce("payments", F.lit(0)).cast("double").alias("payments"),
                    F.coalesce("late_payments", F.lit(0)).cast("double").alias("late_payments"),
                    F.try_divide(F.coalesce("payments", F.lit(0)).cast("double"), F.greatest(due, F.lit(1)))
                    .alias("paid_share"),
                    F.try_divide(F.col("late_payments").cast("double"), F.col("payments")).alias("late_share"),
                    F.try_divide(F.col("paid_total"), F.col("principal_amount").cast("double")).alias("repaid_share"),
                    _days("_last_payment").alias("days_since_payment"),
                    (F.col("status") == F.lit("DEFAULTED")).cast("double").alias("label")))
    numeric = ["interest_rate", "term_months", "principal", "loan_age_days", "credit_score",
               "customer_age_days", "age_years", "payments", "late_payments", "paid_share", "late_share",
               "repaid_share", "days_since_payment"]
    return _fit_and_score(rows, "loan_id", ["loan_type"], numeric, "default_probability")


def _posting_activity(transactions: DataFrame) -> DataFrame:
    t = distinct_postings(transactions, "transaction_id", "account_id", "transaction_type", "amount",
                          "transaction_date")
    ty = F.col("transaction_type")
    return t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(ty.isin(*DEBIT_TYPES)).alias("debits"),
        F.count_if(ty == F.lit("WITHDRAWAL")).alias("withdrawals"),
        F.sum("amount").cast("double").alias("volume"),
        F.max("transaction_date").alias("_last_ts"), F.min("transaction_date").alias("_first_ts"),
        F.countDistinct(month_start(F.col("transaction_date"))).alias("active_months"))


def account_closure_model(accounts: DataFrame, transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Probability that an account is closed, for held-out accounts (odd account id).

    Features: the account's type, branch and age (not its status or
    balance), its posting activity and recency, and its cards.
    """
    labelled = accounts.where(F.col("status").isin("ACTIVE", "CLOSED", "FROZEN"))
    act = _posting_activity(transactions)
    crd = cards.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("status") == F.lit("BLOCKED")).alias("blocked"),
        F.count_if(F.col("status") == F.lit("EXPIRED")).alias("expired"),
        F.count_if(F.col("card_type") == F.lit("CREDIT")).alias("credit_cards"))
    rows = (labelled.join(act, "account_id", "left").join(crd, "account_id", "left")
            .select("account_id", "account_type", _days("opened_date").alias("account_age_days"),
                    _d("branch_id").alias("branch"),
                    F.coalesce("postings", F.lit(0)).cast("double").alias("postings"),
                    F.try_divide(F.col("debits").cast("double"), F.col("postings")).alias("debit_share"),
                    F.try_divide(F.col("withdrawals").cast("double"), F.col("postings")).alias("withdrawal_share"),
                    "volume", _d("active_months").alias("active_months"),
                    F.datediff(F.lit(AS_OF), F.to_date("_last_ts")).cast("double").alias("days_since_posting"),
                    F.datediff(F.to_date("_last_ts"), F.to_date("_first_ts")).cast("double").alias("active_span"),
                    F.coalesce("cards", F.lit(0)).cast("double").alias("cards"),
                    _d("blocked").alias("blocked_cards"), _d("expired").alias("expired_cards"),
                    _d("credit_cards").alias("credit_cards"),
                    (F.col("status") == F.lit("CLOSED")).cast("double").alias("label")))
    numeric = ["account_age_days", "branch", "postings", "debit_share", "withdrawal_share", "volume",
               "active_months", "days_since_posting", "active_span", "cards", "blocked_cards",
               "expired_cards", "credit_cards"]
    return _fit_and_score(rows, "account_id", ["account_type"], numeric, "closure_probability")


def auc(scored: DataFrame, score: str, label: Column) -> float:
    """Area under the ROC curve (Mann-Whitney form, ties counted half), computed with Spark."""
    d = scored.select(F.col(score).alias("s"), label.cast("int").alias("y"))
    per = d.groupBy("s").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    w = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    r = ranked.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("u"),
                   F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return float(r["u"]) / (r["p"] * r["n"]) if r["p"] and r["n"] else float("nan")


# ------------------------------------------------------------- open models

def _customer_behaviour(customers: DataFrame, accounts: DataFrame, transactions: DataFrame | None,
                        cards: DataFrame | None, loans: DataFrame,
                        loan_payments: DataFrame | None = None) -> DataFrame:
    acc = accounts.select("account_id", "customer_id", "balance", "status")
    a = acc.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance").cast("double").alias("balance"),
        F.count_if(F.col("status") == F.lit("ACTIVE")).alias("active_accounts"))
    out = customers.select("customer_id").join(a, "customer_id", "left")
    if transactions is not None:
        per_acc = _posting_activity(transactions).select("account_id", "postings", "volume")
        t = (per_acc.join(acc.select("account_id", "customer_id"), "account_id", "inner")
             .groupBy("customer_id").agg(F.sum("postings").alias("postings"),
                                         F.sum("volume").alias("volume")))
        out = out.join(t, "customer_id", "left")
    if cards is not None:
        c = (cards.groupBy("account_id").agg(F.count(F.lit(1)).alias("_c"))
             .join(acc.select("account_id", "customer_id"), "account_id", "inner")
             .groupBy("customer_id").agg(F.sum("_c").alias("cards")))
        out = out.join(c, "customer_id", "left")
    ln = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal_amount").cast("double").alias("principal"),
        F.count_if(F.col("status") == F.lit("DEFAULTED")).alias("defaulted_loans"))
    out = out.join(ln, "customer_id", "left")
    if loan_payments is not None:
        lp = (_payment_history(loan_payments).join(loans.select("loan_id", "customer_id"), "loan_id")
              .groupBy("customer_id").agg(F.sum("payments").alias("payments"),
                                          F.sum("late_payments").alias("late_payments")))
        out = out.join(lp, "customer_id", "left").withColumn(
            "late_share", F.try_divide(F.col("late_payments").cast("double"), F.col("payments")))
    return out


def customer_clusters(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                      cards: DataFrame, loans: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Behavioural segments: k-means on standardised log-scaled balance, activity, card and loan features.

    Returns customer_id, cluster_id and distance, the Euclidean distance to
    the assigned centre in standardised units.
    """
    b = _customer_behaviour(customers, accounts, transactions, cards, loans)
    cols = ["accounts", "balance", "active_accounts", "postings", "volume", "cards", "loans", "principal"]
    feats = b.select("customer_id", *[F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)),
                                                         F.lit(0.0))).alias(c) for c in cols])
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id")])
    model = pipe.fit(feats)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(feats)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    diff = F.zip_with(vector_to_array("features"), F.element_at(centre_col, F.col("cluster_id") + 1),
                      lambda a, c: (a - c) * (a - c))
    return scored.select("customer_id", F.col("cluster_id").cast("int").alias("cluster_id"),
                         F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"))


def transaction_anomaly_scores(transactions: DataFrame, accounts: DataFrame,
                               prior_postings: float = 10.0) -> DataFrame:
    """How unusual each posting's amount is for its account: a z-score of the log amount.

    Amounts are compared with the account's own postings of the same type,
    blended with all postings of that type on accounts of the same account
    type, which weigh as much as ``prior_postings`` of its own: the more an
    account has, the less the others count. Statistics
    are aggregates (combined map-side) joined back, never windows, so a
    very busy account is cheap. Returns transaction_id, account_id, z_score
    and anomaly_score = 1 - exp(-z^2 / 2) in [0, 1).
    """
    t = distinct_postings(transactions.where(F.col("amount").isNotNull() & (F.col("amount") > 0)),
                          "transaction_id", "account_id", "transaction_type", "amount")
    t = (t.join(accounts.select("account_id", "account_type"), "account_id", "left")
         .withColumn("_x", F.log1p(F.col("amount").cast("double"))))
    own = t.groupBy("account_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_m"), F.stddev_samp("_x").alias("_s"))
    pop = t.groupBy(F.col("account_type").alias("_pop_type"),
                    F.col("transaction_type").alias("_pop_tx")).agg(
        F.avg("_x").alias("_pm"), F.stddev_samp("_x").alias("_ps"))
    j = (t.join(own, ["account_id", "transaction_type"], "left")
         .join(pop, F.col("account_type").eqNullSafe(F.col("_pop_type"))
               & (F.col("transaction_type") == F.col("_pop_tx")), "left")
         .select("transaction_id", "account_id", "_x", "_n", "_m", "_s", "_pm", "_ps"))
    n, k, apart = F.col("_n"), F.lit(prior_postings), F.col("_m") - F.col("_pm")
    own_sd, pop_sd = (F.coalesce(c, F.lit(0.0)) for c in ("_s", "_ps"))
    mean = (n * F.col("_m") + k * F.col("_pm")) / (n + k)
    sd = F.sqrt(((n - 1) * own_sd * own_sd + k * pop_sd * pop_sd + n * k / (n + k) * apart * apart) / (n + k - 1))
    z = F.when(sd > 0, (F.col("_x") - mean) / sd).otherwise(F.lit(0.0))
    return j.select("transaction_id", "account_id", z.alias("z_score"),
                    (F.lit(1.0) - F.exp(-(z * z) / 2)).alias("anomaly_score"))


def posting_volume_forecast(transactions: DataFrame, horizon: int = 3, history: int = 24) -> DataFrame:
    """Next ``horizon`` months of posting count and amount per transaction code.

    Per code, one least-squares fit over all months of a line and an offset
    for each month of the year, floored at 0. A month's weight halves with
    every quarter of ``history`` months of age, so that recent ones count
    more and none is left out. Offsets are drawn towards 0, as if each also
    had a little evidence for it, so that short series have a fit as well.
    The fit is closed form from sums, computed with aggregates.
    """
    t = distinct_postings(transactions.where(F.col("transaction_date").isNotNull()
                                             & F.col("transaction_type").isin(*TRANSACTION_TYPES)),
                          "transaction_id", "transaction_type", "transaction_date", "amount")
    m = (t.groupBy("transaction_type", month_start(F.col("transaction_date")).alias("month"))
         .agg(F.count(F.lit(1)).cast("double").alias("cnt"), F.sum("amount").cast("double").alias("amt")))
    last = m.agg(F.max("month")).scalar()
    m = m.withColumn("x", F.months_between("month", last).cast("double")).withColumn(
        "w", F.pow(F.lit(2.0), F.col("x") * 4 / history))
    out = None
    for c in ("cnt", "amt"):
        w, x, y = F.col("w"), F.col("x"), F.col(c)
        # Within each month of the year, and then between their means.
        season = m.where(y.isNotNull()).groupBy("transaction_type", F.month("month").alias("moy")).agg(
            F.sum("w").alias("w"), (F.sum(w * x) / F.sum("w")).alias("mx"), (F.sum(w * y) / F.sum("w")).alias("my"),
            F.sum(w * x * x).alias("xx"), F.sum(w * x * y).alias("xy"))
        mx, my = F.col("mx"), F.col("my")
        v = w * OFFSET_EVIDENCE / (w + OFFSET_EVIDENCE)
        fit = season.groupBy("transaction_type").agg(
            (F.sum(v * mx) / F.sum(v)).alias("ax"), (F.sum(v * my) / F.sum(v)).alias("ay"),
            (F.sum(F.col("xx") - w * mx * mx + v * mx * mx) - F.sum(v * mx) * F.sum(v * mx) / F.sum(v)).alias("sxx"),
            (F.sum(F.col("xy") - w * mx * my + v * mx * my) - F.sum(v * mx) * F.sum(v * my) / F.sum(v)).alias("sxy"))
        slope = F.when(F.col("sxx") > 1e-9, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
        fit = fit.select("transaction_type", slope.alias("b"), (F.col("ay") - slope * F.col("ax")).alias("a"))
        offsets = season.join(fit, "transaction_type").select("transaction_type", "moy", (
            w / (w + OFFSET_EVIDENCE) * (my - F.col("a") - F.col("b") * mx)).alias("offset"))
        ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).withColumn(
            "month", F.add_months(F.lit(last), F.col("h"))).withColumn("moy", F.month("month"))
        ahead = ahead.join(offsets, ["transaction_type", "moy"], "left").select("transaction_type", "month", "h", F.greatest(
            F.lit(0.0), F.col("a") + F.col("b") * F.col("h") + F.coalesce("offset", F.lit(0.0))).alias(c))
        out = ahead if out is None else out.join(ahead, ["transaction_type", "month", "h"], "left")
    return out.select("transaction_type", "month", F.col("h").alias("months_ahead"),
                      F.col("cnt").alias("forecast_count"),
                      F.round("amt", 2).cast("decimal(24,2)").alias("forecast_amount"))


def credit_score_imputation(customers: DataFrame, accounts: DataFrame, loans: DataFrame,
                            loan_payments: DataFrame, seed: int = 5) -> DataFrame:
    """Credit scores with missing ones predicted from banking behaviour.

    A gradient-boosted regression is trained on customers whose stored score
    lies in 300..850, from balances, accounts, loans, defaults and payment
    lateness; its prediction, rounded and clamped to 300..850, fills the
    missing ones; stored scores stay as they are. Returns customer_id, credit_score, imputed.
    """
    b = _customer_behaviour(customers, accounts, None, None, loans, loan_payments)
    cols = ["accounts", "balance", "active_accounts", "loans", "principal", "defaulted_loans",
            "payments", "late_payments", "late_share"]
    feats = b.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
                                      for c in cols])
    valid = F.col("credit_score").between(300, 850)
    data = feats.join(customers.select("customer_id", "credit_score"), "customer_id", "inner")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                            GBTRegressor(labelCol="label", featuresCol="features", maxIter=30,
                                         maxDepth=4, seed=seed)])
    model = pipe.fit(data.where(valid).withColumn("label", F.col("credit_score").cast("double")))
    scored = model.transform(data)
    guess = F.least(F.lit(850), F.greatest(F.lit(300), F.round("prediction").cast("int")))
    return scored.select("customer_id",
                         F.coalesce("credit_score", guess).cast("int").alias("credit_score"),
                         F.col("credit_score").isNull().alias("imputed"))


