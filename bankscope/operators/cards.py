"""Card rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive_card_terms(cards: DataFrame, validity_days: int = 1460) -> DataFrame:
    """A card's expiry (issue date plus ``validity_days``) and the limit it may carry (CREDIT only)."""
    return cards.select(
        "card_id",
        F.date_add(F.col("issue_date"), validity_days).alias("derived_expiry"),
        F.when(F.col("card_type") == F.lit("CREDIT"), F.col("credit_limit"))
        .cast("decimal(12,2)").alias("derived_limit"))


DERIVE_CARD_TERMS_SQL = """
SELECT card_id, CAST(issue_date + 1460 AS DATE) AS derived_expiry,
       CASE WHEN card_type = 'CREDIT' THEN credit_limit END AS derived_limit
FROM cards
"""


def card_expiry_mismatch(cards: DataFrame, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Cards whose status disagrees with their expiry date on ``as_of``."""
    st, exp = F.col("status"), F.col("expiry_date")
    issue = (F.when(st.isin("ACTIVE", "BLOCKED") & (exp < F.lit(as_of)), F.lit("EXPIRED_BUT_OPEN"))
             .when((st == F.lit("EXPIRED")) & (exp >= F.lit(as_of)), F.lit("NOT_YET_EXPIRED")))
    return (cards.select("card_id", "account_id", "status", "expiry_date", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


CARD_EXPIRY_MISMATCH_SQL = """
SELECT card_id, account_id, status, expiry_date,
       CASE WHEN status IN ('ACTIVE','BLOCKED') AND expiry_date < DATE '2025-12-31' THEN 'EXPIRED_BUT_OPEN'
            ELSE 'NOT_YET_EXPIRED' END AS issue
FROM cards
WHERE (status IN ('ACTIVE','BLOCKED') AND expiry_date < DATE '2025-12-31')
   OR (status = 'EXPIRED' AND expiry_date >= DATE '2025-12-31')
"""
