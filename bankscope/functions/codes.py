"""Code lists of the banking schema.

Matching is always exact: case and surrounding spaces count, so 'deposit' or
' FEE' are not codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that add to an account's balance, and those that take from it.
CREDIT_TYPES = ("DEPOSIT", "TRANSFER_IN", "INTEREST")
DEBIT_TYPES = ("WITHDRAWAL", "TRANSFER_OUT", "FEE")
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER_IN", "TRANSFER_OUT", "FEE", "INTEREST")

# Value lists declared for the code columns.
ACCOUNT_TYPES = ("CHECKING", "SAVINGS", "BUSINESS")
ACCOUNT_STATUSES = ("ACTIVE", "CLOSED", "FROZEN")
CARD_TYPES = ("DEBIT", "CREDIT")
CARD_STATUSES = ("ACTIVE", "BLOCKED", "EXPIRED")
LOAN_TYPES = ("PERSONAL", "MORTGAGE", "AUTO", "BUSINESS")
LOAN_STATUSES = ("ACTIVE", "PAID_OFF", "DEFAULTED")


def direction(transaction_type: Column) -> Column:
    """+1 for a credit code, -1 for a debit code, null for any other text."""
    return (F.when(transaction_type.isin(*CREDIT_TYPES), F.lit(1))
            .when(transaction_type.isin(*DEBIT_TYPES), F.lit(-1))
            .cast("int"))


def signed_amount(transaction_type: Column, amount: Column) -> Column:
    """The amount with the sign of its direction; null for unknown codes or a null amount."""
    return (direction(transaction_type) * amount).cast("decimal(15,2)")
