"""Declared contracts of the eight banking tables.

A contract lists a table's columns with their Spark types and the rules the
schema declares for them: NOT NULL, numeric ranges, value lists, maximum text
lengths, the unique columns, the foreign keys and the column defaults. The
readers, the quality checks and the validated load all work from these
declarations, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

from bankscope.functions import codes


@dataclass(frozen=True)
class Range:
    """A numeric rule: ``low <= value`` (or ``<``) and ``value <= high``; nulls pass."""

    column: str
    low: Decimal | int | None = None
    high: Decimal | int | None = None
    low_inclusive: bool = True


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    nullable: frozenset[str] = frozenset()
    ranges: tuple[Range, ...] = ()
    domains: tuple[tuple[str, tuple[str, ...]], ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: tuple[tuple[str, object], ...] = field(default=())

    @property
    def key(self) -> str:
        """The primary key: the table's first column."""
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    @property
    def not_null(self) -> list[str]:
        return [c for c in self.column_names if c not in self.nullable]


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def dec(p: int, s: int = 2) -> T.DecimalType:
    return T.DecimalType(p, s)


BRANCHES = Contract(
    name="branches",
    columns=(("branch_id", LONG), ("branch_name", STR), ("city", STR),
             ("opened_date", DATE), ("manager_name", STR)),
    nullable=frozenset({"manager_name"}),
    lengths=(("branch_name", 100), ("city", 50), ("manager_name", 100)),
    unique=("branch_id",),
)

CUSTOMERS = Contract(
    name="customers",
    columns=(("customer_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
             ("phone", STR), ("date_of_birth", DATE), ("join_date", DATE), ("city", STR),
             ("credit_score", INT)),
    nullable=frozenset({"phone", "city", "credit_score"}),
    ranges=(Range("credit_score", 300, 850),),
    lengths=(("first_name", 50), ("last_name", 50), ("email", 100), ("phone", 20), ("city", 50)),
    unique=("customer_id", "email"),
)

EMPLOYEES = Contract(
    name="employees",
    columns=(("employee_id", LONG), ("branch_id", LONG), ("first_name", STR), ("last_name", STR),
             ("position", STR), ("hire_date", DATE), ("salary", dec(10))),
    nullable=frozenset({"salary"}),
    ranges=(Range("salary", 0, None, low_inclusive=False),),
    lengths=(("first_name", 50), ("last_name", 50), ("position", 50)),
    unique=("employee_id",),
    foreign_keys=(ForeignKey("branch_id", "branches", "branch_id"),),
)

ACCOUNTS = Contract(
    name="accounts",
    columns=(("account_id", LONG), ("customer_id", LONG), ("branch_id", LONG),
             ("account_type", STR), ("balance", dec(14)), ("opened_date", DATE), ("status", STR)),
    ranges=(Range("balance", 0, None),),
    domains=(("account_type", codes.ACCOUNT_TYPES), ("status", codes.ACCOUNT_STATUSES)),
    lengths=(("account_type", 20), ("status", 15)),
    unique=("account_id",),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),
                  ForeignKey("branch_id", "branches", "branch_id")),
    defaults=(("balance", Decimal("0.00")), ("status", "ACTIVE")),
)

TRANSACTIONS = Contract(
    name="transactions",
    columns=(("transaction_id", LONG), ("account_id", LONG), ("transaction_date", TS),
             ("transaction_type", STR), ("amount", dec(14)), ("balance_after", dec(14)),
             ("description", STR)),
    nullable=frozenset({"description"}),
    ranges=(Range("amount", 0, None, low_inclusive=False),),
    domains=(("transaction_type", codes.TRANSACTION_TYPES),),
    lengths=(("transaction_type", 20), ("description", 255)),
    unique=("transaction_id",),
    foreign_keys=(ForeignKey("account_id", "accounts", "account_id"),),
)

CARDS = Contract(
    name="cards",
    columns=(("card_id", LONG), ("account_id", LONG), ("card_type", STR), ("issue_date", DATE),
             ("expiry_date", DATE), ("credit_limit", dec(12)), ("status", STR)),
    nullable=frozenset({"credit_limit"}),
    domains=(("card_type", codes.CARD_TYPES), ("status", codes.CARD_STATUSES)),
    lengths=(("card_type", 20), ("status", 15)),
    unique=("card_id",),
    foreign_keys=(ForeignKey("account_id", "accounts", "account_id"),),
    defaults=(("status", "ACTIVE"),),
)

LOANS = Contract(
    name="loans",
    columns=(("loan_id", LONG), ("customer_id", LONG), ("loan_type", STR),
             ("principal_amount", dec(14)), ("interest_rate", dec(5)), ("term_months", INT),
             ("start_date", DATE), ("status", STR)),
    ranges=(Range("interest_rate", 0, None), Range("principal_amount", 0, None, low_inclusive=False),
            Range("term_months", 0, None, low_inclusive=False)),
    domains=(("loan_type", codes.LOAN_TYPES), ("status", codes.LOAN_STATUSES)),
    lengths=(("loan_type", 20), ("status", 15)),
    unique=("loan_id",),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    defaults=(("status", "ACTIVE"),),
)

LOAN_PAYMENTS = Contract(
    name="loan_payments",
    columns=(("payment_id", LONG), ("loan_id", LONG), ("payment_date", DATE),
             ("amount_paid", dec(12)), ("is_late", BOOL)),
    ranges=(Range("amount_paid", 0, None, low_inclusive=False),),
    unique=("payment_id",),
    foreign_keys=(ForeignKey("loan_id", "loans", "loan_id"),),
    defaults=(("is_late", False),),
)

#: Dated interest rates of loans. They are a further source, not one of the eight tables that a load checks.
LOAN_RATES = Contract(
    name="loan_rates",
    columns=(("rate_id", LONG), ("loan_id", LONG), ("valid_from", DATE), ("annual_rate", dec(5))),
    nullable=frozenset({"annual_rate"}),
)

# Parents come before their children.
ALL = (BRANCHES, CUSTOMERS, EMPLOYEES, ACCOUNTS, TRANSACTIONS, CARDS, LOANS, LOAN_PAYMENTS)
BY_NAME = {c.name: c for c in ALL}


def contract(name: str) -> Contract:
    return BY_NAME[name]
