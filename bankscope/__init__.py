"""Retail-banking analytics on Spark DataFrames.

The package reads eight raw banking tables (branches, customers, employees,
accounts, transactions, cards, loans, loan_payments), validates them against
their declared contracts and computes analyses over them. Every operator is a
plain function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the work runs on the executors.

Layout:

* ``functions`` - small column helpers: exact decimal rounding, posting
  de-duplication, transaction codes, skew-safe ranking.
* ``sources`` - table contracts, typed reads, type conforming, defaults,
  surrogate keys and writers.
* ``operators`` - the analyses, derivations, integrity checks, approximate
  statistics and models.
* ``plans`` - whole jobs over a folder of tables: loading, validation,
  reports.
* ``streaming`` - Structured Streaming jobs over the posting feed.
"""

__version__ = "0.1.0"
