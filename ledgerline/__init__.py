"""ledgerline: income-and-expense ledger analytics on Spark.

The library turns four ledger tables (users, categories, transactions and the
transaction audit log) plus a change feed, raw bank-import lines and a table of
report requests into DataFrames: monthly summaries and reports, balances,
category rankings and hierarchies, gap-filled cash-flow series, integrity
checks, and change application with an audit trail, in batch or streaming.

Every operator is a function from DataFrames to a lazy DataFrame, built from
built-in Spark SQL expressions so that Catalyst can push filters into the
Parquet scan, prune columns and plan the shuffles.
"""

from ledgerline.sources.ledger import Ledger, load_ledger, ledger_from_rows, read_table

__all__ = ["Ledger", "load_ledger", "ledger_from_rows", "read_table"]
