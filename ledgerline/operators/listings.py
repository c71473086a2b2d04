"""Plain listings of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.ledger import Ledger


def list_users(ledger: Ledger) -> DataFrame:
    """All users, all columns, inactive ones included."""
    return ledger.users


LIST_USERS_SQL = "SELECT * FROM ledger_users"


def user_categories(ledger: Ledger, user_id: int) -> DataFrame:
    """One user's categories, all columns, inactive ones included."""
    return ledger.categories.where(F.col("user_id") == F.lit(user_id))


USER_CATEGORIES_SQL = "SELECT * FROM ledger_categories WHERE user_id = 1"


def user_transactions(ledger: Ledger, user_id: int) -> DataFrame:
    """One user's transactions (by their own user_id), newest first, NULL dates last."""
    return ledger.transactions.where(F.col("user_id") == F.lit(user_id)).orderBy(
        F.col("transaction_date").desc_nulls_last()
    )


USER_TRANSACTIONS_SQL = "SELECT * FROM ledger_transactions WHERE user_id = 1 ORDER BY transaction_date DESC NULLS LAST"


def table_counts(ledger: Ledger) -> DataFrame:
    """Stored row count of each ledger table, repeated and invalid rows included."""
    parts = [
        ("Users", ledger.users),
        ("Categories", ledger.categories),
        ("Transactions", ledger.transactions),
        ("Audit Log", ledger.audit),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(name).alias("table_name"), "record_count") for name, df in parts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


TABLE_COUNTS_SQL = """
SELECT 'Users' AS table_name, CAST(COUNT(*) AS BIGINT) AS record_count FROM ledger_users
UNION ALL SELECT 'Categories', COUNT(*) FROM ledger_categories
UNION ALL SELECT 'Transactions', COUNT(*) FROM ledger_transactions
UNION ALL SELECT 'Audit Log', COUNT(*) FROM transaction_audit_log
"""


def recent_audit(ledger: Ledger, n: int = 10) -> DataFrame:
    """The n latest audit rows; among equal timestamps the larger audit_id first."""
    return ledger.audit.orderBy(F.col("action_timestamp").desc(), F.col("audit_id").desc()).limit(n)


RECENT_AUDIT_SQL = "SELECT * FROM transaction_audit_log ORDER BY action_timestamp DESC, audit_id DESC LIMIT 10"
