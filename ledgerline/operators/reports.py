"""Monthly reports and category totals over a date range, for every user at once.

Month and range filters are written as half-open timestamp ranges on
transaction_date, so they reach the Parquet scan as pushed filters (and prune
txn_month partitions of a published ledger). A month that does not exist, such
as month 13, filters everything out and yields an all-zero report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import in_range, month_bounds, ts_literal
from ledgerline.operators.guards import check_range, check_txn_type, require_user
from ledgerline.operators.keys import dangling_keys, small_side
from ledgerline.sources.ledger import Ledger


def month_slice(transactions: DataFrame, year: int, month: int) -> DataFrame:
    """Transactions dated in the given calendar month (none for a month that does not exist)."""
    bounds = month_bounds(year, month)
    if bounds is None:
        return transactions.where(F.lit(False))
    sliced = transactions.where(in_range("transaction_date", *bounds))
    if "txn_month" in transactions.columns:
        sliced = sliced.where(F.col("txn_month") == F.lit(year * 100 + month))
    return sliced


def _for_user(df: DataFrame, user_id: int | None, column: str = "user_id") -> DataFrame:
    return df if user_id is None else df.where(F.col(column) == F.lit(user_id))


def report_header(ledger: Ledger, year: int, month: int, user_id: int | None = None) -> DataFrame:
    """One row per user with the month's income, expense and net flow; zeros when idle."""
    if user_id is not None:
        require_user(ledger.users, user_id)
    facts = _for_user(month_slice(ledger.transactions, year, month), user_id)
    per_user = facts.groupBy("user_id").agg(*money.flow_sums("total_"))
    users = _for_user(ledger.users, user_id).select("user_id", "username", "full_name")
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        "username",
        "full_name",
        F.lit(year).cast("int").alias("report_year"),
        F.lit(month).cast("int").alias("report_month"),
        F.coalesce(F.col("total_income"), money.zero_sum()).alias("total_income"),
        F.coalesce(F.col("total_expense"), money.zero_sum()).alias("total_expense"),
        F.coalesce(F.col("total_net_balance"), money.zero_sum()).alias("net_balance"),
    )


REPORT_HEADER_SQL = """
SELECT u.user_id, u.username, u.full_name, 2026 AS report_year, 6 AS report_month,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount END), 0) AS DECIMAL(22,2)) AS total_income,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'expense' THEN t.amount END), 0) AS DECIMAL(22,2)) AS total_expense,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount ELSE -t.amount END), 0) AS DECIMAL(22,2)) AS net_balance
FROM ledger_users u
LEFT JOIN ledger_transactions t ON t.user_id = u.user_id
  AND t.transaction_date >= TIMESTAMP '2026-06-01' AND t.transaction_date < TIMESTAMP '2026-07-01'
GROUP BY u.user_id, u.username, u.full_name
"""


def report_by_category(ledger: Ledger, year: int, month: int, kind: str, user_id: int | None = None,
                       compat: bool = False) -> DataFrame:
    """Every category of type `kind` with the month's total and count of `kind` transactions.

    Attribution is by category owner, whatever the transaction's user. Unused
    categories report 0 and a count of 0 (1 with compat=True).
    """
    facts = month_slice(ledger.transactions, year, month).where(F.col("type") == F.lit(kind))
    per_category = facts.groupBy("category_id").agg(
        money.money_sum(F.col("amount")).alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    categories = _for_user(ledger.categories.where(F.col("type") == F.lit(kind)), user_id).select(
        "user_id", "category_id", F.col("name").alias("category_name")
    )
    unused_count = F.lit(1 if compat else 0).cast("bigint")
    return categories.join(per_category, "category_id", "left").select(
        "user_id",
        "category_id",
        "category_name",
        F.coalesce(F.col("total_amount"), money.zero_sum()).alias("total_amount"),
        F.coalesce(F.col("transaction_count"), unused_count).alias("transaction_count"),
    )


def report_income_by_category(ledger: Ledger, year: int, month: int, user_id: int | None = None,
                              compat: bool = False) -> DataFrame:
    return report_by_category(ledger, year, month, "income", user_id, compat)


def report_expense_by_category(ledger: Ledger, year: int, month: int, user_id: int | None = None,
                               compat: bool = False) -> DataFrame:
    return report_by_category(ledger, year, month, "expense", user_id, compat)


def report_top_transactions(ledger: Ledger, year: int, month: int, n: int = 10,
                            user_id: int | None = None) -> DataFrame:
    """Each user's n largest transactions of the month, both types, with their category name.

    Candidates must name an existing category. Order: amount descending with NULL
    last, then the smaller transaction_id. The per-user cut runs as a partial
    group limit before the shuffle, so a hot user ships at most n rows per task.
    """
    if user_id is not None:
        require_user(ledger.users, user_id)
    facts = _for_user(month_slice(ledger.transactions, year, month), user_id).select(
        "transaction_id", "user_id", "category_id", "amount", "type", "transaction_date", "description"
    ).where(F.col("category_id").isNotNull())
    # Existence is decided on distinct keys, so the rows are never shuffled for a lookup;
    # the category names are joined after the cut, to at most n rows per user.
    lost_categories = small_side(dangling_keys(facts.select("category_id"), [ledger.categories.select("category_id")]))
    lost_users = small_side(dangling_keys(facts.select("user_id"), [ledger.users.select("user_id")]))
    candidates = facts.join(lost_categories, "category_id", "left_anti").join(lost_users, "user_id", "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("amount").desc_nulls_last(), F.col("transaction_id").asc())
    top = candidates.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    names = ledger.categories.select("category_id", F.col("name").alias("category_name"))
    return top.join(names, "category_id").select(
        "user_id", "position", "transaction_id", "amount", "type", "transaction_date", "description", "category_name"
    )


REPORT_TOP_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT t.user_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY t.user_id ORDER BY t.amount DESC NULLS LAST, t.transaction_id) AS INTEGER) AS position,
         t.transaction_id, t.amount, t.type, t.transaction_date, t.description, c.name AS category_name
  FROM ledger_transactions t
  JOIN ledger_categories c ON c.category_id = t.category_id
  WHERE t.user_id IN (SELECT user_id FROM ledger_users)
    AND t.transaction_date >= TIMESTAMP '2026-06-01' AND t.transaction_date < TIMESTAMP '2026-07-01'
) WHERE position <= 10
"""


def monthly_report(ledger: Ledger, year: int, month: int, user_id: int | None = None, n: int = 10,
                   compat: bool = False) -> DataFrame:
    """The four report sections stacked, each row labelled with its `section`.

    Sections: header, income_by_category, expense_by_category, top_transactions.
    Columns a section lacks are NULL.
    """
    sections = [
        ("header", report_header(ledger, year, month, user_id)),
        ("income_by_category", report_income_by_category(ledger, year, month, user_id, compat)),
        ("expense_by_category", report_expense_by_category(ledger, year, month, user_id, compat)),
        ("top_transactions", report_top_transactions(ledger, year, month, n, user_id)),
    ]
    out = None
    for label, df in sections:
        df = df.select(F.lit(label).alias("section"), *df.columns)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def category_totals(ledger: Ledger, start, end, txn_type: str = "both", user_id: int | None = None,
                    compat: bool = False) -> DataFrame:
    """Total and count of every category over a date range; zeros when unused.

    txn_type 'both' keeps every category and transaction; 'income' or 'expense'
    requires that type of both the category and the transaction. The range
    covers the whole end day; with compat=True the end date means its midnight,
    so later times that day are missed. Attribution is by category owner.
    """
    start, end = check_range(start, end)
    check_txn_type(txn_type)
    if user_id is not None:
        require_user(ledger.users, user_id)
    t = ledger.transactions
    if compat:
        facts = t.where((F.col("transaction_date") >= ts_literal(start)) & (F.col("transaction_date") <= ts_literal(end)))
    else:
        facts = t.where(in_range("transaction_date", start, end + dt.timedelta(days=1)))
    categories = _for_user(ledger.categories, user_id)
    if txn_type != "both":
        facts = facts.where(F.col("type") == F.lit(txn_type))
        categories = categories.where(F.col("type") == F.lit(txn_type))
    per_category = facts.groupBy("category_id").agg(
        money.money_sum(F.col("amount")).alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return categories.select(
        "user_id", "category_id", F.col("name").alias("category_name"), F.col("type").alias("category_type")
    ).join(per_category, "category_id", "left").select(
        "user_id",
        "category_id",
        "category_name",
        "category_type",
        F.coalesce(F.col("total_amount"), money.zero_sum()).alias("total_amount"),
        F.coalesce(F.col("transaction_count"), F.lit(0).cast("bigint")).alias("transaction_count"),
    )


def category_totals_by_type(ledger: Ledger, start, end, txn_type: str, user_id: int | None = None,
                            compat: bool = False) -> DataFrame:
    """Single-type category totals: categories and transactions must both have `txn_type`."""
    if txn_type not in ("income", "expense"):
        raise ValueError("invalid type")
    return category_totals(ledger, start, end, txn_type, user_id, compat)
