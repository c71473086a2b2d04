"""Jobs for the analytic views and listings over the stored ledger in folder `path`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import history, listings, peers, summaries
from ledgerline.sources.ledger import load_ledger

# The user whose listings the standard jobs show: the shared household book.
LISTED_USER = 1


def monthly_summary(spark: SparkSession, path: str) -> DataFrame:
    return summaries.monthly_summary(load_ledger(spark, path))


def monthly_category_summary(spark: SparkSession, path: str) -> DataFrame:
    return summaries.monthly_category_summary(load_ledger(spark, path))


def monthly_category_summary_compat(spark: SparkSession, path: str) -> DataFrame:
    return summaries.monthly_category_summary(load_ledger(spark, path), compat=True)


def user_balances(spark: SparkSession, path: str) -> DataFrame:
    return summaries.user_balances(load_ledger(spark, path))


def top_expense_categories(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    return summaries.top_expense_categories(load_ledger(spark, path), k)


def top_income_categories(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    return summaries.top_income_categories(load_ledger(spark, path), k)


def category_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    return summaries.category_hierarchy(load_ledger(spark, path))


def list_users(spark: SparkSession, path: str) -> DataFrame:
    return listings.list_users(load_ledger(spark, path))


def user_categories(spark: SparkSession, path: str, user_id: int = LISTED_USER) -> DataFrame:
    return listings.user_categories(load_ledger(spark, path), user_id)


def user_transactions(spark: SparkSession, path: str, user_id: int = LISTED_USER) -> DataFrame:
    return listings.user_transactions(load_ledger(spark, path), user_id)


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    return listings.table_counts(load_ledger(spark, path))


def recent_audit(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return listings.recent_audit(load_ledger(spark, path), n)


def category_totals_history(spark: SparkSession, path: str) -> DataFrame:
    return history.category_totals_history(load_ledger(spark, path).audit)


def account_statements(spark: SparkSession, path: str) -> DataFrame:
    ledger = load_ledger(spark, path)
    return history.account_statements(ledger.transactions, ledger.users)


def spending_vs_peers(spark: SparkSession, path: str) -> DataFrame:
    ledger = load_ledger(spark, path)
    return peers.spending_vs_peers(ledger.transactions, ledger.categories)
