"""Jobs for the monthly report, category totals and cash-flow series.

The standard parameters are those of the scheduled runs: the report covers
June 2026, category totals the first quarter of 2026, and the series the ranges
below; the compat jobs run the legacy calculations for the household book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports, timeseries
from ledgerline.sources.ledger import load_ledger

REPORT_YEAR, REPORT_MONTH = 2026, 6
TOTALS_START, TOTALS_END = "2026-01-01", "2026-03-31"
DAILY_START, DAILY_END = "2026-06-01", "2026-06-30"
COMPAT_DAILY_START, COMPAT_DAILY_END = "2023-01-01", "2026-06-30"
WEEKLY_START, WEEKLY_END = "2025-12-20", "2026-02-10"
MONTHLY_START, MONTHLY_END = "2025-01-15", "2026-06-30"
HOUSEHOLD_USER = 1


def report_header(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_header(load_ledger(spark, path), REPORT_YEAR, REPORT_MONTH)


def report_income_by_category(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_income_by_category(load_ledger(spark, path), REPORT_YEAR, REPORT_MONTH)


def report_income_by_category_compat(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_income_by_category(load_ledger(spark, path), REPORT_YEAR, REPORT_MONTH, compat=True)


def report_expense_by_category(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_expense_by_category(load_ledger(spark, path), REPORT_YEAR, REPORT_MONTH)


def report_expense_by_category_compat(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_expense_by_category(load_ledger(spark, path), REPORT_YEAR, REPORT_MONTH, compat=True)


def report_top_transactions(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return reports.report_top_transactions(load_ledger(spark, path), REPORT_YEAR, REPORT_MONTH, n)


def monthly_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_report(load_ledger(spark, path), REPORT_YEAR, REPORT_MONTH)


def category_totals(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_totals(load_ledger(spark, path), TOTALS_START, TOTALS_END, "both")


def category_totals_compat(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_totals(load_ledger(spark, path), TOTALS_START, TOTALS_END, "both", compat=True)


def category_totals_by_type(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_totals_by_type(load_ledger(spark, path), TOTALS_START, TOTALS_END, "expense")


def category_totals_by_type_compat(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_totals_by_type(
        load_ledger(spark, path), TOTALS_START, TOTALS_END, "expense", compat=True)


def balance_daily(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.balance_daily(load_ledger(spark, path), DAILY_START, DAILY_END)


def balance_daily_compat(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.balance_daily(
        load_ledger(spark, path), COMPAT_DAILY_START, COMPAT_DAILY_END, HOUSEHOLD_USER, compat=True)


def balance_weekly(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.balance_weekly(load_ledger(spark, path), WEEKLY_START, WEEKLY_END)


def balance_weekly_compat(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.balance_weekly(
        load_ledger(spark, path), WEEKLY_START, WEEKLY_END, HOUSEHOLD_USER, compat=True)


def balance_monthly(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.balance_monthly(load_ledger(spark, path), MONTHLY_START, MONTHLY_END)


def balance_monthly_compat(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.balance_monthly(
        load_ledger(spark, path), MONTHLY_START, MONTHLY_END, HOUSEHOLD_USER, compat=True)
