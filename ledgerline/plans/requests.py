"""Jobs that serve the whole table of report requests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import requests
from ledgerline.sources.ledger import load_ledger, read_table


def category_totals_for_requests(spark: SparkSession, path: str) -> DataFrame:
    return requests.category_totals_for_requests(load_ledger(spark, path), read_table(spark, path, "report_requests"))


def balance_over_time_for_requests(spark: SparkSession, path: str) -> DataFrame:
    return requests.balance_over_time_for_requests(load_ledger(spark, path),
                                                   read_table(spark, path, "report_requests"))


def monthly_reports_for_requests(spark: SparkSession, path: str) -> DataFrame:
    return requests.monthly_reports_for_requests(load_ledger(spark, path),
                                                 read_table(spark, path, "report_requests"))
