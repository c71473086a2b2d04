"""Laws that tie the reports together, checked on the stored data."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import summaries, timeseries
from ledgerline.sources.ledger import load_ledger
from oracle import data_dir


def test_monthly_nets_sum_to_balance(spark):
    ledger = load_ledger(spark, data_dir("odd"))
    nets = summaries.monthly_summary(ledger).groupBy("user_id").agg(
        F.coalesce(F.sum("net_balance"), F.lit(0)).alias("net"))
    joined = nets.join(summaries.user_balances(ledger), "user_id")
    assert joined.where(F.col("net") != F.col("current_balance")).count() == 0
    assert joined.count() == ledger.users.count()


def test_series_agree_across_granularities(spark):
    ledger = load_ledger(spark, data_dir("sf0.01"))
    start, end = "2025-11-15", "2026-02-10"
    totals = []
    for series in (timeseries.balance_daily, timeseries.balance_weekly, timeseries.balance_monthly):
        row = series(ledger, start, end).agg(F.sum("income"), F.sum("expense"), F.sum("net_balance")).first()
        totals.append(tuple(row))
    assert totals[0] == totals[1] == totals[2]
    assert totals[0][0] > Decimal(0)


def test_balance_law_where_types_are_clean(spark):
    ledger = load_ledger(spark, data_dir("sf0.01"))
    clean_users = ledger.transactions.groupBy("user_id").agg(
        F.sum(F.when(~F.col("type").isin("income", "expense") | F.col("type").isNull(), 1).otherwise(0)).alias("bad")
    ).where("bad = 0").select("user_id")
    rows = summaries.user_balances(ledger).join(clean_users, "user_id").where(
        F.col("current_balance") != F.coalesce("lifetime_income", F.lit(0)) - F.coalesce("lifetime_expense", F.lit(0)))
    assert rows.count() == 0
