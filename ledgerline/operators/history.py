"""What the ledger was at past moments: totals by month end, running balances, restored transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import ts_literal
from ledgerline.operators.changes import VALUE_COLUMNS, reduce_stored
from ledgerline.operators.keys import dangling_keys, small_side
from ledgerline.session import stored

ROWS_PER_PARTITION = 1_000_000


def category_totals_history(audit: DataFrame) -> DataFrame:
    """Per category and month with audit rows: what the month changed, and the all-time total at its end.

    An audit row adds its new amount to the new category and takes its old amount from the old one. Months
    are summed before the running total, so that a busy category has one row per month there.
    """
    sides = F.array(F.struct(F.col("new_category_id").alias("category_id"), F.col("new_amount").alias("amount")),
                    F.struct(F.col("old_category_id").alias("category_id"), (-F.col("old_amount")).alias("amount")))
    moves = audit.select(F.year("action_timestamp").alias("year"), F.month("action_timestamp").alias("month"),
                         F.explode(sides).alias("side")).where("side.category_id IS NOT NULL AND side.amount IS NOT NULL")
    months = moves.groupBy("side.category_id", "year", "month").agg(money.money_sum(F.col("side.amount")).alias("change"))
    so_far = Window.partitionBy("category_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("closing_total", F.sum("change").over(so_far).cast(money.MONEY_SUM_SQL))


CATEGORY_TOTALS_HISTORY_SQL = """
WITH sides AS (
  SELECT new_category_id AS category_id, new_amount AS amount, action_timestamp AS t FROM transaction_audit_log
  UNION ALL SELECT old_category_id, -old_amount, action_timestamp FROM transaction_audit_log),
months AS (
  SELECT category_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, sum(amount) AS change
  FROM sides WHERE category_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT category_id, year, month, CAST(change AS DECIMAL(22,2)) AS change,
       CAST(sum(change) OVER (PARTITION BY category_id ORDER BY year, month) AS DECIMAL(22,2)) AS closing_total
FROM months
"""


def account_statements(transactions: DataFrame, users: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Every booking of a known user with the user's balance after it, in order of date, id and amount.

    Bookings are sorted into ranges of bounded size, so that a busy user spans several tasks. Balances run
    within a range and start from what the same user's earlier ranges add up to.
    """
    unknown = small_side(dangling_keys(transactions.select("user_id"), [users.select("user_id")]))
    order = ["user_id", "transaction_date", "transaction_id", "signed_amount"]
    rows = transactions.where("user_id IS NOT NULL").join(unknown, "user_id", "left_anti").select(
        "user_id", "transaction_id", "transaction_date", money.signed_amount().cast(money.MONEY_SQL).alias("signed_amount"))
    parts = max(1, -(-transactions.count() // rows_per_partition))
    placed = stored(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "bookings")
    sums = placed.groupBy("user_id", "_part").agg(money.money_sum(F.col("signed_amount")).alias("_sum"))
    earlier = Window.partitionBy("user_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Ranges follow each other, so at most one user continues from each range into the next.
    opening = sums.withColumn("_opening", F.sum("_sum").over(earlier)).where("_opening IS NOT NULL").drop("_sum")
    so_far = Window.partitionBy("user_id", "_part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    balance = F.coalesce("_opening", money.zero_sum()) + F.coalesce(F.sum("signed_amount").over(so_far), money.zero_sum())
    return placed.join(F.broadcast(opening), ["user_id", "_part"], "left").select(
        "user_id", "transaction_id", "transaction_date", "signed_amount", balance.cast(money.MONEY_SUM_SQL).alias("balance_after"))


ACCOUNT_STATEMENTS_SQL = """
WITH bookings AS (
  SELECT user_id, transaction_id, transaction_date, CASE WHEN type = 'income' THEN amount ELSE -amount END AS signed_amount
  FROM ledger_transactions WHERE user_id IN (SELECT user_id FROM ledger_users))
SELECT user_id, transaction_id, transaction_date, signed_amount,
       CAST(coalesce(sum(signed_amount) OVER (
         PARTITION BY user_id ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST, signed_amount NULLS FIRST
         ROWS UNBOUNDED PRECEDING), 0) AS DECIMAL(22,2)) AS balance_after
FROM bookings
"""


def restore_transactions(transactions: DataFrame, audit: DataFrame, categories: DataFrame, moment: dt.datetime) -> DataFrame:
    """The transactions as they stood just before `moment`, one row per id.

    The first audit row at or after the moment tells what a transaction was before: nothing if it was
    inserted then, else its old amount and category. The log records no other values, so these are the
    stored row's; for deleted rows the owner is the log's and the type that of the old category.
    """
    at = ts_literal(moment)
    undone = audit.where(F.col("action_timestamp") >= at).groupBy("transaction_id").agg(F.min_by(F.struct(
        F.upper("action_type").alias("action"), "old_amount", "old_category_id", F.col("user_id").alias("old_user_id")),
        "audit_id").alias("u"))
    rows = reduce_stored(transactions).join(undone, "transaction_id", "full").select(
        "transaction_id", "u.*", *VALUE_COLUMNS, "created_at").where(
        F.when(F.col("action").isNotNull(), F.col("action") != "INSERT").otherwise(F.col("created_at") < at))
    changed, stored_row = F.col("action").isNotNull(), F.col("created_at").isNotNull()
    kinds = categories.select(F.col("category_id").alias("old_category_id"), F.col("type").alias("old_type"))
    return rows.join(kinds, "old_category_id", "left").select(
        "transaction_id", F.when(stored_row, F.col("user_id")).otherwise(F.col("old_user_id")).alias("user_id"),
        F.when(changed, F.col("old_category_id")).otherwise(F.col("category_id")).alias("category_id"),
        F.when(changed, F.col("old_amount")).otherwise(F.col("amount")).alias("amount"), "transaction_date", "description",
        F.when(stored_row, F.col("type")).otherwise(F.col("old_type")).alias("type"))


RESTORE_TRANSACTIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, amount DESC NULLS LAST,
    created_at NULLS LAST, user_id NULLS LAST, category_id NULLS LAST, transaction_date NULLS LAST, type NULLS LAST,
    description NULLS LAST) AS place FROM ledger_transactions),
first_audit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY audit_id) AS place
    FROM transaction_audit_log WHERE action_timestamp >= TIMESTAMP '2026-01-01') WHERE place = 1),
stored AS (SELECT * FROM ranked WHERE place = 1)
SELECT t.transaction_id, t.user_id, t.category_id, t.amount, t.transaction_date, t.description, t.type
FROM stored t ANTI JOIN first_audit a ON a.transaction_id = t.transaction_id WHERE t.created_at < TIMESTAMP '2026-01-01'
UNION ALL
SELECT a.transaction_id, CASE WHEN t.place = 1 THEN t.user_id ELSE a.user_id END, a.old_category_id, a.old_amount,
       t.transaction_date, t.description, CASE WHEN t.place = 1 THEN t.type ELSE c.type END
FROM first_audit a LEFT JOIN stored t ON t.transaction_id = a.transaction_id
LEFT JOIN ledger_categories c ON c.category_id = a.old_category_id WHERE upper(a.action_type) <> 'INSERT'
"""
