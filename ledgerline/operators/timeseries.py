"""Gap-filled cash-flow series per day, Sunday-start week or calendar month.

Each period reports the income, expense and net flow of the transactions dated
on its range days (net flow per period, not a running balance). The calendar is
generated per user with `sequence` + `explode`, so no calendar table is joined
and no pair of tables is crossed: every user row expands to its own periods, and
the facts, aggregated to one row per user and period first, join on that key.

The compat variants keep the legacy calculation for one user: the daily
calendar stops after 1,000 days, and a week's or month's whole sum (also from
days outside the range) is multiplied by its number of range days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import (
    date_literal, day_key, in_days, month_key, python_month_last, python_week_sunday, week_key,
)
from ledgerline.operators.guards import check_granularity, check_range, require_user
from ledgerline.sources.ledger import Ledger

COMPAT_DAY_CAP = 1000


def date_spine(spark, start, end, compat: bool = False) -> DataFrame:
    """One row per day from start to end, both included; compat stops after 1,000 days."""
    start, end = check_range(start, end)
    if compat:
        end = min(end, start + dt.timedelta(days=COMPAT_DAY_CAP - 1))
    return spark.range(1).select(F.explode(F.sequence(date_literal(start), date_literal(end))).alias("period"))


def _users(ledger: Ledger, user_id: int | None) -> DataFrame:
    if user_id is None:
        return ledger.users.select("user_id")
    require_user(ledger.users, user_id)
    return ledger.users.select("user_id").where(F.col("user_id") == F.lit(user_id)).limit(1)


def _facts(ledger: Ledger, user_id: int | None, first_day: dt.date, last_day: dt.date) -> DataFrame:
    t = ledger.transactions.where(in_days("transaction_date", first_day, last_day))
    if user_id is not None:
        t = t.where(F.col("user_id") == F.lit(user_id))
    return t


def _fill(spine: DataFrame, flows: DataFrame, keys: list[str], extra: list[str], single_user: bool,
          factor: Column | None = None) -> DataFrame:
    joined = spine.join(flows, keys, "left")
    values = []
    for name in ("income", "expense", "net_balance"):
        value = F.coalesce(F.col(name), money.zero_sum())
        if factor is not None:
            value = value * factor
        values.append(money.as_money_sum(value).alias(name))
    lead = [] if single_user else ["user_id"]
    return joined.select(*lead, *[k for k in keys if k != "user_id"], *extra, *values)


def balance_daily(ledger: Ledger, start, end, user_id: int | None = None, compat: bool = False) -> DataFrame:
    """Income, expense and net flow of every day of the range, per user; zeros fill idle days."""
    start, end = check_range(start, end)
    if compat:
        end = min(end, start + dt.timedelta(days=COMPAT_DAY_CAP - 1))
    users = _users(ledger, user_id)
    spine = users.select("user_id", F.explode(F.sequence(date_literal(start), date_literal(end))).alias("period"))
    flows = _facts(ledger, user_id, start, end).groupBy(
        "user_id", F.to_date("transaction_date").alias("period")
    ).agg(*money.flow_sums())
    return _fill(spine, flows, ["user_id", "period"], [], user_id is not None)


def _bucket_spine(users: DataFrame, start: dt.date, end: dt.date, unit: str) -> DataFrame:
    """Per user, one row per week or month meeting the range, with its first and last range day."""
    if unit == "week":
        first = python_week_sunday(start)
        step = F.expr("INTERVAL 7 DAYS")
        last_of = F.date_add(F.col("_bucket"), 6)
        key = week_key(F.col("_bucket"))
    else:
        first = start.replace(day=1)
        step = F.expr("INTERVAL 1 MONTH")
        last_of = F.last_day(F.col("_bucket"))
        key = month_key(F.col("_bucket"))
    return users.select(
        "user_id", F.explode(F.sequence(date_literal(first), date_literal(end), step)).alias("_bucket")
    ).select(
        "user_id",
        key.alias("period"),
        F.greatest(F.col("_bucket"), date_literal(start)).alias("_first"),
        F.least(last_of, date_literal(end)).alias("_last"),
    )


def _bucketed(ledger: Ledger, start, end, user_id: int | None, compat: bool, unit: str) -> DataFrame:
    start, end = check_range(start, end)
    users = _users(ledger, user_id)
    spine = _bucket_spine(users, start, end, unit)
    if compat:
        # Whole edge buckets count, as in the legacy calendar join.
        if unit == "week":
            lo, hi = python_week_sunday(start), python_week_sunday(end) + dt.timedelta(days=6)
        else:
            lo, hi = start.replace(day=1), python_month_last(end)
    else:
        lo, hi = start, end
    day = F.to_date("transaction_date")
    key = week_key(day) if unit == "week" else month_key(day)
    flows = _facts(ledger, user_id, lo, hi).groupBy("user_id", key.alias("period")).agg(*money.flow_sums())
    bounds = ["week_start", "week_end"] if unit == "week" else ["month_start", "month_end"]
    factor = (F.datediff(F.col(bounds[1]), F.col(bounds[0])) + 1) if compat else None
    spine = spine.withColumnRenamed("_first", bounds[0]).withColumnRenamed("_last", bounds[1])
    return _fill(spine, flows, ["user_id", "period"], bounds, user_id is not None, factor)


def balance_weekly(ledger: Ledger, start, end, user_id: int | None = None, compat: bool = False) -> DataFrame:
    """Income, expense and net flow per Sunday-start week (yyyyww), counted once within the range."""
    return _bucketed(ledger, start, end, user_id, compat, "week")


def balance_monthly(ledger: Ledger, start, end, user_id: int | None = None, compat: bool = False) -> DataFrame:
    """Income, expense and net flow per calendar month (yyyymm), counted once within the range."""
    return _bucketed(ledger, start, end, user_id, compat, "month")


def balance_over_time(ledger: Ledger, granularity: str | None, start, end, user_id: int | None = None,
                      compat: bool = False) -> DataFrame:
    """Checks the request, then returns the daily, weekly or monthly series (NULL means monthly)."""
    granularity = check_granularity(granularity)
    check_range(start, end)
    if user_id is not None:
        require_user(ledger.users, user_id)
    if granularity == "daily":
        return balance_daily(ledger, start, end, user_id, compat)
    if granularity == "weekly":
        return balance_weekly(ledger, start, end, user_id, compat)
    return balance_monthly(ledger, start, end, user_id, compat)


def period_key(granularity: Column, day: Column) -> Column:
    """yyyymmdd, yyyyww or yyyymm of `day`, by granularity ('daily', 'weekly', else monthly)."""
    return (
        F.when(granularity == "daily", day_key(day))
        .when(granularity == "weekly", week_key(day))
        .otherwise(month_key(day))
    )


_FLOW_COLUMNS = """
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount END), 0) AS DECIMAL(22,2)) AS income,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'expense' THEN t.amount END), 0) AS DECIMAL(22,2)) AS expense,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount ELSE -t.amount END), 0) AS DECIMAL(22,2)) AS net_balance
"""

BALANCE_DAILY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS period FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) r(d))
SELECT u.user_id, days.period, {_FLOW_COLUMNS}
FROM ledger_users u CROSS JOIN days
LEFT JOIN ledger_transactions t ON t.user_id = u.user_id AND CAST(t.transaction_date AS DATE) = days.period
GROUP BY u.user_id, days.period
"""

BALANCE_DAILY_COMPAT_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS period FROM range(DATE '2023-01-01', DATE '2023-01-01' + INTERVAL 1000 DAY, INTERVAL 1 DAY) r(d)
              WHERE d <= DATE '2026-06-30')
SELECT days.period, {_FLOW_COLUMNS}
FROM days LEFT JOIN ledger_transactions t ON t.user_id = 1 AND CAST(t.transaction_date AS DATE) = days.period
GROUP BY days.period
"""



def _week_key_sql(expr: str) -> str:
    """yyyyww of a DuckDB date or timestamp expression (DuckDB numbers Sunday 0 in dayofweek)."""
    sunday = f"(CAST({expr} AS DATE) - CAST(dayofweek({expr}) AS INTEGER))"
    return f"(year({sunday}) * 100 + (dayofyear({sunday}) - 1) // 7 + 1)"


_WEEK_KEY_SQL = _week_key_sql("d")

BALANCE_WEEKLY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS d, CAST({_WEEK_KEY_SQL} AS INTEGER) AS period
              FROM range(DATE '2025-12-20', DATE '2026-02-11', INTERVAL 1 DAY) r(d)),
     weeks AS (SELECT period, MIN(d) AS week_start, MAX(d) AS week_end FROM days GROUP BY period)
SELECT u.user_id, w.period, w.week_start, w.week_end, {_FLOW_COLUMNS}
FROM ledger_users u CROSS JOIN weeks w
LEFT JOIN (SELECT t.*, days.period FROM ledger_transactions t JOIN days ON CAST(t.transaction_date AS DATE) = days.d) t
  ON t.user_id = u.user_id AND t.period = w.period
GROUP BY u.user_id, w.period, w.week_start, w.week_end
"""

BALANCE_WEEKLY_COMPAT_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS d, CAST({_WEEK_KEY_SQL} AS INTEGER) AS period
              FROM range(DATE '2025-12-20', DATE '2026-02-11', INTERVAL 1 DAY) r(d))
SELECT days.period, MIN(days.d) AS week_start, MAX(days.d) AS week_end,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount END), 0) AS DECIMAL(22,2)) AS income,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'expense' THEN t.amount END), 0) AS DECIMAL(22,2)) AS expense,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount ELSE -t.amount END), 0) AS DECIMAL(22,2)) AS net_balance
FROM days LEFT JOIN (
  SELECT t.*, CAST({_week_key_sql("t.transaction_date")} AS INTEGER) AS period
  FROM ledger_transactions t WHERE t.user_id = 1) t ON t.period = days.period
GROUP BY days.period
"""

BALANCE_MONTHLY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS d, CAST(year(d) * 100 + month(d) AS INTEGER) AS period
              FROM range(DATE '2025-01-15', DATE '2026-07-01', INTERVAL 1 DAY) r(d)),
     months AS (SELECT period, MIN(d) AS month_start, MAX(d) AS month_end FROM days GROUP BY period)
SELECT u.user_id, m.period, m.month_start, m.month_end, {_FLOW_COLUMNS}
FROM ledger_users u CROSS JOIN months m
LEFT JOIN (SELECT t.*, days.period FROM ledger_transactions t JOIN days ON CAST(t.transaction_date AS DATE) = days.d) t
  ON t.user_id = u.user_id AND t.period = m.period
GROUP BY u.user_id, m.period, m.month_start, m.month_end
"""

BALANCE_MONTHLY_COMPAT_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d, CAST(year(d) * 100 + month(d) AS INTEGER) AS period
              FROM range(DATE '2025-01-15', DATE '2026-07-01', INTERVAL 1 DAY) r(d))
SELECT days.period, MIN(days.d) AS month_start, MAX(days.d) AS month_end,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount END), 0) AS DECIMAL(22,2)) AS income,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'expense' THEN t.amount END), 0) AS DECIMAL(22,2)) AS expense,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount ELSE -t.amount END), 0) AS DECIMAL(22,2)) AS net_balance
FROM days LEFT JOIN (
  SELECT t.*, CAST(year(t.transaction_date) * 100 + month(t.transaction_date) AS INTEGER) AS period
  FROM ledger_transactions t WHERE t.user_id = 1) t ON t.period = days.period
GROUP BY days.period
"""
