"""Serving a whole table of report requests in one distributed job.

Totals over a range of days are the difference of two running totals: what was booked before the day after
the range, less what was booked before the range. Transactions are added up once to a row per user (or
category) and day, and each request looks up two of the running totals by their day. So the cost follows
the requests plus the transactions, however many requests ask for the same user or for long ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import in_days, week_sunday
from ledgerline.operators.guards import GRANULARITIES, TXN_TYPE_OPTIONS
from ledgerline.operators.keys import dangling_keys, small_side
from ledgerline.operators.timeseries import period_key
from ledgerline.sources.ledger import Ledger


def _date_envelope(transactions: DataFrame, served: DataFrame, first: str, last: str) -> DataFrame:
    """Keep only transactions dated within the span of all served requests.

    One aggregation over the (small) request table gives the span, which then
    reaches the Parquet scan as a pushed filter; no request is served from rows
    outside it, so results are unchanged.
    """
    span = served.agg(F.min(first).alias("lo"), F.max(last).alias("hi")).first()
    if span is None or span["lo"] is None:
        return transactions.where(F.lit(False))
    return transactions.where(in_days("transaction_date", span["lo"], span["hi"]))


def _known_user(requests: DataFrame, ledger: Ledger) -> DataFrame:
    return requests.join(ledger.users.select("user_id"), "user_id", "left_semi")


def _valid_range(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                          & (F.col("start_date") <= F.col("end_date")))


def served_category_totals(requests: DataFrame, ledger: Ledger) -> DataFrame:
    kind = requests.where(F.col("report_kind") == "category_totals")
    return _valid_range(_known_user(kind, ledger)).where(F.col("txn_type").isin(*TXN_TYPE_OPTIONS))


def served_balances(requests: DataFrame, ledger: Ledger) -> DataFrame:
    kind = requests.where(F.col("report_kind") == "balance_over_time")
    ok = F.col("granularity").isNull() | F.col("granularity").isin(*GRANULARITIES)
    return _valid_range(_known_user(kind, ledger)).where(ok).withColumn(
        "granularity", F.coalesce(F.col("granularity"), F.lit("monthly")))


def served_monthly_reports(requests: DataFrame, ledger: Ledger) -> DataFrame:
    kind = requests.where(F.col("report_kind") == "monthly_report")
    return _known_user(kind, ledger).where(F.col("report_year").isNotNull() & F.col("report_month").isNotNull())


def with_range_totals(ranges: DataFrame, daily: DataFrame, key: str, totals: list[str]) -> DataFrame:
    """Each row of `ranges` with the totals of its key from its `first_day` to its `last_day`, both included.

    `daily` has a row per key and `_day`, with the columns `totals`. Only days that some range starts or ends
    at are looked up, each once, so a key has at most a few rows per calendar day to run through. Totals are 0
    where nothing was booked.
    """
    starts = F.unix_date("first_day")
    ends = F.unix_date("last_day") + 1
    asked = ranges.select(key, starts.alias("_at")).union(ranges.select(key, ends.alias("_at"))).distinct()
    booked = daily.withColumn("_at", F.unix_date("_day")).drop("_day")
    earlier = Window.partitionBy(key).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    before = booked.withColumn("_asked", F.lit(False)).unionByName(
        asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True).select(
        key, "_at", "_asked", *[F.sum(c).over(earlier).alias(c) for c in totals]).where("_asked").drop("_asked")

    def at(day: str) -> DataFrame:
        return before.select(key, F.col("_at").alias(day), *[F.col(c).alias(f"{day}{c}") for c in totals])

    found = ranges.withColumns({"_start": starts, "_end": ends}).join(at("_start"), [key, "_start"], "left").join(
        at("_end"), [key, "_end"], "left")
    return found.select(*ranges.columns, *[
        (F.coalesce(f"_end{c}", F.lit(0)) - F.coalesce(f"_start{c}", F.lit(0))).alias(c) for c in totals])


def category_totals_for_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Per served category_totals request, each of the user's categories with its total and count."""
    served = served_category_totals(requests, ledger).select(
        "request_id", "user_id", F.col("start_date").alias("first_day"), F.col("end_date").alias("last_day"), "txn_type")
    cats = ledger.categories.select("user_id", "category_id", F.col("name").alias("category_name"),
                                    F.col("type").alias("category_type"))
    wanted = served.join(cats, "user_id").where(
        (F.col("txn_type") == "both") | (F.col("category_type") == F.col("txn_type")))
    facts = _date_envelope(ledger.transactions, served, "first_day", "last_day")
    counted = {"both": F.lit(True), "income": money.is_income(), "expense": money.is_expense()}
    daily = facts.groupBy("category_id", F.to_date("transaction_date").alias("_day")).agg(
        *[F.sum(money.amount_if(own)).alias(f"{kind}_amount") for kind, own in counted.items()],
        *[F.count(F.when(own, 1)).alias(f"{kind}_count") for kind, own in counted.items()])
    found = with_range_totals(wanted, daily, "category_id", [f"{k}_{v}" for v in ("amount", "count") for k in counted])

    def asked_for(value: str) -> Column:
        return F.coalesce(*[F.when(F.col("txn_type") == kind, F.col(f"{kind}_{value}")) for kind in counted])

    return found.groupBy("request_id", "category_id", "category_name", "category_type").agg(
        money.money_sum(asked_for("amount")).alias("total_amount"),
        F.sum(asked_for("count")).cast("bigint").alias("transaction_count"),
    )


CATEGORY_TOTALS_FOR_REQUESTS_SQL = """
WITH served AS (
  SELECT r.* FROM report_requests r
  WHERE r.report_kind = 'category_totals' AND r.user_id IN (SELECT user_id FROM ledger_users)
    AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL AND r.start_date <= r.end_date
    AND r.txn_type IN ('income', 'expense', 'both'))
SELECT s.request_id, c.category_id, c.name AS category_name, c.type AS category_type,
       CAST(COALESCE(SUM(t.amount), 0) AS DECIMAL(22,2)) AS total_amount,
       CAST(COUNT(t.transaction_id) AS BIGINT) AS transaction_count
FROM served s JOIN ledger_categories c ON c.user_id = s.user_id AND (s.txn_type = 'both' OR c.type = s.txn_type)
LEFT JOIN ledger_transactions t ON t.category_id = c.category_id
  AND (s.txn_type = 'both' OR t.type = s.txn_type)
  AND t.transaction_date >= CAST(s.start_date AS TIMESTAMP)
  AND t.transaction_date < CAST(s.end_date + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY s.request_id, c.category_id, c.name, c.type
"""


def _periods(served: DataFrame) -> DataFrame:
    """A row per request and period that meets its dates, cut to the days within them."""
    day, start, end = F.col("_from"), F.col("start_date"), F.col("end_date")
    weekly, monthly = F.col("granularity") == "weekly", F.col("granularity") == "monthly"
    begins = (F.when(weekly, F.sequence(week_sunday(start), end, F.expr("INTERVAL 7 DAYS")))
              .when(monthly, F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH")))
              .otherwise(F.sequence(start, end)))
    last = F.when(weekly, F.date_add(day, 6)).when(monthly, F.last_day(day)).otherwise(day)
    return served.withColumn("_from", F.explode(begins)).select(
        "request_id", "user_id", "granularity", F.greatest(day, start).alias("first_day"),
        F.least(last, end).alias("last_day"))


def balance_over_time_for_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Per served balance_over_time request, the gap-filled series at its granularity."""
    served = served_balances(requests, ledger).select("request_id", "user_id", "granularity", "start_date",
                                                      "end_date")
    facts = _date_envelope(ledger.transactions, served, "start_date", "end_date")
    daily = facts.groupBy("user_id", F.to_date("transaction_date").alias("_day")).agg(*money.flow_sums())
    flows = ["income", "expense", "net_balance"]
    found = with_range_totals(_periods(served), daily, "user_id", flows)
    return found.groupBy("request_id", "granularity", period_key(F.col("granularity"), F.col("first_day")).alias(
        "period_key")).agg(F.min("first_day").alias("period_start"), F.max("last_day").alias("period_end"),
                           *[money.money_sum(F.col(c)).alias(c) for c in flows])


def monthly_reports_for_requests(ledger: Ledger, requests: DataFrame, n: int = 10) -> DataFrame:
    """Per served monthly_report request, the four report sections stacked with a `section` label."""
    served = served_monthly_reports(requests, ledger).select(
        "request_id", "user_id", "report_year", "report_month")
    months = served.where(F.col("report_month").between(1, 12) & F.col("report_year").between(1, 9999)).select(
        F.make_date("report_year", "report_month", F.lit(1)).alias("_first"),
        F.last_day(F.make_date("report_year", "report_month", F.lit(1))).alias("_last"))
    t = _date_envelope(ledger.transactions, months, "_first", "_last")
    t = t.withColumn("report_year", F.year("transaction_date")).withColumn(
        "report_month", F.month("transaction_date"))
    per_user_month = t.groupBy("user_id", "report_year", "report_month").agg(*money.flow_sums("total_"))
    users = ledger.users.select("user_id", "username", "full_name")
    header = served.join(users, "user_id").join(per_user_month, ["user_id", "report_year", "report_month"], "left")
    header = header.select(
        "request_id", "user_id", "report_year", "report_month", "username", "full_name",
        F.coalesce(F.col("total_income"), money.zero_sum()).alias("total_income"),
        F.coalesce(F.col("total_expense"), money.zero_sum()).alias("total_expense"),
        F.coalesce(F.col("total_net_balance"), money.zero_sum()).alias("net_balance"),
    )
    per_category = t.groupBy("category_id", "type", "report_year", "report_month").agg(
        money.money_sum(F.col("amount")).alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
    cats = ledger.categories.select("user_id", "category_id", F.col("name").alias("category_name"),
                                    F.col("type").alias("type"))
    sections = [("header", header)]
    for kind in ("income", "expense"):
        rows = served.join(cats.where(F.col("type") == kind), "user_id").join(
            per_category.where(F.col("type") == kind).drop("type"),
            ["category_id", "report_year", "report_month"], "left")
        sections.append((f"{kind}_by_category", rows.select(
            "request_id", "user_id", "report_year", "report_month", "category_id", "category_name",
            F.coalesce(F.col("total_amount"), money.zero_sum()).alias("total_amount"),
            F.coalesce(F.col("transaction_count"), F.lit(0).cast("bigint")).alias("transaction_count"),
        )))
    # The largest transactions are picked once per requested user and month, whose set is broadcast when its
    # size allows, and only these few are given to the requests that ask for them.
    month = ["user_id", "report_year", "report_month"]
    picked = t.select("transaction_id", "category_id", "amount", "type", "transaction_date", "description",
                      *month).where(F.col("category_id").isNotNull()).join(
        small_side(served.select(*month).distinct()), month, "left_semi")
    lost = small_side(dangling_keys(picked.select("category_id"), [ledger.categories.select("category_id")]))
    order = Window.partitionBy(*month).orderBy(F.col("amount").desc_nulls_last(), F.col("transaction_id"))
    largest = picked.join(lost, "category_id", "left_anti").withColumn(
        "position", F.row_number().over(order)).where(F.col("position") <= n)
    names = ledger.categories.select("category_id", F.col("name").alias("category_name"))
    top = served.join(largest.join(names, "category_id"), month).select(
        "request_id", *month, "position", "transaction_id", "amount", "type", "transaction_date", "description",
        "category_name")
    sections.append(("top_transactions", top))
    out = None
    for label, df in sections:
        df = df.select(F.lit(label).alias("section"), *df.columns)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
