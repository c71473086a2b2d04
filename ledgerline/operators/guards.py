"""Guards that report procedures run before they compute: user existence and request checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date

USER_MISSING = "User does not exist"
BAD_RANGE = "Start date must be before end date"
TXN_TYPE_OPTIONS = ("income", "expense", "both")
GRANULARITIES = ("daily", "weekly", "monthly")


def require_user(users: DataFrame, user_id: int) -> None:
    """Raise ValueError('User does not exist') unless `user_id` is a stored user."""
    if user_id is None or users.where(F.col("user_id") == F.lit(user_id)).isEmpty():
        raise ValueError(USER_MISSING)


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Both dates set and start <= end (equal dates pass); returns them as dates."""
    if start is None or end is None:
        raise ValueError("missing date")
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(BAD_RANGE)
    return start, end


def check_txn_type(txn_type: str) -> str:
    if txn_type not in TXN_TYPE_OPTIONS:
        raise ValueError("invalid type")
    return txn_type


def check_granularity(granularity: str | None) -> str:
    """NULL means monthly."""
    if granularity is None:
        return "monthly"
    if granularity not in GRANULARITIES:
        raise ValueError("invalid granularity")
    return granularity


def unknown_user_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose user_id names no stored user."""
    return requests.join(users.select("user_id"), "user_id", "left_anti").select(
        "request_id", "user_id", F.lit(USER_MISSING).alias("message")
    )


REQUIRE_USER_SQL = """
SELECT r.request_id, r.user_id, 'User does not exist' AS message
FROM report_requests r WHERE r.user_id NOT IN (SELECT user_id FROM ledger_users WHERE user_id IS NOT NULL)
"""


def request_failures(requests: DataFrame) -> DataFrame:
    """One row per (request, reason) for parameters the report procedures would refuse.

    User existence is checked by unknown_user_requests, not here.
    """
    kind = F.col("report_kind")
    ranged = kind.isin("category_totals", "balance_over_time")
    start, end = F.col("start_date"), F.col("end_date")
    reasons = F.array(
        F.when(ranged & (start.isNull() | end.isNull()), F.lit("missing date")),
        F.when(ranged & (start > end), F.lit(BAD_RANGE)),
        F.when((kind == "category_totals")
               & (F.col("txn_type").isNull() | ~F.col("txn_type").isin(*TXN_TYPE_OPTIONS)), F.lit("invalid type")),
        F.when((kind == "balance_over_time") & F.col("granularity").isNotNull()
               & ~F.col("granularity").isin(*GRANULARITIES), F.lit("invalid granularity")),
        F.when((kind == "monthly_report") & (F.col("report_year").isNull() | F.col("report_month").isNull()),
               F.lit("missing month")),
    )
    return requests.select("request_id", "report_kind", F.explode(F.array_compact(reasons)).alias("reason"))


CHECK_REQUEST_SQL = """
SELECT request_id, report_kind, 'missing date' AS reason FROM report_requests
 WHERE report_kind IN ('category_totals', 'balance_over_time') AND (start_date IS NULL OR end_date IS NULL)
UNION ALL
SELECT request_id, report_kind, 'Start date must be before end date' FROM report_requests
 WHERE report_kind IN ('category_totals', 'balance_over_time') AND start_date > end_date
UNION ALL
SELECT request_id, report_kind, 'invalid type' FROM report_requests
 WHERE report_kind = 'category_totals' AND (txn_type IS NULL OR txn_type NOT IN ('income', 'expense', 'both'))
UNION ALL
SELECT request_id, report_kind, 'invalid granularity' FROM report_requests
 WHERE report_kind = 'balance_over_time' AND granularity IS NOT NULL
   AND granularity NOT IN ('daily', 'weekly', 'monthly')
UNION ALL
SELECT request_id, report_kind, 'missing month' FROM report_requests
 WHERE report_kind = 'monthly_report' AND (report_year IS NULL OR report_month IS NULL)
"""
