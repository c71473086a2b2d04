"""Every query whose result SQL can state returns the same rows as that SQL run by DuckDB.

Run on the smallest data set and on the copy with NULLs, repeated rows and repeated keys.
"""

import pytest

from ledgerline.operators import changes, guards, listings, quality, reports, requests, timeseries
from ledgerline.plans import ledger_jobs, quality as quality_jobs, reports as report_jobs
from ledgerline.plans import requests as request_jobs, views
from oracle import assert_same, data_dir, duck

CASES = [
    (views.list_users, listings.LIST_USERS_SQL),
    (views.user_categories, listings.USER_CATEGORIES_SQL),
    (views.user_transactions, listings.USER_TRANSACTIONS_SQL),
    (views.table_counts, listings.TABLE_COUNTS_SQL),
    (views.recent_audit, listings.RECENT_AUDIT_SQL),
    (report_jobs.report_header, reports.REPORT_HEADER_SQL),
    (report_jobs.report_top_transactions, reports.REPORT_TOP_TRANSACTIONS_SQL),
    (report_jobs.balance_daily, timeseries.BALANCE_DAILY_SQL),
    (report_jobs.balance_daily_compat, timeseries.BALANCE_DAILY_COMPAT_SQL),
    (report_jobs.balance_weekly, timeseries.BALANCE_WEEKLY_SQL),
    (report_jobs.balance_weekly_compat, timeseries.BALANCE_WEEKLY_COMPAT_SQL),
    (report_jobs.balance_monthly, timeseries.BALANCE_MONTHLY_SQL),
    (report_jobs.balance_monthly_compat, timeseries.BALANCE_MONTHLY_COMPAT_SQL),
    (quality_jobs.require_user, guards.REQUIRE_USER_SQL),
    (quality_jobs.check_request, guards.CHECK_REQUEST_SQL),
    (request_jobs.category_totals_for_requests, requests.CATEGORY_TOTALS_FOR_REQUESTS_SQL),
    (quality_jobs.check_required, quality.CHECK_REQUIRED_SQL),
    (quality_jobs.check_lengths, quality.CHECK_LENGTHS_SQL),
    (quality_jobs.check_enums, quality.CHECK_ENUMS_SQL),
    (quality_jobs.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (quality_jobs.check_email, quality.CHECK_EMAIL_SQL),
    (quality_jobs.check_positive_amount, quality.CHECK_POSITIVE_AMOUNT_SQL),
    (quality_jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality_jobs.check_self_parent, quality.CHECK_SELF_PARENT_SQL),
    (quality_jobs.check_category_type, quality.CHECK_CATEGORY_TYPE_SQL),
    (quality_jobs.cross_user_transactions, quality.CROSS_USER_TRANSACTIONS_SQL),
    (ledger_jobs.audit_drift, changes.AUDIT_DRIFT_SQL),
    (ledger_jobs.cascade_audit, changes.CASCADE_AUDIT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_equals_reference_sql(spark, tables, job, sql):
    path, con = tables
    assert_same(job(spark, path), con, sql)
