"""Serving the request table in one job equals serving each request alone."""

from pyspark.sql import functions as F

from ledgerline.operators import guards, reports, requests, timeseries
from ledgerline.sources.ledger import load_ledger, read_table
from oracle import data_dir


def test_balance_requests_equal_single_requests(spark):
    path = data_dir("sf0.01")
    ledger = load_ledger(spark, path)
    reqs = read_table(spark, path, "report_requests")
    served = requests.balance_over_time_for_requests(ledger, reqs)
    got = {}
    for r in served.collect():
        got.setdefault(r.request_id, []).append(r)
    users = {r.user_id for r in ledger.users.collect()}
    checked = 0
    for q in reqs.where(F.col("report_kind") == "balance_over_time").collect():
        try:
            if q.user_id not in users:
                raise ValueError(guards.USER_MISSING)
            series = timeseries.balance_over_time(ledger, q.granularity, q.start_date, q.end_date, q.user_id)
        except ValueError:
            assert q.request_id not in got
            continue
        want = series.collect()
        rows = sorted(got[q.request_id], key=lambda r: r.period_start)
        assert len(rows) == len(want)
        for a, b in zip(rows, sorted(want, key=lambda r: r[1] if q.granularity != "daily" and q.granularity else r[0])):
            assert (a.income, a.expense, a.net_balance) == (b.income, b.expense, b.net_balance)
        checked += 1
    assert checked > 0


def test_monthly_report_requests_equal_single_reports(spark):
    path = data_dir("sf0.001")
    ledger = load_ledger(spark, path)
    reqs = read_table(spark, path, "report_requests")
    served = requests.monthly_reports_for_requests(ledger, reqs).cache()
    users = {r.user_id for r in ledger.users.collect()}
    for q in reqs.where(F.col("report_kind") == "monthly_report").collect():
        mine = served.where(F.col("request_id") == q.request_id)
        if q.user_id not in users or q.report_year is None or q.report_month is None:
            assert mine.count() == 0
            continue
        single = reports.monthly_report(ledger, q.report_year, q.report_month, q.user_id)
        for section in ("header", "income_by_category", "expense_by_category", "top_transactions"):
            a = mine.where(F.col("section") == section)
            b = single.where(F.col("section") == section)
            # Served rows carry the month that was asked for in every section.
            same = [c for c in b.columns if c not in ("report_year", "report_month")]
            assert sorted(map(str, a.select(*same).collect())) == sorted(map(str, b.select(*same).collect())), section
