"""Golden results on a small hand-made ledger, covering the known traps of each report."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators import quality, reports, summaries, timeseries
from ledgerline.sources.ledger import ledger_from_rows

T0 = dt.datetime(2024, 1, 1)


def _ledger(spark, users=None, categories=None, transactions=None):
    # Made-up accounts, categories and transactions for the test.
    base_users = [
        (1, "owner", "owner@example.com", "Owner One", T0, None, True),
        (2, "idle", "idle@example.com", "Idle Two", T0, None, False),
        (3, "empty", "empty@example.com", "Empty Three", T0, None, True),
    ]
    base_categories = [
        (1, 1, "Wages", None, "income", None, T0, True),
        (2, 1, "Tips", None, "income", 1, T0, True),
        (3, 1, "Home", None, "expense", None, T0, True),
        (4, 1, "Power", None, "expense", 3, T0, True),
        (5, 1, "Solar", None, "expense", 4, T0, True),
        (6, 1, "Meals", None, "expense", None, T0, True),
        (7, 1, "Pets", None, "expense", None, T0, True),
        (8, 2, "Home", None, "expense", None, T0, True),
        (9, 2, "Meals", None, "expense", None, T0, True),
    ]

    def txn(tid, cat, amount, when, kind, user=1):
        return (tid, user, cat, D(amount), when, None, kind, when, when)

    base_transactions = [
        txn(1, 1, "1000.00", dt.datetime(2024, 12, 30, 9), "income"),
        txn(2, 3, "400.00", dt.datetime(2025, 1, 2), "expense"),
        txn(3, 4, "100.00", dt.datetime(2025, 1, 4, 12), "expense"),
        txn(4, 5, "50.00", dt.datetime(2025, 1, 5, 8), "expense"),
        txn(5, 6, "50.00", dt.datetime(2025, 1, 10), "expense"),
        txn(6, 1, "200.00", dt.datetime(2025, 1, 10, 18, 30), "income"),
    ]
    return ledger_from_rows(
        spark,
        users=base_users + (users or []),
        categories=base_categories + (categories or []),
        transactions=base_transactions + (transactions or []),
    )


@pytest.fixture(scope="module")
def edge(spark):
    return _ledger(spark)


def test_monthly_summary_keeps_idle_users(edge):
    rows = {(r.user_id, r.year, r.month): r for r in summaries.monthly_summary(edge).collect()}
    assert len(rows) == 4
    assert (rows[(1, 2024, 12)].total_income, rows[(1, 2024, 12)].total_expense) == (D("1000"), D("0"))
    jan = rows[(1, 2025, 1)]
    assert (jan.total_income, jan.total_expense, jan.net_balance) == (D("200"), D("600"), D("-400"))
    assert (jan.income_categories_count, jan.expense_categories_count) == (1, 4)
    for user in (2, 3):
        idle = rows[(user, None, None)]
        assert (idle.total_income, idle.total_expense, idle.net_balance) == (D("0"), D("0"), None)
        assert (idle.income_categories_count, idle.expense_categories_count) == (0, 0)


@pytest.mark.parametrize("compat,unused", [(False, 0), (True, 1)])
def test_monthly_category_summary_unused(edge, compat, unused):
    rows = summaries.monthly_category_summary(edge, compat).collect()
    assert len(rows) == 10
    for r in rows:
        if r.category_id in (2, 7, 8, 9):
            assert (r.year, r.total_amount, r.transaction_count) == (None, None, unused)


def test_user_balances(edge):
    rows = {r.user_id: r for r in summaries.user_balances(edge).collect()}
    assert (rows[1].current_balance, rows[1].lifetime_income, rows[1].lifetime_expense) == (D("600"), D("1200"), D("600"))
    for user in (2, 3):
        assert (rows[user].current_balance, rows[user].lifetime_income, rows[user].lifetime_expense) == (D("0"), None, None)


def test_top_categories_ties_and_nulls(edge):
    expense = {r.category_id: (r.category_rank, r.total_amount) for r in summaries.top_expense_categories(edge).collect()}
    assert expense == {3: (1, D("400")), 4: (2, D("100")), 5: (3, D("50")), 6: (3, D("50")), 8: (1, None), 9: (1, None)}
    income = {r.category_id: (r.category_rank, r.total_amount) for r in summaries.top_income_categories(edge).collect()}
    assert income == {1: (1, D("1200")), 2: (2, None)}


def test_category_hierarchy_one_level(edge):
    rows = {r.child_category_id: r for r in summaries.category_hierarchy(edge).collect()}
    assert len(rows) == 9
    assert sum(1 for r in rows.values() if r.parent_category_id is not None) == 3
    assert (rows[5].parent_category_id, rows[5].parent_category_name) == (4, "Power")


@pytest.mark.parametrize("compat,unused", [(False, 0), (True, 1)])
def test_income_by_category(edge, compat, unused):
    rows = {r.category_name: r for r in reports.report_income_by_category(edge, 2025, 1, 1, compat).collect()}
    assert (rows["Wages"].total_amount, rows["Wages"].transaction_count) == (D("200"), 1)
    assert (rows["Tips"].total_amount, rows["Tips"].transaction_count) == (D("0"), unused)


def test_top_transactions_break_ties_by_id(edge):
    rows = reports.report_top_transactions(edge, 2025, 1, n=4, user_id=1).orderBy("position").collect()
    assert [r.transaction_id for r in rows] == [2, 6, 3, 4]


def test_month_thirteen_reports_zeros(edge):
    rows = reports.report_header(edge, 2025, 13).collect()
    assert len(rows) == 3 and all(r.total_income == 0 and r.net_balance == 0 for r in rows)


@pytest.mark.parametrize("compat,amount,count", [(False, D("200"), 1), (True, D("0"), 0)])
def test_range_end_day(edge, compat, amount, count):
    rows = {r.category_name: r for r in reports.category_totals_by_type(
        edge, "2025-01-01", "2025-01-10", "income", user_id=1, compat=compat).collect()}
    assert (rows["Wages"].total_amount, rows["Wages"].transaction_count) == (amount, count)
    assert (rows["Tips"].total_amount, rows["Tips"].transaction_count) == (D("0"), 0)


def test_daily_series(edge):
    rows = timeseries.balance_daily(edge, "2025-01-01", "2025-01-10", user_id=1).collect()
    assert len(rows) == 10
    assert sum(1 for r in rows if r.income or r.expense) == 4


@pytest.mark.parametrize("compat,first,second", [
    (False, (D("0"), D("500")), (D("200"), D("100"))),
    (True, (D("4000"), D("2000")), (D("1200"), D("600"))),
])
def test_weekly_series(edge, compat, first, second):
    rows = {r.period: r for r in timeseries.balance_weekly(edge, "2025-01-01", "2025-01-10", 1, compat).collect()}
    assert set(rows) == {202452, 202501}
    assert (rows[202452].week_start, rows[202452].week_end) == (dt.date(2025, 1, 1), dt.date(2025, 1, 4))
    assert (rows[202452].income, rows[202452].expense) == first
    assert (rows[202501].income, rows[202501].expense) == second


@pytest.mark.parametrize("compat,income,expense", [(False, D("200"), D("600")), (True, D("2000"), D("6000"))])
def test_monthly_series(edge, compat, income, expense):
    (row,) = timeseries.balance_monthly(edge, "2025-01-01", "2025-01-10", 1, compat).collect()
    assert (row.period, row.income, row.expense) == (202501, income, expense)


def test_weekly_equals_daily_summed(edge):
    daily = timeseries.balance_daily(edge, "2024-12-01", "2025-02-10").collect()
    weekly = timeseries.balance_weekly(edge, "2024-12-01", "2025-02-10").collect()
    assert sum(r.net_balance for r in daily) == sum(r.net_balance for r in weekly)


def test_date_spine_cap(spark):
    assert timeseries.date_spine(spark, "2022-01-01", "2025-01-10").count() == 1106
    capped = timeseries.date_spine(spark, "2022-01-01", "2025-01-10", compat=True).collect()
    assert len(capped) == 1000 and capped[-1].period == dt.date(2024, 9, 26)


def test_guards(edge):
    with pytest.raises(ValueError, match="User does not exist"):
        timeseries.balance_daily(edge, "2025-01-01", "2025-01-10", user_id=42)
    with pytest.raises(ValueError, match="Start date must be before end date"):
        timeseries.balance_over_time(edge, "daily", "2025-01-10", "2025-01-01")
    with pytest.raises(ValueError, match="invalid granularity"):
        timeseries.balance_over_time(edge, "hourly", "2025-01-01", "2025-01-10")
    assert timeseries.balance_over_time(edge, None, "2025-01-01", "2025-01-01", 1).count() == 1


def _rule_rows(check, ledger):
    return {(r.table_name, r.row_id) for r in check(ledger).collect()}


def test_clean_edge_ledger_breaks_no_rule(edge):
    for check in (quality.check_required, quality.check_lengths, quality.check_enums, quality.check_primary_keys,
                  quality.check_unique, quality.check_email, quality.check_positive_amount,
                  quality.check_foreign_keys, quality.check_self_parent, quality.check_category_type):
        assert check(edge).count() == 0, check.__name__


def test_planted_violations(spark):
    # Made-up rows that each break one rule, for the test.
    t = dt.datetime(2025, 1, 3)
    bad = _ledger(
        spark,
        users=[(4, "u" * 51, "a.b@c", None, T0, None, True), (5, "OWNÉR", "x@y.z", "Five", T0, None, True)],
        categories=[(10, 1, "HOME", None, "expense", None, T0, True), (11, 1, "Home", None, "income", None, T0, True),
                    (12, 1, "Trips", None, "transfer", 12, T0, True)],
        transactions=[(1, 1, 1, D("5.00"), t, None, "income", t, t), (20, 1, 99, D("0.00"), t, None, "expense", t, t),
                      (21, 1, 3, D("5.00"), t, None, "income", t, t)],
    )
    assert ("users", 4) in _rule_rows(quality.check_required, bad)
    assert ("users", 4) in _rule_rows(quality.check_lengths, bad)
    assert _rule_rows(quality.check_enums, bad) == {("categories", 12)}
    assert _rule_rows(quality.check_primary_keys, bad) == {("transactions", 1)}
    assert _rule_rows(quality.check_unique, bad) == {("categories", 3), ("categories", 10), ("users", 1), ("users", 5)}
    assert _rule_rows(quality.check_email, bad) == {("users", 4)}
    assert _rule_rows(quality.check_positive_amount, bad) == {("transactions", 20)}
    assert _rule_rows(quality.check_foreign_keys, bad) == {("transactions", 20)}
    assert _rule_rows(quality.check_self_parent, bad) == {("categories", 12)}
    assert _rule_rows(quality.check_category_type, bad) == {("transactions", 21)}
