"""Plan shape: filters reach the scan, per-user cuts run before the shuffle, no Python in the plans."""

from ledgerline.operators import changes, reports, summaries, timeseries
from ledgerline.sources.ledger import load_ledger
from oracle import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_parquet(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    plan = _plan(reports.report_header(ledger, 2026, 6))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan


def test_top_transactions_limit_before_shuffle(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    df = reports.report_top_transactions(ledger, 2026, 6)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stored_copies_cut_to_one_per_id_before_shuffle(spark):
    ledger = load_ledger(spark, data_dir("odd"))
    lines = _plan(changes.reduce_stored(ledger.transactions)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_no_python_in_plans(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    for df in (summaries.monthly_summary(ledger), summaries.top_expense_categories(ledger),
               timeseries.balance_weekly(ledger, "2025-12-20", "2026-02-10"),
               reports.category_totals(ledger, "2026-01-01", "2026-03-31")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    plan = _plan(summaries.user_balances(ledger))
    scan = [line for line in plan.splitlines() if "ledger_transactions" in line][0]
    assert "description" not in scan and "created_at" not in scan
