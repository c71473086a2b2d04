"""Every job returns exactly its documented columns, in order and with their types."""

import pytest

from ledgerline.__main__ import available_jobs
from oracle import data_dir

# Job name -> (column, Spark type) of its result.
SCHEMAS = {
    "monthly_summary": [
        ("user_id", "bigint"), ("username", "string"), ("year", "int"), ("month", "int"),
        ("total_income", "decimal(22,2)"), ("total_expense", "decimal(22,2)"), ("net_balance", "decimal(22,2)"),
        ("income_categories_count", "bigint"), ("expense_categories_count", "bigint"),
    ],
    "monthly_category_summary": [
        ("user_id", "bigint"), ("username", "string"), ("category_id", "bigint"), ("category_name", "string"),
        ("category_type", "string"), ("year", "int"), ("month", "int"), ("total_amount", "decimal(22,2)"),
        ("transaction_count", "bigint"),
    ],
    "monthly_category_summary_compat": [
        ("user_id", "bigint"), ("username", "string"), ("category_id", "bigint"), ("category_name", "string"),
        ("category_type", "string"), ("year", "int"), ("month", "int"), ("total_amount", "decimal(22,2)"),
        ("transaction_count", "bigint"),
    ],
    "user_balances": [
        ("user_id", "bigint"), ("username", "string"), ("full_name", "string"),
        ("current_balance", "decimal(22,2)"), ("lifetime_income", "decimal(22,2)"),
        ("lifetime_expense", "decimal(22,2)"),
    ],
    "top_expense_categories": [
        ("user_id", "bigint"), ("username", "string"), ("category_id", "bigint"), ("category_name", "string"),
        ("total_amount", "decimal(22,2)"), ("category_rank", "int"),
    ],
    "top_income_categories": [
        ("user_id", "bigint"), ("username", "string"), ("category_id", "bigint"), ("category_name", "string"),
        ("total_amount", "decimal(22,2)"), ("category_rank", "int"),
    ],
    "category_hierarchy": [
        ("parent_category_id", "bigint"), ("parent_category_name", "string"), ("parent_category_type", "string"),
        ("child_category_id", "bigint"), ("child_category_name", "string"), ("user_id", "bigint"),
        ("username", "string"),
    ],
    "list_users": [
        ("user_id", "bigint"), ("username", "string"), ("email", "string"), ("full_name", "string"),
        ("registration_date", "timestamp_ntz"), ("last_login", "timestamp_ntz"), ("is_active", "boolean"),
    ],
    "user_categories": [
        ("category_id", "bigint"), ("user_id", "bigint"), ("name", "string"), ("description", "string"),
        ("type", "string"), ("parent_category_id", "bigint"), ("created_at", "timestamp_ntz"),
        ("is_active", "boolean"),
    ],
    "user_transactions": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("transaction_date", "timestamp_ntz"), ("description", "string"),
        ("type", "string"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ],
    "table_counts": [
        ("table_name", "string"), ("record_count", "bigint"),
    ],
    "recent_audit": [
        ("audit_id", "bigint"), ("transaction_id", "bigint"), ("user_id", "bigint"), ("action_type", "string"),
        ("old_amount", "decimal(12,2)"), ("new_amount", "decimal(12,2)"), ("old_category_id", "bigint"),
        ("new_category_id", "bigint"), ("action_timestamp", "timestamp_ntz"), ("changed_by", "string"),
    ],
    "report_header": [
        ("user_id", "bigint"), ("username", "string"), ("full_name", "string"), ("report_year", "int"),
        ("report_month", "int"), ("total_income", "decimal(22,2)"), ("total_expense", "decimal(22,2)"),
        ("net_balance", "decimal(22,2)"),
    ],
    "report_income_by_category": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "report_income_by_category_compat": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "report_expense_by_category": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "report_expense_by_category_compat": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "report_top_transactions": [
        ("user_id", "bigint"), ("position", "int"), ("transaction_id", "bigint"), ("amount", "decimal(12,2)"),
        ("type", "string"), ("transaction_date", "timestamp_ntz"), ("description", "string"),
        ("category_name", "string"),
    ],
    "monthly_report": [
        ("section", "string"), ("user_id", "bigint"), ("username", "string"), ("full_name", "string"),
        ("report_year", "int"), ("report_month", "int"), ("total_income", "decimal(22,2)"),
        ("total_expense", "decimal(22,2)"), ("net_balance", "decimal(22,2)"), ("category_id", "bigint"),
        ("category_name", "string"), ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
        ("position", "int"), ("transaction_id", "bigint"), ("amount", "decimal(12,2)"), ("type", "string"),
        ("transaction_date", "timestamp_ntz"), ("description", "string"),
    ],
    "category_totals": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"), ("category_type", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "category_totals_compat": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"), ("category_type", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "category_totals_by_type": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"), ("category_type", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "category_totals_by_type_compat": [
        ("user_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"), ("category_type", "string"),
        ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "balance_daily": [
        ("user_id", "bigint"), ("period", "date"), ("income", "decimal(22,2)"), ("expense", "decimal(22,2)"),
        ("net_balance", "decimal(22,2)"),
    ],
    "balance_daily_compat": [
        ("period", "date"), ("income", "decimal(22,2)"), ("expense", "decimal(22,2)"),
        ("net_balance", "decimal(22,2)"),
    ],
    "balance_weekly": [
        ("user_id", "bigint"), ("period", "int"), ("week_start", "date"), ("week_end", "date"),
        ("income", "decimal(22,2)"), ("expense", "decimal(22,2)"), ("net_balance", "decimal(22,2)"),
    ],
    "balance_weekly_compat": [
        ("period", "int"), ("week_start", "date"), ("week_end", "date"), ("income", "decimal(22,2)"),
        ("expense", "decimal(22,2)"), ("net_balance", "decimal(22,2)"),
    ],
    "balance_monthly": [
        ("user_id", "bigint"), ("period", "int"), ("month_start", "date"), ("month_end", "date"),
        ("income", "decimal(22,2)"), ("expense", "decimal(22,2)"), ("net_balance", "decimal(22,2)"),
    ],
    "balance_monthly_compat": [
        ("period", "int"), ("month_start", "date"), ("month_end", "date"), ("income", "decimal(22,2)"),
        ("expense", "decimal(22,2)"), ("net_balance", "decimal(22,2)"),
    ],
    "require_user": [
        ("request_id", "bigint"), ("user_id", "bigint"), ("message", "string"),
    ],
    "check_request": [
        ("request_id", "bigint"), ("report_kind", "string"), ("reason", "string"),
    ],
    "monthly_reports_for_requests": [
        ("section", "string"), ("request_id", "bigint"), ("user_id", "bigint"), ("report_year", "int"),
        ("report_month", "int"), ("username", "string"), ("full_name", "string"),
        ("total_income", "decimal(22,2)"), ("total_expense", "decimal(22,2)"), ("net_balance", "decimal(22,2)"),
        ("category_id", "bigint"), ("category_name", "string"), ("total_amount", "decimal(22,2)"),
        ("transaction_count", "bigint"), ("position", "int"), ("transaction_id", "bigint"),
        ("amount", "decimal(12,2)"), ("type", "string"), ("transaction_date", "timestamp_ntz"),
        ("description", "string"),
    ],
    "category_totals_for_requests": [
        ("request_id", "bigint"), ("category_id", "bigint"), ("category_name", "string"),
        ("category_type", "string"), ("total_amount", "decimal(22,2)"), ("transaction_count", "bigint"),
    ],
    "balance_over_time_for_requests": [
        ("request_id", "bigint"), ("granularity", "string"), ("period_key", "int"), ("period_start", "date"),
        ("period_end", "date"), ("income", "decimal(22,2)"), ("expense", "decimal(22,2)"),
        ("net_balance", "decimal(22,2)"),
    ],
    "check_required": [
        ("table_name", "string"), ("row_id", "bigint"), ("column_name", "string"), ("rule", "string"),
    ],
    "check_lengths": [
        ("table_name", "string"), ("row_id", "bigint"), ("column_name", "string"), ("rule", "string"),
        ("length", "int"),
    ],
    "check_landing_types": [
        ("line_id", "bigint"), ("column_name", "string"), ("rule", "string"),
    ],
    "check_enums": [
        ("table_name", "string"), ("row_id", "bigint"), ("rule", "string"), ("value", "string"),
    ],
    "check_primary_keys": [
        ("table_name", "string"), ("row_id", "bigint"), ("rule", "string"), ("occurrences", "bigint"),
    ],
    "check_unique": [
        ("table_name", "string"), ("row_id", "bigint"), ("column_name", "string"), ("rule", "string"),
    ],
    "check_email": [
        ("table_name", "string"), ("row_id", "bigint"), ("rule", "string"), ("email", "string"),
    ],
    "check_positive_amount": [
        ("table_name", "string"), ("row_id", "bigint"), ("rule", "string"), ("amount", "decimal(12,2)"),
    ],
    "check_foreign_keys": [
        ("table_name", "string"), ("row_id", "bigint"), ("column_name", "string"), ("rule", "string"),
        ("value", "bigint"),
    ],
    "check_self_parent": [
        ("table_name", "string"), ("row_id", "bigint"), ("rule", "string"), ("message", "string"),
    ],
    "check_category_type": [
        ("table_name", "string"), ("row_id", "bigint"), ("rule", "string"), ("message", "string"),
        ("transaction_type", "string"), ("category_type", "string"),
    ],
    "quarantine_transactions": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("status", "string"), ("reasons", "array<string>"),
    ],
    "cross_user_transactions": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("category_user_id", "bigint"),
    ],
    "admit_feed_inserts": [
        ("seq", "bigint"), ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("status", "string"), ("reasons", "array<string>"),
    ],
    "audit_drift": [
        ("transaction_id", "bigint"), ("amount", "decimal(12,2)"), ("category_id", "bigint"), ("issue", "string"),
        ("audit_amount", "decimal(12,2)"), ("audit_category_id", "bigint"),
    ],
    "cascade_audit": [
        ("audit_id", "bigint"), ("transaction_id", "bigint"), ("user_id", "bigint"), ("action_type", "string"),
        ("old_amount", "decimal(12,2)"), ("new_amount", "decimal(12,2)"), ("old_category_id", "bigint"),
        ("new_category_id", "bigint"), ("action_timestamp", "timestamp_ntz"), ("changed_by", "string"),
    ],
    "purge_inactive_categories": [
        ("category_id", "bigint"), ("user_id", "bigint"), ("status", "string"), ("blocked_by", "array<string>"),
    ],
    "purge_inactive_users": [
        ("user_id", "bigint"), ("username", "string"), ("status", "string"), ("blocked_by", "array<string>"),
    ],
    "category_paths": [
        ("category_id", "bigint"), ("top_category_id", "bigint"), ("depth", "int"), ("path", "array<bigint>"),
        ("end_reason", "string"),
    ],
    "category_cycles": [
        ("category_id", "bigint"), ("cycle_id", "bigint"), ("cycle_length", "int"),
    ],
    "category_rollup_totals": [
        ("category_id", "bigint"), ("own_total", "decimal(22,2)"), ("subtree_total", "decimal(22,2)"),
        ("subtree_count", "bigint"),
    ],
    "publish_ledger": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("transaction_date", "timestamp_ntz"), ("description", "string"),
        ("type", "string"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"), ("txn_month", "int"),
    ],
    "ingest_landing_transactions": [
        ("line_id", "bigint"), ("status", "string"), ("reasons", "array<string>"), ("transaction_id", "bigint"),
        ("amount", "decimal(12,2)"), ("transaction_date", "timestamp_ntz"), ("type", "string"),
    ],
    "update_transactions": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("transaction_date", "timestamp_ntz"), ("description", "string"),
        ("type", "string"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ],
    "delete_transactions": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("transaction_date", "timestamp_ntz"), ("description", "string"),
        ("type", "string"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ],
    "apply_change_feed": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("transaction_date", "timestamp_ntz"), ("description", "string"),
        ("type", "string"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ],
    "change_feed_audit_rows": [
        ("seq", "bigint"), ("transaction_id", "bigint"), ("user_id", "bigint"), ("action_type", "string"),
        ("old_amount", "decimal(12,2)"), ("new_amount", "decimal(12,2)"), ("old_category_id", "bigint"),
        ("new_category_id", "bigint"), ("action_timestamp", "timestamp_ntz"), ("changed_by", "string"),
    ],
    "stream_change_feed": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"),
        ("amount", "decimal(12,2)"), ("transaction_date", "timestamp_ntz"), ("description", "string"),
        ("type", "string"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ],
    "stream_admit_landing": [
        ("line_id", "bigint"), ("received_at", "timestamp_ntz"), ("status", "string"),
        ("reasons", "array<string>"),
    ],
    "insert_users": [
        ("line_id", "bigint"), ("status", "string"), ("reasons", "array<string>"), ("user_id", "bigint"),
        ("registration_date", "timestamp_ntz"), ("is_active", "boolean"),
    ],
    "insert_categories": [
        ("line_id", "bigint"), ("status", "string"), ("reasons", "array<string>"), ("category_id", "bigint"),
        ("parent_category_id", "bigint"), ("type", "string"), ("is_active", "boolean"),
    ],
    "update_categories": [
        ("line_id", "bigint"), ("category_id", "bigint"), ("status", "string"), ("reasons", "array<string>"),
    ],
    "migrate_ledger": [
        ("table_name", "string"), ("row_id", "bigint"), ("status", "string"), ("reasons", "array<string>"),
    ],
    "merge_duplicates": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"), ("amount", "decimal(12,2)"),
        ("transaction_date", "timestamp_ntz"), ("description", "string"), ("type", "string"),
    ],
    "restore_transactions": [
        ("transaction_id", "bigint"), ("user_id", "bigint"), ("category_id", "bigint"), ("amount", "decimal(12,2)"),
        ("transaction_date", "timestamp_ntz"), ("description", "string"), ("type", "string"),
    ],
    "category_totals_history": [
        ("category_id", "bigint"), ("year", "int"), ("month", "int"), ("change", "decimal(22,2)"),
        ("closing_total", "decimal(22,2)"),
    ],
    "account_statements": [
        ("user_id", "bigint"), ("transaction_id", "bigint"), ("transaction_date", "timestamp_ntz"),
        ("signed_amount", "decimal(12,2)"), ("balance_after", "decimal(22,2)"),
    ],
    "spending_vs_peers": [
        ("category_id", "bigint"), ("year", "int"), ("month", "int"), ("total_amount", "decimal(22,2)"),
        ("peer_count", "bigint"), ("median_amount", "double"), ("share_below", "double"),
    ],
}
for same_as_summary in ("refresh_ledger", "stream_monthly_summary"):
    SCHEMAS[same_as_summary] = SCHEMAS["monthly_summary"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_result_schema(spark, name, scale):
    df = available_jobs()[name](spark, data_dir(scale))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == SCHEMAS[name]
    df.write.format("noop").mode("overwrite").save()


def test_every_job_has_a_schema():
    assert set(available_jobs()) == set(SCHEMAS)
