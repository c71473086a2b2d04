"""Past totals, statements, restored transactions and peers against SQL; merging against a plain loop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import history, peers
from ledgerline.plans import maintenance, views
from ledgerline.sources.ledger import load_ledger
from ledgerline.sources.store import VersionedStore
from oracle import assert_same, data_dir, duck
from test_new_rows import fold, rows

CASES = {
    "totals": (views.category_totals_history, history.CATEGORY_TOTALS_HISTORY_SQL),
    "statements": (views.account_statements, history.ACCOUNT_STATEMENTS_SQL),
    "restored": (maintenance.restore_transactions, history.RESTORE_TRANSACTIONS_SQL),
    "peers": (views.spending_vs_peers, peers.SPENDING_VS_PEERS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("case", CASES)
def test_results_equal_sql(spark, case, scale):
    job, sql = CASES[case]
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_statements_of_users_that_span_many_ranges(spark):
    ledger = load_ledger(spark, data_dir("sf0.01"))
    got = history.account_statements(ledger.transactions, ledger.users, rows_per_partition=200)
    assert_same(got, duck(data_dir("sf0.01")), history.ACCOUNT_STATEMENTS_SQL)


def test_nothing_is_undone_after_the_last_change(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    now = history.restore_transactions(ledger.transactions, ledger.audit, ledger.categories, dt.datetime(2030, 1, 1))
    assert now.count() == ledger.transactions.select("transaction_id").distinct().count()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_merging_equals_a_loop_and_merges_once(spark, scratch, scale):
    ledger = load_ledger(spark, data_dir(scale))
    first, owner = {}, {}
    for u in sorted(rows(ledger.users), key=lambda u: u["user_id"]):
        owner[u["user_id"]] = u["user_id"] if u["email"] is None else first.setdefault(fold(u["email"]), u["user_id"])
    named, category = {}, {}
    for c in sorted(rows(ledger.categories), key=lambda c: c["category_id"]):
        key = owner.get(c["user_id"], c["user_id"]), c["type"], fold(c["name"])
        category[c["category_id"]] = c["category_id"] if None in key else named.setdefault(key, c["category_id"])
    columns = ["transaction_id", "user_id", "category_id", "amount", "transaction_date", "description", "type"]
    want = sorted((str((t["transaction_id"], owner.get(t["user_id"], t["user_id"]), category.get(t["category_id"], t["category_id"]),
                        *[t[c] for c in columns[3:]])) for t in rows(ledger.transactions)))
    got = maintenance.merge_duplicates(spark, data_dir(scale), scratch)
    assert sorted(str(tuple(r)) for r in got.collect()) == want
    published = VersionedStore(spark, scratch).latest()
    assert published.read("users").count() == len(set(owner.values()))
    kept = published.read("categories")
    assert kept.count() == len(set(category.values())) and kept.where("parent_category_id = category_id").isEmpty()
    moved = sum(owner.get(t["user_id"], t["user_id"]) != t["user_id"] or category.get(t["category_id"], t["category_id"])
                != t["category_id"] for t in rows(ledger.transactions))
    assert published.read("audit_log").count() == ledger.audit.count() + moved
    assert published.read("merged_users").where(F.col("id") <= F.col("kept")).isEmpty()
