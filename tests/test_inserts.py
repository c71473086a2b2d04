"""Bulk insertion: defaults for omitted columns, generated ids, admission and INSERT audit rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import inserts
from ledgerline.operators.quality import Rejected
from ledgerline.sources.ledger import ledger_from_rows, load_ledger, read_table
from oracle import data_dir

T0 = dt.datetime(2025, 1, 1)
NOW = dt.datetime(2025, 2, 1, 12, 0, 0)


@pytest.fixture()
def ledger(spark):
    # A made-up account with two categories and one transaction, for the test.
    return ledger_from_rows(
        spark,
        users=[(1, "owner", "owner@example.com", "Owner", T0, None, True)],
        categories=[(1, 1, "Wages", None, "income", None, T0, True), (3, 1, "Home", None, "expense", None, T0, True)],
        transactions=[(5, 1, 1, D("10.00"), T0, None, "income", T0, T0)],
        audit=[(9, 5, 1, "INSERT", None, D("10.00"), None, 1, T0, "system")],
    )


def _batch(spark, rows):
    return spark.createDataFrame(rows, "line long, user_id long, category_id long, amount decimal(12,2), type string")


def test_insert_fills_defaults_and_ids(spark, ledger):
    batch = _batch(spark, [(2, 1, 3, D("4.00"), "expense"), (1, 1, 1, D("7.50"), "income")])
    new, accepted, _ = inserts.insert_transactions(ledger, batch.withColumnRenamed("line", "_line"), NOW, "_line")
    rows = {r.transaction_id: r for r in new.transactions.collect()}
    assert set(rows) == {5, 6, 7}
    assert rows[6].amount == D("7.50") and rows[7].amount == D("4.00")
    assert rows[6].transaction_date == NOW and rows[6].created_at == NOW and rows[6].description is None
    audit = {r.audit_id: r for r in new.audit.collect()}
    assert set(audit) == {9, 10, 11}
    assert (audit[10].transaction_id, audit[10].action_type, audit[10].old_amount) == (6, "INSERT", None)


def test_bad_batch_is_rejected_whole(spark, ledger):
    # Made-up batch: one good row and one with a type that does not match its category.
    batch = _batch(spark, [(1, 1, 3, D("4.00"), "expense"), (2, 1, 3, D("5.00"), "income")]).withColumnRenamed(
        "line", "_line")
    with pytest.raises(Rejected, match="type_match"):
        inserts.insert_transactions(ledger, batch, NOW, "_line")
    new, accepted, rejected = inserts.insert_transactions(ledger, batch, NOW, "_line", on_error="quarantine")
    assert accepted.count() == 1 and [list(r.reasons) for r in rejected.collect()] == [["type_match"]]
    assert new.transactions.count() == 2


def test_fill_defaults_keeps_explicit_nulls(spark):
    batch = spark.createDataFrame([(1, None)], "user_id long, is_active boolean").withColumn(
        "username", F.lit("x"))
    (row,) = inserts.fill_defaults(batch, "ledger_users", NOW).collect()
    assert row.is_active is None and row.registration_date == NOW and row.email is None


def test_admit_feed_inserts(spark):
    path = data_dir("sf0.01")
    ledger = load_ledger(spark, path)
    feed = read_table(spark, path, "transaction_feed")
    out = inserts.admit_feed_inserts(ledger, feed)
    distinct_inserts = feed.where("op = 'INSERT'").select("seq").distinct().count()
    assert out.count() == distinct_inserts
    assert out.where("status = 'accepted'").count() > 0
    repeated = feed.where("op = 'INSERT'").dropDuplicates(["seq"]).groupBy("transaction_id").count().where(
        "count > 1").count()
    if repeated:
        assert out.where(F.array_contains("reasons", "duplicate_id")).count() >= 2


def test_assign_ids_on_clustered_and_repeated_keys(spark):
    from ledgerline.functions.ids import assign_ids
    # Made-up keys: a run of one value holding a third of the rows, a dense block,
    # a few far-off values, repeated rows, and rows with no key.
    keys = [5] * 100 + list(range(1000, 1150)) + [10**12, 10**12 + 7] + [None] * 3 + [42, 42]
    df = spark.createDataFrame([(k, i % 4) for i, k in enumerate(keys)], "k long, v int")
    for per_part in (1, 7, 1_000_000):
        got = assign_ids(df, "k", 100, "id", rows_per_partition=per_part).collect()
        assert sorted(r["id"] for r in got) == list(range(101, 101 + len(keys)))
        by_id = sorted(got, key=lambda r: r["id"])
        order = [(r["k"] is None, r["k"] or 0) for r in by_id]
        assert order == sorted(order)
        assert sorted((r["k"] is None, r["k"] or 0, r["v"]) for r in got) == sorted(
            (k is None, k or 0, i % 4) for i, k in enumerate(keys))
