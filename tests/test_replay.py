"""The change-feed replay against a plain sequential replay, on stored data and on hand-made feeds."""

import datetime as dt
from decimal import Decimal

from brute import replay
from ledgerline.operators import changes
from ledgerline.sources.ledger import frame_from_rows, read_table
from oracle import data_dir


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_replay_matches_sequential_replay(spark):
    path = data_dir("sf0.001")
    stored = read_table(spark, path, "ledger_transactions")
    feed = read_table(spark, path, "transaction_feed")
    want_table, want_audit = replay(_rows(stored), _rows(feed))
    result = changes.apply_change_feed(stored, feed)
    got_table = {r["transaction_id"]: r.asDict() for r in result.table.collect()}
    assert set(got_table) == set(want_table)
    for tid, row in want_table.items():
        assert got_table[tid] == row, tid
    got_audit = sorted(tuple(r) for r in result.changes.select(
        "seq", "transaction_id", "user_id", "action_type", "old_amount", "new_amount", "old_category_id",
        "new_category_id").collect())
    assert got_audit == sorted(want_audit)


def test_replay_on_repeated_rows_and_keys(spark):
    path = data_dir("odd")
    stored = read_table(spark, path, "ledger_transactions")
    feed = read_table(spark, path, "transaction_feed")
    want_table, want_audit = replay(_rows(stored), _rows(feed))
    result = changes.apply_change_feed(stored, feed)
    assert result.table.count() == len(want_table)
    assert result.changes.count() == len(want_audit)
    got = {r["transaction_id"]: r.asDict() for r in result.table.collect()}
    assert got == want_table


def test_insert_update_twice_delete(spark):
    # A made-up stored row and change feed for the test.
    t0 = dt.datetime(2025, 1, 1)
    stored = frame_from_rows(spark, "ledger_transactions", [
        (1, 1, 1, Decimal("1000.00"), t0, None, "income", t0, t0),
    ])
    def change(seq, op, amount):
        values = (1, 3, amount, t0, "x", "expense") if op != "DELETE" else (None,) * 6
        return (seq, op, t0 + dt.timedelta(seconds=seq), "system", 7, *values)
    feed = frame_from_rows(spark, "transaction_feed", [
        change(1, "INSERT", Decimal("10.00")), change(2, "UPDATE", Decimal("12.00")),
        change(3, "UPDATE", Decimal("12.00")), change(4, "DELETE", None),
        # Redelivered copy of seq 2 and changes to an id that never existed.
        change(2, "UPDATE", Decimal("12.00")), (5, "UPDATE", t0, "system", 99, 1, 3, Decimal("5.00"), t0, "y", "expense"),
        (6, "DELETE", t0, "system", 98, None, None, None, None, None, None),
    ])
    result = changes.apply_change_feed(stored, feed)
    assert [r.transaction_id for r in result.table.collect()] == [1]
    audit = [(r.action_type, r.old_amount, r.new_amount) for r in result.changes.orderBy("seq").collect()]
    assert audit == [("INSERT", None, Decimal("10.00")), ("UPDATE", Decimal("10.00"), Decimal("12.00")),
                     ("UPDATE", Decimal("12.00"), Decimal("12.00")), ("DELETE", Decimal("12.00"), None)]


def test_noop_update_keeps_updated_at(spark):
    # A made-up stored row and two updates for the test.
    t0 = dt.datetime(2025, 1, 1)
    row = (1, 1, 1, Decimal("5.00"), t0, None, "income", t0, t0)
    stored = frame_from_rows(spark, "ledger_transactions", [row])
    feed = frame_from_rows(spark, "transaction_feed", [
        (1, "UPDATE", t0 + dt.timedelta(days=1), "a@b", 1, 1, 1, Decimal("5.00"), t0, None, "income"),
        (2, "UPDATE", t0 + dt.timedelta(days=2), "a@b", 1, 1, 1, Decimal("6.00"), t0, None, "income"),
    ])
    result = changes.update_transactions(stored, feed)
    (final,) = result.table.collect()
    assert final.updated_at == t0 + dt.timedelta(days=2) and final.amount == Decimal("6.00")
    assert result.changes.count() == 2


def test_latest_audit_row_carries_final_values(spark):
    path = data_dir("sf0.01")
    stored = read_table(spark, path, "ledger_transactions")
    result = changes.apply_change_feed(stored, read_table(spark, path, "transaction_feed"))
    latest = result.changes.groupBy("transaction_id").agg(
        {"seq": "max"}).withColumnRenamed("max(seq)", "seq").join(result.changes, ["transaction_id", "seq"])
    mismatched = latest.where("action_type != 'DELETE'").join(result.table, "transaction_id").where(
        "NOT (new_amount <=> amount AND new_category_id <=> category_id)")
    assert mismatched.count() == 0


def test_update_and_delete_batches_match_sequential_replay(spark):
    path = data_dir("odd")
    stored = read_table(spark, path, "ledger_transactions")
    feed = read_table(spark, path, "transaction_feed")
    for op, job in (("UPDATE", changes.update_transactions), ("DELETE", changes.delete_transactions)):
        subset = feed.where(f"op = '{op}'")
        want_table, want_audit = replay(_rows(stored), _rows(subset))
        result = job(stored, feed)
        assert {r["transaction_id"]: r.asDict() for r in result.table.collect()} == want_table
        got_audit = sorted(tuple(r) for r in result.changes.select(
            "seq", "transaction_id", "user_id", "action_type", "old_amount", "new_amount", "old_category_id",
            "new_category_id").collect())
        assert got_audit == sorted(want_audit)


def test_replay_in_narrow_chunks_matches_sequential_replay(spark):
    # With every id (or every id changed more than once or twice) taken as hot and a
    # chunk a few seqs wide, ids' changes span several chunks, so every value and
    # presence carried between chunks is checked.
    path = data_dir("odd")
    stored = read_table(spark, path, "ledger_transactions")
    feed = read_table(spark, path, "transaction_feed")
    want_table, want_audit = replay(_rows(stored), _rows(feed))
    for hot, width in ((0, 1), (0, 3), (1, 50), (2, 3)):
        result = changes.replay_changes(stored, changes.distinct_feed(feed), hot_changes=hot, seqs_per_chunk=width)
        assert {r["transaction_id"]: r.asDict() for r in result.table.collect()} == want_table
        got_audit = sorted(tuple(r) for r in result.changes.select(
            "seq", "transaction_id", "user_id", "action_type", "old_amount", "new_amount", "old_category_id",
            "new_category_id").collect())
        assert got_audit == sorted(want_audit)


def test_hot_id_spread_over_chunks(spark):
    # A made-up feed in which one id takes most of the changes: insert, many updates
    # (some repeating the current values), a delete, a re-insert and more updates.
    t0 = dt.datetime(2025, 1, 1)
    stored = frame_from_rows(spark, "ledger_transactions", [
        (1, 1, 1, Decimal("5.00"), t0, None, "income", t0, t0),
    ])
    rows, seq = [], 0
    def add(op, tid, amount):
        nonlocal seq
        seq += 1
        values = (1, 2, amount, t0, None, "expense") if op != "DELETE" else (None,) * 6
        rows.append((seq, op, t0 + dt.timedelta(seconds=seq), "system", tid, *values))
    add("INSERT", 7, Decimal("1.00"))
    for i in range(40):
        add("UPDATE", 7, Decimal(i // 2))
        if i % 9 == 0:
            add("UPDATE", 1, Decimal(i))
    add("DELETE", 7, None)
    add("UPDATE", 7, Decimal("3.00"))
    add("INSERT", 7, Decimal("4.00"))
    add("INSERT", 7, Decimal("6.00"))
    for i in range(10):
        add("UPDATE", 7, Decimal("8.00"))
    feed = frame_from_rows(spark, "transaction_feed", rows)
    want_table, want_audit = replay(_rows(stored), _rows(feed))
    for hot, width in ((0, 1), (5, 4), (5, 1 << 20), (changes.HOT_CHANGES, 4)):
        result = changes.replay_changes(stored, feed, hot_changes=hot, seqs_per_chunk=width)
        assert {r["transaction_id"]: r.asDict() for r in result.table.collect()} == want_table
        got_audit = sorted(tuple(r) for r in result.changes.select(
            "seq", "transaction_id", "user_id", "action_type", "old_amount", "new_amount", "old_category_id",
            "new_category_id").collect())
        assert got_audit == sorted(want_audit)
