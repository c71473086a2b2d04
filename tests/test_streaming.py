"""Streaming jobs equal their batch counterparts across micro-batches, stops and restarts."""

from pyspark.sql import functions as F

from ledgerline.operators import changes, landing as landing_ops
from ledgerline.plans import streams
from ledgerline.sources.ledger import load_ledger, read_table
from ledgerline.sources.store import VersionedStore
from ledgerline.streaming import change_feed
from oracle import data_dir


def _stage_tables(spark, source, target, names):
    for name in names:
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_change_feed_stream_equals_batch_replay(spark, scratch):
    source = data_dir("sf0.001")
    src = f"{scratch}/src"
    _stage_tables(spark, source, src, ["ledger_users", "ledger_categories", "ledger_transactions",
                                       "transaction_audit_log"])
    feed = read_table(spark, source, "transaction_feed")
    seqs = sorted(r.seq for r in feed.select("seq").distinct().collect())
    third = len(seqs) // 3
    first, second, rest = seqs[:third], seqs[third:2 * third], seqs[2 * third:]
    feed_dir = f"{src}/transaction_feed.parquet"

    def deliver(chosen):
        feed.where(F.col("seq").isin(chosen)).coalesce(1).write.mode("append").parquet(feed_dir)

    # First run: two files, consumed one per micro-batch, then the job stops.
    deliver(first[: len(first) // 2])
    deliver(first[len(first) // 2:])
    out = f"{scratch}/job"
    streams.stream_change_feed(spark, src, out, max_files_per_trigger=1)
    # Redelivery of earlier seqs, a later chunk, then an earlier chunk: seq order is restored.
    deliver(first[:10])
    deliver(rest)
    deliver(second)
    result = streams.stream_change_feed(spark, src, out, max_files_per_trigger=1)

    ledger = load_ledger(spark, source)
    batch = changes.apply_change_feed(ledger.transactions, feed)
    assert _rows(result) == _rows(batch.table)
    store = VersionedStore(spark, f"{out}/state")
    snapshot = store.latest()
    assert snapshot.meta["batch_id"] >= 4
    audit = change_feed.current_audit(snapshot)
    base = changes.max_id(ledger.audit, "audit_id")
    assert _rows(audit) == _rows(ledger.audit.unionByName(batch.audit_rows(base)))
    assert audit.count() == audit.select("audit_id").distinct().count()


def test_rerun_of_an_applied_batch_changes_nothing(spark, scratch):
    source = data_dir("sf0.001")
    ledger = load_ledger(spark, source)
    feed = read_table(spark, source, "transaction_feed")
    store = VersionedStore(spark, f"{scratch}/state")
    change_feed.init_state(store, ledger.transactions, ledger.audit, [f"{source}/transaction_audit_log.parquet"])
    change_feed.apply_batch(store, feed, 0)
    once = _rows(change_feed.current_table(store.latest()))
    change_feed.apply_batch(store, feed, 0)
    change_feed.apply_batch(store, feed, 1)
    assert _rows(change_feed.current_table(store.latest())) == once
    assert _rows(change_feed.current_table(store.latest())) == _rows(
        changes.apply_change_feed(ledger.transactions, feed).table)


def test_landing_stream_tags_every_arriving_row(spark, scratch):
    source = data_dir("sf0.001")
    src = f"{scratch}/src"
    _stage_tables(spark, source, src, ["ledger_users", "ledger_categories"])
    lines = read_table(spark, source, "transaction_landing")
    ids = sorted(r.line_id for r in lines.select("line_id").distinct().collect())
    half = len(ids) // 2
    target = f"{src}/transaction_landing.parquet"
    lines.where(F.col("line_id").isin(ids[:half])).coalesce(1).write.parquet(target)
    out = f"{scratch}/job"
    streams.stream_admit_landing(spark, src, out)
    lines.where(F.col("line_id").isin(ids[half:])).coalesce(1).write.mode("append").parquet(target)
    result = streams.stream_admit_landing(spark, src, out)
    ledger = load_ledger(spark, source)
    want = landing_ops.tag_landing(lines, ledger.users, ledger.categories).select(*streams.landing.OUTPUT_COLUMNS)
    assert _rows(result) == _rows(want)


def test_compaction_keeps_the_state(spark, scratch):
    source = data_dir("sf0.001")
    ledger = load_ledger(spark, source)
    feed = read_table(spark, source, "transaction_feed")
    store = VersionedStore(spark, f"{scratch}/state")
    change_feed.init_state(store, ledger.transactions, ledger.audit, [f"{source}/transaction_audit_log.parquet"])
    seqs = sorted(r.seq for r in feed.select("seq").distinct().collect())
    cut = len(seqs) // 2
    # The later half first, then the earlier half: every id touched twice is recomputed.
    change_feed.apply_batch(store, feed.where(F.col("seq") > seqs[cut]), 0)
    change_feed.apply_batch(store, feed.where(F.col("seq") <= seqs[cut]), 1)
    before = (_rows(change_feed.current_table(store.latest())), _rows(change_feed.current_audit(store.latest())))
    compacted = change_feed.compact_state(store)
    for name in ("feed_log", "feed_audit"):
        assert all(len(parts) == 1 for parts in compacted.tables[name]["buckets"].values())
    assert (_rows(change_feed.current_table(compacted)), _rows(change_feed.current_audit(compacted))) == before
    batch = changes.apply_change_feed(ledger.transactions, feed)
    assert before[0] == _rows(batch.table)


def test_a_batch_in_order_opens_only_its_buckets(spark, scratch):
    source = data_dir("sf0.001")
    ledger = load_ledger(spark, source)
    feed = changes.distinct_feed(read_table(spark, source, "transaction_feed"))
    store = VersionedStore(spark, f"{scratch}/state")
    before = change_feed.init_state(store, ledger.transactions, ledger.audit, [f"{source}/transaction_audit_log.parquet"],
                                    rows_per_bucket=100).tables
    change_feed.apply_batch(store, feed.where("op = 'INSERT'").orderBy("seq").limit(1), 0)
    after = store.latest().tables
    for name in ("state", "feed_log", "feed_audit"):
        numbers = before[name]["buckets"].keys() | after[name]["buckets"].keys()
        assert sum(before[name]["buckets"].get(b) != after[name]["buckets"].get(b) for b in numbers) <= 1
    assert len(before["state"]["buckets"]) > 1
