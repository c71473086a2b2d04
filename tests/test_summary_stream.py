"""The streamed monthly summary equals a full recount, however the feed is split."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changes, summaries
from ledgerline.plans import streams
from ledgerline.sources.ledger import load_ledger, read_table
from ledgerline.sources.store import VersionedStore
from ledgerline.streaming import summary
from oracle import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _recount(spark, path, feed):
    ledger = load_ledger(spark, path)
    return _rows(summaries.monthly_summary(ledger.replace(transactions=changes.apply_change_feed(ledger.transactions, feed).table)))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_one_run_over_the_stored_feed(spark, scratch, scale):
    path = data_dir(scale)
    got = streams.stream_monthly_summary(spark, path, scratch)
    assert _rows(got) == _recount(spark, path, read_table(spark, path, "transaction_feed"))
    again = streams.stream_monthly_summary(spark, path, scratch)  # nothing new arrived
    assert _rows(again) == _rows(got)


def test_late_repeated_and_restarted_batches(spark, scratch):
    path, rng = data_dir("sf0.001"), random.Random(6)
    ledger, feed = load_ledger(spark, path), read_table(spark, path, "transaction_feed")
    store = VersionedStore(spark, scratch)
    summary.init_summary(store, ledger.transactions, ledger.users, rows_per_bucket=300)
    seqs = [r.seq for r in feed.select("seq").distinct().collect()]
    rng.shuffle(seqs)
    batches = [seqs[:60], seqs[40:120], [], seqs[110:], seqs[:30]]  # out of order, with seqs delivered again
    for number, batch in enumerate(batches):
        summary.apply_batch(store, feed.where(F.col("seq").isin(batch)), number)
        summary.apply_batch(store, feed.where(F.col("seq").isin(batch)), number)  # as after a restart
    assert _rows(store.latest().read("summary")) == _recount(spark, path, feed)


def test_a_batch_leaves_other_buckets_alone(spark, scratch):
    path = data_dir("sf0.001")
    ledger, feed = load_ledger(spark, path), read_table(spark, path, "transaction_feed")
    store = VersionedStore(spark, scratch)
    before = summary.init_summary(store, ledger.transactions, ledger.users, rows_per_bucket=100).tables
    summary.apply_batch(store, feed.where("op = 'INSERT'").orderBy("seq").limit(1), 0)
    after = store.latest().tables
    for name in ("state", "cells", "summary"):
        changed = [b for b, part in before[name]["buckets"].items() if after[name]["buckets"].get(b) != part]
        assert len(changed) <= 1 < len(before[name]["buckets"])
