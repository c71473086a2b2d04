"""Jobs that build on what earlier jobs published, and ids of large batches."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import text
from ledgerline.functions.ids import assign_ids
from ledgerline.operators import summaries
from ledgerline.plans import ledger_jobs
from ledgerline.sources.ledger import load_ledger
from ledgerline.sources.store import VersionedStore
from oracle import data_dir


def test_ids_of_a_large_batch_are_dense_and_in_order(spark, scratch):
    rows = spark.range(400_000).select((F.xxhash64("id") % 90_000).alias("k"), "id")
    assign_ids(rows, "k", 100, "n", rows_per_partition=20_000).write.parquet(f"{scratch}/ids")
    got = spark.read.parquet(f"{scratch}/ids")
    assert got.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first() == (400_000, 101, 400_100)
    ends = got.groupBy("k").agg(F.min("n").alias("first"), F.max("n").alias("last")).orderBy("k").collect()
    assert all(a.last + 1 == b.first for a, b in zip(ends, ends[1:]))


def test_feed_and_two_ingests_into_one_store(spark, scratch):
    path, store = data_dir("sf0.001"), VersionedStore(spark, scratch)
    ledger_jobs.apply_change_feed(spark, path, scratch)
    before = ledger_jobs.open_ledger(store, base=load_ledger(spark, path)).transactions.count()
    added = 0
    for _ in range(2):
        added += ledger_jobs.ingest_landing_transactions(spark, path, scratch).where("status = 'accepted'").count()
    ledger = ledger_jobs.open_ledger(store, base=load_ledger(spark, path))
    ids = ledger.transactions.agg(F.count("transaction_id"), F.countDistinct("transaction_id")).first()
    assert added > 0 and ids == (before + added, before + added)
    assert summaries.monthly_summary(ledger).count() > 0


def test_partitioned_tables_can_be_appended_to(spark, scratch):
    store = VersionedStore(spark, scratch)
    for month in (1, 2):
        version = store.begin()
        version.write("t", spark.range(3).withColumn("month", F.lit(month)), partition_by=["month"], append=True)
        version.commit()
    assert store.latest().read("t").groupBy("month").count().count() == 2


def test_white_space_of_any_kind_around_bank_values(spark):
    # Made-up bank values with signs that some exports leave behind.
    rows = [(f"{a}12.5{b}", f"{a}2026-07-03{b}") for a in ("", "\u00a0") for b in ("\u0085", "\u00a0", "\u2028", "\n")]
    got = spark.createDataFrame(rows, "amount string, day string").select(
        text.parse_amount(text.strip("amount")).alias("amount"), text.parse_datetime(text.strip("day")).alias("day"))
    assert {tuple(r) for r in got.collect()} == {(Decimal("12.50"), dt.datetime(2026, 7, 3))}
