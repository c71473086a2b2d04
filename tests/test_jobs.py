"""Write jobs publish complete versions and leave their inputs as they were."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changes
from ledgerline.plans import ledger_jobs, quality as quality_jobs
from ledgerline.sources.ledger import SchemaMismatch, load_ledger, read_table
from ledgerline.sources.store import VersionedStore
from oracle import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_ledger_round_trip(spark, scratch):
    path = data_dir("sf0.001")
    out = f"{scratch}/published"
    published = ledger_jobs.publish_ledger(spark, path, out)
    stored = read_table(spark, path, "ledger_transactions")
    assert _rows(published.drop("txn_month")) == _rows(stored)
    bad = published.where(F.col("txn_month") != F.year("transaction_date") * 100 + F.month("transaction_date"))
    assert bad.count() == 0
    snapshot = VersionedStore(spark, out).latest()
    for table, name in (("users", "ledger_users"), ("categories", "ledger_categories"),
                        ("audit_log", "transaction_audit_log")):
        assert _rows(snapshot.read(table)) == _rows(read_table(spark, path, name))
    assert spark.sql("SELECT COUNT(*) AS n FROM monthly_summary").first().n > 0
    june = snapshot.read("transactions").where(F.col("txn_month") == 202606)
    assert "PartitionFilters: [isnotnull(txn_month" in june._jdf.queryExecution().executedPlan().toString()


def test_publish_rejects_schema_mismatch_before_writing(spark, scratch):
    path = data_dir("sf0.001")
    broken = f"{scratch}/broken"
    for name in ("ledger_users", "ledger_categories", "transaction_audit_log"):
        read_table(spark, path, name).write.parquet(f"{broken}/{name}.parquet")
    read_table(spark, path, "ledger_transactions").withColumn("amount", F.col("amount").cast("double")).write.parquet(
        f"{broken}/ledger_transactions.parquet")
    out = f"{scratch}/never"
    with pytest.raises(SchemaMismatch, match="amount"):
        ledger_jobs.publish_ledger(spark, broken, out)
    assert not os.path.exists(out)


def test_quarantine_split(spark, scratch):
    path = data_dir("odd")
    result = quality_jobs.quarantine_transactions(spark, path, f"{scratch}/q")
    assert result.count() == read_table(spark, path, "ledger_transactions").count()
    assert result.where((F.col("status") == "accepted") != (F.size("reasons") == 0)).count() == 0
    accepted = spark.read.parquet(f"{VersionedStore(spark, f'{scratch}/q').latest().parts('transactions_by_status')[0]}"
                                  "/status=accepted")
    assert accepted.count() == result.where("status = 'accepted'").count()


def test_ingest_appends_new_rows_and_audit(spark, scratch):
    path = data_dir("sf0.01")
    out = f"{scratch}/ingest"
    result = ledger_jobs.ingest_landing_transactions(spark, path, out)
    accepted = result.where("status = 'accepted'").count()
    assert accepted > 0
    snapshot = VersionedStore(spark, out).latest()
    stored = read_table(spark, path, "ledger_transactions")
    assert snapshot.read("transactions").count() == stored.count() + accepted
    audit = snapshot.read("audit_log")
    assert audit.count() == read_table(spark, path, "transaction_audit_log").count() + accepted
    assert audit.select("audit_id").distinct().count() == audit.count()
    assert snapshot.read("quarantine").count() == result.where("status = 'rejected'").count()
    new_ids = [r.transaction_id for r in result.where("status = 'accepted'").orderBy("line_id").collect()]
    top = changes.max_id(stored, "transaction_id")
    assert new_ids == list(range(top + 1, top + 1 + accepted))


@pytest.mark.parametrize("job", [ledger_jobs.apply_change_feed, ledger_jobs.update_transactions,
                                 ledger_jobs.delete_transactions])
def test_change_jobs_publish_table_and_audit(spark, scratch, job):
    path = data_dir("sf0.001")
    out = f"{scratch}/changes"
    table = job(spark, path, out)
    assert table.count() == table.select("transaction_id").distinct().count()
    snapshot = VersionedStore(spark, out).latest()
    audit = snapshot.read("audit_log")
    assert audit.count() > read_table(spark, path, "transaction_audit_log").count()
    assert audit.select("audit_id").distinct().count() == audit.count()


def test_cascade_keeps_other_history(spark, scratch):
    path = data_dir("sf0.001")
    pruned = ledger_jobs.cascade_audit(spark, path, f"{scratch}/cascade")
    ledger = load_ledger(spark, path)
    deleted = read_table(spark, path, "transaction_feed").where("op = 'DELETE'").select("transaction_id")
    assert pruned.join(deleted, "transaction_id").count() == 0
    assert pruned.count() == ledger.audit.join(deleted.distinct(), "transaction_id", "left_anti").count()


def test_schema_is_checked_again_after_a_rewrite(spark, scratch):
    path = data_dir("sf0.001")
    folder = f"{scratch}/tables"
    read_table(spark, path, "ledger_users").write.parquet(f"{folder}/ledger_users.parquet")
    assert read_table(spark, folder, "ledger_users").count() > 0
    read_table(spark, path, "ledger_users").drop("email").write.mode("overwrite").parquet(
        f"{folder}/ledger_users.parquet")
    with pytest.raises(SchemaMismatch, match="email"):
        read_table(spark, folder, "ledger_users", recheck=True)
