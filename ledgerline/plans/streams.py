"""Streaming jobs over the stored feeds in folder `path`, run until the available input is consumed.

Both keep a Structured Streaming checkpoint, so running the same job again with
the same `out` folder resumes where it stopped, without loss or repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_run_dir
from ledgerline.sources.ledger import load_ledger, read_table, stream_table, table_path
from ledgerline.sources.store import VersionedStore
from ledgerline.streaming import change_feed, landing, summary


def stream_change_feed(spark: SparkSession, path: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the change feed as a stream to the stored transactions; returns the current table."""
    out = out or new_run_dir(spark, "stream_change_feed")
    ledger = load_ledger(spark, path)
    store = VersionedStore(spark, f"{out}/state")
    change_feed.init_state(store, ledger.transactions, ledger.audit, [table_path(path, "transaction_audit_log")])
    query = change_feed.run_change_feed_stream(
        spark, stream_table(spark, path, "transaction_feed", max_files_per_trigger), store, f"{out}/checkpoint")
    query.awaitTermination()
    return change_feed.current_table(store.latest())


def stream_admit_landing(spark: SparkSession, path: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Tag the landing lines as a stream into accepted and rejected sinks; returns both read back."""
    out = out or new_run_dir(spark, "stream_admit_landing")
    query = landing.run_landing_stream(
        spark, stream_table(spark, path, "transaction_landing", max_files_per_trigger),
        lambda: read_table(spark, path, "ledger_users"), lambda: read_table(spark, path, "ledger_categories"),
        f"{out}/sink", f"{out}/checkpoint")
    query.awaitTermination()
    return landing.read_tagged(spark, f"{out}/sink").select(*landing.OUTPUT_COLUMNS)


def stream_monthly_summary(spark: SparkSession, path: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly summary current from the change feed as a stream; returns the last one published."""
    out = out or new_run_dir(spark, "stream_monthly_summary")
    ledger = load_ledger(spark, path)
    store = VersionedStore(spark, f"{out}/state")
    summary.init_summary(store, ledger.transactions, ledger.users)
    query = summary.run_summary_stream(
        stream_table(spark, path, "transaction_feed", max_files_per_trigger), store, f"{out}/checkpoint")
    query.awaitTermination()
    return store.latest().read("summary")
