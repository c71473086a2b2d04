"""Keep the transactions table and audit log current from the change feed read as a stream.

A versioned store holds one version per micro-batch, published atomically by its manifest. The transactions
as they stand are kept as `state` describes. Beside them, `feed_audit` holds an audit row for each effective
change of the feed, audit_id = base + seq. A micro-batch adds its own; where a late seq made the history of a
transaction be replayed, its audit rows are replaced. So the result equals one replay of the whole feed, and
a seq delivered again, or a batch run again after a restart, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import changes
from ledgerline.sources import schemas
from ledgerline.sources.store import Snapshot, VersionedStore
from ledgerline.streaming import state


def init_state(store: VersionedStore, transactions: DataFrame, audit: DataFrame, audit_path: list[str],
               rows_per_bucket: int = state.ROWS_PER_BUCKET) -> Snapshot:
    """Create version 0 of the stream state, unless the store already has one."""
    latest = store.latest()
    if latest is not None:
        return latest
    version = store.begin()
    buckets = state.write_first_state(version, transactions, rows_per_bucket)
    version.write_buckets("feed_audit", store.spark.createDataFrame([], schemas.AUDIT_LOG),
                          state.bucket_of("transaction_id", buckets), list(range(buckets)))
    version.reference("stored_audit", audit_path, schemas.AUDIT_LOG)
    return version.commit({"batch_id": -1, "buckets": buckets, "audit_id_base": changes.max_id(audit, "audit_id")})


def apply_batch(store: VersionedStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of feed rows; a batch id already applied is skipped."""
    current = store.latest()
    if current.meta["batch_id"] >= batch_id:
        return
    version = store.begin()
    step = state.advance(current, version, batch)
    if step is not None:
        rows, in_order = step.replay.audit_rows(current.meta["audit_id_base"]), step.late.isEmpty()
        if not in_order:
            rows = rows.unionByName(current.read_buckets("feed_audit", step.touched).join(
                step.late, "transaction_id", "left_anti"))
        version.write_buckets("feed_audit", rows, state.bucket_of("transaction_id", current.meta["buckets"]),
                              step.touched, append=in_order)
    version.commit(current.meta | {"batch_id": batch_id})


def current_table(snapshot: Snapshot) -> DataFrame:
    """The transactions table as of a state version."""
    return snapshot.read("state").where("present").select(*state.TXN_COLUMNS)


def current_audit(snapshot: Snapshot) -> DataFrame:
    """The audit log as of a state version: the stored log plus the feed's audit rows."""
    return snapshot.read("stored_audit").unionByName(snapshot.read("feed_audit"))


def compact_state(store: VersionedStore) -> Snapshot:
    """Join what micro-batches appended to the feed log and its audit rows to one part per bucket, as a new version."""
    current = store.latest()
    version, buckets = store.begin(), current.meta["buckets"]
    for name in ("feed_log", "feed_audit"):
        version.write_buckets(name, current.read(name), state.bucket_of("transaction_id", buckets), list(range(buckets)))
    return version.commit(dict(current.meta))


def run_change_feed_stream(spark: SparkSession, feed_stream: DataFrame, store: VersionedStore, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None):
    """Start the streaming query that applies `feed_stream` to the store; returns the StreamingQuery."""
    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: apply_batch(store, df, batch_id))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
