"""The transactions table as a stream of changes leaves it, in buckets of a versioned store.

A micro-batch reads and writes only the buckets that its transactions fall in:

* `state`: each transaction as it stands, with `present` and the last seq that was applied to it;
* `stored` and `feed_log`: the transactions as they were before the feed, and every feed row so far.

Feed rows that arrive in order are applied to the current state. Only for transactions with a seq that is
not above their last one, late or delivered again, the whole history is read and replayed, so that neither
the split into micro-batches nor restarts change the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import changes
from ledgerline.operators.keys import small_side
from ledgerline.session import stored
from ledgerline.sources import schemas
from ledgerline.sources.store import PendingVersion, Snapshot

# Stored transactions in a bucket, on average.
ROWS_PER_BUCKET = 2_000_000
TXN_COLUMNS = schemas.TRANSACTIONS.fieldNames()


def bucket_of(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, column: str, buckets: int) -> list[int]:
    return sorted(r[0] for r in rows.select(bucket_of(column, buckets)).distinct().collect())


def write_first_state(version: PendingVersion, transactions: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Write the state before the first feed row; returns the number of buckets."""
    buckets = max(4, -(-transactions.count() // rows_per_bucket))
    every, by_id = list(range(buckets)), bucket_of("transaction_id", buckets)
    version.write_buckets("stored", changes.reduce_stored(transactions), by_id, every)
    version.write_buckets("state", version.read("stored").withColumns(
        {"present": F.lit(True), "last_seq": F.lit(None).cast("bigint")}), by_id, every)
    version.write_buckets("feed_log", transactions.sparkSession.createDataFrame([], schemas.CHANGE_FEED), by_id, every)
    return buckets


@dataclass(frozen=True)
class Step:
    """What a micro-batch did: its transactions `before` and `after`, and the replay that led there.

    `late` holds the ids whose whole history was replayed, and `touched` the buckets of all ids.
    """

    before: DataFrame
    after: DataFrame
    replay: changes.Replay
    late: DataFrame
    touched: list[int]


def advance(current: Snapshot, version: PendingVersion, batch: DataFrame) -> Step | None:
    """Apply a micro-batch of feed rows to the state; None if it has no rows."""
    buckets = current.meta["buckets"]
    by_id = bucket_of("transaction_id", buckets)
    arriving = stored(changes.distinct_feed(batch.select(*schemas.CHANGE_FEED.fieldNames())), "arriving")
    touched = touched_buckets(arriving, "transaction_id", buckets)
    if not touched:
        return None
    ids = small_side(arriving.groupBy("transaction_id").agg(F.min("seq").alias("first_seq")))
    state = current.read_buckets("state", touched)
    before = stored(state.join(ids, "transaction_id"), "before")
    late = small_side(before.where("first_seq <= last_seq").select("transaction_id"))
    feed, base = arriving, before.where("present").select(*TXN_COLUMNS)
    if not late.isEmpty():
        log = current.read_buckets("feed_log", touched).join(late, "transaction_id", "left_semi")
        arriving = stored(arriving.join(log.select("seq"), "seq", "left_anti"), "arriving")
        feed = arriving.unionByName(log)
        base = base.join(late, "transaction_id", "left_anti").unionByName(
            current.read_buckets("stored", touched).join(late, "transaction_id", "left_semi"))
    last = feed.groupBy("transaction_id").agg(F.max("seq").alias("last_seq"))
    replay = changes.replay_changes(base, feed, reduced=True)
    after = stored(replay.touched_final.join(last, "transaction_id").select(*TXN_COLUMNS, "present", "last_seq"), "after")
    kept = state.join(small_side(after.select("transaction_id")), "transaction_id", "left_anti")
    version.write_buckets("state", kept.unionByName(after), by_id, touched)
    version.write_buckets("feed_log", arriving, by_id, touched, append=True)
    return Step(before, after, replay, late, touched)
