"""Applying inserts, updates and deletes to the transactions table, with an audit trail.

The change feed is replayed per transaction id in `seq` order by window
functions (an id changed very often is replayed in slices of consecutive seqs, so
that its changes do not gather in one task): no per-row Python and no loop over
batches. Presence before a change is decided by the latest INSERT or DELETE
before it (an insert always leaves the row present, a delete always leaves it
absent, an update keeps the state), and the values before it are those of the
latest change that took effect. From these, each feed row is effective or not,
and an audit row is emitted for every effective change:

* INSERT of an absent id adds the row (created_at = updated_at = changed_at);
* UPDATE of a present id sets the values; updated_at moves only if a value changed;
* DELETE of a present id removes it;
* anything else does nothing and logs nothing.

Only ids that the feed touches are shuffled with their stored row; all other
stored rows pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import small_side
from ledgerline.session import stored as stored_once
from ledgerline.sources import schemas

VALUE_COLUMNS = ("user_id", "category_id", "amount", "transaction_date", "description", "type")
TXN_COLUMNS = tuple(schemas.TRANSACTIONS.fieldNames())
# Changes to one id beyond which its replay is split into slices of the feed.
HOT_CHANGES = 100_000
# Width, in consecutive seqs, of the slices a hot id's changes are replayed in.
SEQS_PER_CHUNK = 1 << 20
# Chunk number of an id's stored row, ahead of every chunk of the feed.
STORED_CHUNK = -(1 << 62)
AUDIT_COLUMNS = tuple(schemas.AUDIT_LOG.fieldNames())


def reduce_stored(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id: the latest updated_at, then the larger amount (NULL loses).

    The remaining columns break any further tie, so a recomputed task picks the
    same row. Only ids are shuffled to find the repeated ones; rows of ids held
    once pass through in place, and only the rows of repeated ids are ranked.
    """
    repeated = small_side(
        transactions.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select("transaction_id"))
    single = transactions.join(repeated, "transaction_id", "left_anti")
    order = Window.partitionBy("transaction_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("amount").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("created_at", "user_id", "category_id", "transaction_date", "type",
                                               "description")]
    )
    ranked = transactions.join(repeated, "transaction_id", "left_semi").withColumn(
        "_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")
    return single.unionByName(ranked)


def distinct_feed(feed: DataFrame) -> DataFrame:
    """The feed with redelivered copies removed (rows equal in seq are copies)."""
    return feed.dropDuplicates(["seq"])


@dataclass(frozen=True)
class Replay:
    """Result of replaying a feed.

    `untouched` holds the stored rows of ids the feed never names, `touched_final`
    the final state of every id it names (with a `present` flag), and `changes`
    one row per effective feed row. `table` is the final transactions table.
    """

    untouched: DataFrame
    touched_final: DataFrame
    changes: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.untouched.select(*TXN_COLUMNS).unionByName(
            self.touched_final.where(F.col("present")).select(*TXN_COLUMNS))

    def audit_rows(self, audit_id_base: int) -> DataFrame:
        """The change rows as audit log rows, audit_id = audit_id_base + seq."""
        return self.changes.select(
            (F.lit(int(audit_id_base)) + F.col("seq")).cast("bigint").alias("audit_id"),
            *[c for c in AUDIT_COLUMNS if c != "audit_id"],
        )


def _events(base: DataFrame, feed: DataFrame) -> DataFrame:
    stored = base.select(
        "transaction_id", F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("seq"),
        F.lit("BASE").alias("op"), F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("string").alias("changed_by"), *VALUE_COLUMNS, "created_at", "updated_at",
    )
    changes = feed.select(
        "transaction_id", F.lit(1).alias("_src"), "seq", "op", "changed_at", "changed_by", *VALUE_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return stored.unionByName(changes)


def _latest(value):
    """The value of the latest row (the stored row first, then by seq) among those where it is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct("_src", "seq")))


def _carry_in(summary: DataFrame, column: str, name: str) -> DataFrame:
    """Per (id, chunk): the latest non-NULL `column` of the id's earlier chunks.

    `summary` holds one row per (id, chunk), so even an id with a third of the feed
    has only as many rows here as it has chunks.
    """
    earlier = Window.partitionBy("transaction_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select("transaction_id", "_chunk", F.last(column, ignorenulls=True).over(earlier).alias(name))


def _fold(events: DataFrame, chunked: bool) -> tuple[DataFrame, DataFrame]:
    """The change rows and the final state of each id, from its events in (_src, seq) order.

    With chunked=False all of an id's events share one window partition. With
    chunked=True the windows run per (id, `_chunk`), and what a chunk needs from
    the chunks before it (the last presence change, the last values set) comes
    from a per-chunk summary.
    """
    by = ["transaction_id", "_chunk"] if chunked else ["transaction_id"]
    order = Window.partitionBy(*by).orderBy("_src", "seq")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    op = F.col("op")
    presence_op = F.when(op.isin("BASE", "INSERT", "DELETE"), op)

    last_presence = F.last(presence_op, ignorenulls=True).over(before)
    if chunked:
        presence = events.groupBy(*by).agg(_latest(presence_op).alias("_last_presence"))
        events = events.join(_carry_in(presence, "_last_presence", "_presence_in"), by)
        last_presence = F.coalesce(last_presence, F.col("_presence_in"))
    ev = events.withColumn("_present_before", F.coalesce(last_presence.isin("BASE", "INSERT"), F.lit(False)))
    ev = ev.withColumn(
        "_effective",
        F.when(op == "INSERT", ~F.col("_present_before"))
        .when(op.isin("UPDATE", "DELETE"), F.col("_present_before"))
        .otherwise(op == "BASE"),
    )
    sets_values = (op == "BASE") | (F.col("_effective") & op.isin("INSERT", "UPDATE"))
    ev = ev.withColumn("_set", F.when(sets_values, F.struct(*[F.col(c) for c in VALUE_COLUMNS])))

    set_before = F.last("_set", ignorenulls=True).over(before)
    if chunked:
        last_set = ev.groupBy(*by).agg(_latest(F.col("_set")).alias("_last_set"))
        ev = ev.join(_carry_in(last_set, "_last_set", "_values_in"), by)
        set_before = F.coalesce(set_before, F.col("_values_in"))
    ev = ev.withColumn("_before", set_before)
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("_before")[c])
    # The change rows and the final states both come from this one copy of the replayed events.
    ev = stored_once(ev, "replay")
    moved = (op == "BASE") | (F.col("_effective") & ((op == "INSERT") | ((op == "UPDATE") & ~same)))
    created = F.when(op == "BASE", F.col("created_at")).when(F.col("_effective") & (op == "INSERT"), F.col("changed_at"))
    updated = F.when(op == "BASE", F.col("updated_at")).when(moved, F.col("changed_at"))

    is_delete = op == "DELETE"
    changes = ev.where((F.col("_src") == 1) & F.col("_effective")).select(
        "seq",
        "transaction_id",
        F.when(is_delete, F.col("_before.user_id")).otherwise(F.col("user_id")).alias("user_id"),
        op.alias("action_type"),
        F.when(op == "INSERT", F.lit(None)).otherwise(F.col("_before.amount")).cast(schemas.MONEY).alias("old_amount"),
        F.when(is_delete, F.lit(None)).otherwise(F.col("amount")).cast(schemas.MONEY).alias("new_amount"),
        F.when(op == "INSERT", F.lit(None)).otherwise(F.col("_before.category_id")).cast("bigint").alias("old_category_id"),
        F.when(is_delete, F.lit(None)).otherwise(F.col("category_id")).cast("bigint").alias("new_category_id"),
        F.col("changed_at").alias("action_timestamp"),
        "changed_by",
    )
    # Grouping on the id alone keeps the window's partitioning when chunked=False;
    # otherwise the partial aggregate combines a chunk's rows before the shuffle.
    final = ev.groupBy("transaction_id").agg(
        _latest(F.col("_set")).alias("_after"),
        _latest(created).alias("_created"),
        _latest(updated).alias("_updated"),
        _latest(presence_op).alias("_last_presence"),
    ).select(
        "transaction_id",
        F.coalesce(F.col("_last_presence").isin("BASE", "INSERT"), F.lit(False)).alias("present"),
        *[F.col("_after")[c].alias(c) for c in VALUE_COLUMNS],
        F.col("_created").cast("timestamp_ntz").alias("created_at"),
        F.col("_updated").cast("timestamp_ntz").alias("updated_at"),
    )
    return changes, final


def replay_changes(stored: DataFrame, feed: DataFrame, reduced: bool = False,
                   touched: DataFrame | None = None, hot_changes: int = HOT_CHANGES,
                   seqs_per_chunk: int = SEQS_PER_CHUNK) -> Replay:
    """Replay `feed` (one row per seq) onto the stored rows.

    With reduced=False the stored rows are first reduced to one per id (which
    moves only the rows of repeated ids). Touched and untouched ids are then
    split, and the replay itself only ever sees the touched ones. `touched`, the
    distinct ids of the feed, may be passed when the caller has it already.

    Ids with more than `hot_changes` changes in the feed (a set of at most
    len(feed) / hot_changes ids) are replayed in chunks of `seqs_per_chunk`
    consecutive seqs, so that no id's changes gather in one task; all other ids
    are replayed in one window partition each.
    """
    if not reduced:
        stored = reduce_stored(stored)
    # One count per id gives both the touched ids and the hot ones.
    counts = feed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
    if touched is None:
        counts = small_side(counts)
        touched = counts.select("transaction_id")
    touched_base = stored.join(touched, "transaction_id", "left_semi")
    untouched = stored.join(touched, "transaction_id", "left_anti")
    hot = small_side(counts.where(F.col("_n") > F.lit(int(hot_changes))).select("transaction_id"))
    events = _events(touched_base, feed)
    cold_changes, cold_final = _fold(events.join(hot, "transaction_id", "left_anti"), chunked=False)
    chunk = F.when(F.col("_src") == 0, F.lit(STORED_CHUNK)).otherwise(
        F.floor(F.col("seq") / F.lit(int(seqs_per_chunk))))
    hot_events = events.join(hot, "transaction_id", "left_semi").withColumn("_chunk", chunk.cast("bigint"))
    hot_changes_rows, hot_final = _fold(hot_events, chunked=True)
    return Replay(untouched=untouched, touched_final=cold_final.unionByName(hot_final),
                  changes=cold_changes.unionByName(hot_changes_rows))


def apply_change_feed(transactions: DataFrame, feed: DataFrame) -> Replay:
    """Replay the whole feed, in seq order, onto the stored transactions reduced to one row per id."""
    return replay_changes(transactions, distinct_feed(feed))


def update_transactions(transactions: DataFrame, feed: DataFrame) -> Replay:
    """Apply only the feed's UPDATE rows, in seq order, as keyed updates."""
    return replay_changes(transactions, distinct_feed(feed.where(F.col("op") == "UPDATE")))


def delete_transactions(transactions: DataFrame, feed: DataFrame) -> Replay:
    """Remove the stored transactions named by the feed's DELETE rows (first DELETE by seq is logged)."""
    return replay_changes(transactions, distinct_feed(feed.where(F.col("op") == "DELETE")))


def max_id(df: DataFrame, column: str) -> int:
    """Largest value of an id column (0 for an empty table): one small aggregation."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def cascade_audit(audit: DataFrame, feed: DataFrame) -> DataFrame:
    """The audit log without any row of a transaction deleted by the feed."""
    deleted = small_side(feed.where(F.col("op") == "DELETE").select("transaction_id").distinct())
    return audit.join(deleted, "transaction_id", "left_anti").select(*AUDIT_COLUMNS)


CASCADE_AUDIT_SQL = """
SELECT * FROM transaction_audit_log
WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_feed WHERE op = 'DELETE')
"""


def audit_drift(transactions: DataFrame, audit: DataFrame) -> DataFrame:
    """Stored rows whose amount or category disagrees with their latest audit row, or that have none."""
    latest = audit.groupBy("transaction_id").agg(
        F.max_by(F.struct("action_type", "new_amount", "new_category_id"), F.col("audit_id")).alias("_last")
    )
    stored = transactions.select("transaction_id", "amount", "category_id").distinct()
    joined = stored.join(latest, "transaction_id", "left")
    action = F.upper(F.col("_last.action_type"))
    mismatch = ~F.col("amount").eqNullSafe(F.col("_last.new_amount")) | ~F.col("category_id").eqNullSafe(
        F.col("_last.new_category_id"))
    issue = (
        F.when(F.col("_last").isNull(), F.lit("no_audit"))
        .when(action == "DELETE", F.lit("deleted_but_present"))
        .when(action.isin("INSERT", "UPDATE") & mismatch, F.lit("mismatch"))
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "transaction_id", "amount", "category_id", "issue",
        F.col("_last.new_amount").alias("audit_amount"), F.col("_last.new_category_id").alias("audit_category_id"),
    )


AUDIT_DRIFT_SQL = """
WITH ranked AS (
  SELECT transaction_id, action_type, new_amount, new_category_id,
         row_number() OVER (PARTITION BY transaction_id ORDER BY audit_id DESC) AS rn
  FROM transaction_audit_log),
latest AS (SELECT * FROM ranked WHERE rn = 1),
stored AS (SELECT DISTINCT transaction_id, amount, category_id FROM ledger_transactions)
SELECT s.transaction_id, s.amount, s.category_id,
       CASE WHEN l.rn IS NULL THEN 'no_audit'
            WHEN upper(l.action_type) = 'DELETE' THEN 'deleted_but_present'
            ELSE 'mismatch' END AS issue,
       l.new_amount AS audit_amount, l.new_category_id AS audit_category_id
FROM stored s LEFT JOIN latest l ON l.transaction_id = s.transaction_id
WHERE l.rn IS NULL OR upper(l.action_type) = 'DELETE'
   OR (upper(l.action_type) IN ('INSERT', 'UPDATE')
       AND (s.amount IS DISTINCT FROM l.new_amount OR s.category_id IS DISTINCT FROM l.new_category_id))
"""


def _flag_refs(candidates: DataFrame, key: str, refs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add `blocked_by`: the labels of the referring tables that hold the candidate's key."""
    out = candidates
    labels = []
    for label, ref in refs:
        flag = f"_by_{label}"
        out = out.join(ref.select(F.col(ref.columns[0]).alias(key)).distinct().withColumn(flag, F.lit(True)),
                       key, "left")
        labels.append(F.when(F.col(flag), F.lit(label)))
    out = out.withColumn("blocked_by", F.array_compact(F.array(*labels)))
    return out.withColumn("status", F.when(F.size("blocked_by") > 0, F.lit("blocked")).otherwise(F.lit("deletable")))


def purge_inactive_categories(categories: DataFrame, transactions: DataFrame) -> DataFrame:
    """Inactive categories, each deletable or blocked by transactions or other categories' parent links."""
    candidates = categories.where(F.col("is_active") == F.lit(False)).select("category_id", "user_id")
    children = categories.where(F.col("parent_category_id") != F.col("category_id")).select("parent_category_id")
    out = _flag_refs(candidates, "category_id", [
        ("transactions", transactions.select("category_id")),
        ("categories", children),
    ])
    return out.select("category_id", "user_id", "status", "blocked_by")


def purge_inactive_users(users: DataFrame, categories: DataFrame, transactions: DataFrame,
                         audit: DataFrame) -> DataFrame:
    """Inactive users, each deletable or blocked by their categories, transactions or audit rows."""
    candidates = users.where(F.col("is_active") == F.lit(False)).select("user_id", "username")
    out = _flag_refs(candidates, "user_id", [
        ("categories", categories.select("user_id")),
        ("transactions", transactions.select("user_id")),
        ("transaction_audit_log", audit.select("user_id")),
    ])
    return out.select("user_id", "username", "status", "blocked_by")
