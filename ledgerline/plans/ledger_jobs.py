"""Jobs that change the ledger: replaying the change feed, keyed updates and deletes,
the audit cascade, ingestion of bank-export lines, and publishing the ledger.

Each write job publishes a new version of a ledger store (see
ledgerline.sources.store) and returns what it published, read back. The input
tables are only read, never overwritten. `out` names the store; by default a new
folder under the session's shared folder is used for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes, hierarchy, landing, summaries
from ledgerline.session import new_run_dir
from ledgerline.sources import schemas
from ledgerline.sources.ledger import Ledger, load_ledger, read_table, table_path
from ledgerline.sources.store import VersionedStore

TXN_COLUMNS = list(schemas.TRANSACTIONS.fieldNames())


def _store(spark: SparkSession, out: str | None, job: str) -> VersionedStore:
    return VersionedStore(spark, out or new_run_dir(spark, job))


def open_ledger(store: VersionedStore, base: Ledger | None = None) -> Ledger:
    """The ledger as of the store's latest version; tables that the store does not hold come from `base`."""
    snapshot = store.latest()
    held = snapshot.tables if snapshot else {}

    def table(name: str, schema, other: str) -> DataFrame:
        if name in held:
            return snapshot.read(name).select(*schema.fieldNames())
        if base is None:
            raise ValueError(f"{store.root} holds no table {name}")
        return getattr(base, other)

    return Ledger(users=table("users", schemas.USERS, "users"),
                  categories=table("categories", schemas.CATEGORIES, "categories"),
                  transactions=table("transactions", schemas.TRANSACTIONS, "transactions"),
                  audit=table("audit_log", schemas.AUDIT_LOG, "audit"))


def highest_transaction_id(store: VersionedStore, transactions: DataFrame) -> int:
    """The highest id that a transaction has or once had, as far as the store knows of deleted ones."""
    snapshot = store.latest()
    known = snapshot.meta.get("highest_transaction_id", 0) if snapshot else 0
    return max(known, changes.max_id(transactions, "transaction_id"))


def _publish_changes(spark: SparkSession, path: str, out: str | None, job: str, replay, meta: dict | None = None) -> DataFrame:
    feed = read_table(spark, path, "transaction_feed")
    store = _store(spark, out, job)
    ledger = open_ledger(store, base=load_ledger(spark, path))
    result = replay(ledger.transactions, feed)
    version = store.begin()
    version.write("transactions", result.table)
    if version.base is None or "audit_log" not in version.base.tables:
        version.reference("audit_log", [table_path(path, "transaction_audit_log")], schemas.AUDIT_LOG)
    version.write("audit_log", result.audit_rows(changes.max_id(ledger.audit, "audit_id")), append=True)
    # Ids that the feed inserts and deletes again aren't in the new table, but count as given.
    highest = max(highest_transaction_id(store, ledger.transactions), changes.max_id(
        feed.where("op = 'INSERT'"), "transaction_id"))
    snapshot = version.commit({"job": job, "highest_transaction_id": highest} | (meta or {}))
    return snapshot.read("transactions").select(*TXN_COLUMNS)


def apply_change_feed(spark: SparkSession, path: str, out: str | None = None, meta: dict | None = None) -> DataFrame:
    """Replay the whole change feed; publish the final table and the extended audit log together."""
    return _publish_changes(spark, path, out, "apply_change_feed", changes.apply_change_feed, meta)


def update_transactions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the feed's UPDATE rows; publish the new table and the audit log with one row per update."""
    return _publish_changes(spark, path, out, "update_transactions", changes.update_transactions)


def delete_transactions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Remove the feed's DELETE targets; publish the remaining rows and the audit log with the deletes."""
    return _publish_changes(spark, path, out, "delete_transactions", changes.delete_transactions)


def change_feed_audit_rows(spark: SparkSession, path: str) -> DataFrame:
    """The audit rows replaying the feed appends, keyed by seq (nothing is written)."""
    ledger = load_ledger(spark, path)
    return changes.apply_change_feed(ledger.transactions, read_table(spark, path, "transaction_feed")).changes


def cascade_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish the audit log without the history of transactions the feed deletes."""
    audit = read_table(spark, path, "transaction_audit_log")
    pruned = changes.cascade_audit(audit, read_table(spark, path, "transaction_feed"))
    version = _store(spark, out, "cascade_audit").begin()
    version.write("audit_log", pruned)
    return version.commit({"job": "cascade_audit"}).read("audit_log")


def audit_drift(spark: SparkSession, path: str) -> DataFrame:
    ledger = load_ledger(spark, path)
    return changes.audit_drift(ledger.transactions, ledger.audit)


def purge_inactive_categories(spark: SparkSession, path: str) -> DataFrame:
    ledger = load_ledger(spark, path)
    return changes.purge_inactive_categories(ledger.categories, ledger.transactions)


def purge_inactive_users(spark: SparkSession, path: str) -> DataFrame:
    ledger = load_ledger(spark, path)
    return changes.purge_inactive_users(ledger.users, ledger.categories, ledger.transactions, ledger.audit)


def category_paths(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.category_paths(load_ledger(spark, path).categories).drop("closing_id")


def category_cycles(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.category_cycles(load_ledger(spark, path).categories)


def category_rollup_totals(spark: SparkSession, path: str) -> DataFrame:
    ledger = load_ledger(spark, path)
    return hierarchy.category_rollup_totals(ledger.categories, ledger.transactions)


def ingest_landing_transactions(spark: SparkSession, path: str, out: str | None = None,
                                meta: dict | None = None) -> DataFrame:
    """Validate the landing lines, quarantine the bad ones and append the good ones with INSERT audit rows.

    The whole batch is validated and written to the quarantine before anything
    is appended; the appended transactions and audit rows are new parts of a new
    store version that keeps the stored tables as they are. A store that already
    has versions is added to: its own transactions and ids count, not the folder's.
    """
    lines = read_table(spark, path, "transaction_landing")
    store = _store(spark, out, "ingest_landing_transactions")
    ledger = open_ledger(store, base=load_ledger(spark, path))
    max_txn = highest_transaction_id(store, ledger.transactions)

    staged = store.begin()
    staged.write("landing_results", landing.ingest_landing(lines, ledger.users, ledger.categories, max_txn))
    for name, source, schema in (("transactions", "ledger_transactions", schemas.TRANSACTIONS),
                                 ("audit_log", "transaction_audit_log", schemas.AUDIT_LOG)):
        if staged.base is None or name not in staged.base.tables:
            staged.reference(name, [table_path(path, source)], schema)
    results = staged.commit({"job": "ingest_landing_transactions", "stage": "validated"}).read("landing_results")

    version = store.begin()
    version.write("quarantine", results.where(F.col("status") == "rejected").select(
        *schemas.LANDING.fieldNames(), "reasons"))
    new_rows = landing.landing_transactions(results)
    version.write("transactions", new_rows, append=True)
    audit_rows = landing.insert_audit_rows(new_rows, changes.max_id(ledger.audit, "audit_id"))
    version.write("audit_log", audit_rows, append=True)
    highest = max(max_txn, changes.max_id(new_rows, "transaction_id"))
    version.commit({"job": "ingest_landing_transactions", "stage": "appended", "highest_transaction_id": highest}
                   | (meta or {}))
    return results.select("line_id", "status", "reasons", "transaction_id", "amount", "transaction_date", "type")


VIEWS = {
    "monthly_summary": summaries.monthly_summary,
    "monthly_category_summary": summaries.monthly_category_summary,
    "user_balances": summaries.user_balances,
    "top_expense_categories": summaries.top_expense_categories,
    "top_income_categories": summaries.top_income_categories,
    "category_hierarchy": summaries.category_hierarchy,
}


def register_views(ledger: Ledger) -> list[str]:
    """Expose the six analytic views to SQL by name (temporary views of this session)."""
    for name, build in VIEWS.items():
        build(ledger).createOrReplaceTempView(name)
    return list(VIEWS)


def _output_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_ledger(ledger: Ledger, store: VersionedStore, meta: dict | None = None) -> Ledger:
    """Publish the four tables as one new store version and return them read back.

    Transactions gain txn_month and are stored partitioned by it. Range
    partitioning on (month, user, date) gives each task a contiguous slice, so a
    month is written by few tasks (few files), a hot user's month still splits
    across tasks by date, and row-group statistics stay tight for user and date
    filters.
    """
    spark = ledger.transactions.sparkSession
    version = store.begin()
    version.write("users", ledger.users)
    version.write("categories", ledger.categories)
    version.write("audit_log", ledger.audit)
    txn = ledger.transactions.withColumn(
        "txn_month", (F.year("transaction_date") * 100 + F.month("transaction_date")).cast("int"))
    clustered = txn.repartitionByRange(_output_partitions(spark), "txn_month", "user_id", "transaction_date")
    version.write("transactions", clustered.sortWithinPartitions("txn_month", "user_id", "transaction_date"),
                  partition_by=["txn_month"])
    snapshot = version.commit(meta or {})
    return Ledger(
        users=snapshot.read("users"), categories=snapshot.read("categories"),
        transactions=snapshot.read("transactions"), audit=snapshot.read("audit_log"),
    )


def publish_ledger(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish the four stored tables and register the six analytic views over the published copy.

    Every table is read with its declared schema first, so a missing column or
    another type fails before anything is written. Returns the published
    transactions read back, with txn_month.
    """
    ledger = load_ledger(spark, path, recheck=True)
    published = write_ledger(ledger, _store(spark, out, "publish_ledger"), {"job": "publish_ledger"})
    register_views(published)
    return published.transactions.select(*TXN_COLUMNS, "txn_month")
