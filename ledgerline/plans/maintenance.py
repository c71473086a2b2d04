"""Jobs that let new accounts and categories into the ledger, change categories, and migrate or refresh it.

Each publishes complete versions of a ledger store. `out` names the store; by default every run gets a
new one. A store that already has versions is built on, otherwise the tables in `path` are the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import category_updates, changes, history, merging, migration, new_rows, summaries
from ledgerline.plans import ledger_jobs
from ledgerline.plans.ledger_jobs import open_ledger
from ledgerline.session import new_run_dir
from ledgerline.sources import schemas
from ledgerline.sources.ledger import load_ledger, read_table, table_path
from ledgerline.sources.store import PendingVersion, VersionedStore


def _append(version: PendingVersion, name: str, rows: DataFrame, path: str, source: str) -> None:
    """Add rows to a ledger table; a store that lacks the table first takes over the one in `path`."""
    schema = schemas.TABLES[source]
    if version.base is None or name not in version.base.tables:
        version.reference(name, [table_path(path, source)], schema)
    version.write(name, rows.select(*schema.fieldNames()), append=True)


def insert_users(spark: SparkSession, path: str, out: str | None = None, meta: dict | None = None) -> DataFrame:
    """Let new accounts in and quarantine the lines that break a rule, in one new version."""
    store = VersionedStore(spark, out or new_run_dir(spark, "insert_users"))
    users = open_ledger(store, base=load_ledger(spark, path)).users
    tagged = new_rows.tag_new_users(read_table(spark, path, "new_users"), users, changes.max_id(users, "user_id"))
    version = store.begin()
    _append(version, "users", tagged.where("status = 'accepted'"), path, "ledger_users")
    version.write("rejected_users", tagged.where("status = 'rejected'").select(*schemas.NEW_USERS.fieldNames(), "reasons"))
    version.commit({"job": "insert_users"} | (meta or {}))
    accepted = F.col("status") == "accepted"
    return tagged.select("line_id", "status", "reasons", "user_id",
                         F.when(accepted, F.col("registration_date")).alias("registration_date"),
                         F.when(accepted, F.col("is_active")).alias("is_active"))


def insert_categories(spark: SparkSession, path: str, out: str | None = None, meta: dict | None = None) -> DataFrame:
    """Let new categories in, subcategories with their parents, and quarantine the lines that break a rule."""
    store = VersionedStore(spark, out or new_run_dir(spark, "insert_categories"))
    ledger = open_ledger(store, base=load_ledger(spark, path))
    tagged = new_rows.tag_new_categories(read_table(spark, path, "category_changes"), ledger.users, ledger.categories,
                                         changes.max_id(ledger.categories, "category_id"))
    result = tagged.select("line_id", "status", "reasons", "category_id", F.col("new_parent_id").alias("parent_category_id"),
                           F.col("new_type").alias("type"), F.col("new_is_active").alias("is_active"))
    new = tagged.where("status = 'accepted'").select(
        "category_id", "user_id", "name", "description", F.col("new_type").alias("type"),
        F.col("new_parent_id").alias("parent_category_id"), F.col("received_at").alias("created_at"),
        F.col("new_is_active").alias("is_active"))
    version = store.begin()
    _append(version, "categories", new, path, "ledger_categories")
    version.write("rejected_categories", tagged.where("status = 'rejected'").select(
        *schemas.CATEGORY_CHANGES.fieldNames(), "reasons"))
    version.commit({"job": "insert_categories"} | (meta or {}))
    return result


def update_categories(spark: SparkSession, path: str, out: str | None = None, meta: dict | None = None) -> DataFrame:
    """Apply the changes to stored categories that keep the rules, and quarantine the others."""
    store = VersionedStore(spark, out or new_run_dir(spark, "update_categories"))
    categories = open_ledger(store, base=load_ledger(spark, path)).categories
    tagged = category_updates.tag_category_updates(read_table(spark, path, "category_changes"), categories)
    version = store.begin()
    version.write("categories", category_updates.updated_categories(categories, tagged))
    version.write("rejected_category_updates", tagged.where("status != 'applied'"))
    version.commit({"job": "update_categories"} | (meta or {}))
    return tagged.select("line_id", "category_id", "status", "reasons")


def migrate_ledger(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish a ledger that keeps every declared constraint, with all other rows in quarantine tables."""
    store = VersionedStore(spark, out or new_run_dir(spark, "migrate_ledger"))
    version, ids = store.begin(), {"users": "user_id", "categories": "category_id", "transactions": "transaction_id"}
    for name, rows in migration.split_ledger(load_ledger(spark, path)).items():
        version.write(f"judged_{name}", rows)
        judged = version.read(f"judged_{name}")
        version.write(name, judged.where("status = 'accepted'").drop("status", "reasons"))
        version.write(f"rejected_{name}", judged.where("status = 'rejected'").drop("status"))
    snapshot = version.commit({"job": "migrate_ledger"})
    parts = [snapshot.read(f"judged_{name}").select(F.lit(name).alias("table_name"), F.col(i).alias("row_id"), "status",
                                                    "reasons") for name, i in ids.items()]
    return parts[0].union(parts[1]).union(parts[2])


REFRESH_STAGES = {
    "insert_users": insert_users,
    "insert_categories": insert_categories,
    "update_categories": update_categories,
    "apply_change_feed": ledger_jobs.apply_change_feed,
    "ingest_landing_transactions": ledger_jobs.ingest_landing_transactions,
}


def refresh_ledger(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Bring the ledger up to date with all that arrived, and return the monthly summary of the result.

    Every stage works on the version that the one before published, and notes in its own version that it is
    done. Running the job again on the same store goes on after the last finished stage, so that no line or
    change is applied twice. Transaction ids are never given again, not even those of deleted rows.
    """
    store = VersionedStore(spark, out or new_run_dir(spark, "refresh_ledger"))
    for name, stage in REFRESH_STAGES.items():
        latest = store.latest()
        done = latest.meta.get("stages", []) if latest else []
        if name not in done:
            stage(spark, path, store.root, {"stages": [*done, name]})
    return summaries.monthly_summary(open_ledger(store, base=load_ledger(spark, path)))


def merge_duplicates(spark: SparkSession, path: str, out: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Publish the ledger with merged accounts and categories, and which ones went into which."""
    store = VersionedStore(spark, out or new_run_dir(spark, "merge_duplicates"))
    merged, users, categories = merging.merge_duplicates(load_ledger(spark, path), now or dt.datetime.now().replace(microsecond=0))
    version = store.begin()
    for name, rows in {"users": merged.users, "categories": merged.categories, "transactions": merged.transactions,
                       "audit_log": merged.audit, "merged_users": users, "merged_categories": categories}.items():
        version.write(name, rows)
    return version.commit({"job": "merge_duplicates"}).read("transactions").select(
        "transaction_id", "user_id", "category_id", "amount", "transaction_date", "description", "type")


def restore_transactions(spark: SparkSession, path: str, out: str | None = None,
                         moment: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Publish the transactions as they stood before a past moment, beside the current ones."""
    store, ledger = VersionedStore(spark, out or new_run_dir(spark, "restore_transactions")), load_ledger(spark, path)
    version = store.begin()
    version.write("restored_transactions", history.restore_transactions(
        ledger.transactions, ledger.audit, ledger.categories, moment))
    return version.commit({"job": "restore_transactions", "moment": moment.isoformat()}).read("restored_transactions")
