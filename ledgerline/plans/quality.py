"""Jobs for the integrity rules and request guards over the stored tables in folder `path`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import guards, inserts, quality
from ledgerline.session import new_run_dir
from ledgerline.sources.ledger import load_ledger, read_table
from ledgerline.sources.store import VersionedStore


def check_required(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_required(load_ledger(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_lengths(load_ledger(spark, path))


def check_enums(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_enums(load_ledger(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(load_ledger(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_unique(load_ledger(spark, path))


def check_email(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_email(load_ledger(spark, path))


def check_positive_amount(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_positive_amount(load_ledger(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(load_ledger(spark, path))


def check_self_parent(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_self_parent(load_ledger(spark, path))


def check_category_type(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_category_type(load_ledger(spark, path))


def check_landing_types(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_landing_types(read_table(spark, path, "transaction_landing"))


def cross_user_transactions(spark: SparkSession, path: str) -> DataFrame:
    return quality.cross_user_transactions(load_ledger(spark, path))


def require_user(spark: SparkSession, path: str) -> DataFrame:
    ledger = load_ledger(spark, path)
    return guards.unknown_user_requests(read_table(spark, path, "report_requests"), ledger.users)


def check_request(spark: SparkSession, path: str) -> DataFrame:
    return guards.request_failures(read_table(spark, path, "report_requests"))


def quarantine_transactions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Tag every stored transaction, then publish the clean rows and the rejected rows with reasons.

    Both tables come from one write of the tagged rows, partitioned by status:
    `transactions_by_status/status=accepted` is the clean table and
    `status=rejected` the quarantine. Returns the tagged rows read back.
    """
    store = VersionedStore(spark, out or new_run_dir(spark, "quarantine_transactions"))
    tagged = quality.tag_transactions(load_ledger(spark, path))
    version = store.begin()
    version.write("transactions_by_status", tagged, partition_by=["status"])
    snapshot = version.commit({"job": "quarantine_transactions"})
    return snapshot.read("transactions_by_status").select(
        "transaction_id", "user_id", "category_id", "amount", "status", "reasons")


def admit_feed_inserts(spark: SparkSession, path: str) -> DataFrame:
    """Check the feed's INSERT rows as one batch of new transactions (nothing is written)."""
    return inserts.admit_feed_inserts(load_ledger(spark, path), read_table(spark, path, "transaction_feed"))
