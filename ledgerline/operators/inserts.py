"""Bulk insertion of new transactions: defaults, generated ids, validation and INSERT audit rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import ts_literal
from ledgerline.functions.ids import assign_ids
from ledgerline.operators.changes import max_id
from ledgerline.operators.landing import insert_audit_rows
from ledgerline.operators.quality import admit_transactions
from ledgerline.sources import schemas
from ledgerline.sources.ledger import Ledger

SYSTEM_ACTOR = "system"


def _defaults(now: dt.datetime) -> dict:
    stamp = ts_literal(now)
    return {
        "ledger_users": {"registration_date": stamp, "is_active": F.lit(True)},
        "ledger_categories": {"created_at": stamp, "is_active": F.lit(True)},
        "ledger_transactions": {"transaction_date": stamp, "created_at": stamp, "updated_at": stamp},
        "transaction_audit_log": {"action_timestamp": stamp, "changed_by": F.lit(SYSTEM_ACTOR)},
    }


def fill_defaults(batch: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Add the columns a batch omits: their default (timestamps `now`, flags true, actor 'system')
    or NULL. A column present with NULL values keeps its NULLs, which the required rule reports."""
    defaults = _defaults(now)[table]
    out = []
    for field in schemas.TABLES[table].fields:
        if field.name in batch.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name, F.lit(None))
            out.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*out)


def insert_transactions(ledger: Ledger, batch: DataFrame, now: dt.datetime, order_by: str,
                        actor: str = SYSTEM_ACTOR, on_error: str = "raise"):
    """Append a batch of new transactions to the ledger.

    Missing columns get their defaults; rows get ids above the largest stored id
    in `order_by` order; the batch is admitted (raise or quarantine); every
    admitted row gets an INSERT audit row. Returns (new ledger, admitted rows,
    rejected rows or None).
    """
    numbered = assign_ids(batch.drop("transaction_id"), order_by, max_id(ledger.transactions, "transaction_id"),
                          "transaction_id")
    rows = fill_defaults(numbered, "ledger_transactions", now)
    admitted = admit_transactions(ledger, rows, on_error)
    accepted, rejected = (admitted, None) if on_error == "raise" else admitted
    audit = insert_audit_rows(accepted, max_id(ledger.audit, "audit_id"), actor=actor)
    return (
        ledger.replace(transactions=ledger.transactions.unionByName(accepted),
                       audit=ledger.audit.unionByName(audit)),
        accepted,
        rejected,
    )


def admit_feed_inserts(ledger: Ledger, feed: DataFrame) -> DataFrame:
    """The change feed's INSERT rows checked as one batch of new transactions against the stored ledger.

    Each distinct seq is one row, tagged accepted or rejected with the rules it
    breaks; an id already stored or inserted twice counts as a duplicate.
    """
    inserts = feed.where(F.col("op") == "INSERT").dropDuplicates(["seq"])
    rows = inserts.select(
        "seq", "transaction_id", "user_id", "category_id", "amount", "transaction_date", "description", "type",
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"),
    )
    accepted, rejected = admit_transactions(ledger, rows, on_error="quarantine")
    return accepted.withColumn("status", F.lit("accepted")).withColumn(
        "reasons", F.array().cast("array<string>")).unionByName(rejected).select(
        "seq", "transaction_id", "user_id", "category_id", "amount", "status", "reasons")
