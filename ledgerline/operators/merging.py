"""Merging accounts that share an email, and equal categories of one owner, without losing a transaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import ts_literal
from ledgerline.functions.ids import assign_ids
from ledgerline.operators.changes import max_id
from ledgerline.operators.keys import small_side
from ledgerline.operators.new_rows import folded
from ledgerline.session import stored
from ledgerline.sources import schemas
from ledgerline.sources.ledger import Ledger


def _merged_into(rows: DataFrame, id_col: str, values: list) -> DataFrame:
    """(id, kept): rows whose values equal those of a row with a smaller id, and the smallest such id."""
    names = [f"_v{i}" for i in range(len(values))]
    keyed = rows.select(F.col(id_col).alias("id"), *[v.alias(n) for v, n in zip(values, names)]).dropna()
    kept = keyed.groupBy(*names).agg(F.min("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return small_side(keyed.join(kept, names).where("id != kept").select("id", "kept"))


def _renamed(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Rows with the ids in `column` replaced by the kept ones."""
    kept = merged.select(F.col("id").alias(column), F.col("kept").alias("_kept"))
    return rows.join(kept, column, "left").withColumn(column, F.coalesce("_kept", column)).select(*rows.columns)


def merge_duplicates(ledger: Ledger, now: dt.datetime, actor: str = "system") -> tuple[Ledger, DataFrame, DataFrame]:
    """The ledger after merging, and which user and which category (id) went into which (kept).

    The smallest id is kept. Emails and names are compared without regard to case and accents, types
    exactly; a NULL equals nothing. Every transaction stays, and one whose owner or category changed gets an
    UPDATE audit row. Older audit rows name the kept account. A category that would become its own parent
    has none afterwards.
    """
    users = _merged_into(ledger.users, "user_id", [folded("email")])
    owned = stored(_renamed(ledger.categories, "user_id", users), "categories")
    categories = _merged_into(owned, "category_id", [F.col("user_id"), F.col("type"), folded("name")])
    left = owned.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_anti")
    left = _renamed(left, "parent_category_id", categories).withColumn(
        "parent_category_id", F.when(F.col("parent_category_id") != F.col("category_id"), F.col("parent_category_id")))
    marked = ledger.transactions.withColumns({"_user": F.col("user_id"), "_category": F.col("category_id")})
    moved = stored(_renamed(_renamed(marked, "user_id", users), "category_id", categories), "transactions")
    changed = moved.where(~F.col("user_id").eqNullSafe(F.col("_user")) | ~F.col("category_id").eqNullSafe(F.col("_category")))
    updates = changed.select(
        "transaction_id", "user_id", F.lit("UPDATE").alias("action_type"), F.col("amount").alias("old_amount"),
        F.col("amount").alias("new_amount"), F.col("_category").alias("old_category_id"),
        F.col("category_id").alias("new_category_id"), ts_literal(now).alias("action_timestamp"),
        F.lit(actor).alias("changed_by"))
    audit = _renamed(ledger.audit, "user_id", users).unionByName(assign_ids(
        updates, "transaction_id", max_id(ledger.audit, "audit_id"), "audit_id").select(*schemas.AUDIT_LOG.fieldNames()))
    result = Ledger(
        users=ledger.users.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(*ledger.users.columns),
        categories=left.select(*ledger.categories.columns), transactions=moved.drop("_user", "_category"), audit=audit)
    return result, users, categories
