"""Splitting a whole ledger into rows that keep every declared constraint and rows that don't.

A row that depends on a rejected one is rejected too: categories of rejected users, children of rejected
categories at any depth, and transactions of either. Parents may form loops, which are no fault by
themselves, so a category stays unless some ancestor is bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.acceptance import beaten_by_holder, claims_of, refused_lines
from ledgerline.operators.changes import reduce_stored
from ledgerline.operators.keys import small_side
from ledgerline.operators.new_rows import failed, folded, is_missing, marked, too_long
from ledgerline.session import stored
from ledgerline.sources import schemas
from ledgerline.sources.ledger import Ledger


def _status(rows: DataFrame) -> DataFrame:
    return rows.withColumn("status", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected")))


def _is_type(column: str = "type"):
    return F.lower(column).isin(*schemas.TXN_TYPES)


def split_users(users: DataFrame) -> DataFrame:
    """Users with status and reasons: required, length, email, unique (an accepted user with a smaller id)."""
    own = {"required": is_missing(*schemas.REQUIRED["users"]), "length": too_long("users"),
           "email": ~F.col("email").like("%@%.%")}
    rows = users.withColumn("_own", failed(own))
    fit = rows.where(F.size("_own") == 0).select(F.col("user_id").alias("line"), F.lit(None).cast("bigint").alias("needs"))
    # One number for each value: even ones for usernames, odd ones for emails.
    claims = stored(claims_of(users, "user_id", [folded("username")]).select("line", (F.col("claim") * 2).alias("claim")).union(
        claims_of(users, "user_id", [folded("email")]).select("line", (F.col("claim") * 2 + 1).alias("claim"))), "claims")
    accepted = fit.join(refused_lines(fit, claims), "line", "left_anti")
    repeats = small_side(beaten_by_holder(claims, accepted))
    rows = marked(rows, repeats, "user_id", "_repeats")
    return _status(rows.select(*users.columns, F.concat("_own", failed({"unique": F.col("_repeats")})).alias("reasons")))


def with_bad_ancestors(nodes: DataFrame) -> DataFrame:
    """Of nodes (id, parent, bad), the ids that have a bad or missing ancestor, not counting themselves.

    Each step looks twice as far up as the one before. If a step finds nothing new, nothing lies further up
    either: what is above a bad ancestor would have been found from the nodes in between.
    """
    parents = nodes.select(F.col("id").alias("parent"), F.col("bad").alias("parent_bad"))
    state = stored(nodes.where("parent IS NOT NULL AND parent != id").join(parents, "parent", "left").select(
        "id", F.coalesce("parent_bad", F.lit(True)).alias("hit"), F.col("parent").alias("up")), "ancestors")
    found, now = None, state.where("hit").count()
    while now != found:
        above = state.select(F.col("id").alias("up"), F.col("hit").alias("up_hit"), F.col("up").alias("next"))
        state = stored(state.join(above, "up", "left").select(
            "id", (F.col("hit") | F.coalesce("up_hit", F.lit(False))).alias("hit"), F.col("next").alias("up")), "ancestors")
        found, now = now, state.where("hit").count()
    return state.where("hit").select("id")


def split_categories(categories: DataFrame, accepted_users: DataFrame) -> DataFrame:
    """Categories with status and reasons.

    In order: required, length, enum, self_parent, user_fk, unique (a smaller id that fails nothing but
    perhaps parent_fk), parent_fk.
    """
    users = accepted_users.select("user_id", F.lit(True).alias("_user"))
    own = {"required": is_missing(*schemas.REQUIRED["categories"]), "length": too_long("categories"),
           "enum": ~_is_type(), "self_parent": F.col("parent_category_id") == F.col("category_id"),
           "user_fk": F.col("user_id").isNotNull() & F.col("_user").isNull()}
    rows = stored(categories.join(users, "user_id", "left").withColumn("_own", failed(own)).drop("_user"), "categories")
    # The smallest id that fails no rule of its own holds the name, so every later one repeats it.
    claims = claims_of(rows, "category_id", [F.col("user_id"), F.col("type"), folded("name")])
    fit = rows.where(F.size("_own") == 0).select(F.col("category_id").alias("line"))
    rows = marked(rows, beaten_by_holder(stored(claims, "claims"), fit), "category_id", "_repeats")
    rows = stored(rows.select(*categories.columns, F.concat("_own", failed({"unique": F.col("_repeats")})).alias("_own")),
                  "categories")
    lost = with_bad_ancestors(rows.select(F.col("category_id").alias("id"), F.col("parent_category_id").alias("parent"),
                                          (F.size("_own") > 0).alias("bad")))
    rows = marked(rows, lost.withColumnRenamed("id", "line"), "category_id", "_lost")
    return _status(rows.select(*categories.columns, F.concat("_own", failed({"parent_fk": F.col("_lost")})).alias("reasons")))


def split_transactions(transactions: DataFrame, accepted_users: DataFrame, accepted_categories: DataFrame) -> DataFrame:
    """Transactions, one per id, with status and reasons.

    In order: required, length, enum, positive, user_fk, category_fk, type_match. Lookups run on the
    distinct keys of the transactions, so a busy user's rows aren't gathered.
    """
    rows = reduce_stored(transactions)
    no_user = small_side(transactions.select("user_id").dropna().distinct().join(
        accepted_users.select("user_id"), "user_id", "left_anti").withColumn("_no_user", F.lit(True)))
    pairs = transactions.select("category_id", F.lower("type").alias("_type")).where("category_id IS NOT NULL").distinct()
    kinds = accepted_categories.select("category_id", F.lower("type").alias("_kind"))
    bad = small_side(pairs.join(kinds, "category_id", "left").where("_kind IS NULL OR _kind != _type").select(
        "category_id", F.coalesce("_type", F.lit("\0")).alias("_type"), F.col("_kind").isNull().alias("_no_category")))
    rows = rows.withColumn("_type", F.coalesce(F.lower("type"), F.lit("\0"))).join(no_user, "user_id", "left").join(
        bad, ["category_id", "_type"], "left")
    rules = {"required": is_missing(*schemas.REQUIRED["transactions"]), "length": too_long("transactions"),
             "enum": ~_is_type(), "positive": F.col("amount") <= 0, "user_fk": F.col("_no_user"),
             "category_fk": F.col("_no_category"), "type_match": ~F.col("_no_category")}
    return _status(rows.select(*transactions.columns, failed(rules).alias("reasons")))


def split_ledger(ledger: Ledger) -> dict[str, DataFrame]:
    """Users, categories and transactions, each with status and reasons; every table depends on the ones before."""
    users = stored(split_users(ledger.users), "users")
    accepted_users = users.where("status = 'accepted'")
    categories = stored(split_categories(ledger.categories, accepted_users), "categories")
    transactions = split_transactions(ledger.transactions, accepted_users, categories.where("status = 'accepted'"))
    return {"users": users, "categories": categories, "transactions": transactions}
