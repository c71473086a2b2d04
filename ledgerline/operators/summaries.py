"""Analytic views over the whole ledger: monthly summaries, balances, rankings, hierarchy.

Facts are aggregated before they meet the dimensions, so every join sees at most
one row per key from the fact side, and the hot user's rows are combined map-side
by the partial aggregates instead of being shuffled one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.sources.ledger import Ledger

MONTHLY_SUMMARY_COLUMNS = [
    "user_id", "username", "year", "month", "total_income", "total_expense", "net_balance",
    "income_categories_count", "expense_categories_count",
]


def monthly_summary(ledger: Ledger) -> DataFrame:
    """Per user and calendar month: income, expense, net flow and distinct categories used per type.

    Transactions are attributed by their own user_id; those of unknown users are
    ignored. A user without transactions keeps one row with NULL year and month,
    zero totals and counts, and a NULL net balance. NULL dates form their own row.
    Rows of the other type add 0 to a total, and NULL amounts add nothing, so a total
    is NULL when all of the month's rows are of its type and none has an amount.
    """
    t = ledger.transactions
    # First pass: one row per (user, month, type, category). This is also where
    # the distinct category counts come from, with no Expand of the input.
    per_category = t.groupBy(
        "user_id",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        "type",
        "category_id",
    ).agg(F.sum("amount").alias("amount"))
    per_month = per_category.groupBy("user_id", "year", "month").agg(
        money.money_sum(F.when(money.is_income(), F.col("amount")).otherwise(money.zero_sum())).alias("total_income"),
        money.money_sum(F.when(money.is_expense(), F.col("amount")).otherwise(money.zero_sum())).alias("total_expense"),
        money.money_sum(money.signed_amount()).alias("net_balance"),
        F.count(F.when(money.is_income(), F.col("category_id"))).alias("income_categories_count"),
        F.count(F.when(money.is_expense(), F.col("category_id"))).alias("expense_categories_count"),
        F.lit(True).alias("_hit"),
    )
    idle = F.col("_hit").isNull()
    return ledger.users.select("user_id", "username").join(per_month, "user_id", "left").select(
        "user_id",
        "username",
        "year",
        "month",
        F.when(idle, money.zero_sum()).otherwise(F.col("total_income")).alias("total_income"),
        F.when(idle, money.zero_sum()).otherwise(F.col("total_expense")).alias("total_expense"),
        "net_balance",
        F.when(idle, F.lit(0).cast("bigint")).otherwise(F.col("income_categories_count")).alias("income_categories_count"),
        F.when(idle, F.lit(0).cast("bigint")).otherwise(F.col("expense_categories_count")).alias("expense_categories_count"),
    )


def monthly_category_summary(ledger: Ledger, compat: bool = False) -> DataFrame:
    """Per category and calendar month: total amount and transaction count.

    Transactions are attributed by category, whatever their own user or type.
    Categories whose owner is a known user are kept; an unused one gets a single
    row with NULL month and total and a count of 0 (1 with compat=True, the count
    a left join's COUNT(*) gives).
    """
    per_month = ledger.transactions.groupBy(
        "category_id",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    ).agg(
        money.money_sum(F.col("amount")).alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    owners = ledger.users.select("user_id", "username")
    categories = ledger.categories.select(
        "category_id", "user_id", F.col("name").alias("category_name"), F.col("type").alias("category_type")
    ).join(owners, "user_id")
    unused_count = F.lit(1 if compat else 0).cast("bigint")
    return categories.join(per_month, "category_id", "left").select(
        "user_id",
        "username",
        "category_id",
        "category_name",
        "category_type",
        "year",
        "month",
        "total_amount",
        F.coalesce(F.col("transaction_count"), unused_count).alias("transaction_count"),
    )


def user_balances(ledger: Ledger) -> DataFrame:
    """Per user: all-time signed balance (0 when empty), lifetime income and expense (NULL when none)."""
    per_user = ledger.transactions.groupBy("user_id").agg(
        money.money_sum(money.signed_amount()).alias("current_balance"),
        money.money_sum(money.amount_if(money.is_income())).alias("lifetime_income"),
        money.money_sum(money.amount_if(money.is_expense())).alias("lifetime_expense"),
    )
    return ledger.users.select("user_id", "username", "full_name").join(per_user, "user_id", "left").select(
        "user_id",
        "username",
        "full_name",
        F.coalesce(F.col("current_balance"), money.zero_sum()).alias("current_balance"),
        "lifetime_income",
        "lifetime_expense",
    )


def top_categories(ledger: Ledger, kind: str, k: int = 3) -> DataFrame:
    """Each user's categories of type `kind` ranked by all-time total, ranks 1..k with ties.

    Totals cover every transaction of the category, whatever its user, type or
    date; unused categories have a NULL total, rank after all others and tie.
    The rank filter becomes a per-user group limit that Spark applies before and
    after the shuffle, so a user with many categories never ships them all.
    """
    totals = ledger.transactions.groupBy("category_id").agg(money.money_sum(F.col("amount")).alias("total_amount"))
    candidates = (
        ledger.categories.where(F.col("type") == F.lit(kind))
        .select("category_id", "user_id", F.col("name").alias("category_name"))
        .join(ledger.users.select("user_id", "username"), "user_id")
    )
    ranked = candidates.join(totals, "category_id", "left").withColumn(
        "category_rank",
        F.rank().over(Window.partitionBy("user_id").orderBy(F.col("total_amount").desc_nulls_last())),
    )
    return ranked.where(F.col("category_rank") <= k).select(
        "user_id", "username", "category_id", "category_name", "total_amount", "category_rank"
    )


def top_expense_categories(ledger: Ledger, k: int = 3) -> DataFrame:
    return top_categories(ledger, "expense", k)


def top_income_categories(ledger: Ledger, k: int = 3) -> DataFrame:
    return top_categories(ledger, "income", k)


def category_hierarchy(ledger: Ledger) -> DataFrame:
    """Every category of a known user with its direct parent's id, name and type (NULL for roots)."""
    parents = ledger.categories.select(
        F.col("category_id").alias("_parent_id"),
        F.col("name").alias("parent_category_name"),
        F.col("type").alias("parent_category_type"),
    )
    children = ledger.categories.select(
        "category_id", "name", "user_id", "parent_category_id"
    ).join(ledger.users.select("user_id", "username"), "user_id")
    # Most categories are roots; they skip the join, where all their NULL keys would meet in one task.
    has_parent = F.col("parent_category_id").isNotNull()
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in parents.schema.fields]
    with_parent = children.where(has_parent).join(parents, F.col("parent_category_id") == F.col("_parent_id"), "left")
    return with_parent.unionByName(children.where(~has_parent).select("*", *nothing)).select(
        F.col("_parent_id").alias("parent_category_id"),
        "parent_category_name",
        "parent_category_type",
        F.col("category_id").alias("child_category_id"),
        F.col("name").alias("child_category_name"),
        "user_id",
        "username",
    )
