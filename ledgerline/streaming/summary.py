"""Keep every user's monthly summary current from the change feed read as a stream.

A versioned store holds one version per micro-batch. Beside the transactions as they stand (see `state`) it
has these tables, cut into buckets of users, so that a micro-batch opens only those that its rows fall in:

* `cells`: per user, month, type and category the number of transactions, of amounts, and their sum;
* `users` and `summary`: the accounts, and the published summary of each.

A changed transaction is taken out of the cell it was counted in and added to the one it belongs to now,
so nothing is left behind where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.session import stored
from ledgerline.sources.store import Snapshot, VersionedStore
from ledgerline.streaming import state

CELL = ["user_id", "year", "month", "type", "category_id"]


def to_cells(transactions: DataFrame, weight: int) -> DataFrame:
    """Transactions counted into cells, with weight 1 to add and -1 to take them out."""
    return transactions.groupBy("user_id", F.year("transaction_date").alias("year"),
                                F.month("transaction_date").alias("month"), "type", "category_id").agg(
        (F.count(F.lit(1)) * weight).alias("n"), (F.count("amount") * weight).alias("amounts"),
        (F.coalesce(money.money_sum(F.col("amount")), money.zero_sum()) * weight).cast(money.MONEY_SUM_SQL).alias("amount"))


def merged_cells(cells: DataFrame) -> DataFrame:
    """Equal cells added up; a cell whose transactions have all gone disappears."""
    return cells.groupBy(*CELL).agg(F.sum("n").alias("n"), F.sum("amounts").alias("amounts"),
                                    money.money_sum(F.col("amount")).alias("amount")).where("n != 0")


def summarise_cells(cells: DataFrame, users: DataFrame) -> DataFrame:
    """The monthly summary, as `summaries.monthly_summary` defines it, from cells."""

    def total(own: Column) -> Column:
        amount = F.sum(F.when(own, F.col("amount")).otherwise(money.zero_sum())).cast(money.MONEY_SUM_SQL)
        # NULL if all rows of the month are of this type and none has an amount.
        return F.when(F.sum(F.when(own, F.col("amounts")).otherwise(F.col("n"))) > 0, amount)

    income, expense = (F.coalesce(x, F.lit(False)) for x in (money.is_income(), money.is_expense()))
    months = cells.groupBy("user_id", "year", "month").agg(
        total(income).alias("total_income"), total(expense).alias("total_expense"),
        F.when(F.sum("amounts") > 0, money.money_sum(money.signed_amount())).alias("net_balance"),
        F.count(F.when(income, F.col("category_id"))).alias("income_categories_count"),
        F.count(F.when(expense, F.col("category_id"))).alias("expense_categories_count"), F.lit(True).alias("_hit"))
    idle = F.col("_hit").isNull()
    zeros = {"total_income": money.zero_sum(), "total_expense": money.zero_sum(),
             "income_categories_count": F.lit(0).cast("bigint"), "expense_categories_count": F.lit(0).cast("bigint")}
    return users.select("user_id", "username").join(months, "user_id", "left").select(
        "user_id", "username", "year", "month",
        *[F.when(idle, zeros[c]).otherwise(F.col(c)).alias(c) if c in zeros else F.col(c) for c in (
            "total_income", "total_expense", "net_balance", "income_categories_count", "expense_categories_count")])


def init_summary(store: VersionedStore, transactions: DataFrame, users: DataFrame,
                 rows_per_bucket: int = state.ROWS_PER_BUCKET) -> Snapshot:
    """Create the state before the first feed row, unless the store already has one."""
    latest = store.latest()
    if latest is not None:
        return latest
    version = store.begin()
    buckets = state.write_first_state(version, transactions, rows_per_bucket)
    every, by_user = list(range(buckets)), state.bucket_of("user_id", buckets)
    version.write_buckets("users", users, by_user, every)
    version.write_buckets("cells", to_cells(version.read("stored"), 1), by_user, every)
    version.write_buckets("summary", summarise_cells(version.read("cells"), version.read("users")), by_user, every)
    return version.commit({"batch_id": -1, "buckets": buckets})


def apply_batch(store: VersionedStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of feed rows and publish the summary; a batch already applied is skipped."""
    current = store.latest()
    if current.meta["batch_id"] >= batch_id:
        return
    buckets, version = current.meta["buckets"], store.begin()
    by_user = state.bucket_of("user_id", buckets)
    step = state.advance(current, version, batch)
    if step is None:
        version.commit(current.meta | {"batch_id": batch_id})
        return
    moved = step.before.join(step.after.select("transaction_id"), "transaction_id", "left_semi").where("present")
    delta = to_cells(moved, -1).unionByName(to_cells(step.after.where("present"), 1))
    # Cells that nothing entered or left in the end are untouched; an edited amount keeps the number of rows.
    delta = stored(delta.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in ("n", "amounts")], money.money_sum(
        F.col("amount")).alias("amount")).where("n != 0 OR amounts != 0 OR amount != 0"), "delta")
    owners = state.touched_buckets(delta, "user_id", buckets)
    if owners:
        version.write_buckets("cells", merged_cells(current.read_buckets("cells", owners).unionByName(delta)), by_user, owners)
        cells = version.read_buckets("cells", owners)
        version.write_buckets("summary", summarise_cells(cells, current.read_buckets("users", owners)), by_user, owners)
    version.commit(current.meta | {"batch_id": batch_id})


def run_summary_stream(feed_stream: DataFrame, store: VersionedStore, checkpoint: str, processing_time: str | None = None):
    """Start the streaming query that keeps the summary in the store current; returns the StreamingQuery.

    Without a processing time it ends when the available input is consumed.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return feed_stream.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(
        lambda rows, batch_id: apply_batch(store, rows, batch_id)).start()
