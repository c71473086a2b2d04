"""Comparing the monthly cost of a category with that of equally named categories of all users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.ids import assign_ids
from ledgerline.operators.quality import COLLATION

PEERS = ["label", "year", "month"]


def spending_vs_peers(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Per expense category and month: its total, and where that stands among categories of the same name.

    Surrounding spaces, case and accents of names don't matter. All totals are numbered once in order of
    month, name and size, in ranges over many tasks. Places within a group of peers, its middle and the
    number of smaller totals follow from these numbers, so that no task sorts all users of a common name.
    """
    names = categories.where("type = 'expense'").select(
        "category_id", F.collate(F.trim("name"), COLLATION).alias("name"))
    # A name is known by the smallest category that has it.
    labels = names.join(names.groupBy("name").agg(F.min("category_id").alias("label")), "name").select("category_id", "label")
    totals = transactions.where("type = 'expense' AND transaction_date IS NOT NULL AND amount IS NOT NULL").groupBy(
        "category_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).agg(
        money.money_sum(F.col("amount")).alias("total_amount")).join(labels, "category_id")
    placed = assign_ids(totals, ["year", "month", "label", "total_amount", "category_id"], 0, "place")
    groups = placed.groupBy(*PEERS).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("peer_count"))
    middle = placed.join(groups, PEERS).where(
        (F.col("place") == F.col("first") + F.floor((F.col("peer_count") - 1) / 2))
        | (F.col("place") == F.col("first") + F.floor(F.col("peer_count") / 2))).groupBy(*PEERS).agg(
        (F.sum("total_amount") / F.count(F.lit(1))).cast("double").alias("median_amount"))
    equal = placed.groupBy(*PEERS, "total_amount").agg(F.min("place").alias("lowest"))
    return placed.join(equal, [*PEERS, "total_amount"]).join(groups.join(middle, PEERS), PEERS).select(
        "category_id", "year", "month", "total_amount", "peer_count", "median_amount",
        ((F.col("lowest") - F.col("first")) / F.col("peer_count")).cast("double").alias("share_below"))


SPENDING_VS_PEERS_SQL = """
WITH totals AS (
  SELECT t.category_id, year(transaction_date) AS year, month(transaction_date) AS month, sum(amount) AS total_amount,
         any_value(strip_accents(lower(trim(c.name)))) AS name
  FROM ledger_transactions t JOIN ledger_categories c ON c.category_id = t.category_id AND c.type = 'expense'
  WHERE t.type = 'expense' AND transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2, 3)
SELECT category_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(total_amount AS DECIMAL(22,2)) AS total_amount, count(*) OVER peers AS peer_count,
       median(CAST(total_amount AS DOUBLE)) OVER peers AS median_amount,
       (rank() OVER (PARTITION BY year, month, name ORDER BY total_amount) - 1) / count(*) OVER peers AS share_below
FROM totals WINDOW peers AS (PARTITION BY year, month, name)
"""
