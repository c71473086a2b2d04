"""Category trees of any depth: ancestor paths, cycles and subtree totals.

Every category starts with a path of itself alone. In each step an open path is continued by the whole path
that its next ancestor has by then, so that paths double in length and the number of joins grows with the
logarithm of the deepest chain. A path closes at a root, a missing parent or a repeated category; roots are
closed from the start and never joined on. Each step is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.session import stored


def _links(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("category_id").alias("_node"),
                             F.col("parent_category_id").alias("_next")).dropDuplicates(["_node"])


def category_paths(categories: DataFrame) -> DataFrame:
    """Per category: the chain of ancestors up to where it stops, with the reason it stops.

    Columns: category_id, top_category_id, depth, path (ids from the category
    itself), end_reason ('root', 'missing_parent' or 'cycle'), and closing_id,
    the id that would have repeated for a cycle (NULL otherwise).
    """
    state = _links(categories).select(
        F.col("_node").alias("category_id"), F.array("_node").alias("path"), F.col("_next").alias("next"),
        F.when(F.col("_next").isNull(), F.lit("root")).alias("end_reason"), F.lit(None).cast("bigint").alias("closing_id"))
    state = stored(state, "paths")
    while not state.where("next IS NOT NULL").isEmpty():
        onward = state.select(F.col("category_id").alias("next"), F.col("path").alias("_path"), F.col("next").alias("_next"),
                              F.col("end_reason").alias("_reason"), F.col("closing_id").alias("_closing"))
        # The first category ahead that the path already holds closes it.
        met = F.when(F.arrays_overlap("path", "_path"),
                     F.get(F.filter("_path", lambda node: F.array_contains("path", node)), F.lit(0)))
        missing, looped = F.col("_path").isNull(), F.col("_met").isNotNull()
        longer = state.where("next IS NOT NULL").join(onward, "next", "left").withColumn("_met", met).select(
            "category_id",
            F.when(missing, F.col("path"))
            .when(looped, F.concat("path", F.slice("_path", F.lit(1), F.array_position("_path", F.col("_met")).cast("int") - 1)))
            .otherwise(F.concat("path", "_path")).alias("path"),
            F.when(~looped, F.col("_next")).alias("next"),
            F.when(missing, F.lit("missing_parent")).when(looped, F.lit("cycle")).otherwise(F.col("_reason")).alias("end_reason"),
            F.coalesce("_met", "_closing").alias("closing_id"))
        state = stored(state.where("next IS NULL").unionByName(longer), "paths")
    return state.select(
        "category_id",
        F.element_at("path", -1).alias("top_category_id"),
        (F.size("path") - 1).cast("int").alias("depth"),
        "path",
        "end_reason",
        "closing_id",
    )


def category_cycles(categories: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Categories on a loop of parent references, with the loop's length and smallest id.

    A category is on a loop exactly when its own path closes back onto itself;
    then the path lists the whole loop.
    """
    paths = category_paths(categories) if paths is None else paths
    on_loop = paths.where((F.col("end_reason") == "cycle") & (F.col("closing_id") == F.col("category_id")))
    return on_loop.select(
        "category_id",
        F.array_min("path").alias("cycle_id"),
        F.size("path").cast("int").alias("cycle_length"),
    )


def category_rollup_totals(categories: DataFrame, transactions: DataFrame,
                           paths: DataFrame | None = None) -> DataFrame:
    """Each category's own total and the total and row count of its whole subtree.

    A category's subtree is every category whose path reaches it; since a path
    holds each node once, every transaction counts once per ancestor even inside
    cycles. Facts are aggregated per category first; only those small rows are
    spread to the ancestors.
    """
    paths = category_paths(categories) if paths is None else paths
    own = transactions.groupBy("category_id").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    spread = paths.select(F.col("category_id").alias("_from"), F.explode("path").alias("category_id"))
    subtree = spread.join(own.withColumnRenamed("category_id", "_from"), "_from").groupBy("category_id").agg(
        F.sum("_sum").alias("_subtree_sum"), F.sum("_n").alias("_subtree_n"))
    ids = categories.select("category_id").distinct()
    return ids.join(own, "category_id", "left").join(subtree, "category_id", "left").select(
        "category_id",
        F.coalesce(money.as_money_sum(F.col("_sum")), money.zero_sum()).alias("own_total"),
        F.coalesce(money.as_money_sum(F.col("_subtree_sum")), money.zero_sum()).alias("subtree_total"),
        F.coalesce(F.col("_subtree_n"), F.lit(0)).cast("bigint").alias("subtree_count"),
    )
