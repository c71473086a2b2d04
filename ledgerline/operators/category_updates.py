"""Changes to stored categories, each judged against the categories as earlier changes left them.

All rules but one look at the change alone or at which categories exist, which no change alters. Only
whether a name is free depends on earlier changes, as each of them may take one name and free another.
Changes to very busy owners are not gathered: two window passes decide all changes at once, the first by
category (the name it had before each change), the second by name (how many categories hold it then).
Both assume which changes apply, at first all that keep the other rules, and are repeated until the
outcome confirms the assumption. A change's outcome depends on earlier changes only, so each pass
settles at least the next undecided change of every name, and the result is that of a plain loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.acceptance import claims_of
from ledgerline.operators.keys import small_side
from ledgerline.operators.new_rows import failed, folded, held_by_stored, is_missing, marked, too_long
from ledgerline.session import stored
from ledgerline.sources import schemas

# Place of the stored categories before all changes.
_BEFORE = -1


def _name_conflicts(events: DataFrame) -> DataFrame:
    """Changes (line) whose name another category holds at that point.

    `events` has one row per change and one per stored category, at `_BEFORE`: line, category_id, claim (the
    number of its name; NULL if no other category ever has it) and applies.
    """
    earlier = Window.partitionBy("category_id").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    # A name that no other category has is 0 here, so that it still replaces the one before.
    name = F.coalesce("claim", F.lit(0))
    held = events.withColumn("had", F.last(F.when(F.col("applies"), name), ignorenulls=True).over(earlier))
    moves = held.where("applies")
    steps = moves.select(F.col("claim").alias("name"), "line", F.lit(1).alias("step")).union(
        moves.select(F.col("had").alias("name"), "line", F.lit(-1).alias("step"))).where("name > 0")
    # One row for each name and line, so that very busy names have no more rows than changes.
    steps = steps.groupBy("name", "line").agg(F.sum("step").alias("step"))
    asked = held.where(F.col("claim").isNotNull() & (F.col("line") != _BEFORE)).select(
        F.col("claim").alias("name"), "line", F.lit(0).cast("bigint").alias("step"),
        F.when(F.col("had") == F.col("claim"), 1).otherwise(0).alias("own"))
    before = Window.partitionBy("name").orderBy("line").rangeBetween(Window.unboundedPreceding, -1)
    every = steps.withColumn("own", F.lit(None).cast("int")).unionByName(asked)
    return every.withColumn("holders", F.sum("step").over(before)).where(
        F.col("own").isNotNull() & (F.coalesce("holders", F.lit(0)) > F.col("own"))).select("line")


def tag_category_updates(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per distinct UPDATE line with status 'applied', 'rejected' or 'unmatched', and the reasons.

    Rules in the order they are listed: required, length, enum, self_parent, parent_fk, unique. A line whose
    category isn't stored is unmatched and has no reasons. Longer loops of parents are allowed.
    """
    rows = changes.where("op = 'UPDATE'").dropDuplicates(["line_id"])
    ids = [F.col("category_id")]
    rows = marked(rows, held_by_stored(rows, "line_id", ids, categories, ids), "line_id", "_matched")
    rows = marked(rows, held_by_stored(rows, "line_id", [F.col("parent_category_id")], categories, ids), "line_id", "_parent")
    own_type = F.lower("type")
    own = {"required": is_missing("name", "type", "is_active"), "length": too_long("categories"),
           "enum": ~own_type.isin(*schemas.TXN_TYPES),
           "self_parent": F.col("parent_category_id") == F.col("category_id"),
           "parent_fk": F.col("parent_category_id").isNotNull() & ~F.col("_parent")}
    rows = stored(rows.withColumn("_own", failed(own)), "category_updates")

    changed = rows.where("_matched").select("category_id").distinct()
    owners = categories.join(changed, "category_id", "left_semi").select("category_id", F.col("user_id").alias("owner"))
    updates = rows.where("_matched").join(owners, "category_id").select(
        (F.col("line_id") * 2 + 2).alias("row"), F.col("line_id").alias("line"), "category_id", "owner",
        own_type.alias("kind"), folded("name").alias("label"), (F.size("_own") == 0).alias("fit"))
    # Stored categories count if they change or hold a name that a change asks for.
    key = ["owner", "kind", "label"]
    wanted = small_side(updates.select(*key).dropna().distinct())
    named = categories.select("category_id", F.col("user_id").alias("owner"), own_type.alias("kind"),
                              folded("name").alias("label"))
    relevant = named.join(wanted, key, "left_semi").select("category_id").union(changed).distinct()
    before = named.join(relevant, "category_id", "left_semi").select(
        (F.col("category_id") * 2 + 3).alias("row"), F.lit(_BEFORE).cast("bigint").alias("line"), "category_id", *key,
        F.lit(True).alias("fit"))
    events = stored(updates.unionByName(before), "events")
    claims = claims_of(events, "row", [F.col(c) for c in key]).withColumnRenamed("line", "row")
    events = stored(events.join(claims, "row", "left").select(
        "line", "category_id", "claim", "fit", F.col("fit").alias("applies")), "events")
    while True:
        conflicts = _name_conflicts(events).withColumn("_taken", F.lit(True))
        outcome = stored(events.join(conflicts, "line", "left").withColumn(
            "now", F.col("fit") & F.col("_taken").isNull()), "events")
        if outcome.where("now != applies").isEmpty():
            break
        events = outcome.select("line", "category_id", "claim", "fit", F.col("now").alias("applies"))
    rows = marked(rows, outcome.where("_taken").select("line"), "line_id", "_taken")
    reasons = F.when(F.col("_matched"), F.concat("_own", failed({"unique": F.col("_taken")}))).otherwise(
        F.array().cast("array<string>"))
    status = F.when(~F.col("_matched"), F.lit("unmatched")).when(F.size("reasons") == 0, F.lit("applied")).otherwise(
        F.lit("rejected"))
    return rows.select(*changes.columns, reasons.alias("reasons"), "_matched").withColumn("status", status).drop("_matched")


def updated_categories(categories: DataFrame, tagged: DataFrame) -> DataFrame:
    """The stored categories after the applied lines; owner and created_at stay as they are."""
    values = ["name", "description", "type", "parent_category_id", "is_active"]
    last = tagged.where("status = 'applied'").groupBy("category_id").agg(
        F.max_by(F.struct("name", "description", F.lower("type").alias("type"), "parent_category_id", "is_active"),
                 "line_id").alias("_new"))
    return categories.join(last, "category_id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in schemas.CATEGORIES.fieldNames()])
