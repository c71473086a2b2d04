"""Insertion of new accounts and categories in bulk, line by line in order as single inserts would go.

Uniqueness ignores letter case and accents, as `quality.check_unique` does. Values are compared with
the stored table first: only stored rows that hold a value of the batch are kept, so that the table
itself is not shuffled. Lines of the batch are then accepted in order, see `acceptance`.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ids import assign_ids
from ledgerline.operators.acceptance import beaten_by_holder, claims_of, refused_lines
from ledgerline.operators.keys import small_side
from ledgerline.operators.quality import COLLATION
from ledgerline.session import stored
from ledgerline.sources import schemas


def folded(column: str) -> Column:
    """Text that compares without regard to letter case and accents."""
    return F.collate(F.col(column), COLLATION)


def failed(rules: dict[str, Column]) -> Column:
    """The names of the rules that hold, in their order; a NULL condition does not hold."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules.items()]))


def too_long(table: str) -> Column:
    limits = schemas.LENGTH_LIMITS[table]
    return reduce(or_, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in limits.items()])


def is_missing(*columns: str) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in columns])


def marked(rows: DataFrame, lines: DataFrame, line: str, name: str) -> DataFrame:
    """Rows with a boolean column `name` that tells whether `lines` (line) holds them."""
    flags = lines.select(F.col("line").alias(line), F.lit(True).alias(name))
    return rows.join(flags, line, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def held_by_stored(lines: DataFrame, line: str, values: list[Column], table: DataFrame, held: list[Column]) -> DataFrame:
    """Lines (line) whose values equal those of a stored row; a NULL equals nothing."""
    names = [f"_v{i}" for i in range(len(values))]
    asked = lines.select(F.col(line).alias("line"), *[v.alias(n) for v, n in zip(values, names)])
    wanted = small_side(asked.select(*names).dropna().distinct())
    found = table.select(*[h.alias(n) for h, n in zip(held, names)]).join(wanted, names, "left_semi").distinct()
    return asked.join(found, names, "left_semi").select("line").distinct()


def tag_new_users(lines: DataFrame, users: DataFrame, max_user_id: int) -> DataFrame:
    """One row per distinct line of new accounts with status, reasons and, if accepted, its id and defaults.

    Rules in the order they are listed: required, length, email, username_taken, email_taken. A value is
    taken by a stored account or by an earlier accepted line. Accepted lines get ids from max_user_id + 1
    in line order; all other columns stay as they came, user_id being NULL for rejected lines.
    """
    rows = lines.dropDuplicates(["line_id"])
    for column in ("username", "email"):
        taken = held_by_stored(rows, "line_id", [folded(column)], users, [folded(column)])
        rows = marked(rows, taken, "line_id", f"_stored_{column}")
    own = {"required": is_missing("username", "email", "full_name"), "length": too_long("users"),
           "email": ~F.col("email").like("%@%.%")}
    rows = stored(rows.withColumn("_own", failed(own)), "new_users")
    fit = rows.where((F.size("_own") == 0) & ~F.col("_stored_username") & ~F.col("_stored_email")).select(
        F.col("line_id").alias("line"), F.lit(None).cast("bigint").alias("needs"))
    # One number for each value: even ones for usernames, odd ones for emails.
    claims = [claims_of(rows, "line_id", [folded(c)]).select("line", (F.col("claim") * 2 + i).alias("claim"))
              for i, c in enumerate(("username", "email"))]
    claims = [stored(c, "claims") for c in claims]
    accepted = fit.join(refused_lines(fit, claims[0].union(claims[1])), "line", "left_anti")
    for column, own_claims in zip(("username", "email"), claims):
        rows = marked(rows, beaten_by_holder(own_claims, accepted), "line_id", f"_beaten_{column}")
    taken = {f"{c}_taken": F.col(f"_stored_{c}") | F.col(f"_beaten_{c}") for c in ("username", "email")}
    rows = stored(rows.select(*lines.columns, F.concat("_own", failed(taken)).alias("reasons")).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))), "new_users")
    new = assign_ids(rows.where("status = 'accepted'"), "line_id", max_user_id, "user_id").withColumns({
        "registration_date": F.coalesce("registration_date", "received_at"),
        "is_active": F.coalesce("is_active", F.lit(True))})
    return new.unionByName(rows.where("status = 'rejected'").withColumn("user_id", F.lit(None).cast("bigint")))


def tag_new_categories(changes: DataFrame, users: DataFrame, categories: DataFrame, max_category_id: int) -> DataFrame:
    """One row per distinct INSERT line with status, reasons and, if accepted, its new ids and defaults.

    Rules in the order they are listed: required, length, enum, user_fk, self_parent, parent_fk, unique. A
    parent is a stored category or an earlier accepted line of the same batch. `new_parent_id`, `new_type`
    and `new_is_active` are what an accepted line is stored with.
    """
    rows = changes.where("op = 'INSERT'").dropDuplicates(["line_id"])
    own_type = F.lower("type")
    key = [F.col("user_id"), own_type, folded("name")]
    rows = marked(rows, held_by_stored(rows, "line_id", key, categories, key), "line_id", "_stored")
    rows = marked(rows, held_by_stored(rows, "line_id", [F.col("user_id")], users, [F.col("user_id")]), "line_id", "_user")
    rows = marked(rows, held_by_stored(rows, "line_id", [F.col("parent_category_id")], categories, [F.col("category_id")]),
                  "line_id", "_parent")
    own = {"required": is_missing("user_id", "name", "type"), "length": too_long("categories"),
           "enum": ~own_type.isin(*schemas.TXN_TYPES), "user_fk": F.col("user_id").isNotNull() & ~F.col("_user"),
           "self_parent": F.col("parent_line_id") == F.col("line_id")}
    lost_parent = F.col("parent_line_id").isNull() & F.col("parent_category_id").isNotNull() & ~F.col("_parent")
    rows = stored(rows.withColumn("_own", failed(own)).withColumn("_lost", lost_parent), "new_categories")
    fit = rows.where((F.size("_own") == 0) & ~F.col("_lost") & ~F.col("_stored")).select(
        F.col("line_id").alias("line"), F.col("parent_line_id").alias("needs"))
    claims = stored(claims_of(rows, "line_id", key), "claims")
    accepted = stored(fit.join(refused_lines(fit, claims), "line", "left_anti"), "accepted")
    rows = marked(rows, beaten_by_holder(claims, accepted), "line_id", "_beaten")
    parents = accepted.select(F.col("line").alias("parent_line_id"), F.lit(True).alias("_let_in"))
    rows = rows.join(parents, "parent_line_id", "left")
    lost_line = (F.col("parent_line_id") != F.col("line_id")) & (
        F.col("_let_in").isNull() | (F.col("parent_line_id") > F.col("line_id")))
    last = {"parent_fk": F.col("_lost") | F.coalesce(lost_line, F.lit(False)), "unique": F.col("_stored") | F.col("_beaten")}
    rows = stored(rows.select(*changes.columns, F.concat("_own", failed(last)).alias("reasons")).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))), "new_categories")
    new = assign_ids(rows.where("status = 'accepted'").drop("category_id"), "line_id", max_category_id, "category_id")
    parents = new.select(F.col("line_id").alias("parent_line_id"), F.col("category_id").alias("_parent_id"))
    new = new.join(parents, "parent_line_id", "left").withColumns({
        "new_parent_id": F.coalesce("_parent_id", "parent_category_id"), "new_type": own_type,
        "new_is_active": F.coalesce("is_active", F.lit(True))}).drop("_parent_id")
    nothing = {"category_id": "bigint", "new_parent_id": "bigint", "new_type": "string", "new_is_active": "boolean"}
    return new.unionByName(rows.where("status = 'rejected'").withColumns(
        {name: F.lit(None).cast(kind) for name, kind in nothing.items()}))
