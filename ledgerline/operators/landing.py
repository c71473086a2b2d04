"""Parsing and validating raw bank-export lines before they enter the ledger.

Text is cleaned of surrounding white space, then each line is checked against
the row rules and the user and category lookups; the failed rules are listed in
a fixed order. The lookups run on distinct keys and come back as flags from
small sets of bad keys, so the number of lines never changes and a hot user's
lines are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import text
from ledgerline.functions.ids import assign_ids
from ledgerline.operators.keys import dangling_keys, small_side
from ledgerline.sources import schemas

# Rules a landing line can break, in the order they are reported.
LANDING_RULES = (
    "user_fk", "category_fk", "amount_format", "positive", "date_format", "type_value", "type_match", "length",
)


def tag_landing(landing: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Every landing line with its parsed values, `reasons` and `status`.

    Adds amount (decimal(12,2)), transaction_date (timestamp_ntz; a NULL date
    means the file's received_at), type (lower case) and the cleaned description.
    """
    amount_text = text.strip("amount_text")
    date_text = text.strip("date_text")
    type_text = F.lower(text.strip("type_text"))
    # Lookups on distinct keys; the lines meet only the (size-checked) sets of bad keys.
    lost_users = small_side(dangling_keys(landing.select("user_id"), [users.select("user_id")]).withColumn(
        "_no_user", F.lit(True)))
    lost_cats = small_side(dangling_keys(landing.select("category_id"), [categories.select("category_id")]).withColumn(
        "_no_cat", F.lit(True)))
    pairs = landing.select("category_id", type_text.alias("_type")).where(
        F.col("category_id").isNotNull() & F.col("_type").isNotNull()).distinct()
    bad_types = small_side(pairs.join(categories.select("category_id", F.lower("type").alias("_category_type")),
                                      "category_id").where(F.col("_type") != F.col("_category_type")).select(
        "category_id", "_type", F.lit(True).alias("_bad_type")))
    lines = landing.withColumn("_type", type_text).join(lost_users, "user_id", "left").join(
        lost_cats, "category_id", "left").join(bad_types, ["category_id", "_type"], "left")
    parsed_amount = text.parse_amount(amount_text)
    parsed_date = text.parse_datetime(date_text)
    lines = lines.select(
        *landing.columns, "_no_user", "_no_cat", "_bad_type", "_type",
        parsed_amount.alias("_amount"),
        F.when(date_text.isNull(), F.col("received_at")).otherwise(parsed_date).alias("_date"),
        date_text.isNotNull().alias("_has_date"),
        text.strip("description").alias("_description"),
    )
    type_ok = F.col("_type").isin(*schemas.TXN_TYPES)
    checks = {
        "user_fk": F.col("user_id").isNull() | F.col("_no_user").isNotNull(),
        "category_fk": F.col("category_id").isNull() | F.col("_no_cat").isNotNull(),
        "amount_format": F.col("_amount").isNull(),
        "positive": F.col("_amount") <= F.lit(0),
        "date_format": F.col("_has_date") & F.col("_date").isNull(),
        "type_value": F.col("_type").isNull() | ~type_ok,
        "type_match": F.col("_bad_type").isNotNull(),
        "length": F.char_length("_description") > F.lit(255),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in LANDING_RULES]))
    return lines.withColumn("reasons", reasons).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    ).select(
        *landing.columns, "status", "reasons",
        F.col("_amount").alias("amount"), F.col("_date").alias("transaction_date"),
        F.when(type_ok, F.col("_type")).alias("type"), F.col("_description").alias("clean_description"),
    )


def ingest_landing(landing: DataFrame, users: DataFrame, categories: DataFrame, max_transaction_id: int) -> DataFrame:
    """One row per distinct line: status, reasons and, for accepted lines, the new transaction.

    Accepted lines get transaction ids max_transaction_id + 1, + 2, ... in line_id order;
    rejected lines keep NULL id, amount, date and type.
    """
    tagged = tag_landing(landing.dropDuplicates(["line_id"]), users, categories)
    accepted = assign_ids(tagged.where(F.col("status") == "accepted"), "line_id", max_transaction_id,
                          "transaction_id")
    rejected = tagged.where(F.col("status") == "rejected").withColumn("transaction_id", F.lit(None).cast("bigint"))
    out = accepted.unionByName(rejected)
    keep = F.col("status") == "accepted"
    return out.select(
        *landing.columns, "status", "reasons", "transaction_id",
        F.when(keep, F.col("amount")).alias("amount"),
        F.when(keep, F.col("transaction_date")).alias("transaction_date"),
        F.when(keep, F.col("type")).alias("type"),
        "clean_description",
    )


def landing_transactions(ingested: DataFrame) -> DataFrame:
    """Accepted lines as stored transactions: created_at = updated_at = received_at."""
    return ingested.where(F.col("status") == "accepted").select(
        "transaction_id", "user_id", "category_id", "amount", "transaction_date",
        F.col("clean_description").alias("description"), "type",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )


def insert_audit_rows(new_transactions: DataFrame, audit_id_base: int, now_col: str = "created_at",
                      actor: str = "system") -> DataFrame:
    """One INSERT audit row per new transaction, ids audit_id_base + 1, + 2, ... in transaction_id order."""
    rows = new_transactions.select(
        "transaction_id", "user_id", F.lit("INSERT").alias("action_type"),
        F.lit(None).cast(schemas.MONEY).alias("old_amount"), F.col("amount").alias("new_amount"),
        F.lit(None).cast("bigint").alias("old_category_id"), F.col("category_id").alias("new_category_id"),
        F.col(now_col).alias("action_timestamp"), F.lit(actor).alias("changed_by"),
    )
    return assign_ids(rows, "transaction_id", audit_id_base, "audit_id").select(*schemas.AUDIT_LOG.fieldNames())
