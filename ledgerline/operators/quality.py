"""Integrity rules of the ledger, checked over whole tables.

Each check returns its violations as rows naming the table, the row's id and the
rule. A condition that is NULL is not a violation, so missing values belong to
the `required` rule alone. Every check is one scan per table: per-column tests
become an array of failure labels that is exploded, never one scan per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import text
from ledgerline.operators.keys import dangling_keys, small_side
from ledgerline.sources import schemas
from ledgerline.sources.ledger import Ledger

COLLATION = "UNICODE_CI_AI"


def _tables(ledger: Ledger) -> dict[str, DataFrame]:
    return {
        "users": ledger.users,
        "categories": ledger.categories,
        "transactions": ledger.transactions,
        "transaction_audit_log": ledger.audit,
    }


def _id_col(table: str) -> str:
    return schemas.RULE_TABLES[table][1]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _failing_columns(df: DataFrame, table: str, tests: dict[str, Column], extra=None) -> DataFrame:
    """Rows (table_name, row_id, column_name[, extra]) for each column whose test holds."""
    labels = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in tests.items()]))
    out = df.select(
        F.lit(table).alias("table_name"), F.col(_id_col(table)).cast("bigint").alias("row_id"),
        F.explode(labels).alias("column_name"), *(extra(df) if extra else []),
    )
    return out


def check_required(ledger: Ledger) -> DataFrame:
    """NULLs in required columns: one row per (table, row id, column)."""
    frames = []
    for table, df in _tables(ledger).items():
        tests = {c: F.col(c).isNull() for c in schemas.REQUIRED[table]}
        frames.append(_failing_columns(df, table, tests))
    return _union(frames).distinct().withColumn("rule", F.lit("required"))


CHECK_REQUIRED_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, {schemas.RULE_TABLES[table][1]} AS row_id, '{c}' AS column_name, "
    f"'required' AS rule FROM {schemas.RULE_TABLES[table][0]} WHERE {c} IS NULL"
    for table, cols in schemas.REQUIRED.items() for c in cols
)


def check_lengths(ledger: Ledger) -> DataFrame:
    """Text longer than its declared limit, in characters: one row per (table, row id, column)."""
    frames = []
    for table, df in _tables(ledger).items():
        limits = schemas.LENGTH_LIMITS[table]
        tests = {c: F.char_length(c) > F.lit(n) for c, n in limits.items()}
        lengths = F.create_map(*[x for c in limits for x in (F.lit(c), F.char_length(c))])
        frame = _failing_columns(df.withColumn("_lengths", lengths), table, tests,
                                 extra=lambda d: [F.col("_lengths")])
        frames.append(frame.select("table_name", "row_id", "column_name",
                                   F.element_at("_lengths", F.col("column_name")).cast("int").alias("length")))
    # A repeated id with two overlong values reports the longer one, so the key stays unique.
    return _union(frames).groupBy("table_name", "row_id", "column_name").agg(
        F.max("length").alias("length")).select("table_name", "row_id", "column_name", F.lit("length").alias("rule"),
                                                "length")


CHECK_LENGTHS_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, {schemas.RULE_TABLES[table][1]} AS row_id, '{c}' AS column_name, "
    f"'length' AS rule, CAST(MAX(length({c})) AS INTEGER) AS length FROM {schemas.RULE_TABLES[table][0]} "
    f"WHERE length({c}) > {n} GROUP BY {schemas.RULE_TABLES[table][1]}"
    for table, limits in schemas.LENGTH_LIMITS.items() for c, n in limits.items()
)


def check_enums(ledger: Ledger) -> DataFrame:
    """Values outside the allowed lists, letter case ignored; NULLs pass."""
    specs = [
        ("categories", ledger.categories, "type", F.lower(F.col("type")).isin(*schemas.TXN_TYPES)),
        ("transactions", ledger.transactions, "type", F.lower(F.col("type")).isin(*schemas.TXN_TYPES)),
        ("transaction_audit_log", ledger.audit, "action_type",
         F.upper(F.col("action_type")).isin(*schemas.AUDIT_ACTIONS)),
    ]
    frames = [
        df.where(~ok).select(F.lit(table).alias("table_name"), F.col(_id_col(table)).alias("row_id"),
                             F.lit("enum").alias("rule"), F.col(col).alias("value"))
        for table, df, col, ok in specs
    ]
    return _union(frames).distinct()


CHECK_ENUMS_SQL = """
SELECT DISTINCT 'categories' AS table_name, category_id AS row_id, 'enum' AS rule, type AS value
  FROM ledger_categories WHERE lower(type) NOT IN ('income', 'expense')
UNION SELECT DISTINCT 'transactions', transaction_id, 'enum', type
  FROM ledger_transactions WHERE lower(type) NOT IN ('income', 'expense')
UNION SELECT DISTINCT 'transaction_audit_log', audit_id, 'enum', action_type
  FROM transaction_audit_log WHERE upper(action_type) NOT IN ('INSERT', 'UPDATE', 'DELETE')
"""


def check_primary_keys(ledger: Ledger) -> DataFrame:
    """Ids held by two or more rows, and the NULL id group if any, with their row counts."""
    frames = []
    for table, df in _tables(ledger).items():
        key = _id_col(table)
        frames.append(
            df.groupBy(F.col(key).alias("row_id")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | F.col("row_id").isNull())
            .select(F.lit(table).alias("table_name"), "row_id", F.lit("primary_key").alias("rule"), "occurrences")
        )
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS row_id, 'primary_key' AS rule, CAST(COUNT(*) AS BIGINT) AS occurrences "
    f"FROM {stored} GROUP BY {key} HAVING COUNT(*) > 1 OR {key} IS NULL"
    for table, (stored, key) in schemas.RULE_TABLES.items()
)


def _collisions(df: DataFrame, table: str, id_col: str, text_col: str, exact: list[str]) -> DataFrame:
    """Rows whose text equals another row's when case and accents are ignored (exact on `exact`)."""
    keyed = df.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("row_id"), F.collate(F.col(text_col), COLLATION).alias("_k"), *exact
    )
    # Map-side combined counts; only colliding keys travel back to the rows.
    shared = small_side(
        keyed.groupBy("_k", *exact).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n"))
    return keyed.join(shared, ["_k", *exact], "left_semi").select(
        F.lit(table).alias("table_name"), "row_id", F.lit(text_col).alias("column_name"),
        F.lit("unique").alias("rule"),
    )


def check_unique(ledger: Ledger) -> DataFrame:
    """Usernames, emails and per-user (name, type) pairs that collide ignoring case and accents."""
    return _union([
        _collisions(ledger.users, "users", "user_id", "username", []),
        _collisions(ledger.users, "users", "user_id", "email", []),
        _collisions(ledger.categories, "categories", "category_id", "name", ["user_id", "type"]),
    ]).distinct()


def check_email(ledger: Ledger) -> DataFrame:
    """Users whose email lacks an '@' followed later by a '.'; NULL emails pass."""
    return ledger.users.where(~F.col("email").like("%@%.%")).select(
        F.lit("users").alias("table_name"), F.col("user_id").alias("row_id"), F.lit("email").alias("rule"), "email"
    )


CHECK_EMAIL_SQL = """
SELECT 'users' AS table_name, user_id AS row_id, 'email' AS rule, email
FROM ledger_users WHERE NOT (email LIKE '%@%.%')
"""


def check_positive_amount(ledger: Ledger) -> DataFrame:
    """Transactions with amount <= 0, one row per distinct (id, amount)."""
    return ledger.transactions.where(F.col("amount") <= F.lit(0)).select(
        F.lit("transactions").alias("table_name"), F.col("transaction_id").alias("row_id"),
        F.lit("positive_amount").alias("rule"), "amount",
    ).distinct()


CHECK_POSITIVE_AMOUNT_SQL = """
SELECT DISTINCT 'transactions' AS table_name, transaction_id AS row_id, 'positive_amount' AS rule, amount
FROM ledger_transactions WHERE amount <= 0
"""


def check_foreign_keys(ledger: Ledger) -> DataFrame:
    """References that name no existing row, on all six foreign keys; NULL references pass.

    An audit row may outlive its transaction when the log holds a DELETE for it.
    Dangling values are found among the distinct references first; only rows
    holding one of those (usually few) values are then picked out.
    """
    user_ids = ledger.users.select("user_id")
    category_ids = ledger.categories.select("category_id")
    txn_ids = ledger.transactions.select("transaction_id")
    deleted = ledger.audit.where(F.upper("action_type") == "DELETE").select("transaction_id")
    specs = [
        ("categories", ledger.categories, "user_id", [user_ids]),
        ("categories", ledger.categories, "parent_category_id", [category_ids]),
        ("transactions", ledger.transactions, "user_id", [user_ids]),
        ("transactions", ledger.transactions, "category_id", [category_ids]),
        ("transaction_audit_log", ledger.audit, "user_id", [user_ids]),
        ("transaction_audit_log", ledger.audit, "transaction_id", [txn_ids, deleted]),
    ]
    frames = []
    for table, df, col, parents in specs:
        missing = small_side(dangling_keys(df.select(F.col(col).alias("_ref")), parents))
        rows = df.select(F.col(_id_col(table)).alias("row_id"), F.col(col).alias("_ref")).join(
            missing, "_ref", "left_semi")
        frames.append(rows.select(
            F.lit(table).alias("table_name"), "row_id", F.lit(col).alias("column_name"),
            F.lit("foreign_key").alias("rule"), F.col("_ref").alias("value"),
        ))
    return _union(frames).distinct()


CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'categories' AS table_name, category_id AS row_id, 'user_id' AS column_name, 'foreign_key' AS rule, user_id AS value
  FROM ledger_categories c WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_users u WHERE u.user_id = c.user_id)
UNION SELECT DISTINCT 'categories', category_id, 'parent_category_id', 'foreign_key', parent_category_id
  FROM ledger_categories c WHERE parent_category_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM ledger_categories p WHERE p.category_id = c.parent_category_id)
UNION SELECT DISTINCT 'transactions', transaction_id, 'user_id', 'foreign_key', user_id
  FROM ledger_transactions t WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_users u WHERE u.user_id = t.user_id)
UNION SELECT DISTINCT 'transactions', transaction_id, 'category_id', 'foreign_key', category_id
  FROM ledger_transactions t WHERE category_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM ledger_categories c WHERE c.category_id = t.category_id)
UNION SELECT DISTINCT 'transaction_audit_log', audit_id, 'user_id', 'foreign_key', user_id
  FROM transaction_audit_log a WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_users u WHERE u.user_id = a.user_id)
UNION SELECT DISTINCT 'transaction_audit_log', audit_id, 'transaction_id', 'foreign_key', transaction_id
  FROM transaction_audit_log a WHERE transaction_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM ledger_transactions t WHERE t.transaction_id = a.transaction_id)
   AND NOT EXISTS (SELECT 1 FROM transaction_audit_log d WHERE d.transaction_id = a.transaction_id AND upper(d.action_type) = 'DELETE')
"""


def check_self_parent(ledger: Ledger) -> DataFrame:
    """Categories that are their own parent (longer cycles are allowed here)."""
    return ledger.categories.where(F.col("parent_category_id") == F.col("category_id")).select(
        F.lit("categories").alias("table_name"), F.col("category_id").alias("row_id"),
        F.lit("self_parent").alias("rule"), F.lit("A category cannot be its own parent").alias("message"),
    )


CHECK_SELF_PARENT_SQL = """
SELECT 'categories' AS table_name, category_id AS row_id, 'self_parent' AS rule,
       'A category cannot be its own parent' AS message
FROM ledger_categories WHERE parent_category_id = category_id
"""


def _mismatched_types(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (category_id, transaction type, category type) where the types differ, case ignored."""
    pairs = transactions.select("category_id", F.col("type").alias("transaction_type")).where(
        F.col("category_id").isNotNull() & F.col("transaction_type").isNotNull()).distinct()
    cats = categories.select("category_id", F.col("type").alias("category_type"))
    return pairs.join(cats, "category_id").where(F.lower("transaction_type") != F.lower("category_type"))


def check_category_type(ledger: Ledger) -> DataFrame:
    """Transactions whose type differs, case ignored, from their existing category's type.

    The comparison runs on distinct (category, type) pairs; only the rows of
    mismatching pairs are then picked out, so no lookup touches every row.
    """
    bad = small_side(_mismatched_types(ledger.transactions, ledger.categories))
    rows = ledger.transactions.select("transaction_id", "category_id", F.col("type").alias("transaction_type"))
    return rows.join(bad, ["category_id", "transaction_type"]).select(
        F.lit("transactions").alias("table_name"), F.col("transaction_id").alias("row_id"),
        F.lit("category_type").alias("rule"), F.lit("Transaction type must match category type").alias("message"),
        "transaction_type", "category_type",
    ).distinct()


CHECK_CATEGORY_TYPE_SQL = """
SELECT DISTINCT 'transactions' AS table_name, t.transaction_id AS row_id, 'category_type' AS rule,
       'Transaction type must match category type' AS message, t.type AS transaction_type, c.type AS category_type
FROM ledger_transactions t JOIN ledger_categories c ON c.category_id = t.category_id
WHERE lower(t.type) <> lower(c.type)
"""


def cross_user_transactions(ledger: Ledger) -> DataFrame:
    """Transactions booked by one user in a category owned by another.

    Owners are compared on distinct (user, category) pairs first; only rows of
    the differing pairs are then picked out.
    """
    owners = ledger.categories.select("category_id", F.col("user_id").alias("category_user_id"))
    pairs = ledger.transactions.select("user_id", "category_id").where(F.col("category_id").isNotNull()).distinct()
    crossed = small_side(pairs.join(owners, "category_id").where(F.col("user_id") != F.col("category_user_id")))
    return ledger.transactions.select("transaction_id", "user_id", "category_id").join(
        crossed, ["user_id", "category_id"]).select(
        "transaction_id", "user_id", "category_id", "category_user_id").distinct()


CROSS_USER_TRANSACTIONS_SQL = """
SELECT DISTINCT t.transaction_id, t.user_id, t.category_id, c.user_id AS category_user_id
FROM ledger_transactions t JOIN ledger_categories c ON c.category_id = t.category_id
WHERE t.user_id <> c.user_id
"""


# Rules a stored transaction row can break, in the order they are reported.
TRANSACTION_RULES = ("required", "enum", "positive", "length", "duplicate_id", "user_fk", "category_fk", "type_match")


def tag_transaction_rows(rows: DataFrame, users: DataFrame, categories: DataFrame,
                         existing_ids: DataFrame | None = None) -> DataFrame:
    """Every row with `status` and the list of rules it breaks (`reasons`).

    duplicate_id holds for an id on two or more rows, or on a row of
    `existing_ids` (the ids already stored, when `rows` is a batch to add).
    The lookups run on distinct keys: repeated ids, user ids no user holds,
    category ids no category holds, and (category, type) pairs whose types
    differ. Each result is a set of bad keys, joined back to the rows as a flag,
    so the rows themselves are never shuffled for a lookup and keep their
    multiplicity.
    """
    ids = rows.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_copies"))
    if existing_ids is None:
        taken = ids.where("_copies > 1").select("transaction_id")
    else:
        # The stored ids are only probed with those of the batch, never grouped.
        ids = small_side(ids)
        taken = ids.where("_copies > 1").select("transaction_id").union(
            existing_ids.select("transaction_id").join(ids, "transaction_id", "left_semi")).distinct()
    repeated = small_side(taken.withColumn("_dup", F.lit(True)))
    lost_users = small_side(dangling_keys(rows.select("user_id"), [users.select("user_id")]).withColumn(
        "_no_user", F.lit(True)))
    lost_cats = small_side(dangling_keys(rows.select("category_id"), [categories.select("category_id")]).withColumn(
        "_no_cat", F.lit(True)))
    bad_types = small_side(_mismatched_types(rows, categories).select(
        "category_id", F.col("transaction_type").alias("type"), F.lit(True).alias("_bad_type")))
    joined = (
        rows.join(repeated, "transaction_id", "left")
        .join(lost_users, "user_id", "left")
        .join(lost_cats, "category_id", "left")
        .join(bad_types, ["category_id", "type"], "left")
    )
    checks = {
        "required": F.col("category_id").isNull() | F.col("amount").isNull() | F.col("transaction_date").isNull()
        | F.col("type").isNull(),
        "enum": ~F.lower("type").isin(*schemas.TXN_TYPES),
        "positive": F.col("amount") <= F.lit(0),
        "length": F.char_length("description") > F.lit(255),
        "duplicate_id": F.col("_dup").isNotNull(),
        "user_fk": F.col("_no_user").isNotNull(),
        "category_fk": F.col("_no_cat").isNotNull(),
        "type_match": F.col("_bad_type").isNotNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in TRANSACTION_RULES]))
    return joined.withColumn("reasons", reasons).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    ).select(*rows.columns, "status", "reasons")


def tag_transactions(ledger: Ledger) -> DataFrame:
    """Every stored transaction row with `status` and the list of rules it breaks."""
    return tag_transaction_rows(ledger.transactions, ledger.users, ledger.categories).select(
        *schemas.TRANSACTIONS.fieldNames(), "status", "reasons")


class Rejected(ValueError):
    """A batch holds rows that break the ledger's rules; nothing of it was admitted."""


def admit_transactions(ledger: Ledger, batch: DataFrame, on_error: str = "raise"):
    """Check a batch of new transaction rows against the rules and the stored ledger.

    on_error='raise' rejects the whole batch when any row fails, as a failed
    statement does, and otherwise returns the rows; 'quarantine' returns
    (accepted rows, rejected rows with reasons). Ids count as duplicates when
    they repeat within the batch or are already stored.
    """
    if on_error not in ("raise", "quarantine"):
        raise ValueError("on_error must be 'raise' or 'quarantine'")
    tagged = tag_transaction_rows(batch, ledger.users, ledger.categories, ledger.transactions)
    rejected = tagged.where(F.col("status") == "rejected")
    accepted = tagged.where(F.col("status") == "accepted").drop("status", "reasons")
    if on_error == "raise":
        first = rejected.select("transaction_id", "reasons").first()
        if first is not None:
            raise Rejected(f"transaction {first.transaction_id} breaks {', '.join(first.reasons)}")
        return accepted
    return accepted, rejected


def check_landing_types(landing: DataFrame) -> DataFrame:
    """Raw landing values that do not convert: amounts, dates and overlong descriptions."""
    amount = text.strip("amount_text")
    date = text.strip("date_text")
    desc = text.strip("description")
    tests = {
        "amount_text": amount.isNotNull() & ~text.amount_ok(amount),
        "date_text": date.isNotNull() & text.parse_datetime(date).isNull(),
        "description": F.char_length(desc) > F.lit(255),
    }
    labels = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in tests.items()]))
    return landing.select("line_id", F.explode(labels).alias("column_name")).distinct().withColumn(
        "rule", F.lit("type"))
