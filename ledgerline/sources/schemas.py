"""Declared schemas of the ledger tables and of the feeds around them.

Money is decimal(12,2); timestamps carry no time zone (timestamp_ntz).
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", T.LongType()),
    ("username", T.StringType()),
    ("email", T.StringType()),
    ("full_name", T.StringType()),
    ("registration_date", TS),
    ("last_login", TS),
    ("is_active", T.BooleanType()),
)

CATEGORIES = _schema(
    ("category_id", T.LongType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("type", T.StringType()),
    ("parent_category_id", T.LongType()),
    ("created_at", TS),
    ("is_active", T.BooleanType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", T.LongType()),
    ("user_id", T.LongType()),
    ("category_id", T.LongType()),
    ("amount", MONEY),
    ("transaction_date", TS),
    ("description", T.StringType()),
    ("type", T.StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

AUDIT_LOG = _schema(
    ("audit_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("user_id", T.LongType()),
    ("action_type", T.StringType()),
    ("old_amount", MONEY),
    ("new_amount", MONEY),
    ("old_category_id", T.LongType()),
    ("new_category_id", T.LongType()),
    ("action_timestamp", TS),
    ("changed_by", T.StringType()),
)

CHANGE_FEED = _schema(
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("changed_at", TS),
    ("changed_by", T.StringType()),
    ("transaction_id", T.LongType()),
    ("user_id", T.LongType()),
    ("category_id", T.LongType()),
    ("amount", MONEY),
    ("transaction_date", TS),
    ("description", T.StringType()),
    ("type", T.StringType()),
)

LANDING = _schema(
    ("line_id", T.LongType()),
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("received_at", TS),
    ("user_id", T.LongType()),
    ("category_id", T.LongType()),
    ("amount_text", T.StringType()),
    ("date_text", T.StringType()),
    ("description", T.StringType()),
    ("type_text", T.StringType()),
)

REPORT_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("requested_at", TS),
    ("user_id", T.LongType()),
    ("report_kind", T.StringType()),
    ("report_year", T.IntegerType()),
    ("report_month", T.IntegerType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("txn_type", T.StringType()),
    ("granularity", T.StringType()),
)

NEW_USERS = _schema(
    ("line_id", T.LongType()),
    ("received_at", TS),
    ("username", T.StringType()),
    ("email", T.StringType()),
    ("full_name", T.StringType()),
    ("registration_date", TS),
    ("last_login", TS),
    ("is_active", T.BooleanType()),
)

CATEGORY_CHANGES = _schema(
    ("line_id", T.LongType()),
    ("received_at", TS),
    ("op", T.StringType()),
    ("category_id", T.LongType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("type", T.StringType()),
    ("parent_category_id", T.LongType()),
    ("parent_line_id", T.LongType()),
    ("is_active", T.BooleanType()),
)

# Stored table name -> declared schema.
TABLES = {
    "ledger_users": USERS,
    "ledger_categories": CATEGORIES,
    "ledger_transactions": TRANSACTIONS,
    "transaction_audit_log": AUDIT_LOG,
    "transaction_feed": CHANGE_FEED,
    "transaction_landing": LANDING,
    "report_requests": REPORT_REQUESTS,
    "new_users": NEW_USERS,
    "category_changes": CATEGORY_CHANGES,
}

# Allowed values of the enumerated columns, in declared order.
TXN_TYPES = ("income", "expense")
AUDIT_ACTIONS = ("INSERT", "UPDATE", "DELETE")

# Declared text lengths, in characters.
LENGTH_LIMITS = {
    "users": {"username": 50, "email": 100, "full_name": 100},
    "categories": {"name": 50, "description": 255},
    "transactions": {"description": 255},
    "transaction_audit_log": {"changed_by": 100},
}

# Columns that may not be NULL (primary keys are checked separately).
REQUIRED = {
    "users": ("username", "email", "full_name", "registration_date", "is_active"),
    "categories": ("user_id", "name", "type", "created_at", "is_active"),
    "transactions": (
        "user_id", "category_id", "amount", "transaction_date", "type", "created_at", "updated_at",
    ),
    "transaction_audit_log": ("transaction_id", "user_id", "action_type", "action_timestamp", "changed_by"),
}

# Rule-facing table name -> (stored table name, id column).
RULE_TABLES = {
    "users": ("ledger_users", "user_id"),
    "categories": ("ledger_categories", "category_id"),
    "transactions": ("ledger_transactions", "transaction_id"),
    "transaction_audit_log": ("transaction_audit_log", "audit_id"),
}
