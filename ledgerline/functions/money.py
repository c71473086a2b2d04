"""Money expressions. Amounts are always positive; the transaction type carries the sign."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SQL = "decimal(12,2)"
MONEY_SUM_SQL = "decimal(22,2)"


def zero() -> Column:
    """0.00 as a money value."""
    return F.lit(0).cast(MONEY_SQL)


def zero_sum() -> Column:
    """0.00 as a summed-money value."""
    return F.lit(0).cast(MONEY_SUM_SQL)


def is_income(type_col: str = "type") -> Column:
    return F.col(type_col) == F.lit("income")


def is_expense(type_col: str = "type") -> Column:
    return F.col(type_col) == F.lit("expense")


def signed_amount(amount: str = "amount", type_col: str = "type") -> Column:
    """amount for income, minus amount for every other or NULL type."""
    return F.when(is_income(type_col), F.col(amount)).otherwise(-F.col(amount))


def amount_if(cond: Column, amount: str = "amount") -> Column:
    """amount where cond holds, NULL elsewhere: summing gives NULL when nothing matches."""
    return F.when(cond, F.col(amount))


def amount_or_zero(cond: Column, amount: str = "amount") -> Column:
    """amount where cond holds, 0.00 elsewhere."""
    return F.when(cond, F.col(amount)).otherwise(zero())


def money_sum(col: Column) -> Column:
    """SUM of money, typed decimal(22,2)."""
    return F.sum(col).cast(MONEY_SUM_SQL)


def as_money_sum(col: Column) -> Column:
    return col.cast(MONEY_SUM_SQL)


def flow_sums(prefix: str = "") -> list[Column]:
    """income, expense and net flow of a group, each 0 when nothing counts."""
    return [
        F.coalesce(money_sum(amount_if(is_income())), zero_sum()).alias(f"{prefix}income"),
        F.coalesce(money_sum(amount_if(is_expense())), zero_sum()).alias(f"{prefix}expense"),
        F.coalesce(money_sum(signed_amount()), zero_sum()).alias(f"{prefix}net_balance"),
    ]
