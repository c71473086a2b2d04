"""Key sets derived from the facts, and joining rows back to them without shuffling the rows.

Lookups of fact rows in dimension tables run on the distinct keys of the facts
(a hot key becomes one row in the map-side partial aggregate), and the result
is a set of bad keys: ids nothing refers to, pairs whose types differ. Rows are
then matched against that set. The set is materialised once with checkpoint()
and broadcast only when its row count, measured, is below a fixed bound;
beyond the bound the join stays a shuffle join, which is always correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

# Largest key set sent to every task: a few tens of megabytes for keys of a few columns.
BROADCAST_MAX_ROWS = 1_000_000


def dangling_keys(refs: DataFrame, parents: list[DataFrame]) -> DataFrame:
    """Distinct non-NULL values of the single column of `refs` that no parent table holds."""
    key = refs.columns[0]
    out = refs.where(F.col(key).isNotNull()).distinct()
    for parent in parents:
        out = out.join(parent.select(F.col(parent.columns[0]).alias(key)), key, "left_anti")
    return out


def small_side(keys: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a derived key set once; mark it for broadcast when it has at most max_rows rows."""
    shared_dir(keys.sparkSession)
    keys = keys.checkpoint()
    if keys.count() <= max_rows:
        return F.broadcast(keys)
    return keys
