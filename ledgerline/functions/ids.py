"""Dense, ordered id assignment without a single-task global sort.

Rows are range-partitioned on the ordering key (Spark samples the key's actual
distribution for the bounds, and a hash of the whole row splits runs of equal
keys), then sorted within each partition and stored once, each with its partition
and its place there. The (small) per-partition counts of that stored copy give each
partition its offset. Rows and offsets must come from one copy: two range exchanges
of the same rows sample different bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored

ROWS_PER_PARTITION = 1_000_000
# monotonically_increasing_id keeps the record number within a partition in its lower 33 bits.
_RECORD_BITS = 33


def assign_ids(df: DataFrame, order_cols: str | list[str], start_after: int, id_col: str,
               rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Add `id_col` = start_after + 1, + 2, ... in `order_cols` order, NULL keys last.

    Rows with equal keys follow the hash of the whole row. The result reads the stored copy, so every
    use of it sees the same ids.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    columns = [c for c in df.columns if c != id_col]
    df = df.select(*columns)
    parts = max(1, -(-df.count() // rows_per_partition))
    keys = [F.col(c).asc_nulls_last() for c in order] + [F.col("_tie")]
    placed = stored(
        df.withColumn("_tie", F.xxhash64(*columns))
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS))
        .drop("_tie"),
        "ids",
    )
    offsets = (
        placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
        .drop("_n")
    )
    # One row per partition of the stored copy, a number fixed by the row count above.
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (F.lit(int(start_after)) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    ).select(*columns, id_col)
