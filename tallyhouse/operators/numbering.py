"""Dense, gap-free numbering in a global order without a single-task window.

A window with no partition clause moves every row into one task.  Instead
the rows are range partitioned on the order keys (Spark samples the keys to
pick balanced boundaries, so a hot value range is split), sorted within each
partition, and numbered by position.  A small table of per-partition row
counts -- one row per partition, so its size is bounded by the partition
count -- gives each partition its offset.

The order must be total up to fully identical rows: identical rows may take
their consecutive numbers in any order, anything else is deterministic.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_MASK = (1 << 33) - 1
# Rows that a task can sort in memory.
SORTED_ROWS = 500_000


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number_cached(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str = "row_no",
    start: int = 1,
    num_partitions: int | None = None,
    id_type: str = "long",
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`global_row_number`; also returns the cached ranged rows.

    The caller may ``unpersist()`` the second frame once every use of the
    numbered frame has run (for example after writing it).
    """
    if id_col in ("_part", "_pos", "_offset", "_rows"):
        raise ValueError(f"id column name {id_col!r} is reserved")
    order = _as_cols(order_by)
    parts = num_partitions or default_partitions(df)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).persist(storage_level)
    tagged = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per range partition: a proven bound for a broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    new_id = (F.lit(start).cast("long") + F.col("_offset") + F.col("_pos")).cast(id_type)
    return numbered.withColumn(id_col, new_id).drop("_part", "_pos", "_offset"), ranged


def global_row_number(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str = "row_no",
    start: int = 1,
    num_partitions: int | None = None,
    id_type: str = "long",
) -> DataFrame:
    """Number rows ``start..start+N-1`` in the order ``order_by``.

    ``order_by`` entries may carry a sort direction and null placement
    (``F.col("x").desc_nulls_last()``).  The range-partitioned, sorted rows
    are cached: the per-partition counts and the positions both read that
    one cached copy, whose shuffle fixes the partition boundaries, so they
    always agree (a lost block is recomputed from the same shuffle).
    """
    return global_row_number_cached(df, order_by, id_col, start, num_partitions, id_type)[0]


def assign_surrogate_keys(
    dim: DataFrame,
    natural_key: str,
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Dense integer ids ``start..`` for a dimension, in natural-key order.

    The key order makes reruns on the same input give the same ids.
    """
    return global_row_number(dim, [F.col(natural_key).asc_nulls_first()], id_col, start,
                             num_partitions, id_type="int")


def partitions_for(rows: int, rows_per_partition: int, floor: int = 1) -> int:
    """Partition count that keeps about ``rows_per_partition`` rows per task."""
    return int(max(floor, -(-max(rows, 0) // max(rows_per_partition, 1))))


def sort_partitions(df: DataFrame, rows: int) -> int | None:
    """Partitions in which ``rows`` rows are sorted without spilling; None leaves smaller inputs to Spark.

    Spark merges partitions by their compressed size, and sorted rows take many times
    that in memory.  A number given here is kept.
    """
    parts = partitions_for(rows, SORTED_ROWS)
    return max(parts, default_partitions(df)) if parts > df.sparkSession.sparkContext.defaultParallelism else None
