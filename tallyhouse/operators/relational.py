"""Projection, range filters, unions, ordering and clustered layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, target: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename, reorder and cast columns to ``target``.

    ``renames`` maps target column names to source names.  Values are cast,
    never dropped or added.
    """
    renames = renames or {}
    return df.select(*[F.col(renames.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in target.fields])


def filter_years(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Rows whose year lies in ``[lo, hi]``; ``lo > hi`` keeps nothing."""
    return df.where(F.col(col).between(lo, hi))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate same-shaped frames by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def first_n(df: DataFrame, n: int, order_by: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in a defined order, with their 1-based position.

    ``orderBy().limit()`` plans as a per-task top-n followed by a merge of
    at most n rows per task, never a total sort; numbering then runs on
    those n rows only.
    """
    top = df.orderBy(*order_by).limit(n)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def clustered(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Rows range partitioned and sorted on ``keys``, ready for a clustered write.

    Each output file then covers a narrow key range, so Parquet min/max
    statistics let key-range reads skip files and row groups.
    """
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)
