"""Star-schema building blocks: lifetime summaries, dimensions and key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import name_key
from tallyhouse.operators.numbering import global_row_number_cached


def with_name_key(df: DataFrame, name_col: str = "first_name", key_col: str = "name_key") -> DataFrame:
    return df.withColumn(key_col, name_key(name_col))


def lifetime_summary(df: DataFrame, key: str = "name_key", year_col: str = "report_year",
                     count_col: str = "name_count") -> DataFrame:
    """One row per key: first and last year and total count, all genders pooled.

    A grouped aggregation with partial (map-side) aggregation, so a hot key
    is combined before the shuffle.
    """
    return df.groupBy(key).agg(
        F.min(year_col).alias("first_report_year"),
        F.max(year_col).alias("last_report_year"),
        F.sum(F.col(count_col).cast("long")).alias("total_name_count"),
    ).withColumn("name_length", F.length(F.col(key)))


def name_dimension_cached(rows: DataFrame, num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The name dimension of keyed count rows, and the cached rows behind its ids (release after writing).

    Ids are dense and follow the order of the keys; first_name is one spelling of the key.
    """
    summary = rows.groupBy("name_key").agg(
        F.min("first_name").alias("first_name"),
        F.min("report_year").alias("first_report_year"),
        F.max("report_year").alias("last_report_year"),
        F.sum(F.col("name_count").cast("long")).alias("total_name_count"),
    ).withColumn("name_length", F.length("name_key"))
    keyed, cached = global_row_number_cached(summary, [F.col("name_key").asc_nulls_first()], "first_name_id",
                                             num_partitions=num_partitions, id_type="int")
    return keyed.select("first_name_id", "first_name", "name_key", "name_length",
                        "first_report_year", "last_report_year", "total_name_count"), cached


def key_lookup(rows: DataFrame, dim: DataFrame, key: str = "name_key", id_col: str = "first_name_id") -> DataFrame:
    """Attach the dimension id of each row's key; rows without a match are dropped.

    The planner broadcasts the dimension when its runtime size is small
    and otherwise uses a shuffle join (with skew splitting for hot keys).
    """
    return rows.join(dim.select(key, id_col), key, "inner")


def key_misses(rows: DataFrame, dim: DataFrame, key: str = "name_key") -> DataFrame:
    """Rows whose key has no dimension row: what :func:`key_lookup` drops."""
    return rows.join(dim.select(key), key, "left_anti")
