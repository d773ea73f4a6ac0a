"""Delivery audits over the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import name_key
from tallyhouse.jobs import common
from tallyhouse.jobs.inputs import listed_region_rows
from tallyhouse.operators import deliveries as ops
from tallyhouse.plans.versions import build_region_count_history

REPEAT_COLUMNS = ["file_name", "region_code", "gender", "birth_year", "first_name", "name_count", "received_at"]


def _both(spark: SparkSession, data_dir: str) -> DataFrame:
    yearly = common.yearly_landing(spark, data_dir).select(
        F.lit("yearly_counts").alias("source"), "file_name", F.lit(None).cast("string").alias("region_code"),
        "gender", F.lit(None).cast("int").alias("birth_year"), "first_name", "name_count", "received_at")
    region = common.region_landing(spark, data_dir).select(F.lit("region_counts").alias("source"), *REPEAT_COLUMNS)
    return yearly.unionByName(region)


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, identical in every column, in both count tables."""
    return ops.exact_repeats(_both(spark, data_dir))


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region key, the most recently received row; keys tied at the latest time yield none."""
    rows = (listed_region_rows(spark, data_dir)
            .where(F.col("region_code").isNotNull() & F.col("birth_year").isNotNull() & F.col("gender").isNotNull()
                   & F.col("first_name").isNotNull() & (F.col("first_name") != ""))
            .distinct())
    key = [F.upper("region_code"), F.col("birth_year"), name_key("first_name"), F.upper("gender")]
    return ops.latest_per_key(rows, key)


def file_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and first and last arrival time of every delivered file."""
    y = ops.file_arrivals(common.yearly_landing(spark, data_dir), "yearly_counts")
    r = ops.file_arrivals(common.region_landing(spark, data_dir), "region_counts")
    return y.unionByName(r)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived more than seven days after the median arrival of their file."""
    y = common.yearly_landing(spark, data_dir).select(
        F.lit("yearly_counts").alias("source"), "file_name", "first_name", "name_count", "received_at")
    r = common.region_landing(spark, data_dir).select(
        F.lit("region_counts").alias("source"), "file_name", "first_name", "name_count", "received_at")
    return ops.late_rows(y.unionByName(r))


def region_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each region count with its period of validity."""
    wh = common.warehouse(spark, data_dir, "region_count_history")
    return build_region_count_history(wh, common.region_landing(spark, data_dir), common.lookup_table(spark, data_dir))
