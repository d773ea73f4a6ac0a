"""Approximate aggregates: cheap at scale, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import common

# HyperLogLog++ relative standard deviation for distinct-name estimates.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most rows / accuracy.
PERCENTILE_ACCURACY = 10_000


def distinct_names_estimate(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return fact.groupBy(F.upper("region_code").alias("region_code"), "report_year").agg(
        F.approx_count_distinct("name_key", rsd).cast("double").alias("names_estimate"))


def count_percentiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("name_count", [0.5, 0.9], accuracy)
    return fact.groupBy("report_year", F.upper("gender").alias("gender")).agg(q.alias("_q")).select(
        "report_year", "gender", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_totals(fact: DataFrame, k: int) -> DataFrame:
    """The ``k`` names with the largest total count.

    Totals come from one map-side-combined aggregation; the top k are then
    taken with a per-task top-k and a merge of k rows per task, never a
    total sort.
    """
    totals = fact.groupBy("name_key").agg(F.sum(F.col("name_count").cast("long")).alias("_total"))
    top = totals.orderBy(F.col("_total").desc(), F.col("name_key").asc()).limit(k)
    return top.select("name_key", F.col("_total").cast("double").alias("total_estimate"))


def approx_distinct_names_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per region and year (HyperLogLog++, about 1% error)."""
    return distinct_names_estimate(common.both_loads(spark, data_dir, "approx_distinct_names_per_year")[2].fact)


def approx_median_count_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of national name counts per year and gender."""
    wh = common.warehouse(spark, data_dir, "approx_median_count_per_year")
    return count_percentiles(common.national(spark, data_dir, wh).fact)


def approx_top_region_names(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` names with the most regional births overall."""
    return top_totals(common.both_loads(spark, data_dir, "approx_top_region_names")[2].fact, k)
