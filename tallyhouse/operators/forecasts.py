"""Forecast how often names will be given next year, learned from how counts moved before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL_YEARS = 5
LARGEST_CLASS = 6


def _movements(counts: DataFrame) -> DataFrame:
    """Each count with its distance from the name's level of the years before, and the change to the next year, both as logarithms."""
    by_year = Window.partitionBy("name_key", "gender").orderBy("report_year")
    size = F.ln("name_count")
    return counts.where("name_count > 0").select(
        "name_key", F.upper("gender").alias("gender"), "report_year", "name_count",
    ).select(
        "*", F.least(F.floor(F.log2("name_count")), F.lit(LARGEST_CLASS)).alias("size_class"),
        F.coalesce(size - F.avg(size).over(by_year.rangeBetween(-LEVEL_YEARS, -1)), F.lit(0.0)).alias("distance"),
        (F.max(size).over(by_year.rangeBetween(1, 1)) - size).alias("change"))


def forecast_counts(counts: DataFrame, last_year: int, learn_years: int = 30) -> DataFrame:
    """Expected count of the year after `last_year` for every name and gender given then, with an 80% range.

    Counts scatter around a level that moves slowly, so one above its level tends
    to fall.  How much of the distance is made up, and how far counts then still
    miss, is learned from the last `learn_years` years, separately for counts of
    different size.  Later years have no influence.
    """
    known = _movements(counts.where(F.col("report_year") <= last_year))
    past = known.where((F.col("report_year") >= last_year - learn_years) & F.col("change").isNotNull())
    # One row for each size class, of which there are at most seven.
    pull = past.groupBy("size_class").agg(F.regr_slope("change", "distance").alias("slope"))
    pull = pull.select("size_class", F.when(~F.isnan("slope"), F.col("slope")).alias("slope"))
    drift = F.coalesce("slope", F.lit(0.0)) * F.col("distance")
    misses = past.join(F.broadcast(pull), "size_class").groupBy("size_class").agg(
        F.percentile_approx(F.col("change") - drift, [0.1, 0.5, 0.9], 10_000).alias("miss"))
    learned = pull.join(misses, "size_class")
    expected = F.ln("name_count") + drift
    forecast = known.where(F.col("report_year") == last_year).join(F.broadcast(learned), "size_class", "left").select(
        "name_key", "gender", F.col("name_count").alias("last_count"),
        *[F.exp(expected + F.coalesce(F.col("miss")[i], F.lit(0.0))).alias(name) for i, name in enumerate(("low", "forecast", "high"))])
    # The range ends at whole counts.
    return forecast.select("name_key", "gender", "last_count", "forecast",
                           F.least(F.greatest(F.round("low"), F.lit(1.0)), "forecast").alias("low"), F.greatest(F.round("high"), "forecast").alias("high"))
