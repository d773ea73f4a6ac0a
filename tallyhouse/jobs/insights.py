"""Name popularity reports over the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import common
from tallyhouse.operators import histories
from tallyhouse.operators import insights as ops
from tallyhouse.operators.forecasts import forecast_counts
from tallyhouse.operators.star import with_name_key
from tallyhouse.schemas import DETAIL_FIRST_YEAR, DETAIL_LAST_YEAR, EXPANSION_CAP, LAST_REPORT_YEAR


def _national(spark: SparkSession, data_dir: str, scope: str):
    wh = common.warehouse(spark, data_dir, scope)
    return common.national(spark, data_dir, wh)


def name_popularity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of every name's national count per gender."""
    return ops.popularity_change(_national(spark, data_dir, "name_popularity_change").fact)


def name_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and share of births of every name in each year and gender."""
    return ops.rank_by_year(_national(spark, data_dir, "name_rank_by_year").fact)


def top_names_per_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most given names per report year and gender nationally, ranked."""
    return ops.top_names_per_year(_national(spark, data_dir, "top_names_per_year").fact, n)


def name_peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and gender, the year it was most given and that year's count."""
    return ops.peak_year(_national(spark, data_dir, "name_peak_year").fact)


def unisex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names given to both genders nationally, with totals and the minority share."""
    return ops.unisex_names(_national(spark, data_dir, "unisex_names").fact)


def new_names_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names first appearing in each report year and their births that year."""
    nat = _national(spark, data_dir, "new_names_per_year")
    return ops.new_names_per_year(nat.dimension, nat.fact)


def name_length_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth-weighted average name length per year and gender."""
    nat = _national(spark, data_dir, "name_length_by_year")
    return ops.name_length_by_year(nat.dimension, nat.fact)


def region_top_name_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most given name per region, year and gender."""
    return ops.region_top_name(common.both_loads(spark, data_dir, "region_top_name_per_year")[2].fact)


def region_name_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of a name's births in a year and gender."""
    return ops.region_share(common.both_loads(spark, data_dir, "region_name_share")[2].fact)


def births_per_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and distinct names per region and year, with the region's name."""
    reg = common.both_loads(spark, data_dir, "births_per_region_year")[2]
    return ops.births_per_region_year(reg.fact, common.lookup_table(spark, data_dir))


def national_region_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """National counts against region sums, flagging where regions exceed the nation."""
    _, nat, reg = common.both_loads(spark, data_dir, "national_region_reconciliation")
    return ops.national_region_reconciliation(nat.fact, reg.fact)


def region_gender_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region x gender x year 1910-2018 with its births, zero where none."""
    reg = common.both_loads(spark, data_dir, "region_gender_year_grid")[2]
    return ops.region_gender_year_grid(reg.fact, common.lookup_table(spark, data_dir))


def birth_year_quartiles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years by which a quarter, half and three quarters of a name's bearers were born."""
    return histories.birth_year_quartiles(_national(spark, data_dir, "birth_year_quartiles_by_name").fact)


def name_usage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of years in which each name was given."""
    return histories.usage_spells(_national(spark, data_dir, "name_usage_spells").fact)


def name_diversity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many names cover half of all births of each year and gender."""
    return histories.diversity_by_year(_national(spark, data_dir, "name_diversity_by_year").fact)


def leading_gender_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that went from mostly one gender to mostly the other, with the decade."""
    return histories.leading_gender_changes(_national(spark, data_dir, "leading_gender_changes").fact)


def name_spread_across_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each name was first given, and when most regions had taken it up."""
    reg = common.both_loads(spark, data_dir, "name_spread_across_regions")[2]
    return histories.spread_across_regions(reg.fact, reg.lookup)


def distinctive_region_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The names that each region favours most in a decade, compared with all regions."""
    return histories.distinctive_names(common.both_loads(spark, data_dir, "distinctive_region_names")[2].fact, k)


def region_naming_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike every two regions name their children."""
    return histories.naming_similarity(common.both_loads(spark, data_dir, "region_naming_similarity")[2].fact)


def births_cut_by_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region counts of 1966-2015 too large to be expanded whole, with the births cut off."""
    fact = common.both_loads(spark, data_dir, "births_cut_by_cap")[2].fact
    return histories.births_cut_by_cap(fact, DETAIL_FIRST_YEAR, DETAIL_LAST_YEAR, EXPANSION_CAP)


def suggest_names_for_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name that the region fact drops, the known name it most likely misspells."""
    _, nat, reg = common.both_loads(spark, data_dir, "suggest_names_for_dropped_rows")
    return histories.suggested_names(with_name_key(reg.dropped), nat.dimension)


def forecast_next_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each name of the last report year will be given in the next one, with an 80% range."""
    return forecast_counts(_national(spark, data_dir, "forecast_next_year_counts").fact, LAST_REPORT_YEAR)
