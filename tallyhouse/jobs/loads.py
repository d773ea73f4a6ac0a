"""Warehouse loads and the name dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import common
from tallyhouse.operators.numbering import assign_surrogate_keys, global_row_number
from tallyhouse.operators.relational import clustered, first_n
from tallyhouse.operators.star import key_lookup, key_misses, lifetime_summary, with_name_key
from tallyhouse.plans import audit
from tallyhouse.plans.national import NATIONAL_FACT_TABLE, year_file_units
from tallyhouse.plans.national import load_national_warehouse as _load_national
from tallyhouse.plans.regional import region_file_units
from tallyhouse.plans.upsert import merge_report_year
from tallyhouse.schemas import (
    AUDIT_COLUMNS,
    FIRST_REPORT_YEAR,
    LAST_REPORT_YEAR,
    NATIONAL_FACT_COLUMNS,
    REGION_FACT_COLUMNS,
    REGION_LANDING_COLUMNS,
)
from tallyhouse.sources.landing import region_file_rows, yearly_file_rows
from tallyhouse.sources.lookup import region_lookup
from tallyhouse.sources.warehouse import Warehouse


def load_national_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the national files and store the name dimension and national fact; returns the fact."""
    wh = common.warehouse(spark, data_dir, "load_national_warehouse")
    return common.national(spark, data_dir, wh).fact


def load_region_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both file kinds and store the region fact against the name dimension; returns the fact."""
    return common.both_loads(spark, data_dir, "load_region_warehouse")[2].fact


def named_yearly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct national-file rows of 1880-2017 with a non-empty name, keyed by name."""
    rows = (yearly_file_rows(common.yearly_landing(spark, data_dir), FIRST_REPORT_YEAR, LAST_REPORT_YEAR,
                             require_all=False)
            .where(F.col("first_name").isNotNull() & (F.col("first_name") != ""))
            .distinct())
    return with_name_key(rows)


def named_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the listed region files with a non-empty name, keyed by name."""
    rows = (region_file_rows(common.region_landing(spark, data_dir), common.lookup_table(spark, data_dir),
                             require_all=False)
            .where(F.col("first_name").isNotNull() & (F.col("first_name") != ""))
            .select(*REGION_LANDING_COLUMNS).distinct())
    return with_name_key(rows)


def name_ids(rows: DataFrame) -> DataFrame:
    """Dense ids 1..N over the distinct name keys of ``rows``."""
    return assign_surrogate_keys(rows.select("name_key").distinct(), "name_key", "first_name_id")


def assign_name_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of every distinct name of the national files (1880-2017)."""
    return name_ids(named_yearly_rows(spark, data_dir)).select("name_key", "first_name_id")


def lifetime_name_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last report year and total births of every name, genders pooled."""
    rows = named_yearly_rows(spark, data_dir).where(F.col("name_count").isNotNull())
    return lifetime_summary(rows).select("name_key", "first_report_year", "last_report_year",
                                         "total_name_count", "name_length")


def _total_order():
    return [F.col("total_name_count").desc_nulls_last(), F.col("name_key").asc_nulls_first()]


def order_names_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name ranked 1..N by lifetime total, most frequent first, ties by key."""
    summary = lifetime_name_summary(spark, data_dir).select("name_key", "total_name_count")
    return global_row_number(summary, _total_order(), "rank", id_type="int")


def first_n_names(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` all-time most frequent names with their rank."""
    summary = lifetime_name_summary(spark, data_dir).select("name_key", "total_name_count")
    return first_n(summary, n, _total_order())


def national_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every national row with its name replaced by the id of its name key (lossless)."""
    rows = named_yearly_rows(spark, data_dir)
    return key_lookup(rows, name_ids(rows)).select(*NATIONAL_FACT_COLUMNS)


def region_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows with their name id; names the national files lack are dropped."""
    dim = name_ids(named_yearly_rows(spark, data_dir))
    rows = named_region_rows(spark, data_dir)
    return key_lookup(rows, dim).withColumnRenamed("birth_year", "report_year").select(*REGION_FACT_COLUMNS)


def dropped_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows the region fact loses because their name never occurs nationally."""
    dim = name_ids(named_yearly_rows(spark, data_dir))
    return key_misses(named_region_rows(spark, data_dir), dim).select(*REGION_LANDING_COLUMNS)


def replace_national_fact(wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Replace ``name_by_year`` (and its dimension) with a fresh national load.

    The load validates and computes every row before the old table is
    overwritten, and overwrite leaves nothing of the earlier contents.
    """
    _load_national(wh, landing)
    return wh.read(NATIONAL_FACT_TABLE).select(*NATIONAL_FACT_COLUMNS)


def write_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the region fact compressed and ordered by its key; returns the stored table.

    Range partitioning on the key gives every file a narrow key range, so
    reads of a key range skip files by their Parquet statistics.
    """
    wh, _, reg = common.both_loads(spark, data_dir, "write_clustered_fact")
    keys = ["report_year", "region_code", "name_key", "gender"]
    return wh.replace("name_by_year_state_clustered", clustered(reg.fact, keys))


def record_file_loads(wh: Warehouse, yearly: DataFrame, regional: DataFrame, lookup: DataFrame) -> DataFrame:
    """Append one audit row for every national and region file, in load order; returns these rows and leaves earlier ones alone."""
    years = year_file_units(yearly, FIRST_REPORT_YEAR, LAST_REPORT_YEAR)
    codes = region_file_units(regional, region_lookup(lookup))
    units = [(f"names_{y}", i, n) for i, (y, n) in enumerate(years)]
    units += [(c, len(units) + i, n) for i, (c, n) in enumerate(codes)]
    first = audit.next_log_id(wh)
    audit.record(wh, wh.spark.createDataFrame(units, "unit string, unit_order int, row_count long"), start_id=first)
    return wh.read(audit.AUDIT_TABLE).where(F.col("log_id") >= first).select(*AUDIT_COLUMNS)


def upsert_new_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the national files up to 2017, then merge the newer 2018 file.

    Existing names keep their ids; new names get ids after the largest one.
    Returns the merged name dimension.
    """
    wh = common.warehouse(spark, data_dir, "upsert_new_report_year")
    common.national(spark, data_dir, wh)
    return merge_report_year(wh, common.yearly_landing(spark, data_dir), LAST_REPORT_YEAR + 1).dimension.select(
        "first_name_id", "name_key", "first_name", "name_length", "first_report_year", "last_report_year", "total_name_count")


# Collation of a host database that compares names ignoring case and
# trailing spaces but not accents.
HOST_NAME_COLLATION = "UNICODE_CI_RTRIM"


def host_collation_ids(dim: DataFrame, collation: str = HOST_NAME_COLLATION) -> DataFrame:
    """Name ids numbered in the host database's collation order of the names.

    A grouped insert that sorts before aggregating emits one row per name
    in collation order and numbers rows as they are inserted; this gives
    the same numbering.  Names equal under the collation share one key, so
    ties are broken by the binary key only for names the collation orders
    alike.
    """
    order = [F.collate(F.col("first_name"), collation).asc_nulls_first(), F.col("name_key").asc_nulls_first()]
    return global_row_number(dim.select("name_key", "first_name"), order, "first_name_id", id_type="int")


def reproduce_reference_name_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name ids as an original host-database build of the national load assigns them."""
    wh = common.warehouse(spark, data_dir, "reproduce_reference_name_ids")
    return host_collation_ids(common.national(spark, data_dir, wh).dimension).select(
        "name_key", "first_name", "first_name_id")
