"""Shared wiring of the jobs: delivery tables and warehouse stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.national import NationalLoad, load_national_warehouse
from tallyhouse.plans.regional import RegionLoad, load_region_warehouse
from tallyhouse.schemas import FIRST_REPORT_YEAR, LAST_REPORT_YEAR
from tallyhouse.sources.warehouse import Warehouse

YEARLY_TABLE = "yearly_counts"
REGION_TABLE = "region_counts"
LOOKUP_TABLE = "region_codes"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def yearly_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, YEARLY_TABLE)


def region_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGION_TABLE)


def lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_TABLE)


def warehouse(spark: SparkSession, data_dir: str, scope: str) -> Warehouse:
    return Warehouse.for_data(spark, data_dir, scope)


def national(spark: SparkSession, data_dir: str, wh: Warehouse,
             first_year: int = FIRST_REPORT_YEAR, last_year: int = LAST_REPORT_YEAR) -> NationalLoad:
    return load_national_warehouse(wh, yearly_landing(spark, data_dir), first_year, last_year)


def regional(spark: SparkSession, data_dir: str, wh: Warehouse, dim: DataFrame) -> RegionLoad:
    return load_region_warehouse(wh, region_landing(spark, data_dir), lookup_table(spark, data_dir), dim)


def both_loads(spark: SparkSession, data_dir: str, scope: str) -> tuple[Warehouse, NationalLoad, RegionLoad]:
    """Load the national and region files into the warehouse of ``scope``."""
    wh = warehouse(spark, data_dir, scope)
    nat = national(spark, data_dir, wh)
    reg = regional(spark, data_dir, wh, nat.dimension)
    return wh, nat, reg
