"""The whole warehouse in one call, from folders of delivered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import union_all
from tallyhouse.plans import detail as detail_plan
from tallyhouse.plans.national import DIMENSION_TABLE, NATIONAL_FACT_TABLE, load_national_warehouse
from tallyhouse.plans.regional import LOOKUP_TABLE, REGION_FACT_TABLE, load_region_warehouse
from tallyhouse.schemas import DETAIL_FIRST_YEAR, DETAIL_LAST_YEAR, FIRST_REPORT_YEAR, LAST_REPORT_YEAR, REGION_FILE_SCHEMA, YEARLY_FILE_SCHEMA
from tallyhouse.sources.landing import REGION_FILE_SUFFIX
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.lookup import region_lookup
from tallyhouse.sources.warehouse import Warehouse

MALFORMED_TABLE = "quarantine_lines"
#: The first and last year columns of each table; the region lookup has none.
YEARS = {
    DIMENSION_TABLE: ("first_report_year", "last_report_year"), NATIONAL_FACT_TABLE: ("report_year",) * 2, LOOKUP_TABLE: None,
    REGION_FACT_TABLE: ("report_year",) * 2, detail_plan.DETAIL_TABLE: ("birth_year",) * 2, detail_plan.PARTITIONED_TABLE: ("birth_year",) * 2,
}


def table_extents(warehouse: Warehouse) -> DataFrame:
    """Rows and first and last year of each warehouse table."""
    parts = []
    for name, years in YEARS.items():
        first, last = (F.min(years[0]), F.max(years[1])) if years else (F.lit(None), F.lit(None))
        parts.append(warehouse.read(name).agg(F.count("*").alias("row_count"), first.cast("int").alias("min_year"), last.cast("int").alias("max_year"))
                     .select(F.lit(name).alias("table_name"), "row_count", "min_year", "max_year"))
    return union_all(parts)


def build_warehouse_from_files(warehouse: Warehouse, yearly_folder: str, region_folder: str, lookup: DataFrame,
                               first_year: int = FIRST_REPORT_YEAR, last_year: int = LAST_REPORT_YEAR,
                               first_detail_year: int = DETAIL_FIRST_YEAR, last_detail_year: int = DETAIL_LAST_YEAR) -> DataFrame:
    """Build all six tables from ``yob<year>.txt`` and ``<code>.TXT`` files.

    Only the files of the year range and of the regions in `lookup` are read; a
    missing one fails the build before anything is written.  Every line is parsed
    first.  Those that are no rows go to ``quarantine_lines`` with their rule;
    the loads then judge the rows.  Equal lines of a file count once.  Returns
    `table_extents`.
    """
    spark, codes = warehouse.spark, region_lookup(lookup, strict=True)
    years = [f"yob{y}.txt" for y in range(first_year, last_year + 1)]
    regions = sorted(r.region_code + REGION_FILE_SUFFIX for r in codes.select("region_code").collect())
    yearly = read_lines(spark, yearly_folder, years, YEARLY_FILE_SCHEMA)
    regional = read_lines(spark, region_folder, regions, REGION_FILE_SCHEMA)
    malformed = union_all([rows.where("rule is not null").select("file_name", "line", "rule").distinct() for rows in (yearly, regional)])
    warehouse.replace(MALFORMED_TABLE, malformed)

    def landed(rows: DataFrame) -> DataFrame:
        return rows.where("rule is null").drop("line", "rule").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))

    national = load_national_warehouse(warehouse, landed(yearly), first_year, last_year)
    fact = load_region_warehouse(warehouse, landed(regional), codes, national.dimension).fact
    detail = detail_plan.build_birth_detail(warehouse, fact, first_detail_year, last_detail_year)
    detail_plan.build_partitioned_birth_detail(warehouse, detail)
    return table_extents(warehouse)
