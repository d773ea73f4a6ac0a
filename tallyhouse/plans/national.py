"""Load the national files into the name dimension and the national yearly fact.

Steps: pick the ``yob<year>.txt`` files of the year range (a missing year
fails the load before anything is written), drop identical repeated lines,
validate every row, quarantine bad rows with the rule they break, build the
name dimension from the good rows, write it and read it back, then write the
fact with the ids of the stored dimension, and audit one row per year file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import sort_partitions
from tallyhouse.operators.relational import clustered
from tallyhouse.operators.star import key_lookup, name_dimension_cached, with_name_key
from tallyhouse.plans import audit
from tallyhouse.plans.validation import distinct_lines, flag_rows, quarantine_rows
from tallyhouse.schemas import (
    FIRST_REPORT_YEAR,
    LAST_REPORT_YEAR,
    NATIONAL_FACT_COLUMNS,
    YEARLY_REQUIRED,
    YEARLY_WIDTHS,
)
from tallyhouse.sources.landing import MissingSourceFile, yearly_file_rows
from tallyhouse.sources.warehouse import Warehouse

NATIONAL_KEY = ["name_key", "report_year", "gender_key"]
YEARLY_ROW_COLUMNS = ["file_name", "first_name", "gender", "name_count", "received_at", "report_year"]
DIMENSION_TABLE = "first_name"
NATIONAL_FACT_TABLE = "name_by_year"
NATIONAL_QUARANTINE_TABLE = "quarantine_yearly"


@dataclass
class NationalLoad:
    dimension: DataFrame
    fact: DataFrame
    quarantine: DataFrame


def national_rows(landing: DataFrame, first_year: int = FIRST_REPORT_YEAR,
                  last_year: int = LAST_REPORT_YEAR, require_all: bool = False, parts: int | None = None) -> DataFrame:
    """Distinct lines of the national files in range, with report year and keys.

    Lines are dealt by name, so finding repeated lines and repeated keys and joining
    the name dimension take one shuffle.  A name has few lines: one per year and gender.
    """
    rows = yearly_file_rows(landing, first_year, last_year, require_all).select(*YEARLY_ROW_COLUMNS)
    dealt = with_name_key(rows).repartition(*[parts] if parts else [], "name_key").withColumn("gender_key", F.upper("gender"))
    return distinct_lines(dealt, NATIONAL_KEY)


def validate_national(rows: DataFrame) -> DataFrame:
    return flag_rows(rows, YEARLY_REQUIRED, YEARLY_WIDTHS, NATIONAL_KEY)


def national_fact(good: DataFrame, dim: DataFrame) -> DataFrame:
    return key_lookup(good, dim).select(*NATIONAL_FACT_COLUMNS)


def year_file_units(landing: DataFrame, first_year: int, last_year: int) -> list[tuple[int, int]]:
    """(year, lines) of every national file in range; one small row per year."""
    counts = (yearly_file_rows(landing, first_year, last_year, require_all=False)
              .groupBy("report_year").agg(F.count(F.lit(1)).alias("rows")).collect())
    return sorted((int(r["report_year"]), int(r["rows"])) for r in counts)


def load_national_warehouse(
    warehouse: Warehouse,
    landing: DataFrame,
    first_year: int = FIRST_REPORT_YEAR,
    last_year: int = LAST_REPORT_YEAR,
) -> NationalLoad:
    """Build and store ``first_name``, ``name_by_year`` and the quarantine."""
    units = year_file_units(landing, first_year, last_year)
    present = {y for y, _ in units}
    missing = [y for y in range(first_year, last_year + 1) if y not in present]
    if missing:
        raise MissingSourceFile(f"{len(missing)} national file(s) missing, e.g. yob{missing[0]}.txt")

    parts = sort_partitions(landing, sum(n for _, n in units))
    flagged = validate_national(national_rows(landing, first_year, last_year, parts=parts)).drop("gender_key").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = flagged.where(F.size("rules") == 0)
        quarantine = warehouse.replace(NATIONAL_QUARANTINE_TABLE,
                                       quarantine_rows(flagged, "yearly", YEARLY_ROW_COLUMNS[1:]))
        dim_rows, dim_cache = name_dimension_cached(good)
        dim = warehouse.replace(DIMENSION_TABLE, dim_rows)
        dim_cache.unpersist()
        fact = warehouse.replace(NATIONAL_FACT_TABLE,
                                 clustered(national_fact(good, dim), ["report_year", "name_key", "gender"], parts))
    finally:
        flagged.unpersist()
    spark = warehouse.spark
    unit_df = spark.createDataFrame([(f"names_{y}", y, n) for y, n in units],
                                    "unit string, unit_order int, row_count long")
    audit.record(warehouse, unit_df)
    return NationalLoad(dim, fact, quarantine)
