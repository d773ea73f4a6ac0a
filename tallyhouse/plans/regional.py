"""Load the region lookup and region files into the region yearly fact.

Steps: check and store the lookup, pick the ``<code>.TXT`` file of every
listed code (a listed code without a file fails the load), drop identical
repeats, validate every row, quarantine bad rows, attach the name ids of the
stored national dimension -- good rows whose name the national files never
mention are dropped and listed -- store the fact, and audit one row per
region file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import sort_partitions
from tallyhouse.operators.relational import clustered
from tallyhouse.operators.star import key_lookup, key_misses, with_name_key
from tallyhouse.plans import audit
from tallyhouse.plans.validation import distinct_lines, flag_rows, quarantine_rows
from tallyhouse.schemas import REGION_FACT_COLUMNS, REGION_LANDING_COLUMNS, REGION_REQUIRED, REGION_WIDTHS
from tallyhouse.sources.landing import MissingSourceFile, region_file_rows, region_files_listed
from tallyhouse.sources.lookup import region_lookup
from tallyhouse.sources.warehouse import Warehouse

REGION_KEY = ["name_key", "region_key", "birth_year", "gender_key"]
LOOKUP_TABLE = "region"
REGION_FACT_TABLE = "name_by_year_state"
REGION_QUARANTINE_TABLE = "quarantine_region"
REGION_DROPPED_TABLE = "region_dropped"


@dataclass
class RegionLoad:
    lookup: DataFrame
    fact: DataFrame
    quarantine: DataFrame
    dropped: DataFrame


def region_rows(landing: DataFrame, lookup: DataFrame, require_all: bool = False, parts: int | None = None) -> DataFrame:
    """Distinct lines of the listed region files, with comparison keys.

    Lines are dealt by name, so finding repeated lines and repeated keys and joining
    the name dimension take one shuffle.  A name has few lines: one per region, year and gender.
    """
    rows = region_file_rows(landing, lookup, require_all).select(*REGION_LANDING_COLUMNS)
    dealt = (with_name_key(rows).repartition(*[parts] if parts else [], "name_key")
             .withColumn("region_key", F.upper("region_code"))
             .withColumn("gender_key", F.upper("gender")))
    return distinct_lines(dealt, REGION_KEY)


def validate_region(rows: DataFrame) -> DataFrame:
    return flag_rows(rows, REGION_REQUIRED, REGION_WIDTHS, REGION_KEY)


def region_fact(good: DataFrame, dim: DataFrame) -> DataFrame:
    return (key_lookup(good, dim).withColumnRenamed("birth_year", "report_year")
            .select(*REGION_FACT_COLUMNS))


def region_file_units(landing: DataFrame, lookup: DataFrame) -> list[tuple[str, int]]:
    """(code, lines) for every listed code; a code without lines fails."""
    listed = region_files_listed(lookup)
    counts = (region_file_rows(landing, lookup, require_all=False)
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")))
    units = [(r["listed_code"], r["rows"]) for r in listed.join(counts, "file_name", "left").collect()]
    missing = sorted(c for c, n in units if n is None)
    if missing:
        raise MissingSourceFile(f"{len(missing)} region file(s) missing, e.g. {missing[0]}.TXT")
    return sorted((c, int(n)) for c, n in units)


def load_region_warehouse(warehouse: Warehouse, landing: DataFrame, lookup: DataFrame,
                          dim: DataFrame) -> RegionLoad:
    """Build and store ``region``, ``name_by_year_state``, its quarantine and dropped rows."""
    checked = region_lookup(lookup, strict=True)
    units = region_file_units(landing, checked)

    parts = sort_partitions(landing, sum(n for _, n in units))
    flagged = validate_region(region_rows(landing, checked, parts=parts)).drop("region_key", "gender_key").persist(StorageLevel.MEMORY_AND_DISK)
    stored_lookup = warehouse.replace(LOOKUP_TABLE, checked)
    try:
        good = flagged.where(F.size("rules") == 0)
        quarantine = warehouse.replace(REGION_QUARANTINE_TABLE,
                                       quarantine_rows(flagged, "region", REGION_LANDING_COLUMNS[1:]))
        dropped = warehouse.replace(REGION_DROPPED_TABLE, key_misses(good, dim).select(*REGION_LANDING_COLUMNS))
        fact = warehouse.replace(REGION_FACT_TABLE, clustered(region_fact(good, dim),
                                                              ["report_year", "region_code", "name_key", "gender"], parts))
    finally:
        flagged.unpersist()
    unit_df = warehouse.spark.createDataFrame([(c, i, n) for i, (c, n) in enumerate(units)],
                                              "unit string, unit_order int, row_count long")
    audit.record(warehouse, unit_df)
    return RegionLoad(stored_lookup, fact, quarantine, dropped)
