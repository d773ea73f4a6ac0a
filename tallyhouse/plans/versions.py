"""Every version of each region count, with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.regional import REGION_KEY, region_rows
from tallyhouse.plans.validation import quarantine_rows, single_row_rules
from tallyhouse.schemas import REGION_LANDING_COLUMNS, REGION_REQUIRED, REGION_WIDTHS
from tallyhouse.sources.warehouse import Warehouse

HISTORY_TABLE = "region_count_history"
HISTORY_QUARANTINE_TABLE = "quarantine_region_history"


def build_region_count_history(warehouse: Warehouse, landing: DataFrame, lookup: DataFrame) -> DataFrame:
    """Store and return the versions of each region, year, name and gender.

    A key's rows in the order of their arrival are its deliveries; one that
    changes the count opens a version, which lasts until the next.  Rows that
    break a rule are quarantined, and so are differing rows of a key that arrived
    at the same time (rule ``same_time``), as nothing tells which of them holds.
    """
    rows = region_rows(landing, lookup).withColumn("rules", single_row_rules(REGION_REQUIRED, REGION_WIDTHS))
    together = F.count(F.when(F.size("rules") == 0, 1)).over(Window.partitionBy(*REGION_KEY, "received_at"))
    judged = rows.withColumn("rules", F.when((F.size("rules") == 0) & (together > 1), F.array(F.lit("same_time"))).otherwise(F.col("rules")))
    warehouse.replace(HISTORY_QUARANTINE_TABLE, quarantine_rows(judged, "region", REGION_LANDING_COLUMNS[1:]))
    deliveries = Window.partitionBy(*REGION_KEY).orderBy("received_at")
    opened = (judged.where(F.size("rules") == 0).withColumn("before", F.lag("name_count").over(deliveries))
              .where("before is null or before != name_count"))
    return warehouse.replace(HISTORY_TABLE, opened.select(
        F.col("region_key").alias("region_code"), F.col("birth_year").alias("report_year"), "name_key", F.col("gender_key").alias("gender"),
        F.row_number().over(deliveries).alias("version"), "name_count", F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(deliveries).alias("valid_to")))


def counts_at(history: DataFrame, moment: str) -> DataFrame:
    """The counts that were valid at a moment, given as text without time zone."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
