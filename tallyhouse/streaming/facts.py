"""Keep the national and region facts current from streamed delivery lines.

A fact that is already loaded is updated: its rows stay, unless the stream holds
lines of the same key, which count as later than the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import name_key
from tallyhouse.operators.numbering import global_row_number_cached
from tallyhouse.operators.relational import clustered
from tallyhouse.operators.star import key_lookup
from tallyhouse.plans.national import DIMENSION_TABLE, NATIONAL_FACT_TABLE
from tallyhouse.plans.regional import REGION_FACT_TABLE
from tallyhouse.schemas import (
    NAME_DIMENSION_COLUMNS,
    NATIONAL_FACT_COLUMNS,
    REGION_FACT_COLUMNS,
    REGION_REQUIRED,
    REGION_WIDTHS,
    YEARLY_REQUIRED,
    YEARLY_WIDTHS,
)
from tallyhouse.sources.landing import region_files_listed, tag_source_year
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.upserts import UpsertSpec, upsert_stream

BIRTH_TOTALS_TABLE = "births_per_year_running"


def _region_lines(state: str, required: list[str], widths: dict[str, int]) -> UpsertSpec:
    key = {"k_region": F.upper("region_code"), "report_year": F.col("birth_year"), "name_key": name_key("first_name"), "k_gender": F.upper("gender")}
    return UpsertSpec(key, required, widths, f"{state}_state", f"{state}_quarantine")


def _yearly_lines() -> UpsertSpec:
    key = {"report_year": F.col("report_year"), "name_key": name_key("first_name"), "k_gender": F.upper("gender")}
    return UpsertSpec(key, YEARLY_REQUIRED, YEARLY_WIDTHS, "yearly_upsert_state", "yearly_upsert_quarantine")


def _untouched(wh: Warehouse, table: str, spec: UpsertSpec) -> DataFrame | None:
    """Rows of the stored fact whose key never came in the stream."""
    if not wh.exists(table):
        return None
    fact = wh.read(table).withColumn("k_gender", F.upper("gender"))
    if "k_region" in spec.key:
        fact = fact.withColumn("k_region", F.upper("region_code"))
    return fact.join(wh.read(spec.state_table).select(*spec.key), list(spec.key), "left_anti").select(*wh.read(table).columns)


def stream_region_counts_upsert(wh: Warehouse, stream: DataFrame, lookup: DataFrame, dim: DataFrame,
                                checkpoint_location: str) -> DataFrame:
    """Upsert streamed region lines into ``name_by_year_state``; returns the winning lines.

    Lines of unlisted files are ignored; bad lines are quarantined; per key
    the latest good line wins and ties between distinct lines quarantine
    the key; keys whose name the dimension lacks are dropped.
    """
    listed = region_files_listed(lookup).select("file_name")
    lines = _region_lines("region_upsert", REGION_REQUIRED, REGION_WIDTHS)
    winning = upsert_stream(wh, lines, stream, lambda rows: rows.join(listed, "file_name", "left_semi"), checkpoint_location)
    known = key_lookup(winning, dim).select("report_year", F.col("k_region").alias("region_code"), "first_name_id", "name_key",
                                            F.col("k_gender").alias("gender"), "name_count", "received_at")
    fact, stored = known.select(*REGION_FACT_COLUMNS), _untouched(wh, REGION_FACT_TABLE, lines)
    wh.prepare(REGION_FACT_TABLE, clustered(fact if stored is None else stored.unionByName(fact), ["report_year", "region_code", "name_key", "gender"]))
    wh.switch(REGION_FACT_TABLE)
    return known.select("region_code", "report_year", "name_key", "gender", "name_count", "received_at")


def _dimension_of(wh: Warehouse, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The name dimension brought up to date with all counts, and cached rows to release after writing it.

    Names keep their ids and spelling, new ones get ids above the largest.  A
    name without counts stays with a total of 0, as region counts may use its id.
    """
    totals = counts.groupBy("name_key").agg(
        F.min("first_name").alias("spelling"), F.min("report_year").alias("first_year"), F.max("report_year").alias("last_year"),
        F.sum(F.col("name_count").cast("long")).alias("total"))
    stored = (wh.read(DIMENSION_TABLE) if wh.exists(DIMENSION_TABLE) else
              wh.spark.createDataFrame([], "first_name_id int, first_name string, name_key string, name_length int, "
                                           "first_report_year int, last_report_year int, total_name_count long"))
    top = stored.agg(F.max("first_name_id")).first()[0] or 0
    added, cached = global_row_number_cached(totals.join(stored, "name_key", "left_anti"), ["name_key"], "first_name_id", top + 1, id_type="int")
    added = added.select("first_name_id", F.col("spelling").alias("first_name"), "name_key", F.length("name_key").alias("name_length"),
                         F.col("first_year").alias("first_report_year"), F.col("last_year").alias("last_report_year"),
                         F.col("total").alias("total_name_count"))
    kept = stored.join(totals, "name_key", "left").withColumns({
        "first_report_year": F.coalesce("first_year", "first_report_year"),
        "last_report_year": F.coalesce("last_year", "last_report_year"),
        "total_name_count": F.coalesce("total", F.lit(0).cast("long"))})
    return kept.select(*NAME_DIMENSION_COLUMNS).unionByName(added), cached


def stream_yearly_counts_upsert(wh: Warehouse, stream: DataFrame, checkpoint_location: str) -> DataFrame:
    """Upsert streamed national lines into ``name_by_year`` and ``first_name``; returns the winning lines.

    Both tables change in one step, so every id of the fact is in the dimension.
    """
    lines = _yearly_lines()
    winning = upsert_stream(wh, lines, stream, lambda rows: tag_source_year(rows).where("report_year is not null"), checkpoint_location)
    counts = winning.select("report_year", "first_name", "name_key", F.col("k_gender").alias("gender"), "name_count")
    stored = _untouched(wh, NATIONAL_FACT_TABLE, lines)
    if stored is not None:
        counts = counts.unionByName(stored.drop("first_name_id"), allowMissingColumns=True)
    dimension, cached = _dimension_of(wh, counts)
    dimension = wh.prepare(DIMENSION_TABLE, dimension)
    cached.unpersist()
    wh.prepare(NATIONAL_FACT_TABLE, clustered(key_lookup(counts, dimension).select(*NATIONAL_FACT_COLUMNS), ["report_year", "name_key", "gender"]))
    wh.switch(DIMENSION_TABLE, NATIONAL_FACT_TABLE)
    return winning.select("report_year", "name_key", F.col("k_gender").alias("gender"), "name_count", "received_at")


def stream_births_per_year(wh: Warehouse, stream: DataFrame, lookup: DataFrame,
                           checkpoint_location: str) -> DataFrame:
    """Running births per birth year and gender from streamed region lines.

    Only countable lines enter (listed file, known year, positive count,
    gender F or M); per key the latest line replaces earlier ones, and a key
    whose latest lines differ counts nothing.
    """
    listed = region_files_listed(lookup).select("file_name")

    def countable(rows: DataFrame) -> DataFrame:
        return rows.join(listed, "file_name", "left_semi").where(
            "region_code is not null and birth_year is not null and first_name != '' and name_count > 0 and upper(gender) in ('F', 'M')")

    winning = upsert_stream(wh, _region_lines("births_stream", [], {}), stream, countable, checkpoint_location)
    totals = winning.groupBy("report_year", F.col("k_gender").alias("gender")).agg(F.sum(F.col("name_count").cast("long")).alias("births"))
    totals = wh.prepare(BIRTH_TOTALS_TABLE, totals)
    wh.switch(BIRTH_TOTALS_TABLE)
    return totals
