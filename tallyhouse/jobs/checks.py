"""Integrity checks of the delivered files and the built tables.

Each check returns its violations; the ``strict`` variants raise before
anything is written when a violation exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import name_key
from tallyhouse.functions.timeline import range_partition_no
from tallyhouse.jobs import common
from tallyhouse.jobs.inputs import listed_region_rows
from tallyhouse.operators.births import positive_counts
from tallyhouse.operators.quality import check_columns, check_foreign_key, check_predicate, check_unique, differing_rows, raise_if_any
from tallyhouse.plans.national import NATIONAL_QUARANTINE_TABLE
from tallyhouse.plans.regional import REGION_QUARANTINE_TABLE
from tallyhouse.schemas import (
    FIRST_REPORT_YEAR,
    LAST_REPORT_YEAR,
    REGION_REQUIRED,
    REGION_WIDTHS,
    YEARLY_LANDING_COLUMNS,
    YEARLY_REQUIRED,
    YEARLY_WIDTHS,
)
from tallyhouse.sources.landing import yearly_file_rows


def distinct_yearly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = yearly_file_rows(common.yearly_landing(spark, data_dir), FIRST_REPORT_YEAR, LAST_REPORT_YEAR,
                            require_all=False)
    return rows.select(*YEARLY_LANDING_COLUMNS, "report_year").distinct()


def required_and_widths(yearly: DataFrame, region: DataFrame) -> DataFrame:
    """Violations per declared rule of both file kinds, zeros included."""
    y = check_columns(yearly, YEARLY_REQUIRED, YEARLY_WIDTHS).select(F.lit("yearly").alias("source"), "*")
    r = check_columns(region, REGION_REQUIRED, REGION_WIDTHS).select(F.lit("region").alias("source"), "*")
    return y.unionByName(r)


def check_required_and_widths(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rows breaking each required-field and width rule, per file kind (identical rows once)."""
    out = required_and_widths(distinct_yearly_rows(spark, data_dir), listed_region_rows(spark, data_dir).distinct())
    if strict:
        raise_if_any(out.where(F.col("violations") > 0), "required-field or width rules broken")
    return out


def unique_keys(yearly: DataFrame, region: DataFrame) -> DataFrame:
    """Key values held by two or more distinct rows, in key form."""
    y = check_unique(yearly.where(F.col("first_name").isNotNull() & F.col("gender").isNotNull()),
                     [F.col("report_year"), name_key("first_name"), F.upper("gender")],
                     ["report_year", "name_key", "gender"])
    y = y.select(F.lit("yearly").alias("source"), F.lit(None).cast("string").alias("region_code"),
                 "report_year", "name_key", "gender", "rows")
    keyed = region.where(F.col("region_code").isNotNull() & F.col("birth_year").isNotNull()
                         & F.col("first_name").isNotNull() & F.col("gender").isNotNull())
    r = check_unique(keyed, [F.upper("region_code"), F.col("birth_year"), name_key("first_name"), F.upper("gender")],
                     ["region_code", "report_year", "name_key", "gender"])
    r = r.select(F.lit("region").alias("source"), "region_code", "report_year", "name_key", "gender", "rows")
    return y.unionByName(r)


def check_unique_keys(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Keys held by more than one distinct row in the national and region files."""
    out = unique_keys(distinct_yearly_rows(spark, data_dir), listed_region_rows(spark, data_dir).distinct())
    if strict:
        raise_if_any(out, "duplicate keys")
    return out


def birth_year_outside(rows: DataFrame, lo: int, hi: int) -> DataFrame:
    return check_predicate(rows, F.col("birth_year").between(lo, hi))


def check_birth_year_range(spark: SparkSession, data_dir: str, lo: int = 1880, hi: int = 2018,
                           strict: bool = False) -> DataFrame:
    """Listed region rows whose birth year lies outside ``[lo, hi]`` (null passes)."""
    out = birth_year_outside(listed_region_rows(spark, data_dir), lo, hi)
    if strict:
        raise_if_any(out, "birth years outside the covered range")
    return out


def region_code_mismatch(rows: DataFrame) -> DataFrame:
    file_code = F.regexp_extract("file_name", r"^(.*)\.TXT$", 1)
    return rows.where(F.col("region_code").isNull() | (F.col("region_code") != file_code))


def check_region_file_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed region rows whose region code differs (exactly) from their file's code."""
    return region_code_mismatch(listed_region_rows(spark, data_dir))


def orphan_fact_rows(national_fact: DataFrame, region_fact: DataFrame, dim: DataFrame, strict: bool = False) -> DataFrame:
    """Fact rows of either fact whose name id has no dimension row; ``strict`` raises if there is one."""
    nat = check_foreign_key(national_fact, dim, "first_name_id").select(
        F.lit("name_by_year").alias("fact"), "report_year", F.lit(None).cast("string").alias("region_code"),
        "name_key", "gender", "name_count")
    reg = check_foreign_key(region_fact, dim, "first_name_id").select(
        F.lit("name_by_year_state").alias("fact"), "report_year", "region_code", "name_key", "gender", "name_count")
    orphans = nat.unionByName(reg)
    if strict:
        raise_if_any(orphans, "fact rows without a name in the dimension")
    return orphans


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the two loads set aside, per source, file and broken rule."""
    wh, _, _ = common.both_loads(spark, data_dir, "quarantine_summary")
    rows = wh.read(NATIONAL_QUARANTINE_TABLE).select("source", "file_name", "rule").unionByName(
        wh.read(REGION_QUARANTINE_TABLE).select("source", "file_name", "rule"))
    return rows.groupBy("source", "file_name", "rule").agg(F.count(F.lit(1)).alias("rows"))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys written in more than one exact way across both file kinds."""
    yearly = yearly_file_rows(common.yearly_landing(spark, data_dir), FIRST_REPORT_YEAR, LAST_REPORT_YEAR,
                              require_all=False).select("first_name")
    names = yearly.unionByName(listed_region_rows(spark, data_dir).select("first_name"))
    names = names.where(F.col("first_name").isNotNull() & (F.col("first_name") != ""))
    per_spelling = names.groupBy(name_key("first_name").alias("name_key"), "first_name").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (per_spelling.groupBy("name_key").agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("rows"))
            .where(F.col("spellings") > 1))


def regroup_check(detail: DataFrame, fact: DataFrame, first_year: int = 1966, last_year: int = 2015) -> DataFrame:
    """Expected births from the counts against detail rows, per region, name and gender."""
    key = [F.upper("region_code").alias("region_code"), "name_key", F.upper("gender").alias("gender")]
    expected = (positive_counts(fact, first_year, last_year).groupBy(*key)
                .agg(F.sum("births").alias("expected")))
    actual = detail.groupBy(*key).agg(F.count(F.lit(1)).alias("actual"))
    both = expected.join(actual, ["region_code", "name_key", "gender"], "full")
    return both.select("region_code", "name_key", "gender",
                       F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
                       F.coalesce("actual", F.lit(0)).cast("long").alias("actual")
                       ).withColumn("ok", F.col("expected") == F.col("actual"))


def detail_regroup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the built birth detail regroup exactly to the positive region counts?"""
    from tallyhouse.plans.detail import build_birth_detail

    wh, _, reg = common.both_loads(spark, data_dir, "detail_regroup_check")
    return regroup_check(build_birth_detail(wh, reg.fact), reg.fact)


def copy_differences(detail: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows missing from or extra in the partitioned copy, and rows in the wrong partition."""
    cols = ["birth_id", "birth_ts", "region_code", "first_name_id", "gender"]
    c = copy.select(*cols, "partition_no")
    # Only id ranges that differ are compared row by row.
    left, right = differing_rows(detail.select(*cols), c, "birth_id", cols)
    missing = left.join(right, cols, "left_anti").select(F.lit("missing").alias("side"), "birth_id", "birth_ts",
                                                          F.lit(None).cast("int").alias("partition_no"))
    extra = right.join(left, cols, "left_anti").select(F.lit("extra").alias("side"), "birth_id", "birth_ts", "partition_no")
    misplaced = (c.where(~F.col("partition_no").eqNullSafe(range_partition_no("birth_ts")))
                 .select(F.lit("misplaced").alias("side"), "birth_id", "birth_ts", "partition_no"))
    return missing.unionByName(extra).unionByName(misplaced)


def partitioned_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the birth detail and its range-partitioned copy (empty when correct)."""
    from tallyhouse.jobs.detail import detail_and_copy

    _, detail, copy = detail_and_copy(spark, data_dir, "partitioned_copy_check")
    return copy_differences(detail, copy)
