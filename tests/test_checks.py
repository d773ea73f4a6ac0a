"""Integrity checks and message formats on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import audit_entry, coverage_message, log_time_text
from tallyhouse.operators.quality import (
    IntegrityError,
    check_columns,
    check_foreign_key,
    check_predicate,
    check_unique,
    raise_if_any,
)
from tallyhouse.schemas import REGION_REQUIRED, REGION_WIDTHS, YEARLY_REQUIRED, YEARLY_WIDTHS


def test_log_time_text_keeps_tenths_of_a_second(spark):
    ts = dt.datetime(2018, 3, 4, 5, 6, 7, 987654)
    got = spark.range(1).select(log_time_text(F.lit(ts).cast("timestamp_ntz")).alias("t")).first().t
    assert got == "2018-03-04 05:06:07.9"


def test_messages_and_null_in_null_out(spark):
    row = spark.range(1).select(
        audit_entry(F.lit("names_1966"), "1.0").alias("a"),
        audit_entry(F.lit(None).cast("string"), "1.0").alias("b"),
        coverage_message(F.lit("name_by_year"), F.lit(1880), F.lit(2017)).alias("c"),
        coverage_message(F.lit("name_by_year"), F.lit(None).cast("int"), F.lit(2017)).alias("d"),
    ).first()
    assert (row.a, row.b, row.c, row.d) == ("(ver 1.0) names_1966", None, "name_by_year has data from 1880 to 2017",
                                            None)


def test_required_and_width_rules(spark):
    yearly = spark.createDataFrame([("", "F", 1), ("Ann", "F", 1), ("Bo", "FF", None)],
                                   "first_name string, gender string, name_count int")
    got = {r.rule: r.violations for r in check_columns(yearly, YEARLY_REQUIRED, YEARLY_WIDTHS).collect()}
    assert got == {"first_name:required": 1, "gender:required": 0, "name_count:required": 1,
                   "first_name:width": 0, "gender:width": 1}
    region = spark.createDataFrame([("AK", "F", 1966, "Abcdefghijklmnop", 5)],
                                   "region_code string, gender string, birth_year int, first_name string, "
                                   "name_count int")
    got = {r.rule: r.violations for r in check_columns(region, REGION_REQUIRED, REGION_WIDTHS).collect()}
    assert got["first_name:width"] == 1 and sum(got.values()) == 1


def test_unique_foreign_key_and_predicate(spark):
    facts = spark.createDataFrame([(1966, 1, 5), (1966, 99, 3), (1967, 1, 2)],
                                  "report_year int, first_name_id int, name_count int")
    dim = spark.createDataFrame([(1,), (2,)], "first_name_id int")
    assert [r.first_name_id for r in check_foreign_key(facts, dim, "first_name_id").collect()] == [99]
    wrong_year = check_predicate(facts, F.col("report_year") == 1966)
    assert [r.report_year for r in wrong_year.collect()] == [1967]
    unknown = spark.createDataFrame([(None,)], "report_year int")
    assert check_predicate(unknown, F.col("report_year") == 1966).count() == 0
    dup = check_unique(facts, ["first_name_id"]).collect()
    assert [(r.first_name_id, r.rows) for r in dup] == [(1, 2)]
    with pytest.raises(IntegrityError):
        raise_if_any(check_foreign_key(facts, dim, "first_name_id"), "orphans")
