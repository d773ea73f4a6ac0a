"""Column names, signs and time zones of the reports, on made-up rows."""

import datetime as dt

import pytest

from tallyhouse.jobs.checks import orphan_fact_rows
from tallyhouse.operators.births import births_per_month_from_counts, year_spillover
from tallyhouse.operators.deliveries import late_rows, latest_per_key
from tallyhouse.operators.insights import rank_by_year, top_names_per_year, unisex_names
from tallyhouse.operators.quality import IntegrityError

NATIONAL = "report_year int, first_name_id int, name_key string, gender string, name_count int"
REGIONAL = "report_year int, region_code string, first_name_id int, name_key string, gender string, name_count int"


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Amman"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_latest_row_across_a_clock_change(spark, zone):
    day = dt.datetime(2019, 3, 10)
    rows = [("a", 1, day.replace(hour=2, minute=30)), ("a", 2, day.replace(hour=3, minute=10)), ("a", 3, day.replace(hour=1))]
    df = spark.createDataFrame(rows, "k string, v int, received_at timestamp_ntz")
    assert [r.v for r in latest_per_key(df, ["k"]).collect()] == [2]


def test_days_late_across_a_clock_change(spark, zone):
    rows = [("s", "f", "n", 1, dt.datetime(2019, 3, 1, 2, 30))] * 3 + [("s", "f", "n", 2, dt.datetime(2019, 4, 1, 2, 30))]
    df = spark.createDataFrame(rows, "source string, file_name string, first_name string, name_count int, received_at timestamp_ntz")
    assert [r.days_late for r in late_rows(df).collect()] == [31]


def test_births_per_month_in_every_zone(spark, zone):
    fact = spark.createDataFrame([(1985, "QA", 1, "x", "F", 60_000)], REGIONAL)
    got = {r.month: r.births for r in births_per_month_from_counts(fact).collect()}
    stamps = [dt.datetime(1985, 1, 1) + dt.timedelta(minutes=n * 51 // 10) for n in range(1, 60_001)]
    assert got == {m: sum(s.month == m for s in stamps) for m in {s.month for s in stamps}}


def test_spillover_columns(spark, zone):
    fact = spark.createDataFrame([(1985, "qa", 1, "x", "f", 110_000), (1985, "qa", 1, "y", "f", 5)], REGIONAL)
    got = year_spillover(fact)
    assert got.columns == ["report_year", "region_code", "name_key", "gender", "name_count", "spilled"]
    spilled = sum(n * 51 // 10 >= 365 * 1440 for n in range(1, 110_001))
    assert list(map(tuple, got.collect())) == [(1985, "QA", "x", "F", 110_000, spilled)]


def test_unisex_sums_count_every_row(spark):
    rows = [(2000, 1, "a", "F", 10), (2001, 1, "a", "f", -4), (2000, 1, "a", "M", 2), (2000, 2, "b", "F", 5), (2000, 2, "b", "M", 0)]
    got = unisex_names(spark.createDataFrame(rows, NATIONAL))
    assert got.columns == ["name_key", "female", "male", "minority_share"]
    assert list(map(tuple, got.collect())) == [("a", 6, 2, 0.25)]


def test_strict_foreign_key_check(spark):
    national = spark.createDataFrame([(2000, 1, "a", "F", 5)], NATIONAL)
    region = spark.createDataFrame([(2000, "QA", 2, "b", "F", 5)], REGIONAL)
    names = spark.createDataFrame([(1,)], "first_name_id int")
    assert orphan_fact_rows(national, region, names).count() == 1
    with pytest.raises(IntegrityError):
        orphan_fact_rows(national, region, names, strict=True)
