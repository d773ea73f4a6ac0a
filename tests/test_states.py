"""Builds from text files, versions of counts, and a detail that moves on, on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.timeline import hour_start, range_partition_no
from tallyhouse.plans import detail, versions, window
from tallyhouse.plans.whole import build_warehouse_from_files
from tallyhouse.sources import MissingSourceFile
from tallyhouse.sources.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def folders(tmp_path):
    files = {
        "yob2000.txt": "Ada,F,3\nAda,F,3\nBo ,M,2\nBo,M\nCy,M,many\n\nDi,,4\nNa,F,5\n", "yob2001.txt": "ada,F,1\r\nBo,M,99999999999\r\n",
        "yob2000.txt.bak": "Old,F,1\n", "QA.TXT": "QA,F,2000,Ada,2\nQA,F,2000,Eve,2\nQA,F,2000,Na,0\nQA,F,x,Ada,2\n", "QB.TXT": "QB,M,2001,BO,1\n", "ZZ.TXT": "ZZ,M,2001,Bo,7\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    return str(tmp_path)


def test_warehouse_from_files(spark, folders, tmp_path):
    lookup = spark.createDataFrame([("QA", "One"), ("QB", "Two")], "region_code string, region_name string")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    got = build_warehouse_from_files(wh, folders, folders, lookup, 2000, 2001, 2000, 2000)
    assert rows(got) == [("birth_detail", 2, 2000, 2000), ("birth_detail_pt", 2, 2000, 2000), ("first_name", 3, 2000, 2001), ("name_by_year", 4, 2000, 2001),
                         ("name_by_year_state", 3, 2000, 2001), ("region", 2, None, None)]
    assert rows(wh.read("quarantine_lines")) == [
        ("QA.TXT", "QA,F,x,Ada,2", "number"), ("yob2000.txt", "", "fields"), ("yob2000.txt", "Bo,M", "fields"), ("yob2000.txt", "Cy,M,many", "number"),
        ("yob2001.txt", "Bo,M,99999999999", "number")]
    assert [r.rule for r in wh.read("quarantine_yearly").collect()] == ["required"]
    assert rows(wh.read("load_audit").select("log_entry", "row_count"))[-4:] == [
        ("(ver 1.0) birth_detail_2000", 2), ("(ver 1.0) birth_detail_pt", 2), ("(ver 1.0) names_2000", 5), ("(ver 1.0) names_2001", 1)]


def test_a_missing_file_fails_before_any_write(spark, folders, tmp_path):
    lookup = spark.createDataFrame([("QA", "One"), ("QC", "None")], "region_code string, region_name string")
    for years, codes in (((2000, 2002), lookup.limit(1)), ((2000, 2001), lookup)):
        with pytest.raises(MissingSourceFile):
            build_warehouse_from_files(Warehouse(spark, str(tmp_path / "none")), folders, folders, codes, *years)
    assert not os.path.exists(tmp_path / "none")


def test_versions_of_a_count(spark, tmp_path):
    day = [dt.datetime(2020, 1, d) for d in range(1, 9)]
    landing = spark.createDataFrame([("QA.TXT", code, "F", 2000, name, n, day[d]) for code, name, n, d in (
        ("QA", "Ada", 5, 0), ("QA", "Ada", 5, 0), ("qa", "ADA ", 5, 1), ("QA", "Ada", 7, 2), ("QA", "Ada", 8, 3), ("QA", "Ada", 9, 3), ("QA", "Ada", 5, 4),
        ("QA", "Bo", 1, 0), ("QA", None, 1, 0))], "file_name string, region_code string, gender string, birth_year int, first_name string, name_count int, received_at timestamp_ntz")
    lookup = spark.createDataFrame([("QA", "One")], "region_code string, region_name string")
    wh = Warehouse(spark, str(tmp_path))
    history = versions.build_region_count_history(wh, landing, lookup)
    assert rows(history.drop("region_code", "report_year", "gender")) == [
        ("ada", 1, 5, day[0], day[2]), ("ada", 2, 7, day[2], day[4]), ("ada", 3, 5, day[4], None), ("bo", 1, 1, day[0], None)]
    assert rows(wh.read("quarantine_region_history").groupBy("rule").count()) == [("required", 1), ("same_time", 2)]
    assert rows(versions.counts_at(history, "2020-01-03 00:00:00").select("name_key", "name_count")) == [("ada", 7), ("bo", 1)]


def test_a_stopped_move_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    fact = spark.createDataFrame([(y, "QA", k, name, "F", n) for y in (1966, 1967, 1968, 2015, 2016, 2017) for k, (name, n) in enumerate([("ada", 3), ("bo", 2)])]
                                 + [(2015, "QB", 0, "ada", "F", 103_400)],
                                 "report_year int, region_code string, first_name_id int, name_key string, gender string, name_count int")
    wh = Warehouse(spark, str(tmp_path))
    before = detail.build_partitioned_birth_detail(wh, detail.build_birth_detail(wh, fact, 1966, 2015))
    old, n = before.exceptAll(before.limit(0)), before.count()

    def move():
        window.roll_birth_detail(wh, fact, last_loaded_year=2015, last_year=2017, keep_from=1968)

    append = Warehouse.append

    def stopped(self, name, *args, **more):
        if name == window.STATE_TABLE:
            raise KeyboardInterrupt
        append(self, name, *args, **more)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", stopped)
        with pytest.raises(KeyboardInterrupt):
            move()
    assert window.read_window(wh).count() == n and window.read_window(wh, window.ARCHIVE_TABLE).count() == 0
    move()
    kept, archive = window.read_window(wh), window.read_window(wh, window.ARCHIVE_TABLE)
    assert rows(archive.groupBy("birth_year").count()) == [(1966, 5), (1967, 5)] and kept.where("birth_year < 1968").count() == 0
    both = kept.unionByName(archive)
    assert both.count() == n + 10 and both.select("birth_id").distinct().count() == n + 10
    assert old.exceptAll(both).count() == 0 and rows(both.where(F.col("birth_id") > n).groupBy("birth_year").count()) == [(2016, 5), (2017, 5)]
    state = rows(wh.read(window.STATE_TABLE))
    move()
    assert rows(wh.read(window.STATE_TABLE)) == state


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Amman"])
def test_partitions_and_hours_do_not_move_with_the_time_zone(spark, zone):
    own = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("select t::timestamp_ntz as t from (select explode(array('1999-12-31 23:59:59', '2000-01-01 00:00:00', '2019-03-10 02:30:00')) as t)")
        assert rows(times.select(range_partition_no("t"), hour_start("t").cast("string"))) == [
            (35, "1999-12-31 23:00:00"), (36, "2000-01-01 00:00:00"), (55, "2019-03-10 02:00:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", own)
