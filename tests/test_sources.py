"""Reading raw delivery files; every line below is made up for the tests."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans.national import load_national_warehouse
from tallyhouse.sources import Warehouse
from tallyhouse.sources.landing import read_region_csv, read_yearly_csv


def _folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="delivery-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return folder


def test_yearly_csv_round_trip_with_crlf_and_names_that_look_missing(spark):
    folder = _folder({"yob1966.txt": "Ann,F,7\r\nNull,M,5\r\nNa,F,6\r\n", "yob1967.txt": "Ann,F,8\nBo,M,9\n",
                      "yob1967.txt.bak": "Old,F,1\n"})
    rows = read_yearly_csv(spark, folder, 1966, 1967).collect()
    got = sorted((r.file_name, r.first_name, r.gender, r.name_count) for r in rows)
    assert got == [("yob1966.txt", "Ann", "F", 7), ("yob1966.txt", "Na", "F", 6), ("yob1966.txt", "Null", "M", 5),
                   ("yob1967.txt", "Ann", "F", 8), ("yob1967.txt", "Bo", "M", 9)]
    assert all(r.received_at is not None for r in rows)


@pytest.mark.parametrize("text", ["Ann,F,x\n", "Ann,F,1,9\n"])
def test_yearly_csv_rejects_bad_lines(spark, text):
    folder = _folder({"yob1966.txt": text})
    with pytest.raises(Exception):
        read_yearly_csv(spark, folder, 1966, 1966).collect()


def test_yearly_csv_missing_year_fails(spark):
    folder = _folder({"yob1966.txt": "Ann,F,7\n"})
    with pytest.raises(AnalysisException):
        read_yearly_csv(spark, folder, 1966, 1967).collect()


def test_region_csv_reads_listed_files_only(spark):
    folder = _folder({"AK.TXT": "AK,F,1966,Mary,2\nAK,M,1966,John,3\n", "AL.TXT": "AL,F,1966,Mary,10\n",
                      "PR.TXT": "PR,F,1966,Mary,4\n"})
    lookup = spark.createDataFrame([("AK", "Alpha"), ("AL", "Beta")], "region_code string, region_name string")
    rows = read_region_csv(spark, folder, lookup).collect()
    assert sorted((r.file_name, r.region_code, r.first_name, r.name_count) for r in rows) == [
        ("AK.TXT", "AK", "John", 3), ("AK.TXT", "AK", "Mary", 2), ("AL.TXT", "AL", "Mary", 10)]


def test_load_from_raw_files(spark):
    folder = _folder({"yob1966.txt": "Mary,F,12\nJohn,M,10\n", "yob1967.txt": "Mary,F,7\n"})
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    nat = load_national_warehouse(wh, read_yearly_csv(spark, folder, 1966, 1967), 1966, 1967)
    assert sorted((r.name_key, r.first_name_id, r.total_name_count) for r in nat.dimension.collect()) == [
        ("john", 1, 10), ("mary", 2, 19)]
