"""Streamed counts that update loaded facts, with runs that stop half way; all rows are made up for the tests."""

import datetime as dt

import pytest

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import facts
from tallyhouse.streaming.upserts import latest_rows, split_ties

YEARLY = "file_name string, first_name string, gender string, name_count int, received_at timestamp_ntz"
REGIONAL = "file_name string, region_code string, gender string, birth_year int, first_name string, name_count int, received_at timestamp_ntz"
DIMENSION = ("first_name_id int, first_name string, name_key string, name_length int, first_report_year int, last_report_year int, "
             "total_name_count long")


def at(hour):
    return dt.datetime(2020, 1, 1, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def loaded(spark, tmp_path):
    """A warehouse whose names and facts are loaded."""
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.replace("first_name", spark.createDataFrame(
        [(1, "Ada", "ada", 3, 2000, 2000, 5), (2, "Bo", "bo", 2, 2000, 2001, 16), (3, "Cy", "cy", 2, 2000, 2000, 7)], DIMENSION))
    wh.replace("name_by_year", spark.createDataFrame(
        [(2000, 1, "ada", "F", 5), (2000, 2, "bo", "M", 8), (2001, 2, "bo", "M", 8), (2000, 3, "cy", "M", 7)],
        "report_year int, first_name_id int, name_key string, gender string, name_count int"))
    wh.replace("name_by_year_state", spark.createDataFrame(
        [(2000, "AA", 1, "ada", "F", 3), (2000, "AA", 2, "bo", "M", 4), (2000, "BB", 2, "bo", "m", 4), (2000, "AA", 3, "cy", "M", 7)],
        "report_year int, region_code string, first_name_id int, name_key string, gender string, name_count int"))
    return wh


def stream_of(spark, folder, schema, batches):
    for lines in batches:
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(folder)
    return lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def stop_at(monkeypatch, method, table, after):
    """Let a write to a table end in an error, before or after it was done."""
    original = getattr(Warehouse, method)

    def stopping(self, *args, **named):
        if args[0] == table:
            if after:
                original(self, *args, **named)
            raise RuntimeError("stopped")
        return original(self, *args, **named)

    monkeypatch.setattr(Warehouse, method, stopping)


STOPS = [("overwrite_partitions", "{}_state", True), ("switch", "{}_state", False), ("switch", "{}_state", True), ("switch", "{fact}", False)]


@pytest.mark.parametrize("method, table, after", STOPS)
def test_region_fact_survives_a_stop(spark, loaded, tmp_path, monkeypatch, method, table, after):
    stream = stream_of(spark, str(tmp_path / "landing"), REGIONAL, [
        [("AA.TXT", "AA", "F", 2000, "Ada", 9, at(1)), ("AA.TXT", "AA", "M", 2000, "Cy", 1, at(3)), ("AA.TXT", "AA", "M", 2000, "Cy", 2, at(3)),
         ("XX.TXT", "XX", "F", 2000, "Ada", 9, at(1))],
        [("AA.TXT", "aa", "f", 2000, "ADA ", 6, at(2)), ("AA.TXT", "AA", "F", 2000, None, 6, at(5)), ("BB.TXT", "BB", "F", 2001, "Ada", 2, at(2)),
         ("BB.TXT", "BB", "F", 2001, "Unknown", 2, at(2))]])
    lookup = spark.createDataFrame([("AA",), ("BB",)], "region_code string")

    def run():
        return facts.stream_region_counts_upsert(loaded, stream(), lookup, loaded.read("first_name"), str(tmp_path / "progress"))

    with monkeypatch.context() as patch:
        stop_at(patch, method, table.format("region_upsert", fact="name_by_year_state"), after)
        with pytest.raises(Exception, match="stopped"):
            run()
    for _ in range(2):
        assert rows(run()) == [("AA", 2000, "ada", "F", 6, at(2)), ("BB", 2001, "ada", "F", 2, at(2))]
        assert rows(loaded.read("name_by_year_state")) == [
            (2000, "AA", 1, "ada", "F", 6), (2000, "AA", 2, "bo", "M", 4), (2000, "BB", 2, "bo", "m", 4), (2001, "BB", 1, "ada", "F", 2)]
        assert rows(loaded.read("region_upsert_quarantine_ties").select("name_key", "name_count")) == [("cy", 1), ("cy", 2)]
        assert rows(loaded.read("region_upsert_quarantine").select("region_code", "rules")) == [("AA", ["required"])]


@pytest.mark.parametrize("method, table, after", [("prepare", "name_by_year", True), ("switch", "first_name", False)])
def test_national_fact_gets_new_names(spark, loaded, tmp_path, monkeypatch, method, table, after):
    stream = stream_of(spark, str(tmp_path / "landing"), YEARLY, [
        [("yob2001.txt", "Dee", "F", 3, at(1)), ("yob2000.txt", "Cy", "M", 1, at(1)), ("yob2000.txt", "Cy", "M", 2, at(1))],
        [("yob2001.txt", "Bo", "M", 10, at(2)), ("yob2001.txt.bak", "Bo", "M", 11, at(3))]])

    def run():
        return facts.stream_yearly_counts_upsert(loaded, stream(), str(tmp_path / "progress"))

    with monkeypatch.context() as patch:
        stop_at(patch, method, table, after)
        with pytest.raises(Exception, match="stopped"):
            run()
    for _ in range(2):
        assert rows(run()) == [(2001, "bo", "M", 10, at(2)), (2001, "dee", "F", 3, at(1))]
        assert rows(loaded.read("name_by_year")) == [(2000, 1, "ada", "F", 5), (2000, 2, "bo", "M", 8), (2001, 2, "bo", "M", 10), (2001, 4, "dee", "F", 3)]
        assert rows(loaded.read("first_name")) == [
            (1, "Ada", "ada", 3, 2000, 2000, 5), (2, "Bo", "bo", 2, 2000, 2001, 18), (3, "Cy", "cy", 2, 2000, 2000, 0), (4, "Dee", "dee", 3, 2001, 2001, 3)]


def test_later_lines_replace_births_and_settle_ties(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    folder, lookup = str(tmp_path / "landing"), spark.createDataFrame([("AA",)], "region_code string")
    stream = stream_of(spark, folder, REGIONAL, [[("AA.TXT", "AA", "F", 2000, "Ada", 5, at(1)), ("AA.TXT", "AA", "F", 2000, "Ada", 6, at(1)),
                                                  ("AA.TXT", "AA", "F", 2000, "Bea", 4, at(1)), ("AA.TXT", "AA", "X", 2000, "Bea", 4, at(1))]])
    assert rows(facts.stream_births_per_year(wh, stream(), lookup, str(tmp_path / "progress"))) == [(2000, "F", 4)]
    stream = stream_of(spark, folder, REGIONAL, [[("AA.TXT", "AA", "F", 2000, "Ada", 7, at(2)), ("AA.TXT", "AA", "F", 2000, "Bea", 1, at(0)),
                                                  ("AA.TXT", "AA", "F", 2000, "Bea", 0, at(3))]])
    assert rows(facts.stream_births_per_year(wh, stream(), lookup, str(tmp_path / "progress"))) == [(2000, "F", 11)]
    assert rows(wh.read("births_stream_quarantine_ties")) == []


def test_stream_without_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    (tmp_path / "landing").mkdir()
    stream = spark.readStream.schema(YEARLY).parquet(str(tmp_path / "landing"))
    assert rows(facts.stream_yearly_counts_upsert(wh, stream, str(tmp_path / "progress"))) == []


def test_latest_lines_take_one_shuffle(spark, capsys):
    lines = [("a", 1, 5), ("a", 2, 6), ("a", 2, 6), ("a", 2, 7), ("b", 3, 1), ("b", 3, 1), ("c", None, 1)]
    rows = spark.createDataFrame(lines, "k string, received_at int, v int")
    latest = latest_rows(rows, ["k"])
    latest.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, latest.collect())) == [("a", 2, 6), ("a", 2, 7), ("b", 3, 1)]
    winning, tied = split_ties(latest, ["k"])
    assert [tuple(r) for r in winning.collect()] == [("b", 3, 1)] and tied.count() == 2
