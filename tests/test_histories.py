"""Reports on how names come, spread, change and go, on rows made up for the tests."""

import pytest

from tallyhouse.operators import histories


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def national(spark):
    return spark.createDataFrame([
        (1900, "ada", "F", 1), (1901, "ada", "f", 2), (1905, "ada", "F", 1), (1905, "ada", "M", 9), (1910, "ada", "F", 5), (1910, "ada", "M", 5),
        (1921, "ada", "F", 7), (1900, "bo", "F", 3), (1900, "cy", "F", 3), (1900, "di", "F", 0), (1901, "di", "F", -4),
    ], "report_year int, name_key string, gender string, name_count int")


@pytest.fixture(scope="module")
def regional(spark):
    return spark.createDataFrame([
        (1990, "qa", "ada", "F", 3), (1990, "QB", "ada", "F", 2), (1990, "QB", "ada", "M", 1), (1992, "QC", "ada", "F", 5), (1995, "QC", "bo", "F", 10),
        (1996, "QA", "bo", "F", 2), (1991, "QD", "cy", "M", 4), (1990, "QD", "ada", "F", 0), (2990, "QA", "ada", "F", 9),
    ], "report_year int, region_code string, name_key string, gender string, name_count int")


def test_quartiles(national):
    assert rows(histories.birth_year_quartiles(national)) == [
        ("ada", "F", 16, 1905, 1910, 1921), ("ada", "M", 14, 1905, 1905, 1910), ("bo", "F", 3, 1900, 1900, 1900), ("cy", "F", 3, 1900, 1900, 1900)]


def test_spells(national):
    assert rows(histories.usage_spells(national)) == [
        ("ada", 1, 1900, 1901, 3, None), ("ada", 2, 1905, 1905, 10, 3), ("ada", 3, 1910, 1910, 10, 4), ("ada", 4, 1921, 1921, 7, 10),
        ("bo", 1, 1900, 1900, 3, None), ("cy", 1, 1900, 1900, 3, None)]


def test_diversity(national):
    got = {(r.report_year, r.gender): tuple(r)[2:] for r in histories.diversity_by_year(national).collect()}
    assert got[1900, "F"] == (3, 7, 2, pytest.approx(49 / 19)) and got[1901, "F"] == (1, 2, 1, 1.0) and len(got) == 7


def test_gender_changes(national):
    # In the 1910s both genders are equal, so that decade has no leader.
    assert rows(histories.leading_gender_changes(national)) == [("ada", 1920, "M", "F", 7, 0)]


def test_spread(spark, regional):
    lookup = spark.createDataFrame([("QA",), ("QB",), ("QC",), ("QE",)], "region_code string")
    assert rows(histories.spread_across_regions(regional, lookup)) == [("ada", 1990, "QA", 3, 1992), ("bo", 1995, "QC", 2, None)]


def test_distinctive_names(regional):
    got = rows(histories.distinctive_names(regional, k=1))
    assert [r[:5] for r in got] == [("QA", 1990, 1, "ada", 3), ("QB", 1990, 1, "ada", 3), ("QC", 1990, 1, "bo", 10), ("QD", 1990, 1, "cy", 4)]
    assert [r[5] for r in got] == [pytest.approx(x) for x in (5 * 11 / 27, 3 * 11 / 27, 15 * 12 / 27, 4 * 4 / 27)]


def test_similarity(regional):
    got = {r[:2]: r[2:] for r in rows(histories.naming_similarity(regional))}
    a, b, c = 148 ** 0.5, 5 ** 0.5, 125 ** 0.5
    assert got == {("QA", "QB"): (pytest.approx(24 / a / b), 1), ("QA", "QC"): (pytest.approx(80 / a / c), 2), ("QB", "QC"): (pytest.approx(10 / b / c), 1),
                   ("QA", "QD"): (0.0, 0), ("QB", "QD"): (0.0, 0), ("QC", "QD"): (0.0, 0)}


def test_cut_births(regional):
    assert rows(histories.births_cut_by_cap(regional, 1966, 2015, 4)) == [(1992, "QC", "ada", "F", 5, 1), (1995, "QC", "bo", "F", 10, 6)]


def test_suggestions(spark):
    dropped = spark.createDataFrame([("anna b", 2), ("anna b", 3), (" ada", 1), ("xyz", -1), ("b", 1)], "name_key string, name_count int")
    names = spark.createDataFrame([("ada", 9), ("adam", 5), ("annab", 4), ("anna", 90), ("anna c", 4), ("anna  b", 3), ("bo", 1), ("é", 1)], "name_key string, total_name_count long")
    assert rows(histories.suggested_names(dropped, names)) == [
        (" ada", 1, 1, 1, "ada"), ("anna b", 2, 5, 3, "anna c"), ("b", 1, 1, 2, "bo"), ("xyz", 1, -1, 0, None)]


def test_likely_gender(spark, national):
    people = spark.createDataFrame([(1, "Ada ", 1908), (2, "ADA", 1890), (3, "ada", 1915), (4, "eve", 1900), (5, None, 1900), (6, "ada", 1926)],
                                   "person_id long, first_name string, birth_year int")
    assert rows(histories.gender_by_name_and_year(people, national)) == [
        (1, "Ada ", 1908, 6, 14, "M", "near"), (2, "ADA", 1890, 16, 14, "F", "all"), (3, "ada", 1915, 5, 5, None, "near"), (4, "eve", 1900, 0, 0, None, "none"),
        (5, None, 1900, 0, 0, None, "none"), (6, "ada", 1926, 7, 0, "F", "near")]
