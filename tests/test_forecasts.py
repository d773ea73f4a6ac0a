"""Forecasts of name counts, judged by the year that followed."""

import os

from pyspark.sql import functions as F

from tallyhouse.operators.forecasts import forecast_counts


def test_forecast_is_closer_than_the_last_count(spark):
    lines = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "yearly_counts.parquet"))
    counts = lines.where(r"file_name rlike '^yob[0-9]{4}\\.txt$' and first_name != '' and length(gender) = 1 and name_count > 0").groupBy(
        F.substring("file_name", 4, 4).cast("int").alias("report_year"), F.lower(F.rtrim("first_name")).alias("name_key"),
        F.upper("gender").alias("gender")).agg(F.max("name_count").alias("name_count"))
    forecast = forecast_counts(counts, 2017)
    judged = forecast.join(counts.where("report_year = 2018"), ["name_key", "gender"]).selectExpr(
        "count(*) n", "avg(abs(ln(forecast / name_count))) miss", "avg(abs(ln(last_count / name_count))) plain",
        "avg(int(name_count between low and high)) held").first()
    assert judged.n > 1000
    assert judged.miss < 0.97 * judged.plain
    assert 0.7 <= judged.held <= 0.9
    assert forecast.where("not (0 < low and low <= forecast and forecast <= high)").count() == 0


def test_names_with_little_history(spark):
    # Made up: one name given once, one that came back, and a later year that must not matter.
    schema = "report_year int, name_key string, gender string, name_count int"
    known = [(2017, "new", "F", 7), (2017, "back", "m", 100), (1950, "back", "M", 3), (2016, "gone", "F", 9), (2017, "none", "F", 0)]
    forecast = forecast_counts(spark.createDataFrame(known, schema), 2017)
    found = sorted((r.name_key, r.gender, r.last_count, round(r.low), round(r.forecast), round(r.high)) for r in forecast.collect())
    assert found == [("back", "M", 100, 100, 100, 100), ("new", "F", 7, 7, 7, 7)]
    later = forecast_counts(spark.createDataFrame([*known, (2018, "new", "F", 900)], schema), 2017)
    assert later.exceptAll(forecast).count() == 0
    assert forecast_counts(spark.createDataFrame([], schema), 2017).count() == 0
