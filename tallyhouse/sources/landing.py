"""Select and read the delivered count files.

A national file is named ``yob<year>.txt``; its lines carry no year, so the
report year comes from the file name.  A region file is named
``<code>.TXT`` for a code of the region lookup; its lines carry their own
region code.  Other files in the delivery folder (backups, unlisted regions)
are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import (
    FIRST_REPORT_YEAR,
    LAST_REPORT_YEAR,
    REGION_FILE_SCHEMA,
    YEARLY_FILE_SCHEMA,
)

# Exact name of a national file: 'yob', four digits, '.txt' (case as written).
YEARLY_FILE_PATTERN = r"^yob([0-9]{4})\.txt$"
# Suffix of a region file name after its region code.
REGION_FILE_SUFFIX = ".TXT"


class MissingSourceFile(RuntimeError):
    """A file the load must read is absent."""


def tag_source_year(rows: DataFrame, file_col: str = "file_name", year_col: str = "report_year") -> DataFrame:
    """Add the report year, which exists only in the national file's name.

    Rows of a file not named exactly ``yob<4 digits>.txt`` get a null year.
    """
    f = F.col(file_col)
    year = F.regexp_extract(f, YEARLY_FILE_PATTERN, 1)
    return rows.withColumn(year_col, F.when(f.rlike(YEARLY_FILE_PATTERN), year.cast("int")))


def _require_years(tagged: DataFrame, first_year: int, last_year: int) -> None:
    present = {r[0] for r in tagged.select("report_year").distinct().collect()}
    missing = [y for y in range(first_year, last_year + 1) if y not in present]
    if missing:
        names = ", ".join(f"yob{y}.txt" for y in missing[:10])
        raise MissingSourceFile(f"{len(missing)} national file(s) missing: {names}")


def yearly_file_rows(
    landing: DataFrame,
    first_year: int = FIRST_REPORT_YEAR,
    last_year: int = LAST_REPORT_YEAR,
    require_all: bool = True,
) -> DataFrame:
    """Lines of the national files of an inclusive year range, tagged with their year.

    Keeps every line as delivered (repeats, nulls and spaces).  With
    ``require_all`` a year of the range without any line fails the read;
    the check groups by year, so only one small row per year reaches the
    driver.
    """
    tagged = tag_source_year(landing).where(F.col("report_year").between(first_year, last_year))
    if require_all and first_year <= last_year:
        _require_years(tagged, first_year, last_year)
    return tagged


def region_files_listed(lookup: DataFrame) -> DataFrame:
    """File names the region lookup names: ``<code>.TXT`` per lookup row."""
    return lookup.select(
        F.col("region_code").alias("listed_code"),
        F.concat(F.col("region_code"), F.lit(REGION_FILE_SUFFIX)).alias("file_name"),
    )


def region_file_rows(landing: DataFrame, lookup: DataFrame, require_all: bool = True) -> DataFrame:
    """Lines of the region files the lookup names; unlisted files are ignored.

    With ``require_all`` a listed code without any line fails.
    """
    rows = landing.join(region_files_listed(lookup), "file_name", "left_semi")
    if require_all:
        present = landing.select("file_name").distinct()
        missing = [r[0] for r in region_files_listed(lookup).join(present, "file_name", "left_anti")
                   .select("file_name").collect()]
        if missing:
            raise MissingSourceFile(f"{len(missing)} region file(s) missing: {', '.join(sorted(missing)[:10])}")
    return rows


def unlisted_region_files(landing: DataFrame, lookup: DataFrame) -> DataFrame:
    """Region files present in the delivery that the lookup does not name, with their line counts and first and last arrival."""
    return (landing.join(region_files_listed(lookup), "file_name", "left_anti")
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received_at"),
                                      F.max("received_at").alias("last_received_at")))


def _csv_reader(spark: SparkSession, schema):
    # Fields bind by position to the declared schema; nothing is inferred.
    # The files declare no quoting, so quote handling is switched off.
    return (spark.read.schema(schema)
            .option("header", "false").option("sep", ",").option("quote", "")
            .option("mode", "FAILFAST"))


def _with_file_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("file_name", F.col("_metadata.file_name"))
            .withColumn("received_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")))


def read_yearly_csv(
    spark: SparkSession,
    directory: str,
    first_year: int = FIRST_REPORT_YEAR,
    last_year: int = LAST_REPORT_YEAR,
) -> DataFrame:
    """Read ``yob<year>.txt`` for every year of the range as one scan.

    Returns the landing shape (file_name, first_name, gender, name_count,
    received_at) with the file's modification time as arrival time.  A
    missing year file fails the read.
    """
    paths = [f"{directory.rstrip('/')}/yob{y}.txt" for y in range(first_year, last_year + 1)]
    df = _with_file_columns(_csv_reader(spark, YEARLY_FILE_SCHEMA).csv(paths))
    return df.select("file_name", "first_name", "gender", "name_count", "received_at")


def read_region_csv(spark: SparkSession, directory: str, lookup: DataFrame) -> DataFrame:
    """Read ``<code>.TXT`` for every code of the lookup as one scan.

    The lookup is a bounded list of files, so its codes are collected to
    build the path list.  A listed code without a file fails the read.
    """
    codes = [r[0] for r in lookup.select("region_code").collect()]
    paths = [f"{directory.rstrip('/')}/{c}{REGION_FILE_SUFFIX}" for c in sorted(codes)]
    df = _with_file_columns(_csv_reader(spark, REGION_FILE_SCHEMA).csv(paths))
    return df.select("file_name", "region_code", "gender", "birth_year", "first_name",
                     "name_count", "received_at")
