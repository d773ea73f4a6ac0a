"""Declared schemas, keys, widths and warehouse constants."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered national file line, in file order.
YEARLY_FILE_SCHEMA = T.StructType([
    T.StructField("first_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("name_count", T.IntegerType()),
])

# Columns of a delivered region file line, in file order.
REGION_FILE_SCHEMA = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("name_count", T.IntegerType()),
])

# Landing-table columns: one row per delivered line, tagged with its file.
YEARLY_LANDING_COLUMNS = ["file_name", "first_name", "gender", "name_count", "received_at"]
REGION_LANDING_COLUMNS = [
    "file_name", "region_code", "gender", "birth_year", "first_name", "name_count", "received_at",
]

# Required fields and maximum widths (characters) declared for each file kind.
YEARLY_REQUIRED = ["first_name", "gender", "name_count"]
YEARLY_WIDTHS = {"first_name": 255, "gender": 1}
REGION_REQUIRED = ["region_code", "gender", "birth_year", "first_name", "name_count"]
REGION_WIDTHS = {"region_code": 2, "gender": 1, "first_name": 15}
REGION_LOOKUP_WIDTHS = {"region_code": 2, "region_name": 128}

# Default year range of the national files, and of the birth detail expansion.
FIRST_REPORT_YEAR = 1880
LAST_REPORT_YEAR = 2017
DETAIL_FIRST_YEAR = 1966
DETAIL_LAST_YEAR = 2015

# Largest number of synthetic births one count row expands to.
EXPANSION_CAP = 10_000_000

# Synthetic birth n of a year is stamped at 1 January plus floor(n * 51 / 10)
# minutes: a 5.1 minute step, fraction dropped.
STEP_NUMERATOR = 51
STEP_DENOMINATOR = 10

# Range partition boundaries of the partitioned detail: 1 January of each
# year 1966..2020 (55 boundaries, 56 partitions, a boundary belongs to the
# later partition).
PARTITION_FIRST_BOUNDARY_YEAR = 1966
PARTITION_LAST_BOUNDARY_YEAR = 2020

# Version tag written into audit entries.
AUDIT_VERSION = "1.0"

NAME_DIMENSION_COLUMNS = [
    "first_name_id", "first_name", "name_key", "name_length",
    "first_report_year", "last_report_year", "total_name_count",
]
NATIONAL_FACT_COLUMNS = ["report_year", "first_name_id", "name_key", "gender", "name_count"]
REGION_FACT_COLUMNS = [
    "report_year", "region_code", "first_name_id", "name_key", "gender", "name_count",
]
DETAIL_COLUMNS = [
    "birth_ts", "birth_id", "birth_year", "region_code", "first_name_id", "name_key", "gender",
]
PARTITIONED_DETAIL_COLUMNS = DETAIL_COLUMNS + ["partition_no"]
AUDIT_COLUMNS = ["log_id", "log_date", "log_entry", "row_count"]
