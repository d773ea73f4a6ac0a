"""The region lookup: code and display name of every region file to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import REGION_LOOKUP_WIDTHS


class InvalidLookup(ValueError):
    """The region lookup breaks its key or width rules."""


def check_region_lookup(lookup: DataFrame) -> DataFrame:
    """Violations of the lookup rules: null, duplicate or over-long codes, over-long names."""
    code, name = F.col("region_code"), F.col("region_name")
    counted = lookup.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.length(name)).alias("name_width"),
    )
    return counted.select(
        "region_code",
        F.concat_ws(",",
            F.when(code.isNull(), F.lit("region_code:required")),
            F.when(F.col("copies") > 1, F.lit("region_code:unique")),
            F.when(F.length(code) > REGION_LOOKUP_WIDTHS["region_code"], F.lit("region_code:width")),
            F.when(F.col("name_width") > REGION_LOOKUP_WIDTHS["region_name"], F.lit("region_name:width")),
        ).alias("rules"),
    ).where(F.col("rules") != "")


def region_lookup(lookup: DataFrame, strict: bool = True) -> DataFrame:
    """The region dimension, unchanged, after checking its rules.

    ``strict`` raises on the first violation before anything is written.
    """
    out = lookup.select("region_code", "region_name")
    if strict:
        bad = check_region_lookup(out).limit(5).collect()
        if bad:
            raise InvalidLookup("region lookup breaks its rules: " +
                                "; ".join(f"{r['region_code']!r}: {r['rules']}" for r in bad))
    return out
