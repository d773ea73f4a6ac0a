"""Delivered text files, line by line.

A typed CSV reader stops at, or silently blanks, a field that does not fit.
Here every line is kept: lines with the wrong number of fields, or with text in
a number field, come back with the rule they break.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sources.landing import MissingSourceFile

WHOLE_NUMBER = r"^[+-]?[0-9]{1,10}$"


def read_lines(spark: SparkSession, folder: str, names: list[str], schema: T.StructType) -> DataFrame:
    """The lines of the named files of `folder`, split into the fields of `schema`.

    An empty field is null.  Adds ``file_name``, the ``line`` itself and
    ``rule``: ``fields`` (wrong number of them), ``number`` (no whole number of 32
    bits where one belongs) or null for a line that fits.  A missing file fails.
    """
    try:
        lines = spark.read.text([f"{folder.rstrip('/')}/{name}" for name in names])
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            raise MissingSourceFile(str(e)) from e
        raise
    parts = lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"), F.split("value", ",", -1).alias("part"))
    text = {f.name: F.nullif(F.get("part", F.lit(k)), F.lit("")) for k, f in enumerate(schema)}
    value = {f.name: text[f.name].try_cast("int") if isinstance(f.dataType, T.IntegerType) else text[f.name] for f in schema}
    no_number = F.lit(False)
    for f in schema:
        if isinstance(f.dataType, T.IntegerType):
            no_number |= text[f.name].isNotNull() & (~text[f.name].rlike(WHOLE_NUMBER) | value[f.name].isNull())
    rule = F.when(F.size("part") != len(schema), "fields").when(no_number, "number")
    return parts.select("file_name", *[v.alias(name) for name, v in value.items()], "line", rule.alias("rule"))
