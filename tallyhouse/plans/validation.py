"""Row validation shared by the loads: repeated lines, single-row rules, then duplicate keys.

Every distinct delivered row gets ``rules``, the list of rule kinds it
breaks: ``required`` (a required field null or empty), ``width`` (a value
too long) and ``duplicate_key`` (several distinct rows that pass the
single-row rules share a key; all of them are bad).  Good rows have an
empty list.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.quality import rule_flags


def single_row_rules(required: list[str], widths: dict[str, int]) -> Column:
    flags = rule_flags(required, widths)
    none = F.array().cast("array<string>")
    kinds = [none]
    for kind in ("required", "width"):
        conds = [cond for _, k, cond in flags if k == kind]
        if conds:
            kinds.append(F.when(reduce(or_, conds), F.array(F.lit(kind))).otherwise(none))
    return F.concat(*kinds)


def distinct_lines(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """``rows`` without identical repeats, sorted by key within their partitions.

    Identical lines share a rank in the order of all columns, so one sort finds
    them; its order then serves the search for repeated keys and joins by name.
    """
    order = Window.partitionBy(*key_cols).orderBy(*[c for c in rows.columns if c not in key_cols])
    return (rows.withColumn("_line", F.row_number().over(order)).withColumn("_rank", F.rank().over(order))
            .where(F.col("_line") == F.col("_rank")).drop("_line", "_rank"))


def flag_rows(rows: DataFrame, required: list[str], widths: dict[str, int],
              key_cols: list[str]) -> DataFrame:
    """``rows`` (already distinct) with a ``rules`` column; see module doc."""
    flagged = rows.withColumn("rules", single_row_rules(required, widths))
    passing = F.count_if(F.size("rules") == 0).over(Window.partitionBy(*key_cols))
    repeated = flagged.withColumn("_copies", passing)
    dup_rule = F.when((F.col("_copies") > 1) & (F.size("rules") == 0), F.array(F.lit("duplicate_key")))
    return repeated.withColumn("rules", F.coalesce(dup_rule, F.col("rules"))).drop("_copies")


def quarantine_rows(flagged: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """One row per (bad row, broken rule kind), tagged with its source."""
    return (flagged.where(F.size("rules") > 0)
            .select(F.lit(source).alias("source"), "file_name", F.explode("rules").alias("rule"), *columns))
