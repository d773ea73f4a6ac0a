"""Delivery audits: repeated lines, re-sent keys, file arrival and late rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.timeline import ntz_micros
from tallyhouse.operators.numbering import global_row_number


def exact_repeats(df: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column, with ``copies``.

    Grouping treats nulls as equal; partial aggregation combines copies
    before the shuffle, so a line delivered very often stays cheap.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def _same(a: str, b: str, fields: list[str]):
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{f}").eqNullSafe(F.col(f"{b}.{f}")) for f in fields])


def latest_per_key(rows: DataFrame, key: list, time_col: str = "received_at") -> DataFrame:
    """Per key, the row with the latest ``time_col``; a key whose latest time is
    shared by two distinct rows yields nothing.

    ``rows`` must be distinct.  Two aggregations in one pass pick, among the
    rows at the latest time, the largest and the smallest row: they are the
    same row exactly when the latest time is not tied.  Both are map-side
    combinable, so a heavily re-sent key is reduced before the shuffle.
    """
    fields = [c for c in rows.columns]
    key_cols = [F.col(k) if isinstance(k, str) else k for k in key]
    keyed = rows.select(*[c.alias(f"_k{i}") for i, c in enumerate(key_cols)], *fields)
    t = F.col(time_col)
    # max over (time, row): the latest time, largest row among those.
    hi = F.max(F.struct(t.alias("_t"), *[F.col(f) for f in fields]))
    # min over (-time, row): the latest time, smallest row among those.
    lo = F.min(F.struct((-ntz_micros(t)).alias("_t"), *[F.col(f) for f in fields]))
    agg = keyed.groupBy(*[f"_k{i}" for i in range(len(key_cols))]).agg(hi.alias("_hi"), lo.alias("_lo"))
    single = agg.where(_same("_hi", "_lo", fields))
    return single.select(*[F.col(f"_hi.{f}").alias(f) for f in fields])


def file_arrivals(df: DataFrame, source: str) -> DataFrame:
    """Per file: rows, distinct rows and first and last arrival time."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("file_name").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).select(F.lit(source).alias("source"), "*")


def late_rows(df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Rows that arrived more than ``late_after_days`` after their file's median arrival.

    The median is the lower middle arrival time of the file.  Rows are
    numbered once in (source, file, arrival) order -- range partitioned, so
    a large file is spread over many tasks -- and the median of a file is
    the row at position first + ceil(rows / 2) - 1 of that file.
    """
    order = [F.col("source").asc_nulls_first(), F.col("file_name").asc_nulls_first(),
             F.col("received_at").asc_nulls_first()]
    numbered = global_row_number(df.select("source", "file_name", "received_at"), order, "_seq")
    bounds = numbered.groupBy("source", "file_name").agg(F.min("_seq").alias("_first"),
                                                         F.count(F.lit(1)).alias("_rows"))
    target = bounds.select("source", "file_name",
                           (F.col("_first") + F.ceil(F.col("_rows") / 2) - 1).cast("long").alias("_seq"))
    medians = numbered.join(target, ["source", "file_name", "_seq"]).select(
        "source", "file_name", F.col("received_at").alias("_median"))
    late = df.join(medians, ["source", "file_name"]).where(
        F.col("received_at") > F.timestamp_add("DAY", F.lit(late_after_days), F.col("_median")))
    return late.select("source", "file_name", "first_name", "name_count", "received_at",
                       F.floor((ntz_micros("received_at") - ntz_micros("_median")) / 86_400_000_000).cast("int").alias("days_late"))
