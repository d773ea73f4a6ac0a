"""Integrity checks: each returns the violating rows; strict mode raises.

Spark's Parquet tables do not enforce required columns, keys or check
constraints, so each declared rule runs as a job that returns its
violations, and ``raise_if_any`` stops a load before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import is_blank


class IntegrityError(ValueError):
    """Rows break a declared rule."""


def raise_if_any(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Raise when ``violations`` holds a row; reads at most ``sample`` rows."""
    rows = violations.limit(sample).collect()
    if rows:
        raise IntegrityError(f"{what}: e.g. {[r.asDict() for r in rows]}")


def rule_flags(required: Iterable[str], widths: dict[str, int]) -> list[tuple[str, str, Column]]:
    """(rule name, rule kind, breaking condition) for each declared rule."""
    flags = [(f"{c}:required", "required", is_blank(c)) for c in required]
    flags += [(f"{c}:width", "width", F.coalesce(F.length(F.col(c).cast("string")) > w, F.lit(False)))
              for c, w in widths.items()]
    return flags


def check_columns(df: DataFrame, required: Iterable[str], widths: dict[str, int]) -> DataFrame:
    """Per rule, the number of rows breaking it (zeros included).

    One aggregation computes every rule: columns ``rule`` and ``violations``.
    """
    flags = rule_flags(required, widths)
    counts = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(flags)])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_{i}").alias("violations"))
                      for i, (name, _, _) in enumerate(flags)])
    return counts.select(F.inline(pairs))


def check_unique(df: DataFrame, keys: list[Column | str], names: list[str] | None = None) -> DataFrame:
    """Key values held by more than one row, with their row count ``rows``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if names:
        cols = [c.alias(n) for c, n in zip(cols, names)]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str | list[str]) -> DataFrame:
    """Child rows whose key has no parent row."""
    keys = [on] if isinstance(on, str) else on
    return child.join(parent.select(*keys).distinct(), keys, "left_anti")


def check_predicate(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is false; an unknown (null) result passes."""
    return df.where(~F.coalesce(condition, F.lit(True)))


def duplicate_id_count(df: DataFrame, id_col: str) -> int:
    """Number of surplus or null ids in ``id_col``; 0 means every id is unique.

    Each task marks its ids as bits of one number per 64 neighbouring ids, and
    only these numbers are shuffled; no row is sorted.
    """
    ids = df.select(F.col(id_col).cast("long").alias("id"))
    marked = ids.groupBy(F.shiftright("id", 6).alias("word")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits"))
    return int(marked.agg(F.sum(F.col("rows") - F.coalesce(F.bit_count("bits"), F.lit(0)))).first()[0] or 0)


def assert_unique_ids(df: DataFrame, id_col: str, what: str) -> None:
    bad = duplicate_id_count(df, id_col)
    if bad:
        raise IntegrityError(f"{what}: {bad} repeated or missing {id_col} value(s)")


def differing_rows(left: DataFrame, right: DataFrame, id_col: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of both tables from the id ranges in which they do not hold the same rows.

    A range of 65,536 ids is summed up by its number of rows and the halves of
    their 64-bit hashes on ``columns``, repeats counted, so equal ranges cost no
    shuffle of rows.  The differing ranges are at most one per 65,536 ids.
    """
    id_range = F.shiftright(F.col(id_col).cast("long"), 16)
    row_hash = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    signed = [df.select(id_range.alias("_range"), row_hash.alias("_hash"), F.lit(sign).cast("long").alias("_sign"))
              for df, sign in ((left, 1), (right, -1))]
    sums = signed[0].unionAll(signed[1]).groupBy("_range").agg(
        F.sum("_sign").alias("rows"), F.sum(F.col("_sign") * F.shiftright("_hash", 32)).alias("high"),
        F.sum(F.col("_sign") * F.col("_hash").bitwiseAND(F.lit((1 << 32) - 1))).alias("low"))
    unequal = F.broadcast(sums.where("rows != 0 or high != 0 or low != 0").select("_range"))
    return tuple(df.join(unequal, id_range.eqNullSafe(F.col("_range")), "left_semi") for df in (left, right))
