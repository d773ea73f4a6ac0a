"""Turn counted rows into one numbered row per counted item.

A row with count ``c >= 1`` becomes ``min(c, cap)`` rows numbered 1..;
null, zero and negative counts produce nothing.  The expansion is a
generator, so its cost follows the output size (an inequality join against
a number table would cost rows x series length).  Large counts are first cut
into chunks of at most ``chunk_rows`` numbers and the chunks are spread over
``num_partitions`` tasks, so one heavy row -- or one partition full of heavy
rows -- does not generate all its output in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import EXPANSION_CAP

DEFAULT_CHUNK_ROWS = 1 << 16


def capped_count(count_col: str, cap: int = EXPANSION_CAP):
    return F.least(F.col(count_col).cast("long"), F.lit(cap).cast("long"))


def expand_counts(
    df: DataFrame,
    count_col: str,
    n_col: str = "n",
    cap: int = EXPANSION_CAP,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of ``df`` repeated ``min(count, cap)`` times with ``n_col`` = 1.. ."""
    cols = df.columns
    positive = df.where(F.col(count_col) >= 1).withColumn("_c", capped_count(count_col, cap))
    last_chunk = F.floor((F.col("_c") - 1) / F.lit(chunk_rows)).cast("long")
    chunks = positive.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    if num_partitions:
        chunks = chunks.repartition(num_partitions, *[F.col(c) for c in cols], F.col("_chunk"))
    lo = F.col("_chunk") * F.lit(chunk_rows) + F.lit(1)
    hi = F.least((F.col("_chunk") + F.lit(1)) * F.lit(chunk_rows), F.col("_c"))
    return (chunks.withColumn(n_col, F.explode(F.sequence(lo, hi)))
            .drop("_c", "_chunk"))


def expanded_rows(df: DataFrame, count_col: str, cap: int = EXPANSION_CAP):
    """Total rows :func:`expand_counts` produces, computed without expanding."""
    return df.where(F.col(count_col) >= 1).agg(F.sum(capped_count(count_col, cap))).first()[0] or 0
