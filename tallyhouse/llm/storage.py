"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the session's checkpoint folder.

    Only a local session may go without ``spark.checkpoint.dir``; it then
    gets a temporary folder, which its single machine can always read.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return f"{sc.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder and read back.

    Later steps start from the files, so a lost executor costs a reread and
    not the steps before it, and several readers share one computation.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def some_rows(df: DataFrame, key: str, wanted: int, total: int) -> DataFrame:
    """About twice `wanted` of the `total` rows of `df`, the same on each run, chosen by a hash of `key`.

    A sample that is sorted and limited starts from these, so that no task or
    driver gets more rows as the table grows.
    """
    return df.where(F.xxhash64(F.lit(7), key).bitwiseAND(F.lit(2 ** 40 - 1)) < min(1.0, (2 * wanted + 50) / max(total, 1)) * 2 ** 40)


def use_small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand at most `rows` rows at a time to Python, as texts can be long; a smaller setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
