"""Stored warehouse tables: Parquet folders under one warehouse root.

Tables are replaced by Spark's overwrite, appended to by Spark's append,
and partial rewrites use dynamic partition overwrite so only the partitions
present in the new rows are replaced.  A table that is computed from itself
moves to a new folder instead: `prepare` writes the folder, `switch` makes
readers use it, and a stop before that leaves the table as it was.  Earlier
folders are not deleted.  The root is a shared folder: by
default ``<spark.sql.warehouse.dir>/tallyhouse/<source tag>``, or the value
of the ``spark.tallyhouse.warehouse.dir`` setting when it is set.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_SETTING = "spark.tallyhouse.warehouse.dir"
COMPRESSION = "zstd"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# More than the partitions of any stored table: a task that meets more of them sorts all its further rows.
OPEN_FILES = 64
# Ids do not repeat, so a dictionary of them only takes memory in every open file.
NO_DICTIONARY = {"parquet.enable.dictionary#birth_id": "false"}
FOLDERS_TABLE = "table_folders"
FOLDERS_SCHEMA = "table_name string, version int, folder string"


def _source_tag(data_dir: str) -> str:
    norm = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


class Warehouse:
    """A set of named Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str, scope: str = "main") -> "Warehouse":
        """The warehouse built from the delivery tables in ``data_dir``.

        ``scope`` separates warehouses of independent jobs on the same data.
        """
        base = spark.conf.get(WAREHOUSE_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{base.rstrip('/')}/tallyhouse/{_source_tag(data_dir)}/{scope}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored(self, folder: str) -> bool:
        try:
            self.spark.read.parquet(self.path(folder)).schema
            return True
        except AnalysisException as e:
            return "UNABLE_TO_INFER_SCHEMA" in str(e)

    def _current(self, name: str) -> tuple[int, str]:
        """How often the table has moved, and the folder that holds it now."""
        if not self._stored(FOLDERS_TABLE):
            return 0, name
        moves = self.spark.read.schema(FOLDERS_SCHEMA).parquet(self.path(FOLDERS_TABLE)).where(F.col("table_name") == name)
        return moves.agg(F.max(F.struct("version", "folder"))).first()[0] or (0, name)

    def exists(self, name: str) -> bool:
        """True when the table has been written, even if it holds no rows."""
        return self._stored(self._current(name)[1])

    def read(self, name: str, schema=None) -> DataFrame:
        """The stored table; ``schema`` reads a table that may hold no files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(self._current(name)[1]))

    def _write(self, df: DataFrame, mode: str, folder: str, partition_by: list[str] | None, **options: str) -> None:
        """Write rows to a folder.  A task keeps the files of several partitions open, so it need not sort its rows by partition."""
        w = df.write.mode(mode).options(compression=COMPRESSION, **NO_DICTIONARY, **options)
        if partition_by:
            w = w.partitionBy(*partition_by)
        before = self.spark.conf.get(OPEN_FILES_SETTING)
        self.spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        try:
            w.parquet(self.path(folder))
        finally:
            self.spark.conf.set(OPEN_FILES_SETTING, before)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the stored table.

        Earlier contents leave no trace.  ``df`` must not read the table
        it replaces.
        """
        self._write(df, "overwrite", self._current(name)[1], partition_by)
        return self.read(name, df.schema)

    def prepare(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write the table's next contents, which may come from the present ones, and return them; readers still see the present ones."""
        folder = f"{name}_{self._current(name)[0] + 1}"
        self._write(df, "overwrite", folder, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(folder))

    def switch(self, *names: str) -> None:
        """Let readers of these tables see what `prepare` wrote, all at once."""
        versions = [(name, self._current(name)[0] + 1) for name in names]
        moves = [(name, version, f"{name}_{version}") for name, version in versions]
        # One file, which appears whole or not at all.
        self._write(self.spark.createDataFrame(moves, FOLDERS_SCHEMA).coalesce(1), "append", FOLDERS_TABLE, None)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        self._write(df, "append", self._current(name)[1], partition_by)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions that occur in ``df``; others stay."""
        self._write(df, "overwrite", self._current(name)[1], partition_by, partitionOverwriteMode="dynamic")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
