"""Move the partitioned birth detail on: add the newest births, archive the oldest partitions.

Replacing stored partitions in place could lose births when a run stops half
way.  So a table here is a list of folders, each with the partitions that count,
and a run only adds folders.  Its last step writes the new list as one file;
until then readers see the old state, afterwards the new one.  A run that was
stopped is started again and overwrites what it had begun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.timeline import partition_no_of
from tallyhouse.operators.relational import union_all
from tallyhouse.plans import audit
from tallyhouse.plans.detail import PARTITIONED_SCHEMA, PARTITIONED_TABLE, births_per_source_year, numbered_births, partitioned_rows
from tallyhouse.schemas import DETAIL_COLUMNS
from tallyhouse.sources.warehouse import Warehouse

ARCHIVE_TABLE = "birth_detail_archive"
STATE_TABLE = "birth_detail_folders"
STATE_SCHEMA = "version int, table_name string, folder string, first_partition int, last_partition int, last_year int"
LAST_PARTITION = 1_000_000


def _state(warehouse: Warehouse, last_year: int) -> list:
    """The latest list of folders; before the first run, all partitions lie in the folder of the partitioned detail."""
    if not warehouse.exists(STATE_TABLE):
        return [(0, PARTITIONED_TABLE, PARTITIONED_TABLE, 1, LAST_PARTITION, last_year)]
    rows = [tuple(r) for r in warehouse.read(STATE_TABLE, STATE_SCHEMA).collect()]
    return [r for r in rows if r[0] == max(row[0] for row in rows)]


def read_window(warehouse: Warehouse, table: str = PARTITIONED_TABLE) -> DataFrame:
    """The births of the partitioned detail, or of the archive; filters on ``partition_no`` reach the folders."""
    parts = [warehouse.read(folder, PARTITIONED_SCHEMA).where(F.col("partition_no").between(first, last))
             for _, name, folder, first, last, _ in _state(warehouse, 0) if name == table]
    return union_all(parts or [warehouse.spark.createDataFrame([], PARTITIONED_SCHEMA)]).select(*DETAIL_COLUMNS, "partition_no")


def roll_birth_detail(warehouse: Warehouse, fact: DataFrame, last_loaded_year: int, last_year: int, keep_from: int) -> None:
    """Add the births of the source years after `last_loaded_year` up to `last_year`; archive those stamped before 1 January of `keep_from`.

    `last_loaded_year` tells what the detail held before the first run; later
    runs know.  New births get ids above the largest so far.  Partitions that
    stay are not rewritten, and a second run finds nothing to do.
    """
    state = _state(warehouse, last_loaded_year)
    version, first_year = state[0][0] + 1, max(r[5] for r in state) + 1
    kept = partition_no_of(dt.datetime(keep_from, 1, 1))
    leaving = [r for r in state if r[1] == PARTITIONED_TABLE and r[3] < kept]
    if first_year > last_year and not leaving:
        return
    table = [(version, name, folder, max(first, kept) if name == PARTITIONED_TABLE else first, last, max(last_year, first_year - 1))
             for _, name, folder, first, last, _ in state]
    if first_year <= last_year:
        top = max(read_window(warehouse, name).agg(F.max("birth_id")).first()[0] or 0 for name in (PARTITIONED_TABLE, ARCHIVE_TABLE))
        births, cached = numbered_births(fact, first_year, last_year, start=top + 1)
        added = f"{PARTITIONED_TABLE}_{first_year}_{last_year}"
        warehouse.replace(added, partitioned_rows(births), partition_by=["partition_no"])
        cached.unpersist()
        table += [(version, PARTITIONED_TABLE, added, kept, LAST_PARTITION, last_year), (version, ARCHIVE_TABLE, added, 1, kept - 1, last_year)]
    if leaving:
        archived = f"{ARCHIVE_TABLE}_{version}"
        warehouse.replace(archived, read_window(warehouse).where(F.col("partition_no") < kept), partition_by=["partition_no"])
        table.append((version, ARCHIVE_TABLE, archived, 1, kept - 1, last_year))
    # One file, which appears whole or not at all.
    warehouse.append(STATE_TABLE, warehouse.spark.createDataFrame(table, STATE_SCHEMA).coalesce(1))
    if first_year <= last_year:
        counts = births_per_source_year(fact, first_year, last_year)
        audit.record(warehouse, warehouse.spark.createDataFrame([(f"{PARTITIONED_TABLE}_{y}", y, counts.get(y, 0)) for y in range(first_year, last_year + 1)],
                                                                "unit string, unit_order int, row_count long"))
