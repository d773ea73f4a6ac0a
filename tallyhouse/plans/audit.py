"""The load audit table: one numbered, timestamped, version-tagged row per unit loaded.

Units are files or years.  Their list is small (one row per file), so
numbering it with an unpartitioned window is bounded by the file count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.messages import audit_entry, log_time
from tallyhouse.schemas import AUDIT_VERSION
from tallyhouse.sources.warehouse import Warehouse

AUDIT_TABLE = "load_audit"


def next_log_id(warehouse: Warehouse) -> int:
    if not warehouse.exists(AUDIT_TABLE):
        return 1
    top = warehouse.read(AUDIT_TABLE).agg(F.max("log_id")).first()[0]
    return int(top or 0) + 1


def audit_rows(units: DataFrame, start_id: int, version: str = AUDIT_VERSION) -> DataFrame:
    """Audit rows for ``units`` (columns ``unit``, ``unit_order``, ``row_count``)."""
    order = Window.orderBy("unit_order", "unit")
    return units.select(
        (F.row_number().over(order) + F.lit(start_id - 1)).cast("int").alias("log_id"),
        log_time().alias("log_date"),
        audit_entry("unit", version).alias("log_entry"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def record(warehouse: Warehouse, units: DataFrame, version: str = AUDIT_VERSION,
           start_id: int | None = None) -> DataFrame:
    """Append one audit row per unit, numbered after the existing rows.

    A caller appending repeatedly may pass the next ``start_id`` it knows
    instead of having the table's largest id read again.
    """
    rows = audit_rows(units, next_log_id(warehouse) if start_id is None else start_id, version)
    warehouse.append(AUDIT_TABLE, rows)
    return rows


def record_message(warehouse: Warehouse, messages: DataFrame, version: str = AUDIT_VERSION) -> DataFrame:
    """Append free-text entries (column ``unit``) with no row count."""
    units = messages.select("unit", F.lit(0).alias("unit_order"), F.lit(None).cast("long").alias("row_count"))
    return record(warehouse, units, version)
