"""Latest-wins upserts of streamed count rows.

Each micro-batch only adds a partition under its own id: its good lines go to
a state table, the others to a quarantine table.  A batch that is replayed
after a stop overwrites its own partition, so nothing is lost or counted twice.
When the stream has caught up, the state is reduced to the latest lines of each
key in a new folder, and readers are switched to it in one step.  A state table
belongs to one stream checkpoint, whose batch ids it uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.validation import single_row_rules
from tallyhouse.sources.warehouse import Warehouse

REDUCED = -1


@dataclass
class UpsertSpec:
    """What to merge: key columns with their expressions, validity rules, and the tables that hold the lines."""

    key: dict[str, Column]
    required: list[str]
    widths: dict[str, int]
    state_table: str
    quarantine_table: str

    @property
    def tied_table(self) -> str:
        return f"{self.quarantine_table}_ties"


def latest_rows(rows: DataFrame, key_names: list[str]) -> DataFrame:
    """Per key, all distinct rows at its latest ``received_at``.

    One shuffle and one sort find both: the latest rows come first, and identical ones share a rank.
    """
    others = [c for c in rows.columns if c not in key_names and c != "received_at"]
    order = Window.partitionBy(*key_names).orderBy(F.desc_nulls_last("received_at"), *others)
    placed = rows.withColumns({"_latest": F.first("received_at").over(order), "_line": F.row_number().over(order), "_rank": F.rank().over(order)})
    return placed.where("received_at = _latest and _line = _rank").drop("_latest", "_line", "_rank")


def split_ties(state: DataFrame, key_names: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that win their keys, and the rows of keys whose latest time is shared by differing rows."""
    counted = state.withColumn("_rows", F.count("*").over(Window.partitionBy(*key_names)))
    return counted.where("_rows = 1").drop("_rows"), counted.where("_rows > 1").drop("_rows")


def upsert_stream(wh: Warehouse, spec: UpsertSpec, stream: DataFrame, select: Callable[[DataFrame], DataFrame],
                  checkpoint_location: str) -> DataFrame:
    """Take in all lines available now; return the winning row of each key.

    `select` picks the lines of a batch that take part.  Keys whose latest time is
    shared by differing lines have no winner; these lines are kept in
    ``<quarantine table>_ties`` until a later line settles their key.
    """
    key_names = list(spec.key)

    def judged(rows: DataFrame) -> DataFrame:
        return select(rows).withColumns(spec.key).withColumn("rules", single_row_rules(spec.required, spec.widths))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = judged(batch).withColumn("batch_id", F.lit(batch_id))
        wh.overwrite_partitions(spec.quarantine_table, rows.where(F.size("rules") > 0), ["batch_id"])
        good = rows.where(F.size("rules") == 0).drop("rules")
        wh.overwrite_partitions(spec.state_table, latest_rows(good, key_names), ["batch_id"])

    query = (stream.writeStream.queryName(spec.state_table).foreachBatch(handle)
             .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())
    query.awaitTermination()

    schema = judged(stream).withColumn("batch_id", F.lit(REDUCED)).schema
    lines = wh.read(spec.state_table, schema) if wh.exists(spec.state_table) else wh.spark.createDataFrame([], schema)
    latest = latest_rows(lines.drop("rules", "batch_id"), key_names)
    state = wh.prepare(spec.state_table, latest.withColumn("batch_id", F.lit(REDUCED)), ["batch_id"]).drop("batch_id")
    winning, tied = split_ties(state, key_names)
    wh.prepare(spec.tied_table, tied)
    wh.switch(spec.state_table, spec.tied_table)
    return winning
