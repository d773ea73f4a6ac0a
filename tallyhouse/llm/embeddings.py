"""Near-duplicate vectors by spherical k-means cells and blocked cosine products."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components, smallest_reachable
from tallyhouse.llm.storage import some_rows, stored

#: Vectors of one label that a cell should hold.
CELL_ROWS = 1000
#: Vectors that the centres are fitted on, and centres, at most.
FIT_ROWS, MOST_CELLS = 20_000, 2000


def cells_each(centres: int) -> int:
    """Cells that each vector is compared in, the nearest ones: 3 of few, 7 of 2000, as more borders part more neighbours."""
    return max(3, 2 + centres.bit_length() // 2)


def unit_rows(vectors: list[list[float]]) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    # Scaled first, so that squares neither vanish nor overflow.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Unit centres of spherical k-means over unit `vectors`."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _assigner(centres: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cells by the centres of each vector's length; lengths without centres have one cell."""
    def assign(batches):
        for batch in batches:
            lengths = batch.column("size").to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                unit = unit_rows(part.column("embedding").to_pylist())
                nearest = np.zeros((len(unit), 1), np.int32)
                if size in centres:
                    nearest = np.argsort(-(unit @ centres[size].T), axis=1, kind="stable")[:, :cells_each(len(centres[size]))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("node", "label", "size", "copies")), pa.array(unit.tolist()),
                     pa.array(np.sort(nearest, axis=1).tolist(), pa.list_(pa.int32()))], ["node", "label", "size", "copies", "unit", "cells"])

    return assign


def compare_blocks(cell: int, rows: list[dict], same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within a block, or between two blocks, of a cell.

    Returns each vector's node, its number of linked vectors (copies counted),
    and the first node of the group that links put it in.  A pair that shares
    several cells counts in the first of them.
    """
    unit = np.array([r["unit"] for r in rows])
    node, side, copies = (np.array([r[k] for r in rows]) for k in ("node", "side", "copies"))
    cells = np.array([r["cells"] for r in rows])
    close = unit @ unit.T >= cosine
    np.fill_diagonal(close, False)
    if not same:
        close &= side[:, None] != side[None, :]
    # Both halves of the product decide alike, whatever the last bit says.
    close |= close.T
    i, j = np.nonzero(close)
    earlier = np.zeros(len(i), bool)
    for a in range(cells.shape[1]):
        for b in range(cells.shape[1]):
            earlier |= (cells[i, a] == cells[j, b]) & (cells[i, a] < cell)
    links = np.bincount(i[~earlier], copies[j[~earlier]], len(rows)).astype(np.int64)
    return node, links, node[smallest_reachable(close)]


def _comparer(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, _, cell, left, right), block in groupby(rows, itemgetter("label", "size", "cell", "left", "right")):
            node, links, first = compare_blocks(cell, list(block), left == right, cosine)
            found = (links > 0) | (node != first)
            yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (node, links, first)], ["node", "links", "first"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, block: int = 2000) -> DataFrame:
    """Group vectors of equal label and length whose cosine is at least `cosine`.

    `vectors` needs ``vec_id`` (integer), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored.  Null labels, and vectors that are
    null, zero, or hold null or non-finite numbers, link with nothing.  Repeated rows are vectors of their own.

    Equal vectors are counted first and compared once.  For each length,
    centres fitted on at most `FIT_ROWS` vectors divide the rest into cells;
    each vector enters the nearest, as many as `cells_each` says.  Cells with more than `block` vectors are
    compared in pairs of blocks by different tasks.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id that
    links lead to) and ``kept``, true for the vector that stands for its group.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label").cast("string").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = stored(rows.where(usable).groupBy("label", "embedding")
                      .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
                      .withColumns({"size": F.size("embedding"), "node": F.monotonically_increasing_id()}), "distinct-vectors")
    centres = {}
    for size, largest, total in distinct.groupBy("size", "label").count().groupBy("size").agg(F.max("count"), F.sum("count")).collect():
        if largest > CELL_ROWS:
            sample = some_rows(distinct.where(F.col("size") == size), "node", FIT_ROWS, total).orderBy(F.xxhash64("embedding"), "node").limit(FIT_ROWS).select("embedding").toArrow()
            centres[size] = fit_centres(unit_rows(sample.column(0).to_pylist()), min(MOST_CELLS, -(-largest // CELL_ROWS)))
    assigned = stored(distinct.select("node", "label", "size", "copies", "embedding").mapInArrow(
        _assigner(centres), "node long, label string, size int, copies long, unit array<double>, cells array<int>"), "assigned-vectors")

    placed = assigned.withColumn("cell", F.explode("cells"))
    blocks = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("side")
    paired = (placed.join(blocks, ["label", "size", "cell"]).withColumn("side", side)
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
              .withColumns({"left": F.least("side", "other"), "right": F.greatest("side", "other")}))
    keys = ["label", "size", "cell", "left", "right"]
    found = stored(paired.select(*keys, "side", "node", "copies", "unit", "cells").repartition(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(_comparer(cosine), "node long, links long, first long"), "vector-links")
    groups = connected_components(found.select("node", "first"))
    linked = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
              .withColumns({"component": F.coalesce("component", "node"),
                            "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1}))
    names = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = linked.join(names, "component").select("label", "embedding", "n_links", "component_id")
    grouped = rows.where(usable).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
