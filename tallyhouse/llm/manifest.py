"""Merkle manifest of a dataset: one hash for all rows, and for each row the proof that it belongs to it.

The leaves of a tree lie in blocks of equal, aligned ranges.  Each block hashes
its own leaves up to one root.  Then groups of `FANOUT` blocks swap their roots,
round by round, and each of them hashes the common ancestor for itself: after the
last round every block holds the siblings on its way to the root, and nothing has
to be handed down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhouse.llm.storage import stored

#: Nodes that are hashed together.
FANOUT = 8
PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values, each as its length in bytes, a colon and its text; a null is a hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when it is hashed with its siblings, level by level."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[k:k + FANOUT]).encode()).hexdigest() for k in range(0, len(nodes), FANOUT)]


def _levels(leaves: list[str], blocks: int, height: int) -> list[list[str]]:
    """The nodes of a block's levels.  A block that is a whole tree ends at its first single node, others all at the same level."""
    levels = [leaves]
    while len(levels[-1]) > 1 if blocks == 1 else len(levels) <= height:
        levels.append(_parents(levels[-1]))
    return levels


def _block_root(height: int) -> Callable[[pa.Table], pa.Table]:
    def root(rows: pa.Table) -> pa.Table:
        tree, block, blocks = (rows.column(c)[0].as_py() for c in ("tree", "block", "blocks"))
        leaves = rows.sort_by("place").column("leaf").to_pylist()
        return pa.table({"tree": [tree], "block": [block], "blocks": [blocks], "node": _levels(leaves, blocks, height)[-1]})

    return root


def _block_paths(height: int) -> Callable[[pa.Table], pa.Table]:
    def add_paths(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        above = rows.column("above")[0].as_py()
        # What stands before and after each node in its run, made once for all leaves below it.
        beside = [[{"before": "".join(run[:k]), "after": "".join(run[k + 1:])}
                   for run in (nodes[at:at + FANOUT] for at in range(0, len(nodes), FANOUT)) for k in range(len(run))]
                  for nodes in _levels(rows.column("leaf").to_pylist(), rows.column("blocks")[0].as_py(), height)[:-1]]
        paths = [[nodes[k // FANOUT ** level] for level, nodes in enumerate(beside)] + above for k in range(len(rows))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return rows.drop_columns(["place", "block", "blocks", "above"]).append_column("path", pa.array(paths, kind))

    return add_paths


def _numbered(leaves: DataFrame, height: int) -> DataFrame:
    """Add ``place``, from 0, of each row in its ``tree``, in the order of ``at``, its ``block``, and ``blocks``, the number of them in the tree.

    Rows are sorted into ranges and written; a row's place is that in its range
    and the rows of its tree in earlier ones.
    """
    # The last key parts repeated rows, so that no range gets them all.
    keys = ["tree", "at", "leaf", "tie"]
    ranged = stored(leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "manifest-order")
    parts = ranged.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("earlier"), F.sum("n").over(tree).alias("rows"))
    return ranged.join(parts, ["tree", "part"]).withColumn("place", F.expr("line - first + earlier")) \
        .withColumns({"block": F.floor(F.col("place") / FANOUT ** height), "blocks": F.ceil(F.col("rows") / FANOUT ** height)}) \
        .drop("tie", "part", "line", "first", "earlier", "rows")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """Add ``above``, the siblings between a block's root and that of its tree, and let ``node`` be the latter.

    In a round each block meets those that differ from it in one digit of their
    number.  The last subtree of a level may have fewer blocks than its
    neighbours; they then stand in for the missing ones.
    """
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    blocks = blocks.withColumn("above", F.array().cast(PATH))
    while width < most:
        subtree, lane = F.floor(F.col("block") / width), F.col("block") % width
        own = F.least(F.lit(width), F.col("blocks") - subtree * width)
        lanes = F.least(F.lit(width), F.col("blocks") - F.floor(subtree / FANOUT) * FANOUT * width)
        met = F.sort_array(F.collect_list(F.struct("subtree", "node")).over(Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "lane")))
        k = (F.col("subtree") % FANOUT).cast("int")
        joined = lambda first, count: F.array_join(F.slice(F.col("met.node"), first, count), "")
        step = F.struct(joined(F.lit(1), k).alias("before"), joined(k + 2, F.lit(FANOUT)).alias("after"))
        blocks = stored(
            blocks.withColumns({"subtree": subtree, "own_lane": lane}).withColumn("lane", F.explode(F.sequence(lane, lanes - 1, own)))
            .withColumn("met", met).where("lane = own_lane")
            .select("tree", "block", "blocks",
                    F.when(F.col("blocks") > width, F.sha2(joined(F.lit(1), F.lit(FANOUT)), 256)).otherwise(F.col("node")).alias("node"),
                    F.when(F.col("blocks") > width, F.concat("above", F.array(step))).otherwise(F.col("above")).alias("above")), "manifest-round")
        width *= FANOUT
    return blocks


def _tree_blocks(placed: DataFrame, height: int) -> DataFrame:
    """The blocks of numbered leaves, with the ``node`` that is their tree's root and the siblings ``above`` their own."""
    roots = (placed.select("tree", "block", "blocks", "place", "leaf").groupBy("tree", "block")
             .applyInArrow(_block_root(height), "tree string, block long, blocks long, node string"))
    return _exchanged(stored(roots, "manifest-blocks"))


def _leaf_paths(placed: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """The leaves with ``path`` and the columns of their blocks."""
    rows = placed.join(blocks, ["tree", "block"])
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name not in ("place", "block", "blocks", "above"))
    return rows.groupBy("tree", "block").applyInArrow(_block_paths(height), f"{fields}, path {PATH}")


def dataset_manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id", height: int = 4) -> DataFrame:
    """Prove that each of `rows` belongs to a dataset.

    `rows` needs ``leaf``, a digest of each row (see `row_digest`), and the
    columns `group` and `order`.  Every group, null among them, has a tree over
    its rows in the order of `order` (nulls first; equal ones by ``leaf``); the
    groups' roots, in the order of their names in UTF-8, null first, are the
    leaves of the tree above them.  Eight neighbours, or fewer at the end, make a
    node; a single leaf is its own root.

    Returns the columns of `rows` with ``subroot``, ``root`` and ``path``: the
    siblings before and after each node on the way from the leaf to the root, for
    `folded` and `proof_digest`.  They replace columns of the same names.
    Repeated rows are leaves of their own; an empty table has an empty manifest.
    `height` is the number of levels that a block hashes by itself.
    """
    own = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    # Other columns travel together, under a name that meets no other.
    packed = stored(rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                                F.col(order).alias("at"), "leaf", F.struct(*own).alias("row")), "manifest-leaves")
    placed = _numbered(packed, height)
    blocks = _tree_blocks(placed, height)
    groups = _numbered(blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("node").alias("leaf")), height)
    top = _leaf_paths(groups, _tree_blocks(groups, height).select("tree", "block", "above", F.col("node").alias("root")), height)
    whole = (blocks.join(top.select(F.col("at").alias("tree"), "root", "path"), "tree")
             .select("tree", "block", F.concat("above", "path").alias("above"), F.col("node").alias("subroot"), "root"))
    return _leaf_paths(placed, whole, height).select("row.*", "subroot", "root", "path")
