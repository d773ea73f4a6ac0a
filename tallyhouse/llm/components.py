"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of `links`.

    `links` has two integer columns; direction, repeats and loops don't
    matter.  Returns ``node`` and ``component`` for nodes with a link to
    another node.  Every pass hangs each node's neighbours on the smallest of
    them, first the larger ones, then the smaller ones, until only stars are
    left.  Nodes with very many neighbours are joined, never collected.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
        larger = (both.join(least, "node").where("low > node")
                  .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "node").where("low > least")
                   .select(F.col("low").alias("node"), F.col("least").alias("low")))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "low")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.withColumnRenamed("low", "component")
        state = now


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    label = np.arange(len(linked))
    while True:
        lower = np.array([min(k, label[row].min(initial=k)) for k, row in zip(label, linked)])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
