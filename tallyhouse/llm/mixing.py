"""Mixing the sources of a corpus to target weights, by whole documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhouse.llm.storage import stored

#: What separates words: ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words left to the exact search once most documents of a source are chosen.
EXACT_WORDS = 20_000
#: Documents of one source and length that are ordered together.
SLOT_ROWS = 1000


def shared_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split `share` of all sizes by weight; none gets over `most` times its size.

    What a full source can't take is shared among the others by weight again.
    """
    targets = [0.0] * len(sizes)
    left, open_ones = share * sum(sizes), [i for i, size in enumerate(sizes) if size]
    while open_ones:
        each = left / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if each * weights[i] > most * sizes[i]]
        for i in full or open_ones:
            targets[i] = most * sizes[i] if full else each * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in set(full)]
    return targets


def nearest_subset(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many items of each length to take so that their sum comes nearest to `budget`.

    Bounded knapsack: bit s of an integer says that sum s can be reached.
    Counts are split into powers of two, each one step.
    """
    cap = budget + max([0, *lengths])
    reach, steps = 1, []
    for k, (length, count) in enumerate(zip(lengths, counts)):
        part = 1
        while count and not reach >> budget & 1:
            part = min(part, count)
            steps.append((k, part, reach))
            reach |= (reach << part * length) & ((1 << cap + 1) - 1)
            count -= part
            part *= 2
    below = reach & ((1 << budget + 1) - 1)
    total = below.bit_length() - 1
    above = reach >> budget
    distance = (above & -above).bit_length() - 1 if above else None
    if distance is not None and distance < budget - total:
        total = budget + distance
    taken = [0] * len(lengths)
    for k, part, before in reversed(steps):
        if not before >> total & 1:
            taken[k] += part
            total -= part * lengths[k]
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length: an even share of all lengths, the rest of the budget exactly."""
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return np.zeros_like(counts)
    taken = (counts * (min(budget, total) / total)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    # Whole documents first, the longest in front; the exact search gets what then is left.
    for k in np.argsort(-lengths, kind="stable"):
        more = min(int(counts[k] - taken[k]), max(0, left - EXACT_WORDS) // int(lengths[k])) if lengths[k] else 0
        taken[k] += more
        left -= more * int(lengths[k])
    free = np.flatnonzero((counts > taken) & (lengths > 0) & (lengths <= max(left, 1) * 2))
    taken[free] += nearest_subset(lengths[free].tolist(), (counts - taken)[free].tolist(), max(left, 0))
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 17) -> DataFrame:
    """Choose how often each document enters a mix that gives every source its target.

    `docs` needs ``doc_id``, ``text`` and ``source``.  A document's size is its
    number of words (null texts: 0).  Sources in code point order, null last,
    take `weights` in turn and share `share` times all words; no target
    exceeds `most` times its source.  A target is met by whole rounds over the
    source and one more copy of chosen documents: they are counted by length,
    the counts that fit the rest of the target are found, and that many
    documents of each length are taken in the order of a seeded hash.

    Returns the columns of `docs` with ``size``, ``source_size``, ``target``
    and ``copies``, which replace columns of the same names.  Repeated rows are documents of
    their own.  One row for each source is collected.
    """
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    # The document's own columns travel in one, where their names meet no others.
    sized = docs.select(F.struct(*kept).alias("document"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("mix_order"))
    counts = stored(sized.groupBy(F.col("source").alias("from_source"), F.col("size").alias("length"))
                    .agg(F.count("*").alias("documents")), "length-counts")
    totals = (counts.groupBy("from_source").agg(F.sum(F.expr("length * documents")).alias("source_size"))
              .orderBy(F.col("from_source").asc_nulls_last()).collect())
    targets = shared_targets([r.source_size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    sources = docs.sparkSession.createDataFrame(
        [(r.from_source, r.source_size, float(t)) for r, t in zip(totals, targets)],
        "of_source string, source_size long, target double")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that of several fitting choices each run makes the same.
        group = group.sort_values("length")
        size, target = int(group.source_size.iloc[0]), float(group.target.iloc[0])
        rounds = int(target // size) if size else 0
        extra = fit_lengths(group.length.to_numpy(), group.documents.to_numpy(), round(target - rounds * size))
        return group.assign(rounds=rounds, extra=extra)

    plan = stored(counts.join(sources, F.col("from_source").eqNullSafe(F.col("of_source"))).drop("of_source")
                  .groupBy("from_source").applyInPandas(
        fit, "from_source string, length long, documents long, source_size long, target double, rounds long, extra long"), "mix-plan")
    # Documents of one source and length are ordered within slots, and slots are counted:
    # a length that very many documents share is spread over many tasks.
    slot = F.pmod(F.shiftright("mix_order", 20), F.ceil(F.col("documents") / SLOT_ROWS)).alias("slot")
    matches = F.col("source").eqNullSafe(F.col("from_source")) & (F.col("size") == F.col("length"))
    dealt = sized.join(plan, matches).withColumn("mix_slot", slot)
    by_length = Window.partitionBy("slot_source", "slot_length").orderBy("slot")
    slots = (dealt.groupBy(F.col("source").alias("slot_source"), F.col("size").alias("slot_length"), F.col("mix_slot").alias("slot"))
             .agg(F.count("*").alias("in_slot"))
             .withColumn("before", F.sum("in_slot").over(by_length) - F.col("in_slot")))
    placed = dealt.join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("size") == F.col("slot_length"))
                        & (F.col("mix_slot") == F.col("slot")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("source", "size", "mix_slot").orderBy("mix_order"))
    copies = (F.col("rounds") + F.when(place <= F.col("extra"), 1).otherwise(0)).cast("int")
    return placed.withColumn("copies", copies).select("document.*", "size", "source_size", "target", "copies")
