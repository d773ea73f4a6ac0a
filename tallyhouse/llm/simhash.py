"""Near duplicates by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components, smallest_reachable
from tallyhouse.llm.storage import stored, use_small_batches

BITS = 64
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the hashes of all `shingle`-word sequences, as a signed integer.

    Only A-Z are lower-cased, and only ASCII white space separates words.  A
    text with fewer words is one sequence; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    take = min(shingle, len(words)) - 1
    spans = zip(starts[:len(words) - take].tolist(), ends[take:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprinter(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fingerprints(batches):
        for batch in batches:
            values = [fingerprint(text, shingle) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(values, pa.int64())],
                                             ["doc_id", "text_hash", "fingerprint"])

    return fingerprints


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any `radius` bits.

    Each bit gets a non-zero vector of radius + 1 binary digits, and a mask
    for each such vector keeps the bits whose inner product with it is odd.
    The vectors of `radius` bits leave a direction free, whose mask has none
    of these bits.
    """
    size = 1 << (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def link_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the smallest one that links within `radius` bits lead to."""
    prints = np.sort(prints)
    near = np.empty((len(prints), len(prints)), bool)
    for at in range(0, len(prints), 256):
        near[at:at + 256] = np.bitwise_count(prints[at:at + 256, None] ^ prints[None, :]) <= radius
    return np.stack([prints, prints[smallest_reachable(near)]])


def _linker(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def linked(prints):
        pairs = link_within(np.array(prints, np.int64), radius)
        return pairs[:, pairs[0] != pairs[1]]

    def links(batches):
        bucket, prints = None, []
        for batch in batches:
            found = []
            for mask, key, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (mask, key) != bucket:
                    if prints:
                        found.append(linked(prints))
                    bucket, prints = (mask, key), []
                prints.append(value)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["a", "b"])
        if prints:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in linked(prints)], ["a", "b"])

    return links


def _crowd_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints that fill buckets too large to compare in one task.

    Two fingerprints within `radius` bits have a value between them that is at
    most half of it (rounded up) from either, and for an even radius two that
    share such a value are always linked.  Each one names all these values,
    and whoever names the same value hangs on the smallest.
    """
    flips = [0]
    for _ in range(radius // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    named = prints.select("fingerprint", F.explode(F.lit(np.array([_signed(f) for f in flips], np.int64))).alias("flip")) \
        .select("fingerprint", F.expr("fingerprint ^ flip").alias("between"))
    least = named.groupBy("between").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return named.join(least, "between").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def _masked(column: Column, masks: list[int]) -> Column:
    return F.posexplode(F.array(*[column.bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "key")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, crowd: int = 4096) -> DataFrame:
    """Group documents whose fingerprints differ in at most `radius` bits (an even number).

    `docs` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Null and empty texts have fingerprint zero and are linked like others.
    Repeated rows come back repeated.  Null ids never name a group unless it
    has no other.

    Equal fingerprints are joined first, so large groups of copies cost one
    row.  The others meet in a bucket for each covering mask, where every
    close pair meets at least once.  Buckets of more than `crowd` different
    fingerprints are split over all tasks.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit integer),
    ``component_id`` (the smallest id that links lead to), ``group`` (the
    smallest fingerprint they lead to) and ``text_hash``.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    use_small_batches(docs.sparkSession)
    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                                F.xxhash64("text").alias("text_hash"))
                    .mapInArrow(_fingerprinter(shingle), "doc_id long, text_hash long, fingerprint long"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "distinct-fingerprints")
    keys = distinct.select("fingerprint", _masked(F.col("fingerprint"), covering_masks(radius)))
    buckets = stored(keys.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"),
                                                     F.max("fingerprint").alias("b")).where("n > 1"), "buckets")
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.expr("a ^ b")) <= radius)).select("a", "b")
    larger = keys.join(buckets.where("n > 2").select("mask", "key", "n"), ["mask", "key"])
    compared = (larger.where(F.col("n") <= crowd).select("mask", "key", "fingerprint").repartition("mask", "key")
                .sortWithinPartitions("mask", "key").mapInArrow(_linker(radius), "a long, b long"))
    crowded = _crowd_links(larger.where(F.col("n") > crowd).select("fingerprint").distinct(), radius)
    groups = connected_components(pairs.unionByName(compared).unionByName(crowded))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id", F.col("component").alias("group"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "group", "text_hash")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of `docs` that stand for their group in `near_duplicates`: those with the smallest id.

    Of rows that share id and text, one stays.  Rows without an id stand for
    groups that have no other.
    """
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("best")
    kept = near_duplicates(docs, shingle, radius).groupBy("group").agg(best).select(
        F.col("best.doc_id").alias("kept_id"), F.col("best.text_hash").alias("kept_hash"))
    hashed = docs.withColumn("kept_hash", F.xxhash64("text"))
    matches = hashed["doc_id"].eqNullSafe(kept["kept_id"]) & (hashed["kept_hash"] == kept["kept_hash"])
    return hashed.join(kept, matches, "left_semi").dropDuplicates(["doc_id", "kept_hash"]).select(*docs.columns)
