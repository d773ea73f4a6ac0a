"""Removal of byte strings that occur more than once in a corpus.

Every string of `length` bytes belongs to the smallest hash of its
`SEED_BYTES`-byte parts.  Equal strings therefore meet under one hash, and
neighbouring strings of a text mostly share theirs, so texts travel as a few
overlapping segments and not as single strings.  Segments whose hash occurs
once are settled by counting.  The others are put into suffix arrays, one for
each group of hashes: suffixes next to each other that share `length` bytes
are repeated strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import stored, use_small_batches
from tallyhouse.llm.suffixes import common_prefixes, suffix_array

SEED_BYTES = 32
#: Bytes of segments that go into one suffix array, unless a single hash has more.
SHARD_BYTES = 1 << 20
#: Not a byte of UTF-8, so no repeated string reaches beyond its segment.
SEPARATOR = b"\xff"


def part_hashes(text: bytes) -> np.ndarray:
    """A hash for each string of `SEED_BYTES` bytes, in text order."""
    count = len(text) - SEED_BYTES + 1
    words = np.lib.stride_tricks.as_strided(np.frombuffer(text, "<u8", 1), (len(text) - 7,), (1,))
    h = np.full(count, 0x9E3779B97F4A7C15, np.uint64)
    for k, factor in enumerate((0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x9E3779B185EBCA87, 0xD6E8FEB86659FD93)):
        h ^= words[8 * k:8 * k + count]
        h *= np.uint64(factor)
        h ^= h >> np.uint64(31)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    return h


def smallest_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """For each string of `length` bytes, the smallest of its part hashes `h`."""
    reach, parts = 1, length - SEED_BYTES + 1
    while reach * 2 <= parts:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    if parts > reach:
        h = np.minimum(h[:reach - parts], h[parts - reach:])
    return h


def _segmenter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc", "text_hash", "start", "strings", "anchor", "segment", "recurs"]
    parts = length - SEED_BYTES + 1

    def segments(batches):
        for batch in batches:
            found = []
            for doc, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                if len(raw) < length:
                    continue
                hashes = part_hashes(raw)
                h = smallest_hashes(hashes, length)
                starts = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
                strings = np.diff(np.append(starts, len(h)))
                digests = [xxhash.xxh3_64_intdigest(raw[a:a + n + length - 1])
                           for a, n in zip(starts.tolist(), strings.tolist())]
                # A string can only occur twice within a segment if the anchor does.
                recurs = [np.count_nonzero(hashes[a:a + n + parts - 1] == h[a]) > 1
                          for a, n in zip(starts.tolist(), strings.tolist())]
                found.append((np.full(len(starts), doc), np.full(len(starts), text_hash), starts, strings,
                              h[starts].view(np.int64), np.array(digests, np.uint64).view(np.int64), np.array(recurs)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return segments


def _slicer(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def slices(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                rows += [{"anchor": w["anchor"], "segment": w["segment"], "crowded": w["crowded"],
                          "bytes": raw[w["start"]:w["start"] + w["strings"] + length - 1]} for w in wanted]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("anchor", pa.int64()), ("segment", pa.int64()), ("crowded", pa.bool_()), ("bytes", pa.binary())]))

    return slices


RUN_SCHEMA = pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def repeated_runs(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of positions in `pieces` whose strings of `length` bytes occur elsewhere in them.

    Returns the piece, and the first and last position of each run.
    """
    text = SEPARATOR.join(pieces) + SEPARATOR
    sa = suffix_array(np.frombuffer(text, np.uint8).astype(np.int64))
    shared = common_prefixes(text, sa, length) >= length
    repeated = shared.copy()
    repeated[sa[:-1][shared[sa[1:]]]] = True
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    inside = np.zeros(len(text) + 1, np.int64)
    np.add.at(inside, begins, 1)
    np.add.at(inside, begins + np.maximum(sizes - length + 1, 0), -1)
    repeated &= np.cumsum(inside[:-1]) > 0
    edges = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
    firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    piece = np.searchsorted(begins, firsts, side="right") - 1
    return piece, firsts - begins[piece], lasts - begins[piece]


def _sharder(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def runs_of(rows):
        piece, first, last = repeated_runs([r[2] for r in rows], length)
        keys = np.array([r[:2] for r in rows], np.int64)[piece]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[:, 0], keys[:, 1], first, last)],
                                          schema=RUN_SCHEMA)

    def shards(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield runs_of(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2]) + 1
        if rows:
            yield runs_of(rows)

    return shards


def _stringer(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def strings(batches):
        for batch in batches:
            for anchor, segment, raw in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(raw) - length + 1
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(raw[k:k + length]) for k in range(n)), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (np.full(n, anchor), np.full(n, segment), np.arange(n), digests[::2], digests[1::2])],
                    ["anchor", "segment", "first", "high", "low"])

    return strings


def _cutter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                raw, removed, kept, at = (text or "").encode(), [], [], 0
                for run in sorted((r["first"], r["last"] + length) for r in runs or ()):
                    if removed and run[0] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], run[1])
                    else:
                        removed.append({"start": run[0], "end": run[1]})
                for span in removed:
                    kept.append(raw[at:span["start"]])
                    at = span["end"]
                rows.append({"doc_id": doc_id, "n_bytes": len(raw), "kept": b"".join([*kept, raw[at:]]), "removed": removed})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 400, crowd: int = 2000) -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that also starts elsewhere.

    `docs` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Texts are judged as UTF-8 bytes and as they came in, not after other cuts.
    Null texts count as empty.  Repeated rows are occurrences of their own, so
    both lose what they share; a null ``doc_id`` stays null.

    Hashes with more than `crowd` different segments, such as the edges of a
    passage that very many documents quote, are not put into one suffix array:
    their strings are counted one by one, spread over all tasks.

    Returns, for each row, ``doc_id``, ``n_bytes``, ``kept`` (the remaining
    bytes) and ``removed`` (the maximal cut runs, as byte offsets).
    """
    if length < SEED_BYTES + 8:
        raise ValueError(f"length must be at least {SEED_BYTES + 8}")
    use_small_batches(docs.sparkSession)
    keyed = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64("text").alias("text_hash"),
                        "text", F.col("doc_id").cast("long").alias("doc_id"))
    segments = stored(keyed.where(F.octet_length("text") >= length).select("doc", "text_hash", "text").mapInArrow(
        _segmenter(length), "doc long, text_hash long, start long, strings long, anchor long, segment long, recurs boolean"), "segments")
    anchors = (segments.groupBy("anchor")
               .agg(F.count("*").alias("n"), F.min("segment").alias("low"), F.max("segment").alias("high"),
                    F.max("recurs").alias("recurs"))
               .where("n > 1 or recurs").select("anchor", F.expr("low = high and n > 1").alias("settled")))
    shared = stored(segments.join(anchors, "anchor"), "shared-segments")
    settled = shared.where("settled").select("doc", "text_hash", F.col("start").alias("first"),
                                             F.expr("start + strings - 1").alias("last"))

    open_ones = shared.where("not settled")
    distinct = stored(open_ones.groupBy("anchor", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "text_hash", "start", "strings")).alias("at")), "distinct-segments")
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor", F.lit(True).alias("crowded"))
    wanted = (distinct.join(crowded, "anchor", "left").groupBy("at.doc", "at.text_hash")
              .agg(F.collect_list(F.struct("anchor", "segment", F.coalesce("crowded", F.lit(False)).alias("crowded"),
                                           "at.start", "at.strings")).alias("wanted")))
    # Repeated rows share their key; one of them is enough to take the bytes from.
    slices = stored(keyed.select("doc", "text_hash", "text").join(wanted, ["doc", "text_hash"])
                    .select("text", "wanted").mapInArrow(_slicer(length), "anchor long, segment long, crowded boolean, bytes binary")
                    , "segment-bytes")
    from_arrays = (slices.where("not crowded").select("anchor", "segment", "bytes").repartition("anchor")
                   .sortWithinPartitions("anchor", "segment")
                   .mapInArrow(_sharder(length), "anchor long, segment long, first long, last long"))
    strings = (slices.where("crowded").select("anchor", "segment", "bytes")
               .mapInArrow(_stringer(length), "anchor long, segment long, first long, high long, low long"))
    from_counts = (strings.join(strings.groupBy("high", "low").count().where(F.col("count") > 1), ["high", "low"])
                   .select("anchor", "segment", "first", F.col("first").alias("last")))
    whole = distinct.where("n > 1").select("anchor", "segment", F.lit(0).cast("long").alias("first"),
                                           F.expr("at.strings - 1").alias("last"))
    runs = (from_arrays.unionByName(from_counts).unionByName(whole).groupBy("anchor", "segment")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    opened = (open_ones.join(runs, ["anchor", "segment"]).select("doc", "text_hash", "start", F.explode("runs").alias("run"))
              .select("doc", "text_hash", F.expr("start + run.first").alias("first"), F.expr("start + run.last").alias("last")))
    cuts = (settled.unionByName(opened).groupBy("doc", "text_hash")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    return (keyed.join(cuts, ["doc", "text_hash"], "left").select("doc_id", "text", "runs")
            .mapInArrow(_cutter(length), "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"))
