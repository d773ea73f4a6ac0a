"""Packing token sequences of equal capacity with little padding.

Pieces that fit k times into a sequence, but not k + 1 times, form class k,
and a sequence of that class always takes k of them.  Each task fills its
own sequences; only what it can't fill is passed on.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.storage import stored, use_small_batches

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens of padding that one cut less is worth.
CUT_COST = 8
#: Tasks whose unfilled sequences are put together by one task.
MERGED_TASKS = 64

PIECE = "doc_id long, start long, length int, doc_tokens long, ids binary, sequence_id long, offset int"
PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("doc_tokens", pa.int64()),
                         ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int32())])


class TokenBytes:
    """Token ids of texts as little-endian 32-bit integers.

    The file's own library knows the special tokens; plain text goes through
    the same merges in a faster one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # The letters that stand for bytes follow the bytes' order: printable ones for themselves, then the rest.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters.update({chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printable))})
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.plain.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def cheapest_cuts(capacity: int) -> list[list[int]]:
    """For each length below `capacity`, the pieces to cut it into: little padding in their classes, few cuts."""
    lengths = np.arange(1, capacity + 1)
    cost = np.concatenate(([0.0], (capacity % lengths) / (capacity // lengths) + CUT_COST))
    best, pieces = cost.copy(), [[]]
    for n in range(1, capacity):
        split = cost[1:n] + best[n - 1:0:-1]
        k = int(split.argmin()) + 1 if n > 1 else 0
        if k and split[k - 1] < cost[n]:
            best[n] = split[k - 1]
            pieces.append([k, *pieces[n - k]])
        else:
            pieces.append([n])
    return pieces


class _Filler:
    """Sequences being filled, one for each class."""

    def __init__(self, capacity: int, level: int):
        self.capacity, self.open = capacity, defaultdict(list)
        self.next_id = (level << 56) + (TaskContext.get().partitionId() << 32)

    def close(self, pieces: list[dict]) -> list[dict]:
        at = 0
        for piece in pieces:
            piece["sequence_id"], piece["offset"] = self.next_id, at
            at += piece["length"]
        self.next_id += 1
        return pieces

    def add(self, piece: dict) -> list[dict]:
        fit = self.capacity // piece["length"]
        self.open[fit].append(piece)
        return self.close(self.open.pop(fit)) if len(self.open[fit]) == fit else []

    def rest(self) -> list[dict]:
        return [piece for pieces in self.open.values() for piece in pieces]

    def mixed(self) -> Iterator[dict]:
        """What is left of all classes, the longest first, each where it fits first."""
        sequences: list[tuple[int, list[dict]]] = []
        for piece in sorted(self.rest(), key=lambda p: -p["length"]):
            for k, (free, pieces) in enumerate(sequences):
                if piece["length"] <= free:
                    sequences[k] = free - piece["length"], [*pieces, piece]
                    break
            else:
                sequences.append((self.capacity - piece["length"], [piece]))
        for _, pieces in sequences:
            yield from self.close(pieces)


def _batches(pieces: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    rows = []
    for piece in pieces:
        rows.append(piece)
        if len(rows) >= 4096:
            yield pa.RecordBatch.from_pylist(rows, PIECE_ARROW)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, PIECE_ARROW)


def _packer(tokenizer: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        tokens, cuts, filler = TokenBytes(tokenizer), cheapest_cuts(capacity), _Filler(capacity, 0)

        def pieces():
            for batch in batches:
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                    ids, start = tokens.of(text or "") + end, 0
                    total = len(ids) // 4
                    for length in [capacity] * (total // capacity) + cuts[total % capacity]:
                        yield from filler.add({"doc_id": doc_id, "start": start, "length": length, "doc_tokens": total,
                                               "ids": ids[4 * start:4 * (start + length)]})
                        start += length
            yield from filler.rest()

        return _batches(pieces())

    return pack


def _merger(capacity: int, level: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches):
        filler = _Filler(capacity, level)

        def pieces():
            for batch in batches:
                for piece in batch.to_pylist():
                    yield from filler.add(piece)
            yield from filler.mixed() if last else filler.rest()

        return _batches(pieces())

    return merge


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize `docs` (``doc_id``, ``text``) and pack the tokens into sequences of at most `capacity`.

    `tokenizer` is a byte-level BPE file that every executor can read, by
    default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.  Each
    document ends with `end_id`; null texts have only that.  Documents are cut
    at `capacity`, and their rest where its pieces leave little padding.
    Repeated rows are packed like any others; other columns are ignored.

    Returns for each piece ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset`` in that sequence.
    """
    use_small_batches(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_packer(path, capacity, end_id), PIECE), "packed")
    filled = packed.where("sequence_id is not null")
    rest, tasks, level = packed.where("sequence_id is null"), max(1, packed.rdd.getNumPartitions()), 0
    while level == 0 or tasks > 1:
        level, tasks = level + 1, -(-tasks // MERGED_TASKS)
        merged = stored(rest.repartition(tasks).mapInArrow(_merger(capacity, level, tasks == 1), PIECE), "merged")
        filled = filled.unionByName(merged.where("sequence_id is not null"))
        rest = merged.where("sequence_id is null")
    return filled
