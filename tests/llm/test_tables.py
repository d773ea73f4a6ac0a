"""Packing, mixing, embeddings and the pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import DOCS, groups, words
from tallyhouse.llm import embeddings
from tallyhouse.llm.embeddings import cells_each, fit_centres, near_duplicate_vectors, unit_rows
from tallyhouse.llm.mixing import mix_sources, nearest_subset, shared_targets
from tallyhouse.llm.packing import pack_documents


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(8)
    texts = [None, "", "a  b\n\n c's", "<|endoftext|> x", "é" * 3000] + [words(rng, rng.randint(1, 900)) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    pieces = pack_documents(docs.repartition(5), capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, part in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(part.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[k] or "", add_special_tokens=False).ids + [0]
        assert part.start.tolist() == [0, *part.length.cumsum()[:-1]] and set(part.doc_tokens) == {len(ids)}
    assert pieces.doc_id.nunique() == len(texts)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (ordered.offset == filled.cumsum() - ordered.length).all() and filled.sum().max() <= 256
    assert filled.sum().sum() >= 0.97 * 256 * filled.ngroups
    assert pack_documents(docs.limit(0)).count() == 0


def test_targets_and_subsets():
    assert shared_targets([100, 100, 800, 0], [5, 2, 1, 5], 1.5, 2) == [200, 200, 1100, 0]
    assert nearest_subset([3, 5], [2, 1], 8) == [1, 1]
    assert nearest_subset([7], [3], 10) == [1] and nearest_subset([7], [3], 11) == [2] and nearest_subset([], [], 5) == []


def test_mix_meets_its_targets_again_and_again(spark):
    rng = random.Random(9)
    rows = [(k, words(rng, rng.randint(1, 60)), rng.choice(["a", "b", "c", None]), None) for k in range(400)]
    rows += [(7, "one two", "a", None)] * 300 + [(None, None, "a", None), (401, "", "z", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))
    mix = mix_sources(docs).withColumn("taken", F.expr("size * copies"))
    sums = mix.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("same"), F.first("target").alias("target"),
                                     F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert all(r["size"] == r.same and abs(r.taken - r.target) <= 1 and r.most <= 2 for r in sums)
    assert sum(r.target for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))

    def chosen(frame):
        return sorted((r.doc_id or -1, r.copies) for r in frame.select("doc_id", "copies").collect())

    assert chosen(mix) == chosen(mix_sources(docs.repartition(7))) and mix_sources(docs.limit(0)).count() == 0
    named = docs.limit(20).withColumns({c: F.lit(c) for c in ("length", "documents", "rounds", "slot", "in_slot", "mix_slot", "document")})
    assert mix_sources(named).select("rounds", "slot", "mix_slot", "document").distinct().collect() == [("rounds", "slot", "mix_slot", "document")]


@pytest.mark.parametrize("block", [2000, 20])
def test_vector_groups_equal_comparing_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    bases = rng.normal(size=(40, 16))
    vectors = [(bases[k % 40] + rng.normal(size=16) * 0.05 * (k % 3)).tolist() for k in range(200)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 4]
    rows = [(500 - k, v, k % 2 if k % 50 else None, "clash") for k, v in enumerate(vectors)]
    usable = [k for k, r in enumerate(rows) if k < 200 and r[2] is not None]
    unit = {k: np.array(vectors[k]) / np.linalg.norm(vectors[k]) for k in usable}
    links = [(a, b) for a in usable for b in usable if a < b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    top = groups(len(rows), links)
    least = {g: min(r[0] for r, t in zip(rows, top) if t == g) for g in set(top)}
    count = [sum(k in link for link in links) for k in range(len(rows))]
    schema = "vec_id long, embedding array<double>, label int, node string"
    got = near_duplicate_vectors(spark.createDataFrame(rows, schema), block=block).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], n, least[g], r[0] == least[g]) for r, n, g in zip(rows, count, top))
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(k, [1.0, 2.0, 3.0], "a") for k in range(5)] + [(10, [1.0, 2.0], "a"), (11, [2.0, 4.1], "a"), (12, [1.0, 2.0], "b"), (13, [5.0], "b"), (14, [6.0], "b")]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {k: (4, 0) for k in range(5)} | {10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (1, 13), 14: (1, 13)}


def test_close_vectors_share_a_cell_among_hundreds():
    rng = np.random.default_rng(4)
    unit = unit_rows(rng.normal(size=(8000, 64)))
    # Neighbours at a cosine of 0.93 exactly.
    aside = rng.normal(size=unit.shape)
    aside = unit_rows(aside - (aside * unit).sum(axis=1, keepdims=True) * unit)
    centres = fit_centres(unit[:6000], 500, rounds=4)
    one, other = (np.argsort(-(v[6000:] @ centres.T), axis=1)[:, :cells_each(500)] for v in (unit, 0.93 * unit + (1 - 0.93 ** 2) ** 0.5 * aside))
    assert (one[:, :, None] == other[:, None, :]).any(axis=(1, 2)).mean() > 0.99


def test_links_among_many_cells(spark, monkeypatch):
    rng = np.random.default_rng(6)
    bases = rng.normal(size=(3000, 32))
    close = bases[:600] + rng.normal(size=(600, 32)) * 0.2
    vectors = np.concatenate([bases, close])
    # 36 cells of a hundred vectors.
    monkeypatch.setattr(embeddings, "CELL_ROWS", 100)
    rows = [(k, v.tolist(), "a") for k, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).toPandas().sort_values("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert want.sum() > 900 and (got.n_links <= want).all() and got.n_links.sum() >= 0.99 * want.sum()


def test_pipeline_stages(spark, small_dir):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.dtypes == first.dtypes
    assert 0 < docs.select("doc_id").distinct().count() < first.count()
    assert corpus_pipeline.run(spark, small_dir).agg(F.sum("length")).first()[0] > 0
