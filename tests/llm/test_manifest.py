"""The hash tree, against one built level by level in memory."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings in order."""
    siblings, nodes, below = [[] for _ in leaves], leaves, [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for at in runs:
            for k in range(at, min(at + 8, len(nodes))):
                for leaf in below[k]:
                    siblings[leaf] += nodes[at:k] + nodes[k + 1:at + 8]
        nodes, below = [digest("".join(nodes[at:at + 8])) for at in runs], [sum(below[at:at + 8], []) for at in runs]
    return nodes[0], siblings


# With small blocks, few rows go through several rounds of exchange.
@pytest.mark.parametrize("height", [0, 1, 4])
def test_proofs_equal_a_plain_tree(spark, height):
    rng = random.Random(2)
    langs = ["en"] * 600 + ["de"] * 65 + ["é"] * 8 + [None] * 9 + ["fr"] + [""] * 2
    rows = [(k, lang, f"text {k}", "clash") for k, lang in enumerate(langs)]
    rows += [(None, "en", None, None), (3, "en", "text 3", None), (3, "en", "text 3", None)]
    rng.shuffle(rows)
    schema = "doc_id long, lang string, text string, path string"
    docs = spark.createDataFrame(rows, schema).withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    got = manifest.dataset_manifest(docs, height=height).select("doc_id", "lang", "text", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof"),
                                                 manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees, want = {}, []
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest("".join(map(part, row[:3])))))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: plain_tree([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, beside = plain_tree([built[name][0] for name in names])
    for name, others in zip(names, beside):
        for (_, _, leaf), siblings in zip(sorted(trees[name]), built[name][1]):
            want.append((leaf, built[name][0], root, digest("".join(siblings + others)), root))
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.folded) for r in got) == sorted(want)


def test_an_altered_row_is_noticed(spark):
    docs = spark.createDataFrame([(k, "en", f"Text {k}") for k in range(20)], "doc_id long, lang string, text string")
    proven = manifest.dataset_manifest(docs.withColumn("leaf", manifest.row_digest(F.col("text"))))
    altered = manifest.row_digest(F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text")))
    assert [r.doc_id for r in proven.where(manifest.folded(altered, F.col("path")) != F.col("root")).collect()] == [7]


def test_tables_of_no_and_one_row(spark):
    one = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in manifest.dataset_manifest(one).collect()] == [(1, None, "a", "a", "a", [])]
    assert manifest.dataset_manifest(one.limit(0)).count() == 0
