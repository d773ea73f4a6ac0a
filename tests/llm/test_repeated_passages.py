import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import DOCS, words
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.suffixes import common_prefixes, suffix_array

LENGTH = 60


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_and_common_prefixes(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(range(97, 97 + rng.choice([1, 2, 5, 26])), k=rng.choice([1, 2, 30, 700])))
    if seed % 2:
        text = text[:rng.randint(1, 40)] * 30
    order = sorted(range(len(text)), key=lambda i: text[i:])
    sa = suffix_array(np.frombuffer(text, np.uint8).astype(np.int64))
    assert sa.tolist() == order
    shared = common_prefixes(text, sa, 50)
    for a, b in zip(order, order[1:]):
        same = 0
        while same < 50 and b + same < len(text) and text[a + same:a + same + 1] == text[b + same:b + same + 1]:
            same += 1
        assert shared[b] == same


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[k:k + LENGTH] for r in raw for k in range(len(r) - LENGTH + 1))
    for r in raw:
        gone = bytearray(len(r))
        for k in range(len(r) - LENGTH + 1):
            if seen[r[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        yield len(r), sum(gone), bytes(b for b, g in zip(r, gone) if not g)


@pytest.mark.parametrize("crowd", [2000, 1])
def test_equals_counting_all_strings(spark, crowd):
    rng = random.Random(7)
    shared = words(rng, 30, "abcdeé")
    texts = [None, "", "short", "x" * 500, "ab" * 40, words(rng, 60) + "é" * 70]
    texts += [words(rng, rng.randint(0, 40)) + shared[rng.randint(0, 40):] + words(rng, 20) for _ in range(25)]
    texts += [texts[7], texts[7], shared + shared]
    rows = [(k if k else None, t, "s", "clash") for k, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS), LENGTH, crowd).collect()
    cut = sorted((r.doc_id or 0, r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in got)
    assert cut == [(k, *e) for k, e in enumerate(expected(texts))]


def test_repeated_ids_and_empty_table(spark):
    text = words(random.Random(1), 40)
    rows = [(1, text, None, None), (1, text, None, None), (1, "other", None, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS), LENGTH).collect()
    assert sorted(bytes(r.kept) for r in got) == [b"", b"", b"other"]
    assert remove_repeated_passages(spark.createDataFrame([], DOCS), LENGTH).count() == 0
