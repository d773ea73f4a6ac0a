import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.made_up import DOCS, groups, words
from tallyhouse.llm.simhash import covering_masks, keep_one_of_each, near_duplicates


def expected_print(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(found[k:k + 4]) for k in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_some_mask_hides_any_four_bits():
    masks, rng = covering_masks(4), random.Random(2)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(not mask & bits for mask in masks)


def rows():
    rng = random.Random(3)
    texts = [None, "", "ÄB a", "one two", "ONE TWO", "one\x0btwo\xa0three four five"]
    for _ in range(12):
        base = words(rng, 200).split(" ")
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    return [(100 + k, t, None, "clash") for k, t in enumerate(texts)] + [(100, "", None, None), (100, "", None, None)]


@pytest.mark.parametrize("crowd", [4096, 2])
def test_equals_comparing_all_pairs(spark, crowd):
    made = rows()
    prints = [expected_print(r[1]) for r in made]
    links = [(a, b) for a, b in combinations(range(len(made)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    top = groups(len(made), links)
    least = {g: min(made[k][0] for k in range(len(made)) if top[k] == g) for g in set(top)}
    got = near_duplicates(spark.createDataFrame(made, DOCS), crowd=crowd).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == \
        sorted((r[0], p, least[g]) for r, p, g in zip(made, prints, top))
    assert len(set(top)) < len(made) - 10


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(rows() + [(None, "no id at all here", None, None)], DOCS)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == near_duplicates(docs).select("group").distinct().count()
    assert keep_one_of_each(docs.limit(0)).count() == 0
