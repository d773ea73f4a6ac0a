"""Personal data, against plain searches with the patterns in their simplest form."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import DOCS, words
from tallyhouse.llm.personal_data import find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15:
                found.append((kind, m.start(), m.end()))
    return found


def spans(spark, texts, kinds=PLAIN):
    docs = spark.createDataFrame([(k, t, None, "clash") for k, t in enumerate(texts)], DOCS.replace("start", "personal_data"))
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in kinds] for r in find_personal_data(docs).collect()}


def test_spans_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", "+", "a@b", "a@b.c_d@e.f@g.h", "é😀 x@y.zz 1.2.3.4.5.6.7.8 256.1.1.1 0255.001.0.00", "5 4111 1111 1111 1111", "4111-1111-1111-1111 5",
             "x4111 1111 1111 1111  4111111111111111", "+1 (212) 555-0100 +49 30 1234567)", "+12345678", "0" * 13 + " " + "0" * 20]
    # Made-up strings of the characters that the patterns turn on.
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for alphabet in ("a.@-%_", "0123.", "05 -", "+12 ().-", "a1@.+- é\n😀") for _ in range(150)]
    texts += ["".join(rng.choices("0123456789", k=rng.randint(12, 20))) for _ in range(200)]
    got = spans(spark, texts)
    for k, text in enumerate(texts):
        assert got[k] == plain_spans(text), text
    assert find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_checksums_and_words_nearby(spark):
    # Made up for the test; the account numbers are published examples of their format.
    texts = ["pay to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432 today", "DE88 3704 0044 0532 0130 00 is mistyped", "her SSN is 123-45-6789",
             "part 123-45-6789 of the list", "Phone: 030 1234 5678", "lot 030 1234 5678", "call +1 (212) 555-0100", "cartel 030 1234 5678"]
    got = spans(spark, texts, {"iban", "social_security", "local_phone"})
    assert got == {0: [("iban", 7, 34), ("iban", 38, 60)], 1: [], 2: [("social_security", 11, 22)], 3: [], 4: [("local_phone", 7, 20)], 5: [], 6: [], 7: []}
    scores = find_personal_data(spark.createDataFrame([(1, "Server 10.0.0.1", None, None), (2, "Some 10.0.0.1", None, None)], DOCS))
    assert [r[0] for r in scores.orderBy("doc_id").select(F.col("personal_data.score")[0]).collect()] == [pytest.approx(0.8), pytest.approx(0.5)]


def test_very_long_texts(spark):
    rng = random.Random(4)
    some = words(rng, 100_000)
    # Single words and runs of a million characters, on which a careless pattern takes hours.
    texts = ["a" * 1_000_000, "1" * 1_000_000, "1.1.1.1 " * 40_000, "1." * 300_001, "1 " * 500_000, "+1" + " " * 1_000_000, "a@" * 300_000, some + " a@b.cd"]
    got = spans(spark, texts)
    assert [len(got[k]) for k in range(len(texts))] == [0, 0, 40_000, 75_000, 0, 0, 0, 1]
    assert got[2][-1] == ("ip", 319_992, 319_999) and got[7] == [("email", len(some) + 1, len(some) + 7)]
