"""Rows that the tests of the corpus operators invent."""

import random

DOCS = "doc_id long, text string, source string, start string"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(n))


def groups(n: int, links) -> list[int]:
    """The smallest member that each of n nodes reaches."""
    up = list(range(n))

    def top(a):
        while up[a] != a:
            a = up[a]
        return a

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return [top(a) for a in range(n)]
