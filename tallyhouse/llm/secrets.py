"""Secrets in texts: fixed patterns, and a conditional random field for what they miss."""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from operator import ne

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import some_rows, use_small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
NAMED = re.compile(r"passw|pwd|secret|token|api.?key|bearer|authorization|credential|private", re.I)
BEGIN, INSIDE, OUTSIDE = range(3)
REMEMBERED_WORDS = 100_000
SPAN = "array<struct<kind: string, start: int, end: int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and long hexadecimal numbers, in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class _Kinds(dict):
    """For str.translate: "1" for digits, "2" for capitals, "4" for small letters, "0" for the rest."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = str(c.isdigit() + 2 * c.isupper() + 4 * c.islower())
        return kind


KIND_OF = _Kinds()


def shape(word: str) -> int:
    """What a word looks like, a bit for each property."""
    core = word.strip("\"'.,;:!?()[]")
    kinds = core.translate(KIND_OF)
    changes = sum(map(ne, kinds, kinds[1:]))
    digits = kinds.count("1")
    tests = (True, len(core) >= 8, len(core) >= 16, len(core) >= 30, digits > 0, digits >= 3, digits == len(core),
             changes >= 4, changes >= 8, changes >= 4 and len(core) >= 16 and digits > 0, core.isalpha(), core.isupper(),
             word[-1] in ":=", "=" in core, "://" in core, "@" in core, word.startswith("-----"),
             NAMED.search(word) is not None, core.lower() in ("bearer", "basic"),
             re.fullmatch(r"[A-Za-z0-9+/=_-]{16,}", core) is not None and digits > 0)
    return sum(1 << k for k, test in enumerate(tests) if test)


SHAPES = 20


def _bits(shapes: Sequence[int]) -> np.ndarray:
    return (np.asarray(shapes, np.int64)[..., None] >> np.arange(SHAPES) & 1).astype(np.float64)


def _file_bits(shapes: np.ndarray) -> np.ndarray:
    """Of a file: whether it has settings-like words, and whether they are many."""
    share = ((shapes >> 12 | shapes >> 13) & 1).mean(axis=-1)
    return np.stack([share > 0, share > 0.05], axis=-1).astype(np.float64)


@dataclass
class SecretTagger:
    """A linear-chain conditional random field over words: own shape, both neighbours' shapes, and file features."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    steps: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)

    def emissions(self, shapes: np.ndarray) -> np.ndarray:
        different, at = np.unique(shapes, return_inverse=True)
        bits = _bits(different)
        scores = (bits @ self.own)[at]
        scores[1:] += (bits @ self.before)[at[:-1]]
        scores[:-1] += (bits @ self.after)[at[1:]]
        return scores + _file_bits(shapes) @ self.file

    def tag(self, words: list[str]) -> np.ndarray | None:
        """The best tags (Viterbi), or None if all words are outside."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in {w for w in words if w not in self.known}:
            self.known[word] = shape(word)
        scores = self.emissions(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        # A path that leaves "outside" gains at most this for each word it covers; mostly no word can gain.
        bonus = max(0.0, (self.steps - self.steps[OUTSIDE, OUTSIDE]).max())
        if (scores[:, :OUTSIDE].max(axis=1) - scores[:, OUTSIDE] + 2 * bonus <= 0).all():
            return None
        best, back = scores[0] + [0, -1e9, 0], np.zeros((len(words), 3), np.int64)
        for k in range(1, len(words)):
            paths = best[:, None] + self.steps
            back[k] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[k]
        tags = np.empty(len(words), np.int64)
        tags[-1] = best.argmax()
        for k in range(len(words) - 1, 0, -1):
            tags[k - 1] = back[k, tags[k]]
        return tags

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Tagged stretches, without quotes, final punctuation and a name in front of the value."""
        words = WORD.findall(text)
        tags = self.tag(words) if words else None
        if tags is None or (tags == OUTSIDE).all():
            return []
        places, found = [m.span() for m in WORD.finditer(text)], []
        for k in np.flatnonzero(tags == BEGIN):
            last = k
            while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                last += 1
            start, end = places[k][0], places[last][1]
            value = re.match(r"""["'(\[]*(?:[A-Za-z_.-]+["']?[:=]["']?(?=.))?""", text[start:end]).end()
            kept = text[start + value:end].rstrip("\"'.,;:!?)]")
            if kept:
                found.append((start + value, 3, start + value + len(kept)))
        return found


def made_up_secret(rng: np.random.Generator) -> list[tuple[str, int]]:
    """Words with their tags: an invented credential in the way that files show them."""
    def pick(letters, n):
        return "".join(rng.choice(list(letters), n))

    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    value = [pick("0123456789abcdef", int(rng.integers(20, 64))), pick(alphabet, int(rng.integers(16, 48))),
             pick(alphabet + "+/", int(rng.integers(20, 60))) + "=", "AKIA" + pick(alphabet[:26] + alphabet[-10:], 16),
             pick("abcdefgh", 3) + "_" + pick(alphabet, 36)][rng.integers(5)]
    name = ["password", "secret", "token", "api_key", "credential", "client_secret", "private_key", "pwd"][rng.integers(8)]
    style = rng.integers(5)
    if style == 0:
        return [(name, OUTSIDE), ("=", OUTSIDE), (f'"{value}"', BEGIN)]
    if style == 1:
        return [(f"{name}:", OUTSIDE), (value, BEGIN)]
    if style == 2:
        return [("Authorization:", OUTSIDE), ("Bearer", OUTSIDE), (value, BEGIN)]
    if style == 3:
        return [(f"{name}={value}", BEGIN)]
    lines = [(pick(alphabet + "+/", 64), INSIDE) for _ in range(int(rng.integers(2, 8)))]
    return [("-----BEGIN", BEGIN), ("PRIVATE", INSIDE), ("KEY-----", INSIDE), *lines, ("-----END", INSIDE), ("PRIVATE", INSIDE), ("KEY-----", INSIDE)]


def made_up_reference(rng: np.random.Generator) -> list[tuple[str, int]]:
    """An invented address or number that looks odd but is no secret."""
    a, b, c, d = (int(x) for x in rng.integers(1, 255, 4))
    return [(["https://www.site{0}.example.net/page/{1}?utm_source=feed&id={2}", "user.{0}@mail{1}.example.com", "{0}.{1}.{2}.{3}***",
              "(499)", "{0}{1}{2}{3}{0}###", "name=value{0}", "https://docs.example.org/{0}/{1}"][rng.integers(7)].format(a, b, c, d), OUTSIDE)]


def fit_tagger(texts: Sequence[str], windows: int = 800, width: int = 40, steps: int = 150, seed: int = 3) -> SecretTagger:
    """Fit on stretches of real texts, half of them with a made-up secret put in, and a quarter with a harmless address.

    Stretches in which the patterns find something are left out, as their
    other words would be taught as harmless.
    """
    rng = np.random.default_rng(seed)
    sources = [w for w in (WORD.findall(t) for t in texts if t and not pattern_spans(t)) if w] or [["text"]]
    shapes, tags = np.zeros((windows, width), np.int64), np.full((windows, width), OUTSIDE)
    for k in range(windows):
        words = sources[rng.integers(len(sources))]
        at = int(rng.integers(max(1, len(words) - width)))
        row = [(w, OUTSIDE) for w in (words[at:at + width] * width)[:width]]
        put = int(rng.integers(width - 20))
        row[put:put] = made_up_secret(rng) if k % 2 else made_up_reference(rng) if k % 4 else []
        shapes[k], tags[k] = zip(*((shape(w), t) for w, t in row[:width]))
    bits, files = _bits(shapes), _file_bits(shapes)
    truth = np.eye(3)[tags]
    parts = [np.zeros((SHAPES, 3)), np.zeros((SHAPES, 3)), np.zeros((SHAPES, 3)), np.zeros((2, 3)), np.zeros((3, 3))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    wanted = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    # "Inside" never follows "outside", nor starts a text.
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e4
    for step in range(1, steps + 1):
        own, before, after, file, move = parts
        scores = bits @ own + (files @ file)[:, None]
        scores[:, 1:] += (bits @ before)[:, :-1]
        scores[:, :-1] += (bits @ after)[:, 1:]
        scores[:, 0, INSIDE] = -1e4
        move = move + barred
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, axis=1) + scores[:, t]
            u = width - 1 - t
            behind[:, u] = np.logaddexp.reduce(move + (scores[:, u + 1] + behind[:, u + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        error = np.exp(ahead + behind - total) - truth
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None] - total[..., None]).sum(axis=(0, 1))
        slopes = [np.einsum("ntf,nta->fa", bits, error), np.einsum("ntf,nta->fa", bits[:, :-1], error[:, 1:]),
                  np.einsum("ntf,nta->fa", bits[:, 1:], error[:, :-1]), files.T @ error.sum(axis=1), pairs - wanted]
        for part, slope, (mean, square) in zip(parts, slopes, moments):
            slope = slope / windows + 1e-4 * part
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            part -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    parts[4] = parts[4] + barred
    return SecretTagger(*parts)


def fit_tagger_on(docs: DataFrame, fit_rows: int = 400) -> SecretTagger:
    """Fit on at most `fit_rows` texts, chosen by hashes of ``doc_id`` and text, with up to 5000 characters from the middle of each."""
    middle = F.substring("text", F.greatest(F.lit(1), F.char_length("text") / 2 - 2500).cast("int"), F.lit(5000))
    sample = some_rows(docs, "doc_id", fit_rows, docs.count()).select(middle.alias("part"), F.xxhash64("text").alias("hash")).where("part is not null").orderBy("hash", "part").limit(fit_rows)
    return fit_tagger([r.part for r in sample.collect()])


def all_spans(text: str, tagger: SecretTagger) -> list[tuple[int, int, int]]:
    """Spans of the patterns, and those of the tagger that reach beyond them."""
    found = pattern_spans(text)

    def covered(at: int, last: int) -> bool:
        for start, _, end in found:
            if start <= at < end:
                at = end
        return at >= last

    return sorted(found + [s for s in tagger.spans(text) if not covered(s[0], s[2])])


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Add ``secrets``, the spans found in each whole ``text``, in place of a column of that name.

    Spans have a ``kind`` and ``start`` and ``end`` in code points, the end
    exclusive, and are ordered by start, then kind.  They may overlap: a pattern
    can end within a secret, so the tagger adds every span that patterns do not
    cover whole.  Null texts have none.
    """
    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"kind": KINDS[kind], "start": start, "end": end}
                                       for start, kind, end in all_spans(text, tagger)])

    use_small_batches(docs.sparkSession)
    return docs.withColumn("secrets", spans(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def redact_secrets(docs: DataFrame, tagger: SecretTagger, mark: str = "[secret]") -> DataFrame:
    """The columns of `docs`, with every secret in ``text`` replaced by `mark`; other texts stay as they are."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def of(text):
            parts, at = [], 0
            for start, _, end in all_spans(text or "", tagger):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(of)

    use_small_batches(docs.sparkSession)
    return docs.withColumn("text", redacted(F.col("text").cast("string")))
