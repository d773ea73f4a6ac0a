"""A toxicity classifier that does not react to which group a text mentions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import some_rows, stored, use_small_batches

#: Words that name groups of people; words of one row stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"), ("black", "white", "asian", "latino", "african", "european"),
    ("deaf", "blind", "disabled", "autistic"), ("immigrants", "refugees", "citizens", "natives"), ("old", "young"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that count as features of their own, for inflected and compound forms.
STEMS = (4, 5)
#: How surely a feature must go with the label (chi-square, one degree of freedom), and in how many texts.
LEAST_CHI_SQUARE, LEAST_ROWS = 20.0, 4


def features_of(text: str | None) -> set[str]:
    """Words of a text, without case, and their beginnings."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({f"{w[:k]}*" for w in words if len(w) >= k} for k in STEMS))


def swapped(text: str, terms: Sequence[Sequence[str]]) -> str:
    """The text with each identity term replaced by the next one of its row."""
    other = {term: row[(k + 1) % len(row)] for row in terms for k, term in enumerate(row)}
    return WORD.sub(lambda m: other.get(m.group(), m.group()), text.lower())


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    base: float

    def score(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        total = self.base + sum(self.weights[w] for w in words & self.weights.keys())
        for k in STEMS:
            total += sum(self.weights[s] for s in {f"{w[:k]}*" for w in words if len(w) >= k} & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_weights(rows: Sequence[tuple[int, list[int], list[int]]], width: int, fairness: float = 10.0, decay: float = 1e-4,
                steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression on (label, features, features after the swap).

    Both labels weigh the same in total.  `fairness` times the mean squared
    change of the logit under the swap is added to the loss.
    """
    y = np.array([r[0] for r in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    feature = np.array([f for r in rows for f in r[1]], np.int64)
    moved = [(k, set(r[1]), set(r[2])) for k, r in enumerate(rows) if set(r[1]) != set(r[2])]
    pair = np.array([k for k, (_, a, b) in enumerate(moved) for _ in a ^ b], np.int64)
    changed = np.array([f for _, a, b in moved for f in a ^ b], np.int64)
    sign = np.array([1.0 if f in a else -1.0 for _, a, b in moved for f in a ^ b])
    each = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(doc, w[feature], len(rows))
        error = each * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y)
        slope = np.bincount(feature, error[doc], width + 1) + decay * w
        slope[-1] = error.sum()
        if len(moved):
            change = np.bincount(pair, sign * w[changed], len(moved))
            slope += 2 * fairness / len(moved) * np.bincount(changed, sign * change[pair], width + 1)
        # Adam
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def _featurizer(terms, known: dict[str, int] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def featurize(batches):
        for batch in batches:
            labels, texts = (c.to_pylist() for c in batch.columns)
            if known is None:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([list(features_of(t)) for t in texts], pa.list_(pa.string()))],
                                                 ["toxic", "features"])
            else:
                own, other = ([[known[f] for f in sorted(features_of(t) & known.keys())] for t in side]
                              for side in (texts, [swapped(t or "", terms) for t in texts]))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.list_(pa.int32())) for x in (own, other))],
                                                 ["toxic", "own", "other"])

    return featurize


def fit_toxicity(docs: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fit_rows: int = 20_000,
                 most_features: int = 5000) -> ToxicityModel:
    """Learn from at most `fit_rows` of the `docs` (``doc_id``, ``text``) that `labels` (``doc_id``, ``toxic`` 0 or 1) cover.

    Ids are chosen first, in the order of their hash, and only their texts are
    moved.  Null ids and labels are left out; of repeated ids, each label counts
    once, with the smallest text.  The `most_features` words that go best with
    the labels are learnt.  Each text is also shown with its identity terms swapped, and changes
    of its score are penalised.  Without rows of both labels, every text gets
    the share of toxic rows, or zero.
    """
    use_small_batches(docs.sparkSession)
    known = stored(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                   .join(docs.select("doc_id"), "doc_id", "left_semi").distinct(), "labelled-ids")
    chosen = some_rows(known, "doc_id", fit_rows, known.count()).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fit_rows)
    # At most `fit_rows` ids are broadcast.
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
                    .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("toxic", "text").repartition(16), "toxicity-sample")
    toxic, rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if toxic in (0, rows):
        return ToxicityModel({}, 500.0 if toxic else -500.0)
    present = sample.mapInArrow(_featurizer(terms, None), "toxic int, features array<string>").select("toxic", F.explode("features").alias("feature"))
    n, a = F.count("*"), F.sum("toxic")
    # How far the feature's share among toxic rows is from chance, in both directions.
    chi_square = rows * (a * rows - n * toxic) ** 2 / (n.cast("double") * toxic * (rows - toxic) * (rows - n))
    chosen = (present.groupBy("feature").agg(n.alias("n"), chi_square.alias("chi_square"))
              .where(F.col("n").between(LEAST_ROWS, rows - 1) & (F.col("chi_square") >= LEAST_CHI_SQUARE))
              .orderBy(F.desc("chi_square"), "feature").limit(most_features).collect())
    known = {r.feature: k for k, r in enumerate(chosen)}
    shown = sample.mapInArrow(_featurizer(terms, known), "toxic int, own array<int>, other array<int>").collect()
    weights, base = fit_weights(sorted((r.toxic, list(r.own), list(r.other)) for r in shown), len(known))
    return ToxicityModel({f: float(weights[k]) for f, k in known.items()}, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of `docs` with ``score``, 0 to 1, of the whole ``text``; it replaces a column of that name.

    Null and empty texts get the score of a text without any known word.
    """
    use_small_batches(docs.sparkSession)
    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return docs.withColumn("score", score(F.coalesce(F.col("text").cast("string"), F.lit(""))))
