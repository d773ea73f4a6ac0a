"""Whitening of embeddings by an incremental eigendecomposition of their covariance.

Each partition starts from an empty spectrum and adds one vector after the other
as a centred rank-one update, whose new eigenvalues are the roots of a secular
equation.  Spectra are joined in groups, again by rank-one updates.  The basis so
found is then refined once on all vectors (Rayleigh-Ritz), which leaves only the
error of double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import stored

#: Spectra that one task joins, and vectors that are projected at once.
JOINED, BATCH = 8, 1000
#: Steps to each root of a secular equation.
HALVINGS = 60
#: Distinct vectors that a task adds up at least.
TASK_ROWS = 2000
SPECTRUM = "size int, part long, n long, mean array<double>, values array<double>, basis array<double>"


def updated(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of a matrix, given by its own, plus `weight` times the square of `vector`."""
    z = basis.T @ vector * np.sqrt(weight)
    scale = max(abs(values[-1]), abs(values[0]), float(z @ z))
    if not scale:
        return values, basis
    tiny, basis = 8 * np.finfo(float).eps * scale, basis.copy()
    # Deflation: of directions with equal eigenvalues, one is turned to take the whole update; directions without a share in it stay.
    for k in np.flatnonzero(np.diff(values) <= tiny):
        r = np.hypot(z[k], z[k + 1])
        if r:
            c, s = z[k + 1] / r, z[k] / r
            basis[:, [k, k + 1]] = basis[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
            z[k], z[k + 1] = 0.0, r
    moved = np.flatnonzero(np.abs(z) * np.sqrt(scale) > tiny)
    if not len(moved):
        return values, basis
    d, z = values[moved], z[moved]
    gaps = np.append(np.diff(d), z @ z)
    # Roots of 1 + sum(z^2 / (d - x)), one above each pole, as distances from the nearer pole: halving keeps every digit of them.
    apart = d[None, :] - d[:, None]
    half = 1 + (z ** 2 / (apart - gaps[:, None] / 2)).sum(axis=1)
    near_next = (half < 0) & (np.arange(len(d)) < len(d) - 1)
    pole = np.arange(len(d)) + near_next
    apart = d[None, :] - d[pole][:, None]
    low, high = np.where(near_next, -gaps / 2, 0.0), np.where(near_next, 0.0, gaps)
    squares = z ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            below = (1 / (apart - middle[:, None])) @ squares < -1
            low, high = np.where(below, middle, low), np.where(below, high, middle)
        shift = (low + high) / 2
        # The distances of all poles from all roots; the vector that has exactly these roots gives orthogonal eigenvectors.
        distance = apart - shift[:, None]
        ratio = -distance / np.where(np.eye(len(d), dtype=bool), 1.0, d[None, :] - d[:, None])
        exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z)
        inner = exact / distance
    inner = np.where(np.isfinite(inner), inner, 0.0)
    inner /= np.maximum(np.linalg.norm(inner, axis=1, keepdims=True), np.finfo(float).tiny)
    values = values.copy()
    values[moved] = d[pole] + shift
    basis[:, moved] = basis[:, moved] @ inner.T
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


class Spectrum:
    """Number, mean and scatter (by its eigenvalues and eigenvectors) of the vectors added so far."""

    def __init__(self, size: int):
        self.n, self.mean, self.values, self.basis = 0, np.zeros(size), np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        off = vector - self.mean
        if self.n:
            self.values, self.basis = updated(self.values, self.basis, off, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + off / self.n

    def join(self, n: int, mean: np.ndarray, values: np.ndarray, basis: np.ndarray) -> None:
        for value, direction in zip(values, basis.T):
            if value > 0:
                self.values, self.basis = updated(self.values, self.basis, direction, value)
        off, total = mean - self.mean, self.n + n
        if self.n and n:
            self.values, self.basis = updated(self.values, self.basis, off, self.n / total * n)
        self.n, self.mean = total, self.mean + off * (n / total)

    def row(self, size: int, part: int) -> dict:
        return {"size": size, "part": part, "n": self.n, "mean": self.mean.tolist(), "values": self.values.tolist(), "basis": self.basis.ravel().tolist()}


def _arrow(schema: str, rows: list[dict]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<double>": pa.list_(pa.float64())}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in schema.split(", ")]))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list[int]]]]:
    """The vectors of each length, some at a time."""
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            vectors: dict[int, list[list[int]]] = {}
            for x in batch.column("x").slice(at, BATCH).to_pylist():
                vectors.setdefault(len(x), []).append(x)
            yield from vectors.items()


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, Spectrum] = {}
    for size, vectors in _groups(batches):
        spectrum = found.setdefault(size, Spectrum(size))
        for x in np.array(vectors, float):
            spectrum.add(x)
    yield _arrow(SPECTRUM, [s.row(size, 0) for size, s in found.items()])


def _joined(rows: pa.Table) -> pa.Table:
    """One spectrum for all of a group."""
    rows = rows.to_pylist()
    size = rows[0]["size"]
    whole = Spectrum(size)
    for r in rows:
        whole.join(r["n"], np.array(r["mean"]), np.array(r["values"]), np.array(r["basis"]).reshape(size, size))
    return pa.Table.from_batches([_arrow(SPECTRUM, [whole.row(size, rows[0]["part"])])])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of each dimension, as text."""
    for size, vectors in _groups(batches):
        total = np.array(vectors, object).sum(axis=0)
        yield _arrow("size int, k int, total string", [{"size": size, "k": k, "total": str(t)} for k, t in enumerate(total)])


@dataclass
class Whitener:
    """The first components of the vectors of one length: `n` vectors, their exact `sums`, `axes` (columns), and the variance along each."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def off_mean(self, vectors: list[list[int]]) -> np.ndarray:
        """`n` times the exact difference of each vector from the mean."""
        return np.array(vectors, object) * self.n - np.array(self.sums, object)

    def whiten(self, vectors: list[list[int]]) -> np.ndarray:
        return (self.off_mean(vectors).astype(float) / self.n) @ self.axes / np.sqrt(self.variances)


def _second_moments(distinct: DataFrame, models: dict[int, Whitener]) -> dict[int, np.ndarray]:
    """The mean products of all pairs of whitened dimensions, summed up by tasks; one matrix of each length is collected."""
    def products(batches):
        found: dict[int, np.ndarray] = {}
        for size, vectors in _groups(batches):
            y = models[size].whiten(vectors)
            found[size] = found.get(size, 0) + y.T @ y
        yield _arrow("size int, k int, row array<double>", [{"size": size, "k": k, "row": r.tolist()} for size, m in found.items() for k, r in enumerate(m)])

    rows = (distinct.mapInArrow(products, "size int, k int, row array<double>").select("size", "k", F.posexplode("row").alias("j", "product"))
            .groupBy("size", "k", "j").agg(F.sum("product").alias("product")).collect())
    found = {size: np.zeros((m.axes.shape[1],) * 2) for size, m in models.items()}
    for r in rows:
        found[r["size"]][r.k, r.j] = r["product"] / models[r["size"]].n
    return found


def fit_whiteners(distinct: DataFrame, components: int) -> dict[int, Whitener]:
    """The components of the vectors ``x`` (arrays of integers, each once) of each length, by falling variance; those without variance are left out."""
    tasks = min(1 + distinct.count() // TASK_ROWS, 4 * distinct.sparkSession.sparkContext.defaultParallelism)
    spectra = stored(distinct.repartition(tasks).mapInArrow(_spectra, SPECTRUM).withColumn("part", F.spark_partition_id().cast("long")), "spectra")
    while (spectra.groupBy("size").count().agg(F.max("count")).first()[0] or 0) > 1:
        spectra = stored(spectra.withColumn("part", F.floor(F.col("part") / JOINED)).groupBy("size", "part").applyInArrow(_joined, SPECTRUM), "spectra")
    sums = distinct.mapInArrow(_sums, "size int, k int, total string").groupBy("size", "k").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {(r["size"], r.k): int(r.total) for r in sums.collect()}
    models = {}
    for r in spectra.collect():
        size = r["size"]
        basis = np.linalg.qr(np.array(r.basis).reshape(size, size))[0]
        models[size] = Whitener(r.n, [totals[size, k] for k in range(size)], basis, np.ones(size), 0.0)
    for size, moments in _second_moments(distinct, models).items():
        model = models[size]
        values, turn = np.linalg.eigh((moments + moments.T) / 2)
        first = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > 1e-12 * values[-1]]
        models[size] = Whitener(model.n, model.sums, model.axes @ turn[:, first], values[first], float(np.trace(moments)))
    return models


def whiten_embeddings(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Whiten each ``embedding`` along its first components.

    `vectors` needs ``vec_id`` (integer) and ``embedding`` (array of numbers);
    other columns are ignored.  Entries are rounded down to `steps` parts of one.
    Rows without a vector, or with a null or non-finite entry in it, are left out.
    The covariance is that of the distinct rounded vectors, each counted once.
    Vectors of each length are whitened by themselves; a component without
    variance is left out, so equal vectors, or a single one, have none.

    Returns for each row and component, counted from 1: ``vec_id``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (the exact sum of
    squares of n times the vector less the sum of all; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``: how far the whitened vectors' covariance is from the
    identity, at most.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c * steps)).alias("x")))
    distinct = stored(rows.select("x").distinct(), "rounded-vectors")
    models = fit_whiteners(distinct, components)
    errors = {size: float(np.abs(m - np.eye(len(m))).max(initial=0.0)) for size, m in _second_moments(distinct, models).items()}

    def whitened(batches):
        for batch in batches:
            out = []
            for vec_id, x in zip(batch.column("vec_id").to_pylist(), batch.column("x").to_pylist()):
                model = models[len(x)]
                deviation = int((model.off_mean([x]) ** 2).sum())
                out += [{"vec_id": vec_id, "component": k + 1, "n": model.n, "deviation": deviation if deviation < 2 ** 63 else None, "whitened": float(y),
                         "explained": float(model.variances[k] / model.total_variance), "identity_error": errors[len(x)]}
                        for k, y in enumerate(model.whiten([x])[0])]
            yield _arrow(schema, out)

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(whitened, schema)
