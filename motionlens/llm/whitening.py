"""Whitens vectors by an incremental eigendecomposition.

Every partition keeps the eigenvalues and axes of its own scatter matrix and
updates them with each vector, as a centred rank-one change: the new eigenvalues
solve the secular equation between the old ones, after directions that the
vector leaves alone are set aside (deflation).  Partitions are combined in a tree
by applying one spectrum's axes to another as rank-one changes.  The result is a
basis in which one more distributed pass finds the exact axes (Rayleigh-Ritz).
Tasks and the driver hold matrices of the vectors' dimension, never the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.frames import kept_once, unused

COMPONENTS = 8
# Spectra that one task combines.
FAN_IN = 16
_EPS = np.finfo(float).eps
_SPECTRUM = "part long, n long, mean array<double>, scatter array<double>, axes array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solves ``1 + sum(weights / (poles - root)) = 0`` for increasing poles
    and positive weights.  Returns ``poles[j] - root[i]`` at ``[i, j]``: root i
    lies between poles i and i + 1, and its distance from them is found
    directly, since the difference of two close numbers would be inexact.

    Each step replaces the terms on either side of a root by one pole of the
    same value and slope, and solves the quadratic equation that remains; a
    step that leaves the interval known to hold the root halves it instead.
    """
    gap = np.append(np.diff(poles), weights.sum())
    beyond = np.append(poles[1:], poles[-1] + gap[-1])
    at_middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    left = at_middle >= 0
    left[-1] = True  # nothing but the bound lies to the right of the last root
    from_origin = poles - np.where(left, poles, beyond)[:, None]
    step = np.where(left, gap, -gap) / 2
    low, high = np.where(left, 0, step), np.where(left, step, 0)
    high[-1] = gap[-1]
    below = np.tri(len(poles))
    for _ in range(60):
        away = from_origin - step[:, None]
        terms = weights / away
        slopes = terms / away
        value, before = 1 + terms.sum(axis=1), (slopes * below).sum(axis=1)
        found = np.abs(value) <= 8 * _EPS * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        after = slopes.sum(axis=1) - before
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        a, b = np.where(left, -step, -gap - step), np.where(left, gap - step, -step)
        q, s, c = before * a * a, after * b * b, value - before * a - after * b
        linear = q + s + np.where(left, c, -c) * gap
        root = np.sqrt(np.maximum(0, linear * linear + np.where(left, -4 * q, 4 * s) * c * gap))
        with np.errstate(invalid="ignore", divide="ignore"):
            new = np.where(left, 2 * q, -2 * s) * gap / (linear + root)
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        step = np.where(found, step, new)
    return from_origin - step[:, None]


def rank_one_update(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (increasing) and axes (columns) of a symmetric matrix after
    ``vector`` times its transpose is added."""
    parts = vector @ axes
    length = parts @ parts
    if not length > 0:
        return values, axes
    tolerance = 8 * _EPS * max(abs(values[-1]), length)
    close = np.diff(values) <= tolerance
    if close.any():  # axes of one eigenvalue turn freely: let a single one of them meet the vector
        axes, edges = axes.copy(), np.flatnonzero(np.concatenate([[True], ~close, [True]]))
        for a, b in zip(edges, edges[1:]):
            size = np.linalg.norm(parts[a:b])
            if b - a > 1 and size > 0:
                mirror = parts[a:b].copy()
                mirror[-1] += np.copysign(size, mirror[-1])
                axes[:, a:b] -= np.outer(axes[:, a:b] @ mirror, 2 / (mirror @ mirror) * mirror)
                parts[a:b] = 0
                parts[b - 1] = -np.copysign(size, mirror[-1])
    met = np.abs(parts) * np.sqrt(length) > tolerance
    if not met.any():
        return values, axes
    poles, old = values[met], parts[met]
    away = secular_roots(poles, old * old)
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    weights = np.prod(-away / between, axis=0)  # those for which the roots found are exact, so that the axes stay orthogonal
    turned = np.copysign(np.sqrt(np.abs(weights)), old)[:, None] / away.T
    turned /= np.linalg.norm(turned, axis=0)
    values, axes = values.copy(), axes.copy()
    values[met], axes[:, met] = poles - np.diag(away), axes[:, met] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


class Spectrum(NamedTuple):
    """Count and mean of some vectors, and the eigenvalues and axes of their
    scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def plus(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors."""
        n, apart = self.n + other.n, other.mean - self.mean
        values, axes = self.values, self.axes
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                values, axes = rank_one_update(values, axes, np.sqrt(value) * axis)
        values, axes = rank_one_update(values, axes, np.sqrt(self.n * other.n / n) * apart)
        return Spectrum(n, self.mean + apart * (other.n / n), values, axes)

    def with_vector(self, vector: np.ndarray) -> Spectrum:
        apart = vector - self.mean
        values, axes = rank_one_update(self.values, self.axes, np.sqrt(self.n / (self.n + 1)) * apart)
        return Spectrum(self.n + 1, self.mean + apart / (self.n + 1), values, axes)

    def row(self, part: int) -> dict:
        return {"part": part, "n": self.n, "mean": self.mean, "scatter": self.values, "axes": self.axes.ravel()}

    @classmethod
    def of_row(cls, row) -> Spectrum:
        mean = np.array(row.mean, float)
        return cls(int(row.n), mean, np.array(row.scatter, float), np.array(row.axes, float).reshape(len(mean), -1))


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    parts = [Spectrum.of_row(r) for r in rows.sort_values("part").itertuples()]
    whole = parts[0]
    for other in parts[1:]:
        whole = whole.plus(other)
    return pd.DataFrame([whole.row(int(rows["part"].min()) // FAN_IN)])


def spectrum(vectors: DataFrame, shift: np.ndarray) -> Spectrum:
    """The spectrum of a column ``vector`` of one length, less ``shift``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(len(shift))
        for batch in batches:
            for vector in _vectors(batch.column(0), len(shift)) - shift:
                own = own.with_vector(vector)
        if own.n:
            yield pa.RecordBatch.from_pylist([own.row(TaskContext.get().partitionId())])

    spectra = kept_once(vectors.select("vector").mapInArrow(run, _SPECTRUM), "spectra")
    while spectra.count() > 1:
        group = F.floor(F.col("part") / F.lit(FAN_IN))
        spectra = kept_once(spectra.groupBy(group.alias("group")).applyInPandas(_combined, _SPECTRUM), "spectra")
    return Spectrum.of_row(spectra.first())


def projected_scatter(vectors: DataFrame, shift: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The scatter matrix of the column ``vector``, less ``shift``, along the
    given axes, summed over all partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            along = (_vectors(batch.column(0), len(shift)) - shift) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(axes.shape[1] ** 2)
    for at, value in cells:
        out[at] = value
    return out.reshape(axes.shape[1], -1)


class Whitening(NamedTuple):
    """Count and sums of the fitted vectors, and the variances (decreasing)
    and axes (columns) of their covariance matrix."""

    n: int
    sums: list
    variances: np.ndarray
    axes: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def scaled(self, components: int) -> np.ndarray:
        """The first axes over the square roots of their variances, NaN for
        those along which nothing varies."""
        variances = self.variances[:components]
        varies = variances > len(self.sums) * _EPS * self.variances.sum()
        return self.axes[:, :components] / np.sqrt(np.where(varies, variances, np.nan))


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components and the length that most
    vectors have."""
    column = F.col(f"`{vector}`")
    finite = F.forall(column, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    whole = df.where(column.isNotNull() & (F.size(column) > 0) & finite)
    size = whole.agg(F.mode(F.size(column), True)).first()[0]
    return whole.where(F.size(column) == F.lit(size))


def fitted_whitening(vectors: DataFrame) -> Whitening | None:
    """Learns the whitening of all rows of a column ``vector``, which must
    have one length and finite components; None without rows.  The sums of
    whole numbers are exact."""
    places = vectors.select(F.posexplode("vector").alias("place", "value"))
    sums = places.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")).orderBy("place").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], [r["total"] for r in sums]
    shift = np.array([t / n for t in totals])
    basis = np.linalg.qr(spectrum(vectors, shift).axes)[0]
    values, turned = np.linalg.eigh(projected_scatter(vectors, shift, basis) / n)
    return Whitening(n, totals, np.maximum(values[::-1], 0), basis @ turned[:, ::-1])


def squared_deviation(vector: Column, fit: Whitening) -> Column:
    """``n`` squared times the squared distance from the mean, exact for whole
    numbers; NULL beyond the range of a long."""
    sums = F.lit(fit.sums)
    apart = F.zip_with(vector, sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fit.n)), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whitened(df: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """All rows with a usable vector, once per component, with the added
    columns component (from 1, by falling variance), ``whitened``: the vector's
    coordinate, of variance 1 over all rows, ``explained``: the component's
    share of all variance, ``identity_error``: the largest deviation of the
    whitened covariance from the identity, and ``deviation``.

    Rows whose vector is NULL, empty, of an unusual length or holds a NULL or
    non-finite component are left out; repeated rows each count.  Where nothing
    varies along a component, its coordinates are NULL.  Columns of ``df`` with
    the names of added ones are replaced.
    """
    whole_numbers = df.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    held = F.col(f"`{vector}`").cast("array<long>" if whole_numbers else "array<double>")
    kept, row = unused(df, "vector", "row")
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() not in added]
    rows = kept_once(usable_vectors(df, vector).select(F.struct(*others).alias(row), held.alias(kept)), "whitened_vectors")
    vectors = rows.select(F.col(kept).alias("vector"))
    fit = fitted_whitening(vectors)
    if fit is None:
        nothing = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.select(f"{row}.*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in nothing.split(", ")])
    mean, scaled = fit.mean, fit.scaled(components)
    varying = scaled[:, ~np.isnan(scaled[0])]
    error = float(np.abs(projected_scatter(vectors, mean, varying) / fit.n - np.eye(varying.shape[1])).max()) if varying.size else None
    total = fit.variances.sum()
    explained = [float(v / total) if total > 0 else None for v in fit.variances[:components]]

    @F.pandas_udf("array<double>")
    def coordinates(column: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(column.to_numpy()) - mean) @ scaled)) if len(column) else column

    deviation = squared_deviation(F.col(kept), fit) if whole_numbers else F.lit(None).cast("long")
    out = rows.select(row, deviation.alias("deviation"), F.posexplode(coordinates(kept)).alias("at", "along"))
    return out.select(
        f"{row}.*", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
        F.nanvl("along", F.lit(None).cast("double")).alias("whitened"), F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
