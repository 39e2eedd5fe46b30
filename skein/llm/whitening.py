"""Whitening of embeddings with an incremental eigendecomposition.

Entries are put on a grid of whole numbers first, so sums are exact and equal vectors are found by
equality. The fit covers every distinct vector once:

1. Every partition keeps the eigenvalues and eigenvectors of the scatter of its vectors so far. The
   next vector, centred on their mean, is a rank-one change: its new eigenvalues are the roots of the
   secular equation, after directions that the change does not touch have been set aside (deflation).
2. Two spectra are combined by the same updates, one for each eigenvector of the second and one for
   the distance between the means, until one spectrum is left.
3. One more pass over the vectors projects them on that basis and solves the small projected problem
   exactly (Rayleigh-Ritz). So rounding in the first two steps does not reach the result.

A row is left out if its vector is null or empty, holds null, NaN or infinite entries, or has another
length than most vectors. Directions without any variance have no component, so a table whose vectors
are all equal gives no rows. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.lines import read_table
from skein.sources.sinks import cut_lineage

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16
MERGED_AT_ONCE = 16
_EPS = np.finfo(float).eps


@dataclass
class Spectrum:
    """Scatter matrix of ``n`` centred vectors as rising eigenvalues and eigenvectors (columns)."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray, count: int = 1) -> None:
        """Take in ``count`` equal vectors."""
        away = vector - self.mean
        total = self.n + count
        self.rank_one(away, self.n * count / total)
        self.mean = self.mean + away * (count / total)
        self.n = total

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors that ``other`` stands for."""
        for value, vector in zip(other.values, other.vectors.T):
            self.rank_one(vector, value)
        self.add(other.mean, other.n)

    def rank_one(self, vector: np.ndarray, weight: float) -> None:
        """Eigendecomposition of the scatter plus ``weight`` times the outer square of ``vector``."""
        along = self.vectors.T @ vector
        size = max(float(self.values[-1]), weight * float(along @ along))
        if weight <= 0 or size == 0:
            return
        self._gather_equal_values(along, 8 * _EPS * size)
        touched = np.flatnonzero(weight * np.abs(along) * np.linalg.norm(along) > 8 * _EPS * size)
        if not len(touched):
            return
        values, turn = _secular(self.values[touched], along[touched], weight)
        self.values[touched] = values
        self.vectors[:, touched] = self.vectors[:, touched] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _gather_equal_values(self, along: np.ndarray, tolerance: float) -> None:
        """Turn eigenvectors with equal values so that the update touches only one of them."""
        edges = np.flatnonzero(np.diff(self.values) > tolerance) + 1
        if len(edges) == len(self.values) - 1:
            return
        for first, end in zip([0, *edges], [*edges, len(self.values)]):
            part = along[first:end]
            length = np.linalg.norm(part)
            if end - first == 1 or length == 0:
                continue
            mirror = part.copy()
            mirror[0] += np.copysign(length, part[0])
            turned = -np.copysign(length, part[0])
            mirror /= np.linalg.norm(mirror)
            block = self.vectors[:, first:end]
            block -= 2 * np.outer(block @ mirror, mirror)
            along[first:end] = 0
            along[first] = turned


def _secular(poles: np.ndarray, along: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + weight * outer(along, along)``.

    ``poles`` rise strictly. Each root of ``1 + weight * sum(along^2 / (poles - root))`` lies between two
    poles and is found as a distance from the nearer one, by bisection with interpolation.
    """
    n = len(poles)
    squares = weight * along**2
    upper = np.append(poles[1:], poles[-1] + squares.sum())
    gaps = upper - poles
    from_lower = poles[:, None] - poles[None, :]
    middle = 1 + (squares[:, None] / (from_lower - gaps / 2)).sum(axis=0)
    near_upper = (middle < 0) & (np.arange(n) < n - 1)
    origin = np.where(near_upper, upper, poles)
    away = poles[:, None] - origin[None, :]
    low = np.where(near_upper, -gaps / 2, np.where(middle < 0, gaps / 2, 0.0))
    high = np.where(near_upper, 0.0, np.where(middle < 0, gaps, gaps / 2))
    root = (low + high) / 2
    below = np.tri(n, dtype=bool).T  # poles at or below the root's interval, by column
    for _ in range(60):
        distance = away - root
        parts = squares[:, None] / distance
        value = 1 + parts.sum(axis=0)
        slopes = parts / distance
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # Model: a constant and one pole on either side, with the same value and slopes.
        left, right = poles - origin - root, upper - origin - root
        slope_left = np.where(below, slopes, 0).sum(axis=0)
        slope_right = slopes.sum(axis=0) - slope_left
        constant = value - left * slope_left - right * slope_right
        b = value * left * right
        a = (left + right) * value - left * right * (slope_left + slope_right)
        spread = np.sqrt(np.maximum(a * a - 4 * b * constant, 0))
        with np.errstate(all="ignore"):
            step = np.where(a > 0, 2 * b / (a + spread), (a - spread) / (2 * constant))
        guess = root + step
        inside = (guess >= low) & (guess <= high) & (guess != 0)
        moved = np.where(inside, guess, (low + high) / 2)
        done = np.abs(moved - root) <= 1e-9 * np.abs(moved)
        root = moved
        if done.all():
            break
    distance = away - root
    distance[distance == 0] = np.finfo(float).tiny
    # The update whose exact roots these are: its eigenvectors are orthogonal to rounding.
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1.0)
    ratio = distance / between
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1)))
    turn = np.copysign(exact, along)[:, None] / distance
    return origin + root, turn / np.linalg.norm(turn, axis=0)


def on_grid(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable rows as ``(<id>, x)``: entries as whole numbers of 1/64, moved up by a million."""
    entry = F.col(vector_col)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return df.filter(entry.isNotNull() & (F.size(entry) > 0) & finite).select(
        F.col(id_col), F.transform(entry, lambda c: F.floor(c.cast("double") * GRID) + OFFSET).alias("x")
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _summed(parts: DataFrame) -> np.ndarray:
    """Sum of the arrays ``part`` of all rows, entry by entry."""
    entries = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total"))
    return np.array([r["total"] for r in entries.orderBy("pos").collect()])


def _moments(fit: DataFrame, shift: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and summed outer squares of the vectors less ``shift``, projected on ``basis``."""
    size = basis.shape[1]

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            projected = (_matrix(batch["x"]) - shift) @ basis
            total[0] += projected.sum(axis=0)
            total[1:] += projected.T @ projected
        yield pd.DataFrame({"part": [total.ravel()]})

    total = _summed(fit.mapInPandas(of_partition, "part array<double>")).reshape(size + 1, size)
    return total[0], total[1:]


_SPECTRUM = "id long, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def _row(spectrum: Spectrum, number: int) -> pd.DataFrame:
    fields = [number, spectrum.n, spectrum.mean, spectrum.values, spectrum.vectors.ravel()]
    return pd.DataFrame([fields], columns=["id", "n", "mean", "eigenvalues", "eigenvectors"])


def _spectrum(row) -> Spectrum:
    size = len(row.mean)
    vectors = np.array(row.eigenvectors).reshape(size, size)
    return Spectrum(int(row.n), np.array(row.mean), np.array(row.eigenvalues), vectors)


def incremental_spectrum(fit: DataFrame, centre: np.ndarray) -> Spectrum:
    """Spectrum of the scatter of all vectors ``x``, each less ``centre``."""

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spectrum = Spectrum.empty(len(centre))
        for batch in batches:
            for vector in _matrix(batch["x"]) - centre:
                spectrum.add(vector)
        if spectrum.n:
            yield _row(spectrum, 0)

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(_spectrum, group.itertuples())
        for other in others:
            first.merge(other)
        return _row(first, 0)

    spectra = cut_lineage(fit.mapInPandas(of_partition, _SPECTRUM))
    while (count := spectra.count()) > 1:
        groups = -(-count // MERGED_AT_ONCE)
        dealt = spectra.withColumn("id", F.monotonically_increasing_id() % groups)
        spectra = cut_lineage(cut_lineage(dealt).groupBy("id").applyInPandas(merged, _SPECTRUM))
    return _spectrum(spectra.first())


def whitened(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per usable row of ``df`` and component.

    Columns: the id, ``component`` from 1 by falling variance, ``n`` distinct vectors, ``deviation`` (sum over
    dimensions of ``(n x - sum of x)^2``, null where it does not fit a long), ``whitened``, ``explained`` (share
    of the variance) and ``identity_error`` (how far the whitened covariance is from the identity).
    """
    schema = (
        f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    rows = cut_lineage(on_grid(df, id_col, vector_col))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return df.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("x") == lengths["length"])
    fit = cut_lineage(rows.select("x").distinct())
    n = fit.count()
    sums = _summed(fit.select(F.col("x").alias("part")))
    mean = np.array([int(s) / n for s in sums])

    basis = np.linalg.qr(incremental_spectrum(fit, mean).vectors)[0]
    first, second = _moments(fit, mean, basis)
    ritz_values, ritz_vectors = np.linalg.eigh(second / n - np.outer(first, first) / n**2)
    trace = ritz_values.sum()
    order = [i for i in np.argsort(-ritz_values) if ritz_values[i] > 1e-12 * trace][:components]
    if not order:
        return df.sparkSession.createDataFrame([], schema)
    variances = ritz_values[order]
    project = (basis @ ritz_vectors[:, order]) / np.sqrt(variances)
    first, second = _moments(fit, mean, project)
    covariance = second / n - np.outer(first, first) / n**2
    identity_error = float(np.abs(covariance - np.eye(len(order))).max())
    explained = variances / trace

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            away = n * x.astype(object) - sums.astype(object)
            deviation = [d if d < 2**63 else None for d in (away * away).sum(axis=1)]
            size = len(order)
            yield pd.DataFrame(
                {
                    id_col: np.repeat(batch[id_col].to_numpy(), size),
                    "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                    "n": n,
                    "deviation": pd.array(np.repeat(np.array(deviation, dtype=object), size), dtype="Int64"),
                    "whitened": ((x - mean) @ project).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": identity_error,
                }
            )

    return rows.mapInPandas(apply, schema)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of every usable row of ``embeddings``."""
    return whitened(read_table(spark, root, "embeddings"))
