"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is one Gaussian over transformed statistics of a text (lengths, shares of kinds of
characters, repetition). Its covariance is shrunk towards the diagonal, which keeps it invertible for
few or alike documents. A score is the probability of the better class: the prior odds and the
difference of the two log densities, whose Mahalanobis distances come from Cholesky factors that are
computed once and sent with the model.

The model is fitted on at most ``max_rows`` labelled documents; only their statistics, a few numbers
each, reach the driver. Every text is scored whole. Null and empty texts have all-zero statistics and
are scored like any other. Repeated rows get equal scores. Without labels of both classes every score is
the share of the better class among the labels, or 0.5 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.labelled import held_out, training_texts
from skein.sources.lines import read_table

MAX_TRAINING_ROWS = 20_000
SHRINKAGE = 0.1
ACCEPTED_SCORE = 0.3

_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>=+~^_@/\\{}[]"))
_STOPS = np.isin(_BYTES, list(b".,;:"))
_SHOUTS = np.isin(_BYTES, list(b"!?"))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text: logarithms of sizes, square roots of shares."""
    content = (text or "").encode("utf-8", "surrogatepass")
    words = content.split()
    if not words:
        return [0.0] * 12
    counts = np.bincount(np.frombuffer(content, dtype=np.uint8), minlength=256)
    lines = [line for line in content.split(b"\n") if line.strip()]
    size, n = len(content), len(words)
    share = lambda kind, of: float(np.sqrt(counts[kind].sum() / of))
    return [
        float(np.log1p(n)),
        float(np.log1p(size / n)),
        float(np.log1p(n / len(lines))),
        share(_CAPITALS, size),
        share(_SMALL, size),
        share(_DIGITS, size),
        share(_SYMBOLS, n),
        share(_STOPS, n),
        share(_SHOUTS, n),
        float(np.sqrt(1 - len(set(lines)) / len(lines))),
        float(np.log(len(set(words)) + 1) / np.log(n + 1)),
        float(np.sqrt(1 - len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2))),
    ]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussians over standardised statistics, with their inverse Cholesky factors."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    offset: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the better class for each row of statistics."""
        z = (rows - self.centre) / self.scale
        distances = [
            np.square((z - mean) @ whitener.T).sum(axis=1)
            for mean, whitener in zip(self.means, self.whiteners)
        ]
        odds = self.offset + 0.5 * (distances[0] - distances[1])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(
    rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE
) -> QuadraticDiscriminant | float:
    """The discriminant, or a constant score when the labels lack a class."""
    if len(np.unique(labels)) < 2:
        return float(labels.mean()) if len(labels) else 0.5
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    z = (rows - centre) / scale
    means, whiteners, constants = [], [], []
    for label in (0, 1):
        members = z[labels == label]
        spread = np.cov(members, rowvar=False, bias=True)
        variances = np.diag(np.diag(spread)) + 0.01 * np.eye(len(spread))
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * variances)
        means.append(members.mean(axis=0))
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(len(members)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(
        centre, scale, np.array(means), np.array(whiteners), float(constants[1] - constants[0])
    )


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of_texts(text)


def trained(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS
) -> QuadraticDiscriminant | float:
    """Model fitted on labelled documents outside the held-out fifth."""
    sample = training_texts(docs, labels, label_col, max_rows)
    rows = sample.select(_statistics_column(F.col("text")).alias("x"), "label").collect()
    return fit(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))


def quality_score(text: Column, model: QuadraticDiscriminant | float) -> Column:
    """Score of every text, from 0 to 1."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [statistics(t.as_py()) for t in texts]
            yield pa.array(model.scores(np.array(rows).reshape(len(rows), -1)) if rows else [], pa.float64())

    return of_texts(text)


def accepted(
    docs: DataFrame, labels: DataFrame, least_score: float = ACCEPTED_SCORE
) -> DataFrame:
    """``docs`` without the documents that score below ``least_score``."""
    model = trained(docs, labels)
    return docs.filter(quality_score(F.col("text"), model) >= least_score)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = trained(docs, read_table(spark, root, "labels"))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))
