"""Whitening of vectors: rotated and scaled so that their parts are uncorrelated, with variance 1.

The covariance matrix is never formed, since squaring would lose half of the digits.
Each task reduces its centred vectors to a triangle by blockwise QR, the triangles
are reduced to one in the same way, and the singular values and vectors of that one
(:mod:`finledger.llm.bidiagonal`) give the variances and directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.bidiagonal import right_singular
from finledger.llm.storage import written
from finledger.llm.vector_sum import combined, vector_sum
from finledger.llm.vectors import finite, matrix


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` different vectors; directions (columns) in the order of falling variance."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    #: The largest entry, in size, of the whitened vectors' covariance minus the identity.
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(1, self.count)) @ self.directions / np.sqrt(self.variances)


def _reduced(rows: list[np.ndarray], width: int) -> np.ndarray:
    """The triangle of all rows, filled up with zeros to ``width`` rows."""
    triangle = np.linalg.qr(np.vstack([np.zeros((width, width)), *rows]), mode="r")
    return triangle[:width]


def _per_task(vectors: DataFrame, width: int, start: np.ndarray, add) -> DataFrame:
    """``start`` after ``add(total, rows)`` for every batch of vectors, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start
        for batch in batches:
            total = add(total, matrix(batch.column(0), width))
        yield pa.record_batch({"vector": pa.array([np.ascontiguousarray(total).tobytes()], pa.binary())})

    return vectors.mapInArrow(run, "vector binary")


def fit(rows: DataFrame, dimensions: int, vector_col: str = "embedding") -> Whitening:
    """The first ``dimensions`` whitening directions of the vectors in ``rows``.

    Each different vector counts once, so copies carry no weight of their own.
    Vectors that are NULL or have NULL, infinite or undefined entries are left out;
    shorter vectors are followed by zeros. Directions without variance can't be
    scaled to 1 and are left out, so that there may be fewer than ``dimensions``:
    none for an empty table or a single vector.
    """
    vector = F.col(vector_col).cast("array<double>")
    different = written(rows.where(finite(F.col(vector_col))).select(vector.alias("vector")).distinct(), "different-vectors")
    width = different.agg(F.max(F.size("vector"))).first()[0] or 0
    sums = vector_sum(_per_task(different, width, np.zeros(width + 1), lambda t, x: t + np.append(x.sum(0), len(x))), width + 1)
    count, sums = int(sums[-1]), sums[:-1]

    centre = sums / max(1, count)
    triangles = _per_task(different, width, np.zeros((width, width)), lambda t, x: _reduced([t, x - centre], width))
    triangle = combined(triangles, width * width, lambda parts: _reduced([p.reshape(width, width) for p in parts], width).ravel())
    squares, directions = right_singular(triangle.reshape(width, width))
    variances = squares / max(1, count)

    kept = slice(0, dimensions)
    found = Whitening(count, sums, variances[kept], directions[:, kept], float(variances.sum()), 0.0)
    size = len(found.variances)

    def moments(total: np.ndarray, x: np.ndarray) -> np.ndarray:
        white = np.hstack([found.apply(x), np.ones((len(x), 1))])
        return total + white.T @ white

    check = vector_sum(_per_task(different, width, np.zeros((size + 1, size + 1)), moments), (size + 1) ** 2)
    check = check.reshape(size + 1, size + 1) / max(1, count)
    covariance = check[:-1, :-1] - np.outer(check[-1, :-1], check[-1, :-1])
    error = float(np.abs(covariance - np.eye(size)).max(initial=0))
    return Whitening(count, sums, found.variances, found.directions, found.total_variance, error)


def whiten(rows: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> DataFrame:
    """``rows`` with ``whitened``, an entry per direction of ``fitted``.

    Rows whose vector can't be used (see :func:`fit`) are left out; entries beyond
    the length of the fitted vectors are ignored. Column ``whitened`` is replaced if
    it exists.
    """
    width = len(fitted.sums)

    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        white = fitted.apply(matrix(vectors, width))
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * white.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))

    vector = F.slice(F.col(vector_col).cast("array<double>"), 1, max(1, width))
    return rows.where(finite(F.col(vector_col))).withColumn("whitened", apply(vector))
