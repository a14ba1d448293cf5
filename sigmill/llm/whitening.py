"""Whitening embeddings on their leading principal components.

Components are whole numbers (``floor(1024 x) + 100000``), centred on the nearest
whole mean before they are multiplied, so sums over any number of rows up to
about a billion are exact and do not depend on how Spark cuts the table. Only
sums go through the driver: the covariance has one number for each pair of
dimensions, however many rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sigmill.llm.spectrum import leading_eigenpairs
from sigmill.llm.vectors import lists, matrix, summed, usable_vectors

LARGEST = 1e100
SCALE, OFFSET = 1024.0, 100_000.0


def whole(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.floor(SCALE * matrix(batch.column(batch.num_columns - 1), width)) + OFFSET


@dataclass(frozen=True)
class Whitener:
    """What the fit rows tell: their number, sums, and the scaled components."""

    n: int
    sums: np.ndarray
    centre: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float

    def centred(self, batch: pa.RecordBatch) -> np.ndarray:
        """Distance from the whole centre."""
        return whole(batch, len(self.sums)) - self.centre

    def whitened(self, batch: pa.RecordBatch) -> np.ndarray:
        mean = (self.sums - self.n * self.centre) / self.n
        return (self.centred(batch) - mean) @ self.vectors / np.sqrt(self.values)

    def deviations(self, batch: pa.RecordBatch) -> pa.Array:
        """Sum over dimensions of ``(n x - sum)^2``, exact; null where it doesn't fit a long."""
        off = self.n * self.centred(batch) - (self.sums - self.n * self.centre)
        fits = (off * off).sum(axis=1) < 2.0 ** 62
        exact = np.where(fits[:, None], off, 0).astype(np.int64)
        return pa.array((exact * exact).sum(axis=1), mask=~fits)


def fit(rows: DataFrame, width: int, components: int) -> Whitener | None:
    """Fit on all rows of ``usable_vectors``; None where there are none."""
    first = summed(rows, lambda b: np.append(whole(b, width).sum(axis=0), b.num_rows), width + 1) if width else [0]
    n = int(first[-1])
    if not n:
        return None
    sums = first[:-1]
    centre = np.rint(sums / n)

    def products(batch):
        x = whole(batch, width) - centre
        return (x.T @ x).reshape(-1)

    rest = (sums - n * centre) / n
    covariance = summed(rows, products, width * width).reshape(width, width) / n - np.outer(rest, rest)
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    return Whitener(n, sums, centre, vectors, values, float(np.trace(covariance)))


def identity_error(rows: DataFrame, model: Whitener) -> float:
    """Largest entry of the whitened rows' covariance minus the identity, measured on the rows."""
    k = len(model.values)

    def products(batch):
        w = model.whitened(batch)
        return np.concatenate([(w.T @ w).reshape(-1), w.sum(axis=0)])

    sums = summed(rows, products, k * k + k) / model.n
    means = sums[k * k:]
    return float(np.abs(sums[:k * k].reshape(k, k) - np.outer(means, means) - np.eye(k)).max(initial=0.0))


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = 8) -> tuple[DataFrame, Whitener | None, float]:
    """Return (id, deviation, whitened) for every usable row, the fit, and its identity error.

    ``whitened`` has one value for each of the leading ``components``, fewer where
    the vectors span fewer dimensions: a component without variance can't be
    whitened. Rows whose vector is null or holds a null, infinite or missing
    number are left out, as are vectors of another width than most; see
    ``usable_vectors``. Rows that repeat count each time. A null id is kept. An
    empty table gives no rows. Other columns are ignored.
    """
    rows, width = usable_vectors(table, id_column, vector_column, LARGEST)
    schema = "id long, deviation long, whitened array<double>"
    model = fit(rows, width, components)
    if model is None:
        return rows.selectExpr("id", "0L AS deviation", "vector AS whitened").where("false"), None, 0.0

    def mapped(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), model.deviations(batch), lists(model.whitened(batch))], ["id", "deviation", "whitened"])

    return rows.mapInArrow(mapped, schema), model, identity_error(rows, model)
