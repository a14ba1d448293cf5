"""Vectors of a table as Arrow batches of numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, largest: float,
                   carried: list[str] | None = None) -> tuple[DataFrame, int]:
    """Rows (id, carried columns as k0, k1, ..., vector) whose vector can be used, and its width.

    Left out are null and empty vectors, those with a component that is null, not
    finite or beyond ``largest``, and those of another width than most have (the
    smaller width on a tie). Without any such row the width is 0.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"),
                        *[F.col(c).alias(f"k{i}") for i, c in enumerate(carried or [])],
                        F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.where((F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= largest), F.lit(False))))
    widths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    most = widths.agg(F.max_by("width", F.struct("n", -F.col("width")))).first()[0] or 0
    return usable.where(F.size("vector") == most), most


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as one row for each list."""
    return np.asarray(column.flatten()).reshape(-1, width)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).reshape(-1)))


def summed(rows: DataFrame, partial, size: int, kind: str = "double") -> np.ndarray:
    """Sum over all rows of the ``size`` numbers that ``partial`` makes of a batch.

    Each task sums its batches; Spark sums the tasks. The driver gets ``size`` numbers.
    """
    dtype = np.float64 if kind == "double" else np.int64

    def tasks(batches):
        total = np.zeros(size, dtype)
        for batch in batches:
            total += partial(batch)
        yield pa.RecordBatch.from_arrays([lists(total[None, :])], ["sums"])

    found = (rows.mapInArrow(tasks, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
             .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    out = np.zeros(size, dtype)
    out[found["place"].to_numpy()] = found["value"].to_numpy()
    return out
