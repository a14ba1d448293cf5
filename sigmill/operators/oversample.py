"""Synthetic minority oversampling (SMOTE) per symbol.

Each symbol's minority class is grown until it matches the majority: synthetic
row ``j`` starts from minority row ``a`` (rows taken in turn) and moves a
fraction ``u`` of the way toward one of ``a``'s nearest minority neighbours
``b``: ``a + u (b - a)``. The draws of ``b`` and ``u`` come from a hash of the
symbol, ``j`` and the seed, so they do not depend on partitioning. Synthetic
rows are generated from the minority rows themselves (row ``a`` makes its own
share), never from one row per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmill.operators.neighbours import minority_rows, nearest_neighbours


def _unit(seed: int, *cols):
    """A fraction in [0, 1) from a 64-bit hash of the columns and the seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))


def smote(rows: DataFrame, label: str = "trend", k: int = 5, seed: int = 42) -> DataFrame:
    """Original rows (``synthetic`` false) plus synthetic minority rows (true).

    ``rows`` has ``symbol``, ``row_id``, ``label`` and ``features`` (no nulls).
    Symbols whose minority class has fewer than 2 rows are left as they are.
    """
    minor = minority_rows(rows, label)
    counts = rows.groupBy("symbol", label).agg(F.count(F.lit(1)).alias("_c"))
    need = (counts.groupBy("symbol")
            .agg(F.max("_c").alias("_major"), F.min("_c").alias("_minor_n"))
            .where(F.col("_minor_n") >= 2)
            .select("symbol", (F.col("_major") - F.col("_minor_n")).alias("_need"),
                    "_minor_n"))
    minor = minor.join(need, "symbol")
    order = Window.partitionBy("symbol").orderBy("row_id")
    minor = minor.withColumn("_r", F.row_number().over(order) - 1)
    # Row r makes synthetic rows j = r, r + n, r + 2n, ... below the need.
    made = (minor.where(F.col("_r") < F.col("_need"))
            .withColumn("_copies", F.floor((F.col("_need") - F.col("_r") - 1)
                                           / F.col("_minor_n")) + 1)
            .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn("_j", F.col("_r") + F.col("_i") * F.col("_minor_n")))
    nbrs = nearest_neighbours(minor.select("symbol", "row_id", "features"), ["symbol"], k)
    n_nbrs = nbrs.groupBy("symbol", "row_id").agg(F.count(F.lit(1)).alias("_k"))
    made = made.join(n_nbrs, ["symbol", "row_id"])
    made = made.withColumn(
        "neighbour_rank", (F.floor(_unit(seed, F.col("symbol"), F.col("_j"), F.lit("b"))
                                   * F.col("_k")) + 1).cast("int"))
    nb = nbrs.join(minor.select("symbol", F.col("row_id").alias("neighbour_row_id"),
                                F.col("features").alias("_b")), ["symbol", "neighbour_row_id"])
    made = made.join(nb.select("symbol", "row_id", "neighbour_rank", "_b"),
                     ["symbol", "row_id", "neighbour_rank"])
    u = _unit(seed, F.col("symbol"), F.col("_j"), F.lit("u"))
    synthetic = made.select(
        "symbol", F.lit(True).alias("synthetic"), label,
        F.zip_with("features", "_b", lambda a, b: a + u * (b - a)).alias("features"))
    original = rows.select("symbol", F.lit(False).alias("synthetic"), label, "features")
    return original.unionByName(synthetic)
