"""A bitmap of fixed size over hashed ids, to pick rows without moving their texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmill.session import materialize

BITS = 26


def bitmap_place(id_column: str) -> Column:
    """The bit that stands for an id."""
    return F.pmod(F.xxhash64(id_column), F.lit(1 << BITS)).alias("place")


def id_bitmap(ids: DataFrame) -> np.ndarray:
    """Bitmap over the column id: 8 MB, gathered as at most 2^20 numbers."""
    placed = ids.select(bitmap_place("id"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    rows = placed.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(1 << (BITS - 6), np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words


def in_bitmap(words: np.ndarray, places: pa.Array) -> np.ndarray:
    """Which rows' ids may be in the bitmap; every id that is in it passes."""
    at = np.asarray(places)
    return (words[at >> 6] >> (at & 63)) & 1 == 1


def rows_of_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of docs (id, text) whose id is in ``ids``, without moving their texts.

    The bitmap picks the rows where they lie. Ids that it lets through by chance
    are found from the ids alone and written; as long as they are few, they go to
    every task, which leaves out their rows.
    """
    words = docs.sparkSession.sparkContext.broadcast(id_bitmap(ids))

    def listed(batches):
        for batch in batches:
            yield batch.select(range(batch.num_columns - 1)).filter(
                pa.array(in_bitmap(words.value, batch.column(batch.num_columns - 1))))

    passed = docs.select(F.col("id").cast("long"), bitmap_place("id")).mapInArrow(listed, "id long")
    wrong = materialize(passed.join(ids, "id", "left_anti").distinct(), "wrong-ids")
    rows = docs.select(F.col("id").cast("long"), "text", bitmap_place("id")).mapInArrow(listed, "id long, text string")
    return rows.where("id is not null").join(wrong, "id", "left_anti")
