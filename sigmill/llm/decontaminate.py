"""Finding benchmark items in training documents, edited copies included.

1. Every item gives all its word n-grams as seeds. Edits break most n-grams of
   a copy, and any of them may be the one that is left, so none is passed over.
2. Passages of documents around seeds are joined to the items that share one.
3. A Smith-Waterman alignment of words scores each pair: a match gains, a
   changed, dropped or added word costs. Pairs that share too few words to
   reach the limit are not aligned.

Words are compared without case and without punctuation after them. Tasks
receive a bitmap of fixed size that tells which n-grams can be seeds; the seeds
themselves are joined, so the benchmark may be large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.llm.textbatch import few_rows, ngram_hashes, text_slices, word_hashes
from sigmill.session import materialize

FILTER_BITS = 22
MATCH, CHANGE, GAP = 2, -1, -1


def item_words(items: DataFrame, width: int) -> DataFrame:
    """(item, words, seeds) of items (item, text): hashes of its words in order, and of its distinct n-grams."""
    def listed(batches):
        for batch in batches:
            texts, seeds = [], []
            for _, offsets, data in text_slices(batch.column(1)):
                words, rows = word_hashes(offsets, data, letters=True)
                for a, b in zip(rows[:-1], rows[1:]):
                    texts.append(words[a:b].view(np.int64))
                    seeds.append(np.unique(ngram_hashes(words[a:b], width)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64()))],
                ["item", "words", "seeds"])

    return items.select("item", "text").mapInArrow(listed, "item long, words array<long>, seeds array<long>")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Which values the top bits of a seed can have; at most 2^22 numbers reach the driver."""
    found = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("top")).distinct().toPandas()
    can = np.zeros(1 << FILTER_BITS, bool)
    can[found["top"].to_numpy(np.int64)] = True
    return can


def _seed_hits(column: pa.Array, width: int, can: np.ndarray):
    """Yield (row, words of the row, positions of possible seeds, the seeds) of rows with any."""
    for first, offsets, data in text_slices(column):
        words, rows = word_hashes(offsets, data, letters=True)
        grams = ngram_hashes(words, width)
        at = np.flatnonzero(can[grams >> np.uint64(64 - FILTER_BITS)])
        row = np.searchsorted(rows, at, "right") - 1
        inside = at + width <= rows[row + 1] if len(at) else np.zeros(0, bool)
        at, row = at[inside], row[inside]
        for i in np.unique(row):
            own = at[row == i]
            yield first + int(i), words[rows[i]:rows[i + 1]], own - rows[i], grams[own]


def passages(docs: DataFrame, width: int, can: np.ndarray, reach: int) -> DataFrame:
    """(id, seeds, words) of runs of words within ``reach`` of a possible seed.

    Runs that overlap are one passage, so a document gives each word once.
    """
    def cut(batches):
        for batch in few_rows(batches):
            owners, seeds, texts = [], [], []
            for row, words, at, found in _seed_hits(batch.column(1), width, can):
                edges = np.flatnonzero(np.diff(at) > 2 * reach) + 1
                for places, own in zip(np.split(at, edges), np.split(found, edges)):
                    owners.append(row)
                    seeds.append(np.unique(own).view(np.int64))
                    texts.append(words[max(places[0] - reach, 0):places[-1] + width + reach].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(seeds, pa.list_(pa.int64())),
                 pa.array(texts, pa.list_(pa.int64()))], ["id", "seeds", "words"])

    return docs.select("id", "text").mapInArrow(cut, "id long, seeds array<long>, words array<long>")


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Best Smith-Waterman score of any stretch of ``item`` against any of ``passage``."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        here = np.maximum(row + GAP, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + np.where(passage == word, MATCH, CHANGE))
        row = np.maximum.accumulate(here + steps) - steps
        best = max(best, int(row.max()))
    return best


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 3, share: float = 0.5, enough: int = 25,
               id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Return (id, item, score) for each document that holds an item or an edited copy of one.

    score is the alignment's share of the item's own. A pair is reported from
    ``share`` on, or if the alignment is worth ``enough`` matching words of a
    long item. Items with fewer than ``width`` words, null and empty texts, and
    rows with a null id match nothing. Repeated rows give one result. Other
    columns are ignored.
    """
    docs = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = items.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).cast("long").alias("item"), F.col(text_column).alias("text"))
    told = materialize(item_words(items, width), "items")
    seeds = told.select("item", F.explode("seeds").alias("seed"))
    longest = told.agg(F.max(F.size("words"))).first()[0] or 0
    near = materialize(passages(docs, width, seed_filter(seeds), longest)
                       .withColumn("passage", F.xxhash64("id", "words")), "passages")
    pairs = (near.select("passage", F.explode("seeds").alias("seed")).join(seeds.select("seed", "item"), "seed")
             .select("passage", "item").distinct())
    whole = told.groupBy("item").agg(F.max("words").alias("item_words"))

    def points(item: np.ndarray, passage: np.ndarray) -> int:
        enough_shared = np.isin(item, passage).sum() >= min(share * len(item), enough)
        return alignment_score(item, passage) if enough_shared else 0

    def aligned(batches):
        for batch in batches:
            scores = [points(a, b) for a, b in zip(
                (x.values.to_numpy() for x in batch.column(2)), (x.values.to_numpy() for x in batch.column(3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.int64()),
                                              pa.array([len(x) for x in batch.column(2)], pa.int64())],
                                             ["id", "item", "points", "size"])

    rows = (pairs.join(whole, "item").join(near.drop("seeds"), "passage")
            .select("id", "item", "item_words", "words").mapInArrow(aligned, "id long, item long, points long, size long"))
    return (rows.where((F.col("points") >= share * MATCH * F.col("size")) | (F.col("points") >= enough * MATCH))
            .groupBy("id", "item").agg(F.max(F.col("points") / (MATCH * F.col("size"))).alias("score"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "score"))
