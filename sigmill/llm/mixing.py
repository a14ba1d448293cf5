"""Mixing sources to target weights by drawing fixed-length token blocks.

The words of each source are laid end to end and cut into blocks of a fixed
length (the last one is shorter). The mix is a row of slots, cut into output
shards. How many slots of a shard each source gets is a multinomial draw given
the sources' totals, so every source meets its target to the word. The slots of
a source walk through its blocks in a pseudorandom order, anew in every pass,
and slots and blocks are joined by (source, block).

Everything is computed from indices and a seed: reruns give the same mix, and
no source is sorted or held in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmill.llm.textbatch import mix
from sigmill.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each ``index`` under a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``.

    A four-round Feistel network over the next even power of two, applied again
    while it leaves the range.
    """
    half = (np.frexp(np.maximum(size - 1, 1).astype(np.float64))[1].astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] + np.uint64(turn << 50)) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, limit: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``limit`` times its size.

    What a full source leaves is shared again by weight among the others.
    """
    targets, left, rest = [0.0] * len(sizes), list(range(len(sizes))), float(total)
    while left:
        scale = rest / sum(weights[i] for i in left)
        full = [i for i in left if weights[i] * scale > limit * sizes[i]]
        if not full:
            for i in left:
                targets[i] = weights[i] * scale
            break
        for i in full:
            targets[i] = limit * sizes[i]
            rest -= targets[i]
        left = [i for i in left if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, limit: float = 2.0,
                block: int = 1024, shard_blocks: int = 4096, seed: int = 17, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """Return the documents with their source's target, and the pieces that make up the mix.

    documents: id, row_key, copy, size (words), source_size, target, source_no.
    pieces: shard, slot (both from 0), source_no, pass (from 0), id, row_key, copy,
    size, first_word (from 0), words. The pieces of one slot follow each other in
    the order of the source's words.

    ``weights`` repeat over the sources in code-point order, null last; together
    the sources get ``share`` times all words, each at most ``limit`` times its
    own. Null and blank texts hold no word: they stay in the first table and
    have no piece. Repeated rows are separate documents, told apart by copy (from
    1). The source list goes
    through the driver: each entry has a weight, so it is as short as the mix's
    recipe. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("row_key"),
                        F.col(source_column).alias("source"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    repeated = Window.partitionBy("source", "id", "row_key").orderBy("size")
    sized = materialize(sized.withColumn("bucket", F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(BUCKETS)))
                        .withColumn("copy", F.row_number().over(repeated)), "sized")

    found = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"]))
    sizes = [r["n"] for r in found]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), limit)
    recipe = spark.createDataFrame(
        [(r["source"], i, r["n"], targets[i]) for i, r in enumerate(found)],
        "source_name string, source_no int, source_size long, target double")
    named = (sized.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("source_name")))
             .select("id", "row_key", "copy", "size", "bucket", "source_no", "source_size", "target"))

    by_bucket = named.groupBy("source_no", "bucket").agg(F.sum("size").alias("in_bucket"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = by_bucket.select("source_no", "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("source_no", "bucket").orderBy("row_key", "id", "copy")
              .rowsBetween(Window.unboundedPreceding, -1))
    laid = (named.where("size > 0").withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(by_bucket, ["source_no", "bucket"])
            .withColumn("start", F.col("before") + F.col("inside")))
    cut = (laid.select("source_no", "id", "row_key", "copy", "size", "start",
                       F.explode(F.sequence(F.floor(F.col("start") / block),
                                            F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))
           .withColumn("piece_start", F.greatest("start", F.col("block") * block))
           .withColumn("piece_end", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)))

    pieces = (_slots(spark, sizes, targets, block, shard_blocks, seed).join(cut, ["source_no", "block"])
              .withColumn("words", F.least("piece_end", F.col("block") * block + F.col("slot_words")) - F.col("piece_start"))
              .where("words > 0")
              .select("shard", "slot", "source_no", "pass", "id", "row_key", "copy", "size",
                      (F.col("piece_start") - F.col("start")).alias("first_word"), "words"))
    return named.drop("bucket"), pieces


def _slots(spark, sizes: Sequence[int], targets: Sequence[float], block: int, shard_blocks: int, seed: int) -> DataFrame:
    """Every slot of the mix with the source block it takes and how many words of it."""
    size = np.array(sizes, np.int64)
    words = np.rint(targets).astype(np.int64)
    full = size // block
    per_pass = np.maximum(full + (size % block > 0), 1)
    passes, rest = words // np.maximum(size, 1), words % np.maximum(size, 1)
    counts = passes * per_pass + np.minimum(full, -(-rest // block)) + (rest > full * block)
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["id"].to_numpy()
            place = permuted(slot, np.full(len(slot), total), np.full(len(slot), seed, np.uint64))
            source = np.searchsorted(ends, place, "right")
            turn = place - (ends[source] - counts[source])
            nth, rank = turn // per_pass[source], turn % per_pass[source]
            key = mix((source * 1009 + nth + seed).astype(np.uint64))
            blocks = np.where(rank < full[source], permuted(np.minimum(rank, np.maximum(full[source] - 1, 0)),
                                                            np.maximum(full[source], 1), key), full[source])
            length = np.where(rank < full[source], block, size[source] % block)
            last = np.where(nth == passes[source], rest[source] - rank * block, block)
            yield pd.DataFrame({"shard": slot // shard_blocks, "slot": slot % shard_blocks, "source_no": source,
                                "pass": nth, "block": blocks, "slot_words": np.minimum(length, last)})

    return spark.range(total).mapInPandas(
        drawn, "shard long, slot long, source_no int, pass long, block long, slot_words long")


def mixed_texts(docs: DataFrame, pieces: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents' texts as the mix takes them, one row for each unbroken run of words.

    Rows have the columns of ``docs``, with the run as text; what a second pass
    takes again comes as further rows. A document taken whole keeps its text to
    the character; only the others' texts are cut, in Python. Rows that repeat in
    id and text are all taken as the first of them is.
    """
    from sigmill.llm.textruns import word_runs

    taken = pieces.where("copy = 1").groupBy(
        F.col("id").alias("_mix_id"), F.col("row_key").alias("_mix_key"), F.col("source_no"), F.col("pass")).agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_mix_spans"),
        (F.sum("words") == F.first("size")).alias("_mix_whole")).drop("source_no", "pass")
    keyed = docs.withColumn("_mix_text", F.xxhash64(id_column, text_column))
    runs = keyed.join(taken, F.col(id_column).eqNullSafe(F.col("_mix_id")) & (F.col("_mix_text") == F.col("_mix_key")))
    cut = word_runs(F.when(~F.col("_mix_whole"), F.col(text_column)), F.when(~F.col("_mix_whole"), F.col("_mix_spans")))
    runs = runs.withColumn("_mix_run", F.explode(F.when(F.col("_mix_whole"), F.array(text_column)).otherwise(cut)))
    return runs.select(*[F.col("_mix_run").alias(c) if c == text_column else F.col(c) for c in docs.columns])
