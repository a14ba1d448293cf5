"""Exact similarity join of documents on word shingles, by grouped prefixes.

Two documents link when their shingle sets share at least ``share`` percent of
their union. Linked sets must share a shingle among the first few of each (the
prefix) under any fixed order of shingles, so only documents that meet in a
prefix are compared.

1. Shingles common in the corpus are counted and put last in the order, so that
   license lines and quoted passages do not bring documents together. The order
   changes the work, never the result.
2. Documents with identical prefixes, size and set form one group; everything
   up to the last step works on groups, so exact copies cost one comparison.
3. Every group of a prefix shingle is compared with one group drawn for that
   shingle. This joins large clusters of near copies in linear work.
4. Prefix shingles whose groups are not yet all in one component are joined
   exactly: each group outside the shingle's main component with all the
   others. Pairs inside one component cannot change the result.

Pairs pass the size filter and two bitmap filters (the Hamming distance of two
parity bitmaps never exceeds the sets' symmetric difference; the first bitmap
is small, the second grows with the set) before whole sets are fetched to
verify them. Sets are held as 64-bit shingle hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmill.operators.components import connected_components
from sigmill.llm.idbitmap import bitmap_place, id_bitmap, in_bitmap
from sigmill.llm.textbatch import few_rows, mix, shingle_sets
from sigmill.session import discard, materialize

RUN = 1 << 21
BITMAP_WORDS = 8
BITS = [f"bits{i}" for i in range(BITMAP_WORDS)]
PROFILE = ("id long, n_shingles long, set_id long, prefix array<long>, parity array<long>, "
           + ", ".join(f"{b} long" for b in BITS))


def common_shingles(docs: DataFrame, width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the ``most`` most common shingles.

    Shingles are counted over all documents in runs of about two million;
    those found in fewer than three documents of a run are left out there. A run
    is sorted in place, and only what occurs three times is copied.
    """
    def counted(batches):
        run, size = np.empty(RUN, np.uint64), 0

        def found():
            held = run[:size]
            held.sort()
            thrice = held[2:] == held[:-2]
            often = np.zeros(size, bool)
            for shift in range(3):
                often[shift:shift + len(thrice)] |= thrice
            values, counts = np.unique(held[often], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])

        for batch in batches:
            for grams in shingle_sets(batch.column(0), width):
                while size + len(grams) > RUN:
                    run[size:] = grams[:RUN - size]
                    grams, size = grams[RUN - size:], RUN
                    yield found()
                    size = 0
                run[size:size + len(grams)] = grams
                size += len(grams)
        yield found()

    rows = (docs.select("text").mapInArrow(counted, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(most).toPandas())
    values = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], rows["n"].to_numpy(np.int64)[order]


def parity_bits(grams: np.ndarray, size: int) -> np.ndarray:
    """Bitmap of ``size`` bits, a power of two: how often each value of the low bits occurs, modulo 2."""
    counts = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def profiles(docs: DataFrame, width: int, share: int,
             common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Size, set hash, parity bitmap and prefix of every document's shingle set.

    Within a task the prefix is given once for each distinct set, on a row with an id.
    """
    values, counts = common

    def prefix(grams: np.ndarray) -> np.ndarray:
        size = len(grams) - (share * len(grams) + 99) // 100 + 1
        if not len(values):
            return grams[:size]
        at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
        often = np.where(values[at] == grams, counts[at], 0)
        return grams[np.argsort(often, kind="stable")[:size]]

    def profiled(batches):
        seen = set()
        for batch in few_rows(batches):
            sizes, sets, prefixes, wide, bits = [], [], [], [], []
            for grams, has_id in zip(shingle_sets(batch.column(1), width), batch.column(0).is_valid().to_pylist()):
                n = len(grams)
                key = int(mix(mix(grams).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]) if n else None
                sizes.append(n)
                sets.append(key)
                first = n > 0 and has_id and key not in seen
                prefixes.append(prefix(grams).view(np.int64) if first else None)
                wide.append(parity_bits(grams, max(64, 1 << (2 * n).bit_length())) if first else None)
                if first:
                    seen.add(key)
                bits.append(parity_bits(grams, 64 * BITMAP_WORDS))
            columns = np.array(bits, np.int64).reshape(len(sizes), BITMAP_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64())),
                 *(pa.array(columns[:, i]) for i in range(BITMAP_WORDS))],
                ["id", "n_shingles", "set_id", "prefix", "parity", *BITS])

    return docs.select("id", "text").mapInArrow(profiled, PROFILE)


def whole_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles) of documents (id, text) whose id passes a bitmap of ``ids``.

    The bitmap saves moving all texts to join them with the ids; what it lets
    through by chance is dropped when the sets are joined.
    """
    words = docs.sparkSession.sparkContext.broadcast(id_bitmap(ids))

    def listed(batches):
        for batch in few_rows(batches):
            wanted = pa.array(in_bitmap(words.value, batch.column(0)))
            sets = [g for g in shingle_sets(batch.column(1).filter(wanted), width) if len(g)]
            keys = [int(mix(mix(g).sum(keepdims=True) + np.uint64(len(g))).view(np.int64)[0]) for g in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([g.view(np.int64) for g in sets], pa.list_(pa.int64()))],
                ["set_id", "shingles"])

    return docs.select(bitmap_place("id"), "text").mapInArrow(listed, "set_id long, shingles array<long>")


def _may_link(share: int) -> Column:
    """No pair that links fails this: sizes and parity bitmaps are close enough."""
    distance = sum((F.bit_count(F.col(f"a.{b}").bitwiseXOR(F.col(f"b.{b}"))) for b in BITS), F.lit(0))
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    return ((100 * F.least("a.n_shingles", "b.n_shingles") >= share * F.greatest("a.n_shingles", "b.n_shingles"))
            & (distance * (100 + share) <= total * (100 - share)))


def _close(pairs: DataFrame, groups: DataFrame, share: int) -> DataFrame:
    """Pairs whose large bitmaps allow a link; the longer one, at most twice as long, is folded first."""
    xor = lambda p, q: p.bitwiseXOR(q)
    fold = lambda x, y: F.when(F.size(x) > F.size(y), F.zip_with(
        F.slice(x, 1, F.size(y)), F.slice(x, F.size(y) + 1, F.size(y)), xor)).otherwise(F.col(x))
    distance = F.aggregate(F.zip_with(fold("x", "y"), fold("y", "x"), xor), F.lit(0), lambda n, w: n + F.bit_count(w))
    side = lambda name, bits: groups.select(F.col("set_id").alias(name), F.col("parity").alias(bits),
                                            F.col("n_shingles").alias(f"n_{name}"))
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
            .where(distance * (100 + share) <= (F.col("n_a") + F.col("n_b")) * (100 - share)).select("a", "b"))


def _verified(pairs: DataFrame, groups: DataFrame, docs: DataFrame, width: int, share: int) -> DataFrame:
    """Those of the pairs (a, b) of set ids that link."""
    pairs = materialize(_close(pairs, groups, share), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    written = materialize(whole_sets(docs, groups.join(ends, "set_id", "left_semi"), width), "sets")
    sets = written.join(ends, "set_id", "left_semi").dropDuplicates(["set_id"])
    shared = F.size(F.array_intersect("x", "y"))
    links = materialize(
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * shared >= share * (F.size("x") + F.size("y") - shared)).select("a", "b"), "links")
    discard(pairs, written)
    return links


def near_copy_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = 5, share: int = 80, common: int = 200_000) -> DataFrame:
    """Return ``id_column``, n_shingles and component_id for every row of ``docs``.

    component_id is the smallest id reachable by links, the row's own included.
    Texts that are null or hold no word have an empty set and link with nothing.
    Rows with a null id link with nothing and have a null component. Repeated
    rows are copies like any other and all come back. Other columns are ignored.
    ``common`` bounds the table of common shingles that every task receives.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = materialize(profiles(docs, width, share, common_shingles(docs, width, common)), "profiles")
    linkable = rows.where("id is not null and set_id is not null")

    of_shingle = Window.partitionBy("shingle")
    met = materialize(
        linkable.select("set_id", F.explode("prefix").alias("shingle"))
        .withColumn("low", F.min("set_id").over(of_shingle)).withColumn("high", F.max("set_id").over(of_shingle))
        .where("low < high").select("shingle", "set_id").distinct(), "postings")
    groups = materialize(
        linkable.join(met.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
             F.first("parity", ignorenulls=True).alias("parity"), *[F.first(b).alias(b) for b in BITS]),
        "groups")

    drawn = met.groupBy("shingle").agg(F.max_by("set_id", F.xxhash64("set_id", "shingle")).alias("drawn"))
    drawn = (met.join(drawn, "shingle").where("set_id <> drawn")
             .select(F.least("set_id", "drawn").alias("a_id"), F.greatest("set_id", "drawn").alias("b_id")).distinct())
    small = groups.drop("id", "parity")
    pairs = (drawn.join(small.alias("a"), F.col("a_id") == F.col("a.set_id"))
             .join(small.alias("b"), F.col("b_id") == F.col("b.set_id"))
             .where(_may_link(share)).select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    links = _verified(pairs, groups, docs, width, share)
    parts = connected_components(links)

    mixed = _mixed_shingles(met, groups, parts)
    more = _verified(_open_pairs(mixed, share), groups, docs, width, share)
    discard(mixed, met, groups)
    parts = connected_components(links.union(more))

    named = (linkable.select("id", "set_id")
             .join(parts, F.col("set_id") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = named.select("set_id", "component").distinct().join(smallest, "component").drop("component")
    return (rows.join(of_set, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _mixed_shingles(met: DataFrame, groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Groups of the prefix shingles that lie in several components, with each shingle's main component."""
    placed = (met.select("shingle", "set_id")
              .join(parts, F.col("set_id") == F.col("node"), "left")
              .select("shingle", "set_id", F.coalesce("component", "set_id").alias("component")))
    main = (placed.groupBy("shingle", "component").agg(F.count("*").alias("n"))
            .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.count("*").alias("parts"))
            .where("parts > 1").drop("parts"))
    return materialize(placed.join(main, "shingle").join(groups.drop("id", "parity"), "set_id"), "mixed")


def _open_pairs(mixed: DataFrame, share: int) -> DataFrame:
    """Pairs of groups that share a prefix shingle, may link and lie in different components."""
    a, b = mixed.where("component <> main").alias("a"), mixed.alias("b")
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.component") != F.col("b.component"))
                   & ((F.col("b.component") == F.col("b.main")) | (F.col("a.set_id") < F.col("b.set_id")))
                   & _may_link(share))
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())
