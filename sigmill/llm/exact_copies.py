"""Exact copies of texts by an extendible-hash index in shared storage.

An index holds one entry for each distinct text, in buckets. A bucket covers the
keys (text hashes) that begin with the same bits. One that would hold more than
``capacity`` entries is split by the next bit, and the directory doubles where
that makes a bucket deeper than all others. Buckets are numbered like a binary
heap: 1 covers all keys, and ``b`` splits into ``2 b`` and ``2 b + 1``.

Each bucket is written by one task, which owns that range of keys: every text
moves once, to its owner. Texts whose keys collide are chained there, as entries
of one key that are told apart by comparing their bytes. Very frequent texts
are found first, from their keys alone, and counted where they lie, so a text
that fills a third of the table costs one row a task.

Adding documents rewrites only the buckets that they fall into. Files are never
changed: each addition writes new ones and a new directory that names them, so a
lost executor or a stopped job leaves the last version intact.

Everything here is DataFrame functions; no row passes through Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.llm.hotgroups import MOST_BROADCAST, join_groups
from sigmill.session import discard, materialize, new_output_path

KEY_BITS = 60
WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class CopyIndex:
    """A version of an index: its folder and how often documents were added."""

    folder: str
    version: int = 0

    def directory(self, spark: SparkSession) -> DataFrame:
        """(bucket, written): the live buckets and the version that wrote each."""
        if not self.version:
            return spark.range(1).select(F.lit(1).cast("long").alias("bucket"), F.lit(0).alias("written"))
        return spark.read.parquet(f"{self.folder}/directory-{self.version}")

    def entries(self, spark: SparkSession, buckets: DataFrame | None = None) -> DataFrame | None:
        """Entries of all live buckets, or of those listed; None where there are none."""
        live = self.directory(spark)
        if buckets is not None:
            live = live.join(buckets, "bucket", "left_semi")
        versions = [r["written"] for r in live.select("written").distinct().collect() if r["written"]]
        parts = [spark.read.parquet(f"{self.folder}/entries-{v}").join(
            F.broadcast(live.where(F.col("written") == v).select("bucket")), "bucket", "left_semi")
            for v in sorted(versions)]
        return reduce(DataFrame.unionByName, parts) if parts else None


def new_index(spark: SparkSession) -> CopyIndex:
    """An empty index in a new folder under the shared one."""
    return CopyIndex(new_output_path(spark, "copy-index"))


def bucket_at(depth: Column) -> Column:
    """Number of the bucket of ``depth`` that covers the row's key."""
    return F.call_function("shiftright", F.col("key") + F.lit(1 << KEY_BITS), F.lit(KEY_BITS) - depth)


def depth_of(bucket: Column) -> Column:
    return (F.length(F.bin(bucket)) - 1).cast("int")


def in_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add to rows with a key the number of the live bucket that covers it.

    The directory is opened to its deepest bucket's depth, as one row for each
    range of that depth: at most a few times the number of buckets.
    """
    deepest = directory.agg(F.max(depth_of(F.col("bucket")))).first()[0]
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(deepest) - depth_of(F.col("bucket")))
    opened = directory.select("bucket", F.explode(F.sequence(F.col("bucket") * size, (F.col("bucket") + 1) * size - 1)).alias("_range"))
    return (rows.withColumn("_range", bucket_at(F.lit(deepest)))
            .join(F.broadcast(opened), "_range").drop("_range"))


def split_overfull(entries: DataFrame, capacity: int, n: int) -> DataFrame:
    """Directory (bucket) under which no bucket of ``entries`` (key, bucket) is overfull.

    Entries are counted in narrow ranges of keys; each range goes to the widest
    bucket around it, no wider than the present one, that is within ``capacity``.
    A range that is still overfull stays whole: it holds colliding keys.
    """
    finest = entries.agg(F.max(depth_of(F.col("bucket")))).first()[0] or 0
    finest = min(max(finest, ceil(log2(max(n / capacity, 1)))) + 4, KEY_BITS)
    nodes = (entries.groupBy(bucket_at(F.lit(finest)).alias("range"), "bucket").agg(F.count("*").alias("n"))
             .withColumn("top", depth_of(F.col("bucket")))
             .select("range", "n", "top", F.explode(F.sequence("top", F.lit(finest))).alias("depth"))
             .withColumn("bucket", F.call_function("shiftright", F.col("range"), F.lit(finest) - F.col("depth"))))
    sizes = nodes.groupBy("bucket").agg(F.sum("n").alias("size"))
    fits = (F.col("size") <= capacity) | (F.col("depth") == finest)
    chosen = (nodes.join(sizes, "bucket").where(fits)
              .groupBy("range", "top").agg(F.min_by("bucket", "depth").alias("bucket")).select("top", "bucket").distinct())
    # Every split makes two buckets, also where one of them holds nothing yet.
    on_way = chosen.where(depth_of(F.col("bucket")) > F.col("top")).select(F.explode(F.transform(
        F.sequence(F.lit(0), depth_of(F.col("bucket")) - F.col("top") - 1),
        lambda up: F.call_function("shiftright", F.col("bucket"), up))).alias("bucket")).distinct()
    empty = on_way.select(F.col("bucket").bitwiseXOR(F.lit(1)).alias("bucket")).join(on_way, "bucket", "left_anti")
    return chosen.select("bucket").union(empty)


def normal_texts(docs: DataFrame, id_column: str, text_column: str, key_bits: int) -> DataFrame:
    """(id, text, key) of every row, runs of white space made one space."""
    text = F.regexp_replace(F.coalesce(F.col(text_column).cast("string"), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    kept_bits = ~((1 << (KEY_BITS - key_bits)) - 1)
    return rows.withColumn("key", F.shiftrightunsigned(F.xxhash64("text"), 64 - KEY_BITS).bitwiseAND(F.lit(kept_bits)))


def add_documents(index: CopyIndex, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  capacity: int = 50_000, key_bits: int = KEY_BITS) -> tuple[CopyIndex, DataFrame]:
    """Add ``docs`` to the index; return its new version and a verdict on every row.

    The verdict holds id, keep_id (id of the row that stays), group_size (rows
    with this text so far), kept and sha256 (of the normal text). Texts are equal
    when identical after every run of white space is made one space; a null text
    is empty. A text that the index already holds stays with its old row. Of new
    ones the row with the smallest id stays, of rows that repeat the id the
    first; a row without an id stays only if all copies lack one. An empty table
    gives no verdicts. Other columns are ignored. ``key_bits`` shortens the keys
    to try out collisions.
    """
    spark = docs.sparkSession
    texts = normal_texts(docs, id_column, text_column, key_bits)
    rows = materialize(texts.select("id", "key", F.sha2("text", 256).alias("sha256"),
                                    F.monotonically_increasing_id().alias("place")), "texts")
    if rows.isEmpty():
        return index, rows.select("id", F.col("id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                                  F.lit(False).alias("kept"), "sha256")
    directory = index.directory(spark)
    per_key = rows.groupBy("key").agg(F.count("*").alias("n"))
    keys = in_buckets(per_key, directory)
    touched = index.entries(spark, keys.select("bucket").distinct())
    all_keys = keys.select("key", "bucket")
    if touched is not None:
        all_keys = all_keys.unionByName(touched.select("key", F.col("bucket").cast("long"))).distinct()
    buckets = materialize(split_overfull(all_keys, capacity, all_keys.count()), "buckets")

    version = index.version + 1
    path = f"{index.folder}/entries-{version}"
    frequent = F.broadcast(per_key.where(F.col("n") > rows.count() / MOST_BROADCAST).select("key"))
    found = texts.select("key", "text", F.col("id").alias("first_id"), F.lit(1).alias("n_new"),
                         F.lit(0).alias("n_old"), F.lit(None).cast("long").alias("old_id"))
    held = None if touched is None else touched.select(
        "key", "text", F.lit(None).cast("long").alias("first_id"), F.lit(0).alias("n_new"),
        F.col("n_rows").alias("n_old"), F.col("first_id").alias("old_id"))
    for counted_first in (False, True):
        part = found if held is None else found.unionByName(held)
        part = in_buckets(part.join(frequent, "key", "left_semi" if counted_first else "left_anti"), buckets)
        # Dealt out by bucket first, rows need no other move to be grouped by text.
        part = part if counted_first else part.repartition("bucket")
        entries = part.groupBy("bucket", "key", "text").agg(
            F.sum("n_new").alias("n_new"), F.sum("n_old").alias("n_old"),
            F.min("first_id").alias("first_id"), F.min("old_id").alias("old_id"))
        entries = entries.select(
            "bucket", "key", "text", F.sha2("text", 256).alias("sha256"), "n_new",
            (F.col("n_new") + F.col("n_old")).alias("n_rows"), (F.col("n_old") > 0).alias("old"),
            F.when(F.col("n_old") > 0, F.col("old_id")).otherwise(F.col("first_id")).alias("first_id"))
        entries.write.mode("append").partitionBy("bucket").parquet(path)

    parents = buckets.select(F.explode(F.transform(F.sequence(F.lit(0), depth_of(F.col("bucket"))), lambda up: F.call_function(
        "shiftright", F.col("bucket"), up))).alias("bucket")).distinct()
    (directory.where("written > 0").join(parents, "bucket", "left_anti")
     .unionByName(buckets.select("bucket", F.lit(version).alias("written")))
     .write.parquet(f"{index.folder}/directory-{version}"))
    discard(buckets)

    written = spark.read.parquet(path).where("n_new > 0").select("sha256", "n_new", "n_rows", "old", "first_id")
    repeated = rows.groupBy(F.col("key").alias("_key"), F.col("id").alias("_id"), F.col("sha256").alias("_sha256")).agg(
        F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n")
    verdicts = join_groups(rows, written, "sha256", "n_new").join(
        repeated, (F.col("key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))
        & (F.col("sha256") == F.col("_sha256")), "left")
    first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("place") == F.coalesce("first_place", "place"))
    return CopyIndex(index.folder, version), verdicts.select(
        "id", F.col("first_id").alias("keep_id"), F.col("n_rows").alias("group_size"), (~F.col("old") & first).alias("kept"),
        "sha256")
