"""Preparing a text corpus for training, as a chain of written stages.

``run(spark, folder)`` reads the documents table of a folder and applies the
stages in order: documents without a sure language go, one document of each
group of near copies stays, documents that hold benchmark items go, the sources
are mixed to their weights, and the result is dealt into shards. Each stage is
written to shared storage and read again, so a lost executor costs no earlier
stage.

Extra columns are carried along, and an empty table gives an empty result. Rows
with a null or empty text are never near copies or leaks; the mix, which takes
words, leaves them out. Rows without a doc_id are never dropped by the three
filters, which go by it.
The ids to drop are written first: then their size is known when the join is
planned, and a short list is sent to the texts instead of shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.llm.decontaminate import find_leaks
from sigmill.llm.language import identify
from sigmill.llm.mixing import mix_sources, mixed_texts
from sigmill.llm.ngram_join import near_copy_components
from sigmill.llm.queries import MIX_WEIGHTS, shard_by_bytes
from sigmill.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is sure; one sure row keeps all rows of its id."""
    judged = identify(docs, declared=F.col("lang"), suffix=F.lit(None).cast("string"), host=F.col("source"))
    rejected = judged.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(materialize(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once."""
    groups = materialize(near_copy_components(docs), "near-copies")
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    repeated = materialize(repeated, "repeated")
    left = docs.join(copies, "doc_id", "left_anti")
    single = left.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.union(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    leaks = materialize(leaks, "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' texts as far, and as often, as their source's weight takes them."""
    _, pieces = mix_sources(docs, MIX_WEIGHTS)
    return mixed_texts(docs, pieces).withColumn("n_chars", F.char_length("text").cast("long"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row with its text, its shard and its place there; shards are near equal in bytes.

    Null texts count as empty, and rows that repeat get places of their own. A
    shard or slot column that the documents already have is replaced.
    """
    dealt = shard_by_bytes(docs, whole_rows=True)
    return dealt.select(*[F.col(f"record.`{c}`") for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
