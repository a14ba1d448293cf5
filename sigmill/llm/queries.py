"""The jobs of this subpackage over a folder of tables, one function each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.llm.chat import format_chats, message_parts, read_loss_text, read_turns
from sigmill.llm.decontaminate import find_leaks
from sigmill.llm.exact_copies import add_documents, new_index
from sigmill.llm.language import identify
from sigmill.llm.mixing import mix_sources
from sigmill.llm.ngram_join import near_copy_components
from sigmill.llm.personal_data import find_personal_data
from sigmill.llm.quality_rules import judge
from sigmill.llm.sharding import in_virtual_slots, new_map, sharded, slot_sizes
from sigmill.llm.toxicity import learn, score_toxicity
from sigmill.llm.hotgroups import join_groups
from sigmill.llm.vector_codes import compress
from sigmill.llm.whitening import whiten


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the component of near copies it is in."""
    return near_copy_components(spark.read.parquet(f"{folder}/documents.parquet"))


MIX_WEIGHTS = (3.0, 1.0, 2.0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    docs, pieces = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), MIX_WEIGHTS)
    taken = pieces.groupBy("source_no", "id", "row_key", "copy").agg(F.sum("words").alias("taken"))
    keys = [F.col("d.id").eqNullSafe(F.col("t.id")), *[F.col(f"d.{k}") == F.col(f"t.{k}") for k in ("source_no", "row_key", "copy")]]
    return docs.alias("d").join(taken.alias("t"), keys, "left").select(
        F.col("d.id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


SHARDS = 40


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and its place there, shards near equal in bytes."""
    return shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet"))


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, whole_rows: bool = False) -> DataFrame:
    """Place documents into ``shards`` shards under a new slot map; ``whole_rows`` adds each row as ``record``."""
    placed = in_virtual_slots(docs, whole_rows=whole_rows)
    slot_bytes, slot_rows = slot_sizes(placed)
    out = sharded(placed, new_map(slot_bytes, shards), slot_rows)
    return out.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", *(["record"] if whole_rows else []))


def chat_digest(messages: DataFrame) -> DataFrame:
    """Format plain-text conversations and report what can be read back from the strings."""
    parts = messages.withColumn("parts", message_parts(F.col("text")))
    chats = format_chats(parts).withColumn("turns", read_turns(F.col("formatted")))
    chats = chats.withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language and whether it is sure enough to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify(docs, declared=F.col("lang"), suffix=F.lit(None).cast("string"), host=F.col("source"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from two thirds of the labels; the rest is for testing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = (spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
              .select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("toxic")))
    model = learn(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text"), labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, whole or edited, with the share of the item found."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts, a plain base check and the verdict of the weakly supervised rules."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the certain spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["certain"])
    number_of = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long")
    counts = [number_of(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with its text, up to white space."""
    _, verdicts = add_documents(new_index(spark), spark.read.parquet(f"{folder}/documents.parquet"))
    return verdicts.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's four-byte code and what the code loses, also summed over its label."""
    coded, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"), carried=["label"])
    of_label = coded.groupBy("k0").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return join_groups(coded, of_label, "k0", "n").select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the eight leading principal components, each with unit variance."""
    rows, model, error = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    shares = [] if model is None else (model.values / model.trace).tolist()
    explained = F.array(*[F.lit(x) for x in shares]).cast("array<double>")
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
