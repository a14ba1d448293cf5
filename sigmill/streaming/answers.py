"""Answering questions as replies stream in.

Raw replies are read as a stream and joined to the table of questions; each
reply to an accepted question is cut into its sections and appended to the
answers table. The stream-static join keeps no state, so replies arriving days
late or retried are answered like any other. The file sink's commit log and
the source offsets in the checkpoint folder make a restart resume without
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigmill.plans.answers import answered_sections
from sigmill.sources.schemas import REPLIES


def start_answer_stream(spark: SparkSession, replies_source: str, questions: DataFrame,
                        table: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int = 1, base_path: str | None = None):
    reader = spark.readStream.schema(REPLIES).option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    replies = reader.parquet(replies_source)
    answers = answered_sections(questions, replies)
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(table)


def run_answer_stream(spark: SparkSession, replies_source: str, questions: DataFrame,
                      table: str, checkpoint: str, files_per_batch: int = 1,
                      base_path: str | None = None) -> DataFrame:
    """Answer every reply available now, wait, and return the answers table."""
    start_answer_stream(spark, replies_source, questions, table, checkpoint, True,
                        files_per_batch, base_path).awaitTermination()
    return spark.read.parquet(table)
