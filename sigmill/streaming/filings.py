"""Continuous ingest of insider filings.

New files of trades are read as a stream under the fixed twelve-column schema.
Valid rows are appended to the trades table and rows without a symbol or filing
date to a quarantine table. Both sinks are Parquet file sinks whose commit log
and the source offsets live in the checkpoint folder, so a stopped job resumes
where it left off and a replayed batch is never written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.sources.ingest import conform, valid_trade
from sigmill.sources.schemas import TRADES


@dataclass
class FilingStreamPaths:
    source: str        # folder (or glob) the filing files arrive in
    table: str         # trades table the valid rows are appended to
    quarantine: str    # rows that fail validation
    checkpoint: str    # offsets and commit logs of both sinks
    base_path: str | None = None  # folder above ``source`` when it names files


def filing_stream(spark: SparkSession, source: str, files_per_batch: int = 1,
                  base_path: str | None = None) -> DataFrame:
    """Arriving filing files as a stream under the twelve-column schema."""
    reader = spark.readStream.schema(TRADES).option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    raw = reader.parquet(source)
    return conform(raw, TRADES)


def start_filing_ingest(spark: SparkSession, paths: FilingStreamPaths, available_now: bool = True,
                        files_per_batch: int = 1):
    """Start the two sink queries; returns them (already running)."""
    rows = filing_stream(spark, paths.source, files_per_batch, paths.base_path)
    ok = valid_trade(rows)

    def sink(df: DataFrame, path: str, name: str):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="10 seconds")
        return writer.start(path)

    return [sink(rows.where(ok), paths.table, "table"),
            sink(rows.where(~ok).withColumn("rejected_at", F.current_timestamp()),
                 paths.quarantine, "quarantine")]


def run_filing_ingest(spark: SparkSession, paths: FilingStreamPaths,
                      files_per_batch: int = 1) -> DataFrame:
    """Ingest every file available now, wait, and return the trades table."""
    for q in start_filing_ingest(spark, paths, True, files_per_batch):
        q.awaitTermination()
    return spark.read.schema(TRADES).parquet(paths.table)
