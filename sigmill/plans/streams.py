"""Streaming jobs over a folder of tables: each treats its feed table as the
files that have arrived so far and runs the stream until it is drained.

Tables and progress go to ``output``. A job started again with the same folder
resumes where it stopped; without one it starts afresh in a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigmill.plans.context import MarketData
from sigmill.session import new_output_path
from sigmill.sources import readers
from sigmill.streaming.answers import run_answer_stream
from sigmill.streaming.filings import FilingStreamPaths, run_filing_ingest
from sigmill.streaming.prices import run_price_stream


def _arrived_files(folder: str, name: str) -> str:
    """A glob naming one table file: a stream source must be a folder or a glob."""
    path = readers.table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_insider_filings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append every arrived filing row once to a trades table; invalid rows quarantined."""
    base = output or new_output_path(spark, "filing_stream")
    paths = FilingStreamPaths(source=_arrived_files(folder, "insider_trades"),
                              table=f"{base}/trades", quarantine=f"{base}/quarantine",
                              checkpoint=f"{base}/_checkpoints", base_path=folder)
    return run_filing_ingest(spark, paths)


def stream_chat_answers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Answer sections of every streamed reply to an accepted question."""
    base = output or new_output_path(spark, "answer_stream")
    return run_answer_stream(spark, _arrived_files(folder, "chat_replies"),
                             readers.read_questions(spark, folder), f"{base}/answers",
                             f"{base}/_checkpoint", base_path=folder).select(
        "request_id", "replied_at", "prompt", "section_no", "section")


def stream_price_updates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Labels of all sources after every arrived price has been taken in."""
    return run_price_stream(MarketData(spark, folder), _arrived_files(folder, "daily_prices"),
                            output or new_output_path(spark, "price_stream"), base_path=folder).labels()
