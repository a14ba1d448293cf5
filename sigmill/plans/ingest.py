"""Ingest jobs over a folder of feed tables: each writes its table under the
session's shared folder and returns the written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigmill.plans.context import DEFAULT_AS_OF
from sigmill.session import new_output_path
from sigmill.sources import ingest, readers


def ingest_insider_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades under the twelve-column schema with a per-symbol ``row_id``.

    Rows without a symbol or filing date go to a quarantine table beside it.
    """
    path = new_output_path(spark, "insider_trades")
    result = ingest.ingest_trades(readers.read_trades(spark, folder), path)
    result.rejected.write.mode("overwrite").parquet(path + "_rejected")
    return result.table


def ingest_analyst_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating snapshots with ``month`` and a per-symbol ``row_id``."""
    path = new_output_path(spark, "analyst_ratings")
    result = ingest.ingest_ratings(readers.read_ratings(spark, folder), path)
    result.rejected.write.mode("overwrite").parquet(path + "_rejected")
    return result.table


def ingest_analyst_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates with a ``month`` key; repeated keys are written as a report."""
    path = new_output_path(spark, "analyst_estimates")
    result = ingest.ingest_estimates(readers.read_estimates(spark, folder), path)
    result.report.write.mode("overwrite").parquet(path + "_repeated_keys")
    return result.table


def ingest_income_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements with ``month`` and ``filing_month`` keys."""
    path = new_output_path(spark, "income_statements")
    return ingest.ingest_statements(readers.read_statements(spark, folder), path).table


def ingest_daily_prices(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Adjusted close per symbol and trading day before ``as_of``."""
    path = new_output_path(spark, "daily_prices")
    result = ingest.ingest_prices(readers.read_table(spark, folder, "daily_prices"), as_of, path)
    result.report.write.mode("overwrite").parquet(path + "_conflicts")
    return result.table
