"""Readers for the market-data feeds.

Every reader applies a fixed schema, so no job depends on schema inference and
a code such as ``57`` or a ``cik`` with leading zeros always stays text.
Parquet tables are read lazily; filters and projections written later reach the
scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` under its fixed schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insider_trades")


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices reduced to the adjusted close the signal jobs use."""
    return read_table(spark, folder, "daily_prices").select("symbol", "price_date", "adj_close")


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "analyst_ratings")


def read_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "analyst_estimates")


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "income_statements")


def read_companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listed_companies")


def read_questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_questions")


def read_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_replies")


# Raw feed files as the upstream providers deliver them.

def read_insider_csv(spark: SparkSession, path: str) -> DataFrame:
    """``<SYMBOL>.csv`` insider files: a header line, quoted fields, empty as null."""
    return (spark.read.schema(schemas.TRADES)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def _read_json_array(spark: SparkSession, path: str, schema, glob: str) -> DataFrame:
    # One JSON array per file; a file is one split, the files are read in parallel.
    return (spark.read.schema(schema).option("multiLine", True)
            .option("pathGlobFilter", glob).option("dateFormat", "yyyy-MM-dd")
            .json(path))


def read_ratings_json(spark: SparkSession, path: str) -> DataFrame:
    """``<SYMBOL>_RCMD.json`` rating snapshots."""
    return _read_json_array(spark, path, schemas.RATINGS, "*_RCMD.json")


def read_estimates_json(spark: SparkSession, path: str) -> DataFrame:
    """``<SYMBOL>_EST.json`` consensus estimates."""
    return _read_json_array(spark, path, schemas.ESTIMATES, "*_EST.json")


def read_statements_json(spark: SparkSession, path: str) -> DataFrame:
    """``<SYMBOL>_INCOME_STATEMENT.json`` reported statements."""
    return (spark.read.schema(schemas.INCOME).option("multiLine", True)
            .option("pathGlobFilter", "*_INCOME_STATEMENT.json")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .json(path))


def select_symbols(df: DataFrame, symbols) -> DataFrame:
    """Keep rows whose symbol equals one of ``symbols`` exactly."""
    symbols = list(symbols)
    if not symbols:
        return df.where(F.lit(False))
    return df.where(F.col("symbol").isin(symbols))
