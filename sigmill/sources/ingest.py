"""Ingest jobs: validate feed rows under the fixed schemas, add keys, write tables.

Each job returns the table it wrote (read back, so later jobs start from the
written files rather than from the lineage that produced them) together with
the rows it rejected or reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.functions.columns import month_key
from sigmill.operators.labels import number_ratings
from sigmill.operators.sequence import number_rows
from sigmill.sources.schemas import ESTIMATES, INCOME, RATINGS, TRADE_COLUMNS, TRADES


@dataclass
class IngestResult:
    table: DataFrame
    rejected: DataFrame | None = None
    report: DataFrame | None = None


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def valid_trade(df: DataFrame):
    return F.col("symbol").isNotNull() & F.col("filingDate").isNotNull()


def number_trades(trades: DataFrame) -> DataFrame:
    """Add ``row_id``: 1, 2, ... per symbol in ascending order of all twelve columns.

    Nulls sort first, false before true, text by code point, so the number
    does not depend on file layout; whole-row copies take consecutive numbers.
    Rows without a symbol or filing date are left out (see ``ingest_trades``).
    """
    valid = conform(trades, TRADES).where(valid_trade(trades))
    return number_rows(valid, ["symbol"], TRADE_COLUMNS, "row_id")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_trades(trades: DataFrame, path: str) -> IngestResult:
    """Write the numbered trades table; rows without symbol or filing date are rejected."""
    raw = conform(trades, TRADES)
    table = write_table(number_trades(raw), path)
    rejected = raw.where(~valid_trade(raw))
    return IngestResult(table=table, rejected=rejected,
                        report=rejected.agg(F.count(F.lit(1)).alias("rejected_rows")))


def ingest_ratings(ratings: DataFrame, path: str) -> IngestResult:
    """Write ratings with ``month`` and a per-symbol ``row_id``."""
    raw = conform(ratings, RATINGS)
    ok = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    table = write_table(number_ratings(raw.where(ok)), path)
    rejected = raw.where(~ok)
    return IngestResult(table=table, rejected=rejected,
                        report=rejected.agg(F.count(F.lit(1)).alias("rejected_rows")))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def ingest_estimates(estimates: DataFrame, path: str) -> IngestResult:
    """Write estimates with a ``month`` key; repeated (symbol, date) keys are reported."""
    raw = conform(estimates, ESTIMATES)
    table = write_table(raw.withColumn("month", month_key("date")), path)
    return IngestResult(table=table, report=repeated_keys(raw, ["symbol", "date"]))


def ingest_statements(statements: DataFrame, path: str) -> IngestResult:
    """Write statements with ``month`` and ``filing_month`` keys; amendments stay rows."""
    raw = conform(statements, INCOME)
    table = write_table(raw.withColumn("month", month_key("date"))
                        .withColumn("filing_month", month_key("fillingDate")), path)
    return IngestResult(table=table)


def price_table(prices: DataFrame, as_of) -> DataFrame:
    """Adjusted close per symbol and trading day before ``as_of``.

    Identical repeated rows are kept once; a repeated key whose rows disagree
    is kept as is and shows up in ``conflicting_prices``.
    """
    p = (prices.where(F.col("price_date") < F.lit(as_of).cast("date"))
         .select("symbol", "price_date", "adj_close"))
    return p.dropDuplicates(["symbol", "price_date", "adj_close"])


def conflicting_prices(prices: DataFrame, as_of) -> DataFrame:
    p = price_table(prices, as_of)
    return repeated_keys(p, ["symbol", "price_date"])


def ingest_prices(prices: DataFrame, as_of, path: str) -> IngestResult:
    table = write_table(price_table(prices, as_of), path)
    return IngestResult(table=table, report=conflicting_prices(prices, as_of))
