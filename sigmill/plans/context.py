"""Inputs shared by the jobs of one folder of tables, built lazily once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.operators.labels import insider_trade_labels, number_ratings
from sigmill.session import materialize
from sigmill.sources import readers
from sigmill.sources.ingest import conform, number_trades
from sigmill.sources.schemas import RATINGS

# The date the jobs treat as today: prices on or after it are never read.
DEFAULT_AS_OF = "2025-07-01"
# Percentage rise above which a later price move counts as Buy.
DEFAULT_LIMIT = 5.0


class MarketData:
    """The market tables of ``folder`` with their keys, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                 limit: float = DEFAULT_LIMIT, symbols: tuple[str, ...] | None = None):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.limit = limit
        # Restricting to symbols filters every table at its scan, so the jobs run
        # as if the tables held only these symbols.
        self.symbols = tuple(symbols) if symbols is not None else None

    def _only(self, df: DataFrame) -> DataFrame:
        return df if self.symbols is None else readers.select_symbols(df, self.symbols)

    @cached_property
    def raw_trades(self) -> DataFrame:
        return self._only(readers.read_trades(self.spark, self.folder))

    @property
    def version(self) -> frozenset:
        """Names, sizes and times of the market tables' files, to notice changed input."""
        tables = ("insider_trades", "analyst_ratings", "analyst_estimates", "income_statements", "daily_prices")
        # Listing a binary source without its content column opens no file.
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load([readers.table_path(self.folder, t) for t in tables]))
        return frozenset(map(tuple, files.select("path", "length", "modificationTime").collect()))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the shared checkpoint folder and read it from there.

        Used for tables that several branches of a job read: they are computed
        once, and a lost executor re-reads them instead of replaying lineage.
        """
        return materialize(df, "market")

    @cached_property
    def trades(self) -> DataFrame:
        """Valid trades with ``row_id``; numbering them writes them, once."""
        return number_trades(self.raw_trades)

    def at(self, as_of: str) -> MarketData:
        """The same tables as they are seen from another day; the trades are numbered once for both."""
        other = MarketData(self.spark, self.folder, as_of, self.limit, self.symbols)
        other.raw_trades, other.trades = self.raw_trades, self.trades
        return other

    @cached_property
    def insider_labels(self) -> DataFrame:
        """Buy / Hold label rows of priced trades, materialized once."""
        return self.materialize(
            insider_trade_labels(self.trades, self.prices, self.as_of, self.limit))

    @cached_property
    def prices(self) -> DataFrame:
        """Adjusted closes before ``as_of`` (the date bound reaches the scan)."""
        return self._only(readers.read_prices(self.spark, self.folder)
                          .where(F.col("price_date") < F.lit(self.as_of).cast("date")))

    @cached_property
    def raw_ratings(self) -> DataFrame:
        return self._only(readers.read_ratings(self.spark, self.folder))

    @cached_property
    def ratings(self) -> DataFrame:
        """Valid ratings with ``month`` and ``row_id``."""
        raw = conform(self.raw_ratings, RATINGS)
        return number_ratings(raw.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()))

    @cached_property
    def estimates(self) -> DataFrame:
        return self._only(readers.read_estimates(self.spark, self.folder))

    @cached_property
    def statements(self) -> DataFrame:
        return self._only(readers.read_statements(self.spark, self.folder))

    @cached_property
    def companies(self) -> DataFrame:
        return self._only(readers.read_companies(self.spark, self.folder))

    @cached_property
    def questions(self) -> DataFrame:
        return readers.read_questions(self.spark, self.folder)

    @cached_property
    def replies(self) -> DataFrame:
        return readers.read_replies(self.spark, self.folder)
