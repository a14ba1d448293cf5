"""Labels kept up to date while daily prices arrive.

Each batch of prices is added to the price table, and the labels of the symbols
it touches are computed again from all their prices so far, so neither order nor
grouping of the arrivals matters.

A batch writes its prices and labels into folders of its own and then one line in
the log that names them. Readers see only what the log names. A batch that stops
half way leaves folders nobody reads, and is done again after the restart; if it
had reached the log, its second line says the same as the first. Nothing is ever
overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.plans.context import MarketData
from sigmill.plans.labels import all_source_labels_table
from sigmill.session import discard, materialize
from sigmill.sources.ingest import price_table
from sigmill.sources.schemas import PRICES

LOG = "batch long, attempt string"
TABLES = {
    "prices": "symbol string, price_date date, adj_close double, attempt string",
    "labels": "source string, symbol string, event_date date, pct_change double, trend string, attempt string",
    "refreshed": "symbol string, attempt string",
    "log": LOG,
}


@dataclass(frozen=True)
class PriceLabels:
    """The tables of one price stream, under ``folder``."""

    spark: SparkSession
    folder: str

    def create(self) -> None:
        """Make sure that every table can be read; existing rows stay."""
        for table, schema in TABLES.items():
            self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{table}")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(f"{self.folder}/{table}")

    def _written(self, table: str) -> DataFrame:
        """Rows of the attempts that count, with their batch: the first by name where one was logged twice."""
        log = self._read("log").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return self._read(table).join(F.broadcast(log), "attempt").drop("attempt")

    def prices(self, as_of: str) -> DataFrame:
        """Adjusted closes that have arrived, each once."""
        return price_table(self._written("prices"), as_of)

    def labels(self) -> DataFrame:
        """The labels of every symbol as its last batch left them."""
        newest = self._written("refreshed").groupBy("symbol").agg(F.max("batch").alias("batch"))
        return self._written("labels").join(newest, ["symbol", "batch"]).select(
            "source", "symbol", "event_date", "pct_change", "trend")

    def has(self, batch: int) -> bool:
        return not self._read("log").where(F.col("batch") == batch).isEmpty()

    def add(self, batch: int, arrived: DataFrame, market: MarketData) -> None:
        """Add a batch of prices and refresh the labels of its symbols; once for each batch number."""
        if self.has(batch):
            return
        attempt = uuid.uuid4().hex
        add = lambda df, table: df.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.folder}/{table}")
        arrived = materialize(arrived.select("symbol", "price_date", "adj_close"), "arrived")
        symbols = arrived.select("symbol").distinct()
        if batch < 0:
            symbols = market.raw_ratings.select("symbol").union(market.estimates.select("symbol")).distinct()
        so_far = self.prices(market.as_of).union(price_table(arrived, market.as_of)).distinct()
        touched = TouchedSymbols(market, materialize(symbols, "touched"), so_far)
        add(all_source_labels_table(touched), "labels")
        add(touched.touched, "refreshed")
        add(arrived, "prices")
        self.spark.createDataFrame([(batch, attempt)], LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        discard(arrived, touched.touched, touched.prices)


class TouchedSymbols(MarketData):
    """Market tables of some symbols only, with the prices known so far."""

    def __init__(self, market: MarketData, touched: DataFrame, prices: DataFrame):
        super().__init__(market.spark, market.folder, market.as_of, market.limit)
        self.market, self.touched = market, touched
        self.prices = materialize(self._only(prices), "prices-so-far")

    @cached_property
    def trades(self) -> DataFrame:
        """The symbols' share of all trades, which are numbered once for all batches."""
        return self._only(self.market.trades)

    def _only(self, df: DataFrame) -> DataFrame:
        return df.join(self.touched, "symbol", "left_semi")


def run_price_stream(market: MarketData, source: str, folder: str, base_path: str | None = None,
                     files_per_batch: int | None = None) -> PriceLabels:
    """Take in every price file available now and return the tables.

    Symbols start with the labels they have without prices: ratings and filings
    without a price change, no trades. Run again with the same ``folder``, it goes
    on where it stopped.
    """
    spark = market.spark
    tables = PriceLabels(spark, folder)
    tables.create()
    tables.add(-1, spark.createDataFrame([], PRICES), market)
    reader = spark.readStream.schema(PRICES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    (reader.parquet(source).writeStream
     .foreachBatch(lambda arrived, batch: tables.add(batch, arrived, market))
     .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return tables
