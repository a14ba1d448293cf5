"""Data-quality and coverage jobs over the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigmill.operators import labels as L
from sigmill.operators import quality as Q
from sigmill.operators.identities import identify_names
from sigmill.plans.context import MarketData
from sigmill.plans.labels import insider_trade_labels_table
from sigmill.sources import readers


def priced_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Insider trades without those reported at a price of exactly zero."""
    return L.priced_trades(readers.read_trades(spark, folder))


def select_symbols(spark: SparkSession, folder: str, symbols=("QXV", "ZKW")) -> DataFrame:
    """Insider trades of the requested symbols only, matched exactly."""
    return readers.select_symbols(readers.read_trades(spark, folder), symbols)


def duplicate_trade_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows that occur more than once, with their number of copies."""
    return Q.duplicate_rows(readers.read_trades(spark, folder))


def holiday_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Priced trades lost to labelling because their filing day has no price."""
    m = MarketData(spark, folder)
    history = L.trade_price_history(m.raw_trades, m.prices, m.as_of)
    return Q.holiday_filings(m.trades, history)


def insider_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol counts of zero, missing and unmatched prices and repeated rows."""
    m = MarketData(spark, folder)
    history = L.trade_price_history(m.raw_trades, m.prices, m.as_of)
    return Q.insider_quality(m.raw_trades, history, insider_trade_labels_table(m))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources hold rows for every symbol seen in any table."""
    m = MarketData(spark, folder)
    sources = {
        "n_trades": m.raw_trades,
        "n_price_days": readers.read_table(spark, folder, "daily_prices"),
        "n_ratings": m.raw_ratings,
        "n_estimates": m.estimates,
        "n_statements": m.statements,
    }
    return Q.symbol_coverage(m.companies, sources)


def insider_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every insider name as written, with the person it stands for and its number of trades."""
    return identify_names(MarketData(spark, folder).raw_trades)
