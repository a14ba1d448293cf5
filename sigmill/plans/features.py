"""Feature and split jobs for the three signal sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.operators import features as FE
from sigmill.operators import splits as SP
from sigmill.operators.selection import latest_trade
from sigmill.plans.context import MarketData
from sigmill.plans.labels import (filing_labels_table, insider_trade_labels_table,
                                  rating_labels_table)


# --------------------------------------------------------------- insider

def insider_rows(m: MarketData) -> DataFrame:
    """Label rows with the trade columns the insider features use."""
    return FE.labelled_trades(insider_trade_labels_table(m), m.trades)


def insider_feature_table(m: MarketData, codes: DataFrame | None = None) -> DataFrame:
    # Every label row has its trade, so the labels alone tell which one is newest.
    latest = latest_trade(insider_trade_labels_table(m).select("symbol", "row_id", "filingDate"))
    return FE.insider_features(insider_rows(m), latest, codes)


def insider_name_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's insider names coded by sorted position, exactly as written."""
    return FE.name_codes(insider_rows(MarketData(spark, folder))).select(
        "symbol", "name", "name_code", "n_rows")


def transaction_code_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot transaction-code indicators per trade over its symbol's codes."""
    return FE.code_indicators(insider_rows(MarketData(spark, folder)))


def insider_features(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled insider feature arrays, target and newest-row flag per label row."""
    return insider_feature_table(MarketData(spark, folder)).select(
        "symbol", "row_id", "latest", "trend", "features")


def trade_split_table(m: MarketData, codes: DataFrame | None = None) -> DataFrame:
    """Insider feature rows with a label, newest row excluded, split by class quotas."""
    feats = insider_feature_table(m, codes)
    rows = feats.where(F.col("trend").isNotNull() & ~F.col("latest"))
    return SP.stratified_split(rows)


def stratified_trade_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test trades per symbol with exact class quotas."""
    return trade_split_table(MarketData(spark, folder)).select("symbol", "row_id", "trend", "split")


# --------------------------------------------------------------- ratings

def rating_split_table(m: MarketData) -> DataFrame:
    labelled = rating_labels_table(m).where(F.col("trend").isNotNull())
    return SP.chronological_split(labelled)


def chronological_rating_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rating months split in time order, the newest fifth held out."""
    return rating_split_table(MarketData(spark, folder)).select(
        "symbol", "row_id", "position", "trend", "split")


def network_validation_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Training rating rows the network fits on, and the trailing fifth it monitors."""
    train = rating_split_table(MarketData(spark, folder)).where(F.col("split") == "train")
    return SP.validation_tail(train).select("symbol", "row_id", "role")


def walk_forward_rating_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Six expanding-window folds over each symbol's labelled rating months."""
    rows = rating_split_table(MarketData(spark, folder))
    return SP.walk_forward_splits(rows).select("symbol", "fold", "row_id", "role")


def rating_feature_table(m: MarketData) -> DataFrame:
    splits = rating_split_table(m).select("symbol", "row_id", "split")
    return FE.rating_features(rating_labels_table(m), splits)


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five analyst counts per rating row, with target, split and newest flag."""
    return rating_feature_table(MarketData(spark, folder)).select(
        "symbol", "row_id", "latest", "trend", "split", "features")


# --------------------------------------------------------------- filings

def filing_feature_table(m: MarketData) -> DataFrame:
    return FE.filing_features(filing_labels_table(m))


def filing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fields and reported measures per matched filing, with target."""
    return filing_feature_table(MarketData(spark, folder)).select(
        "symbol", "estimate_date", "statement_date", "period", "fillingDate", "latest", "trend",
        "features")
