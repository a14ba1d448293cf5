"""Label jobs: price histories, monthly peaks, and Buy / Hold labels per source.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.functions.columns import BUY, HOLD
from sigmill.operators import labels as L
from sigmill.operators.selection import latest_trade
from sigmill.operators.timeseries import (first_event_date as first_dates, monthly_max_price as
                                          monthly_max, price_history as cut_history,
                                          three_month_peak as centred_peak)
from sigmill.plans.context import MarketData


def _data(spark, folder, **kw) -> MarketData:
    return MarketData(spark, folder, **kw)


# --------------------------------------------------------------- series

def _starts(m: MarketData) -> dict[str, DataFrame]:
    return {
        "insider": first_dates(m.raw_trades, "filingDate"),
        "rating": first_dates(m.raw_ratings, "date"),
        "estimate": first_dates(m.estimates, "date"),
    }


def first_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest event date and row count per source and symbol, before any filter."""
    parts = [df.select(F.lit(src).alias("source"), "symbol", "first_date", "n_rows")
             for src, df in _starts(_data(spark, folder)).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's cut of the daily adjusted closes: first event to ``as_of``."""
    m = _data(spark, folder)
    parts = [cut_history(m.prices, starts, m.as_of)
             .select(F.lit(src).alias("source"), "symbol", "price_date", "adj_close")
             for src, starts in _starts(m).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def monthly_max_price(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly peak close per symbol over all its prices, gap months as nulls."""
    return monthly_max(_data(spark, folder).prices)


def three_month_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Centred three-month peak of the monthly peaks, first month never counted."""
    return centred_peak(monthly_max(_data(spark, folder).prices)).select(
        "symbol", "month", "max_close", "three_month_peak")


# --------------------------------------------------------------- trades

def trade_price_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero-priced trades right-joined onto every trading day of their symbol."""
    m = _data(spark, folder)
    history = L.trade_price_history(m.raw_trades, m.prices, m.as_of)
    return L.trade_price_calendar(L.priced_trades(m.trades), history)


def trade_peak_price(spark: SparkSession, folder: str, rows: int = 30) -> DataFrame:
    """Trailing-frame peak of the next row's close for every calendar row."""
    m = _data(spark, folder)
    history = L.trade_price_history(m.raw_trades, m.prices, m.as_of)
    return (L.trade_calendar_rows(L.priced_trades(m.trades), history, rows)
            .select("symbol", "price_date", "row_id", "peak_price"))


def insider_trade_labels_table(m: MarketData) -> DataFrame:
    return m.insider_labels


def insider_trade_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Buy / Hold label of each priced trade filed on a trading day."""
    return insider_trade_labels_table(_data(spark, folder)).select(
        "symbol", "row_id", "filingDate", "transactionPrice", "peak_price", "pct_change", "trend")


def three_way_trade_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Sell / Hold / Buy label of each priced trade, symmetric threshold."""
    m = _data(spark, folder)
    return (L.insider_trade_labels(m.trades, m.prices, m.as_of, m.limit, three_way=True)
            .select("symbol", "row_id", "pct_change", "trend"))


def latest_trade_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The newest labelled-table trade per symbol: the row every model calls."""
    labels = insider_trade_labels_table(_data(spark, folder)).select(
        "symbol", "row_id", "filingDate", "transactionPrice", "trend")
    return latest_trade(labels)


# --------------------------------------------------------------- ratings

def ratings_with_monthly_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating row with its month's peak close from its own symbol's prices."""
    from sigmill.sources.schemas import RATING_COUNTS
    m = _data(spark, folder)
    peaks = L.rating_monthly_peaks(m.ratings, m.prices, m.as_of)
    return (L.ratings_with_monthly_peak(m.ratings, peaks)
            .select("symbol", "row_id", "month", *RATING_COUNTS, "max_close"))


def rating_labels_table(m: MarketData, price_symbol: str | None = None) -> DataFrame:
    return L.rating_labels(m.ratings, m.prices, m.as_of, m.limit, price_symbol)


def rating_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Buy / Hold label of each rating row from the next rating row's month peak."""
    return rating_labels_table(_data(spark, folder)).select(
        "symbol", "row_id", "month", "max_close", "next_close", "pct_change", "trend")


def rating_labels_fixed_price_symbol(spark: SparkSession, folder: str,
                                     price_symbol: str = "QXV") -> DataFrame:
    """Rating labels with every symbol priced by one chosen symbol's series."""
    return rating_labels_table(_data(spark, folder), price_symbol).select(
        "symbol", "row_id", "month", "max_close", "next_close", "pct_change", "trend")


# --------------------------------------------------------------- filings

_PAIR_COLUMNS = ["symbol", "estimate_date", "estimatedRevenueAvg", "statement_date", "period",
                 "fillingDate", "revenue", "sellingGeneralAndAdministrativeExpenses", "ebitda",
                 "epsdiluted", "eps", "netIncome"]


def estimates_with_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each estimate with the statements whose period ends in the same month."""
    m = _data(spark, folder)
    return L.estimates_with_results(m.estimates, m.statements).select(*_PAIR_COLUMNS)


def filings_with_monthly_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate-statement pairs with the three-month peak of the filing month."""
    m = _data(spark, folder)
    pairs = L.estimates_with_results(m.estimates, m.statements)
    peaks = L.filing_monthly_peaks(m.estimates, m.prices, m.as_of)
    return L.filings_with_monthly_peak(pairs, peaks).select(
        "symbol", "estimate_date", "statement_date", "period", "fillingDate", "revenue",
        "filing_month", "peak")


def filing_labels_table(m: MarketData) -> DataFrame:
    return L.filing_labels(m.estimates, m.statements, m.prices, m.as_of, m.limit)


def filing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Buy / Hold label of each matched filing against the next newer filing."""
    return filing_labels_table(_data(spark, folder)).select(
        "symbol", "estimate_date", "statement_date", "period", "fillingDate", "filing_month",
        "peak", "later_peak", "pct_change", "trend")


def pending_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates with no statement carrying revenue for their period month yet."""
    m = _data(spark, folder)
    pairs = L.estimates_with_results(m.estimates, m.statements)
    return (pairs.groupBy("symbol", F.col("estimate_date").alias("date"))
            .agg(F.count("statement_date").alias("_n_statements"),
                 F.count("revenue").alias("_n_revenue"))
            .where(F.col("_n_revenue") == 0)
            .select("symbol", "date", (F.col("_n_statements") > 0).alias("has_statement")))


# --------------------------------------------------------------- all sources

def all_source_labels_table(m: MarketData) -> DataFrame:
    trades = insider_trade_labels_table(m).select(
        F.lit("insider").alias("source"), "symbol", F.col("filingDate").alias("event_date"),
        "pct_change", "trend")
    ratings = rating_labels_table(m).select(
        F.lit("rating").alias("source"), "symbol", F.col("month").alias("event_date"),
        "pct_change", "trend")
    filings = filing_labels_table(m).select(
        F.lit("estimate").alias("source"), "symbol", F.col("fillingDate").alias("event_date"),
        "pct_change", "trend")
    return trades.unionByName(ratings).unionByName(filings)


def all_source_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Trade, rating and filing labels in one long table."""
    return all_source_labels_table(_data(spark, folder))


def label_balance_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Buy, Hold and unlabelled counts per source and symbol."""
    labels = all_source_labels_table(_data(spark, folder))
    return labels.groupBy("source", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("trend") == BUY, 1)).alias("n_buy"),
        F.count(F.when(F.col("trend") == HOLD, 1)).alias("n_hold"),
        F.count(F.when(F.col("trend").isNull(), 1)).alias("n_unlabelled"))


def limit_sensitivity(spark: SparkSession, folder: str, limits=range(1, 11)) -> DataFrame:
    """Buy share per source and symbol as the threshold moves over ``limits``.

    One pass over the labels: each row adds to all thresholds below its change
    in a single aggregate, so no per-threshold rescan or join is needed.
    """
    limits = [int(x) for x in limits]
    labels = all_source_labels_table(_data(spark, folder)).where(F.col("pct_change").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_labelled")]
    aggs += [F.count(F.when(F.col("pct_change") > F.lit(float(x)), 1)).alias(f"_b{x}")
             for x in limits]
    wide = labels.groupBy("source", "symbol").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(x).alias("pct_limit"), F.col(f"_b{x}").alias("n_buy"))
                      for x in limits])
    return (wide.select("source", "symbol", "n_labelled", F.explode(pairs).alias("_p"))
            .select("source", "symbol", F.col("_p.pct_limit").cast("int").alias("pct_limit"),
                    "n_labelled", F.col("_p.n_buy").cast("long").alias("n_buy"),
                    (F.col("_p.n_buy") / F.col("n_labelled")).alias("buy_share")))
