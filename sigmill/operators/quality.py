"""Data-quality reports over the insider trades and the source coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.sources.schemas import TRADE_COLUMNS


def duplicate_rows(trades: DataFrame) -> DataFrame:
    """Rows equal in all twelve columns (nulls equal) that occur at least twice."""
    return (trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unmatched_filings(priced: DataFrame, history: DataFrame) -> DataFrame:
    """Priced trades whose filing date is not a trading day of their price history."""
    h = history.select(F.col("symbol").alias("_h_symbol"), F.col("price_date").alias("_h_date"))
    return priced.join(h, (priced["symbol"] == h["_h_symbol"])
                       & (priced["filingDate"] == h["_h_date"]), "left_anti")


def holiday_filings(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Trades with a real price that vanish from labelling, with weekday and coverage."""
    priced = trades.where(F.col("transactionPrice").isNotNull()
                          & (F.col("transactionPrice") != F.lit(0.0)))
    lost = unmatched_filings(priced, history)
    covered = history.select(F.col("symbol").alias("_c_symbol")).distinct()
    return (lost.join(covered, lost["symbol"] == covered["_c_symbol"], "left")
            .select("symbol", "row_id", "filingDate",
                    (F.weekday("filingDate") + 1).cast("int").alias("day_of_week"),
                    F.col("_c_symbol").isNotNull().alias("has_prices")))


def insider_quality(trades: DataFrame, history: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-symbol counts of the defects that decide which trades reach labelling."""
    base = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("transactionPrice") == F.lit(0.0), 1)).alias("n_zero_price"),
        F.count(F.when(F.col("transactionPrice").isNull(), 1)).alias("n_null_price"))
    distinct = (trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
                .groupBy("symbol").agg(F.count(F.lit(1)).alias("_n_distinct")))
    priced = trades.where(F.col("transactionPrice").isNotNull()
                          & (F.col("transactionPrice") != F.lit(0.0)))
    unmatched = (unmatched_filings(priced, history).groupBy("symbol")
                 .agg(F.count(F.lit(1)).alias("n_unmatched")))
    labelled = labels.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_labelled"))
    out = (base.join(distinct, "symbol", "left").join(unmatched, "symbol", "left")
           .join(labelled, "symbol", "left"))
    return out.select(
        "symbol", "n_rows", "n_zero_price", "n_null_price",
        (F.col("n_rows") - F.coalesce("_n_distinct", F.lit(0))).alias("n_repeated"),
        F.coalesce("n_unmatched", F.lit(0)).cast("long").alias("n_unmatched"),
        F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"))


def symbol_coverage(companies: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Row counts per symbol in each source table, 0 when absent."""
    counts = [df.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).select(
        "symbol", F.lit(name).alias("_src"), "n") for name, df in sources.items()]
    listed = companies.select("symbol", F.lit("_listed").alias("_src"), F.lit(1).cast("long")
                              .alias("n"))
    allc = reduce(DataFrame.unionByName, counts + [listed]).where(F.col("symbol").isNotNull())
    aggs = [F.coalesce(F.sum(F.when(F.col("_src") == name, F.col("n"))), F.lit(0)).cast("long")
            .alias(name) for name in sources]
    return allc.groupBy("symbol").agg(
        (F.count(F.when(F.col("_src") == "_listed", 1)) > 0).alias("listed"), *aggs)
