"""Price series operators: event start dates, cut price histories, monthly peaks.

Windows here run over one symbol's *calendar* series (trading days or months),
whose length is bounded by the calendar, not by data volume; a symbol with many
trades still has at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmill.functions.columns import month_key


def first_event_date(events: DataFrame, date_col: str) -> DataFrame:
    """Earliest ``date_col`` and row count per symbol, over all rows given.

    A plain aggregate: partial minimums are combined map-side, so a hot symbol
    costs one row per task in the shuffle.
    """
    return (events.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.min(date_col).alias("first_date"), F.count(F.lit(1)).alias("n_rows")))


def price_history(prices: DataFrame, starts: DataFrame, as_of) -> DataFrame:
    """Daily adjusted closes of each symbol from its start (inclusive) to ``as_of``.

    ``starts`` has ``symbol`` and ``first_date``. The ``as_of`` bound is a
    literal and reaches the Parquet scan; the per-symbol start is a join
    condition against a table of one row per symbol.
    """
    p = prices.where(F.col("price_date") < F.lit(as_of).cast("date"))
    s = starts.select(F.col("symbol").alias("_start_symbol"), F.col("first_date").alias("_start"))
    return (p.join(s, (p["symbol"] == s["_start_symbol"]) & (p["price_date"] >= s["_start"]))
            .select("symbol", "price_date", "adj_close"))


def monthly_max_price(daily: DataFrame) -> DataFrame:
    """Highest adjusted close per symbol and calendar month, gap months included.

    Every month from a symbol's first to its last price month gets a row;
    months without a price (or only null prices) have a null ``max_close``.
    """
    per_month = (daily.groupBy("symbol", month_key("price_date").alias("month"))
                 .agg(F.max("adj_close").alias("max_close"), F.count(F.lit(1)).alias("n_days")))
    span = (per_month.groupBy("symbol")
            .agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
            .select("symbol", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                    .alias("month")))
    return (span.join(per_month, ["symbol", "month"], "left")
            .select("symbol", "month", "max_close",
                    F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days")))


def three_month_peak(monthly: DataFrame, value: str = "max_close",
                     out: str = "three_month_peak") -> DataFrame:
    """Centred three-month peak that never counts a series' first month.

    Shift the monthly series one month forward, then take the trailing
    three-row maximum: month ``m`` sees months ``m-1``, ``m`` and ``m+1``, and
    the first month of a series is never inside any frame.
    """
    order = Window.partitionBy("symbol").orderBy("month")
    shifted = monthly.withColumn("_next", F.lead(value).over(order))
    return (shifted.withColumn(out, F.max("_next").over(order.rowsBetween(-2, 0)))
            .drop("_next"))
