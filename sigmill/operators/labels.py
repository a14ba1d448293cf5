"""Buy / Hold labels from later price moves, for trades, ratings and filings.

Insider trades are the one source where a single symbol can hold a large
share of all rows, so the trade labels never put one symbol's trades in one
window task. The trailing frame over the trade-price calendar is evaluated on
the *day-level* series (one row per trading day with its trade count), whose
length per symbol is bounded by the calendar; each trade then reads its peak
from its own day and a bounded list of neighbouring days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmill.functions.columns import month_key, pct_change, trend_label, trend_label_3way
from sigmill.operators.sequence import number_rows_bucketed
from sigmill.operators.timeseries import (first_event_date, monthly_max_price, price_history,
                                          three_month_peak)


# ---------------------------------------------------------------- trades

def priced_trades(trades: DataFrame) -> DataFrame:
    """Drop trades reported at a price of exactly zero (0.0 or -0.0); null passes."""
    return trades.where(~F.col("transactionPrice").eqNullSafe(F.lit(0.0)))


def trade_price_history(trades: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Price history the trade labels use: from each symbol's first filing."""
    return price_history(prices, first_event_date(trades, "filingDate"), as_of)


def _calendar_days(priced: DataFrame, history: DataFrame, rows: int) -> DataFrame:
    """One row per trading day with what the trailing frame sees from its rows.

    ``n_rows`` is the day's number of trades (1 for a day without trades);
    the day covers positions ``first_pos .. last_pos`` of the symbol's joined
    series, newest first. ``newer`` holds ``(last_pos, adj_close, date)`` of the
    ``rows - 2`` newer days, the only ones a frame of ``rows`` rows can reach.
    ``frames`` has the peak and the newest date for the day's first ``rows`` rows
    and its last one; the rows between see the day's own close alone, as the last
    of those first rows does. It never has more entries than the day has rows.
    """
    per_day = (priced.groupBy(F.col("symbol").alias("_d_symbol"),
                              F.col("filingDate").alias("_d_date"))
               .agg(F.count(F.lit(1)).alias("_n_trades")))
    days = (history.join(per_day, (history["symbol"] == per_day["_d_symbol"])
                         & (history["price_date"] == per_day["_d_date"]), "left")
            .select("symbol", "price_date", "adj_close",
                    F.greatest(F.coalesce("_n_trades", F.lit(0)), F.lit(1)).cast("long")
                    .alias("n_rows"),
                    F.col("_n_trades").isNotNull().alias("has_trades")))
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("price_date"))
    days = (days
            .withColumn("first_pos", F.coalesce(F.sum("n_rows").over(
                newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))
            .withColumn("last_pos", F.col("first_pos") + F.col("n_rows") - 1)
            .withColumn("total_rows", F.sum("n_rows").over(Window.partitionBy("symbol")))
            .withColumn("older_close", F.lead("adj_close").over(newest_first))
            .withColumn("older_date", F.lead("price_date").over(newest_first)))
    if rows >= 3:
        days = days.withColumn("newer", F.collect_list(
            F.struct(F.col("last_pos").alias("pos"), F.col("adj_close").alias("close"),
                     F.col("price_date").alias("date")))
            .over(newest_first.rowsBetween(-(rows - 2), -1)))
    else:
        days = days.withColumn("newer", F.array().cast(
            "array<struct<pos:bigint,close:double,date:date>>"))
    last = F.col("n_rows") - 1
    places = F.when(last == 0, F.array(last)).otherwise(
        F.concat(F.sequence(F.lit(0).cast("long"), F.least(last - 1, F.lit(rows - 1))), F.array(last)))
    return days.select("symbol", "price_date", "adj_close", "n_rows", "has_trades",
                       F.transform(places, lambda k: _frame(F.col("first_pos") + k, rows)).alias("frames"))


def _frame(pos, rows: int):
    """Peak close and newest date that the trailing frame at ``pos`` looks at."""
    # adj_close positions the frame reaches: the newest row's close never counts.
    lo = F.greatest(F.lit(1), pos - F.lit(rows - 2))
    hi = F.least(F.col("total_rows") - 1, pos + 1)
    sees_own = F.greatest(lo, F.col("first_pos")) <= F.least(hi, F.col("last_pos"))
    reached = F.filter("newer", lambda x: x["pos"] >= lo)
    peak = F.greatest(F.when(sees_own, F.col("adj_close")), F.array_max(F.transform(reached, lambda x: x["close"])),
                      F.when(hi > F.col("last_pos"), F.col("older_close")))
    newest = F.coalesce(F.array_max(F.transform(reached, lambda x: x["date"])), F.when(sees_own, F.col("price_date")),
                        F.when(hi > F.col("last_pos"), F.col("older_date")))
    return F.struct(peak.alias("peak_price"), newest.alias("window_end"))


def trade_calendar_rows(priced: DataFrame, history: DataFrame, rows: int = 30) -> DataFrame:
    """Right join of trades onto trading days, with the trailing-frame peak.

    One row per trading day and trade filed that day, or one trade-less row
    for a day without trades. Ordered newest first by ``price_date`` then
    ``row_id``, ``s`` is the next row's adjusted close and ``peak_price`` the
    largest non-null ``s`` over the row and the ``rows - 1`` rows before it.
    ``window_end`` is the newest date whose close, null or not, this looks at.
    """
    days = _calendar_days(priced, history, rows)
    in_day = number_rows_bucketed(
        priced.select("symbol", "filingDate", "row_id", "transactionPrice"),
        ["symbol", "filingDate"], ["row_id"], F.floor(F.col("row_id") / 1024), "_k")
    d = days.where("has_trades").alias("d")
    t = in_day.alias("t")
    place = F.when(F.col("t._k") == F.col("d.n_rows"), F.size("d.frames")).otherwise(F.least("t._k", F.lit(rows)))
    traded = (d.join(t, (F.col("d.symbol") == F.col("t.symbol"))
                     & (F.col("d.price_date") == F.col("t.filingDate")))
              .select("d.symbol", "d.price_date", "d.adj_close", "t.row_id", "t.transactionPrice",
                      F.element_at("d.frames", place.cast("int")).alias("frame")))
    empty = days.where(~F.col("has_trades")).select(
        "symbol", "price_date", "adj_close", F.lit(None).cast("long").alias("row_id"),
        F.lit(None).cast("double").alias("transactionPrice"), F.element_at("frames", 1).alias("frame"))
    return traded.unionByName(empty).select("symbol", "price_date", "adj_close", "row_id", "transactionPrice",
                                            "frame.peak_price", "frame.window_end")


def trade_price_calendar(priced: DataFrame, history: DataFrame) -> DataFrame:
    """Trades right-joined onto every trading day of their symbol's history.

    Written as an inner join (days with trades) plus an anti join (days
    without), so adaptive execution may split a day holding very many trades
    of one symbol; an outer join could not split its non-preserved side.
    """
    h = history.alias("h")
    t = priced.select("symbol", "filingDate", "row_id", "transactionPrice").alias("t")
    on = (F.col("h.symbol") == F.col("t.symbol")) & (F.col("h.price_date") == F.col("t.filingDate"))
    traded = h.join(t, on).select("h.symbol", "h.price_date", "h.adj_close", "t.row_id",
                                  "t.transactionPrice")
    quiet = h.join(t, on, "left_anti").select(
        "symbol", "price_date", "adj_close", F.lit(None).cast("long").alias("row_id"),
        F.lit(None).cast("double").alias("transactionPrice"))
    return traded.unionByName(quiet)


def insider_trade_labels(trades: DataFrame, prices: DataFrame, as_of, limit: float = 5.0,
                         rows: int = 30, three_way: bool = False) -> DataFrame:
    """Label each priced trade from the peak close over the following rows.

    ``trades`` carries ``row_id`` (see ``ingest.number_trades``). Trades filed on
    a day without a price vanish, as in the right join they come from.
    """
    history = trade_price_history(trades, prices, as_of)
    calendar = trade_calendar_rows(priced_trades(trades), history, rows)
    labelled = (calendar.where(F.col("row_id").isNotNull()
                               & F.col("transactionPrice").isNotNull())
                .select("symbol", "row_id", F.col("price_date").alias("filingDate"),
                        "transactionPrice", "peak_price", "window_end",
                        pct_change("transactionPrice", "peak_price").alias("pct_change")))
    label = trend_label_3way if three_way else trend_label
    return labelled.withColumn("trend", label("pct_change", limit))


# ---------------------------------------------------------------- ratings

def number_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``month`` and ``row_id`` (from 1 per symbol, by date then the counts).

    A symbol has about one rating row per month, so a window per symbol is
    bounded by the calendar.
    """
    from sigmill.sources.schemas import RATING_COUNTS
    order = Window.partitionBy("symbol").orderBy(
        F.col("date").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in RATING_COUNTS])
    return (ratings.withColumn("month", month_key("date"))
            .withColumn("row_id", F.row_number().over(order).cast("long")))


def rating_monthly_peaks(ratings: DataFrame, prices: DataFrame, as_of,
                         price_symbol: str | None = None) -> DataFrame:
    """Monthly peak per rated symbol and month, from its first rating date on.

    With ``price_symbol`` every rated symbol reads that one symbol's prices,
    still cut at its own first rating date.
    """
    starts = first_event_date(ratings, "date")
    if price_symbol is None:
        return monthly_max_price(price_history(prices, starts, as_of))
    # One symbol's monthly series is bounded by the calendar; only the month
    # of each rated symbol's start differs, as it is cut at the start day.
    fixed = prices.where((F.col("symbol") == F.lit(price_symbol))
                         & (F.col("price_date") < F.lit(as_of).cast("date")))
    fixed_months = (fixed.groupBy(month_key("price_date").alias("month"))
                    .agg(F.max("adj_close").alias("max_close")))
    s = starts.select("symbol", F.col("first_date"), month_key("first_date").alias("start_month"))
    wanted = (ratings.select("symbol", month_key("date").alias("month")).distinct()
              .join(s, "symbol").where(F.col("month") > F.col("start_month")))
    later = wanted.join(fixed_months, "month").select("symbol", "month", "max_close")
    first = (s.join(fixed, (month_key(fixed["price_date"]) == s["start_month"])
                    & (fixed["price_date"] >= s["first_date"]))
             .groupBy(s["symbol"], s["start_month"].alias("month"))
             .agg(F.max("adj_close").alias("max_close")))
    return later.unionByName(first)


def ratings_with_monthly_peak(ratings_numbered: DataFrame, peaks: DataFrame) -> DataFrame:
    """Each rating row with the peak close of its calendar month (null if none)."""
    p = peaks.select(F.col("symbol").alias("_p_symbol"), F.col("month").alias("_p_month"),
                     "max_close")
    return (ratings_numbered.join(p, (ratings_numbered["symbol"] == p["_p_symbol"])
                                  & (ratings_numbered["month"] == p["_p_month"]), "left")
            .drop("_p_symbol", "_p_month"))


def rating_labels(ratings_numbered: DataFrame, prices: DataFrame, as_of, limit: float = 5.0,
                  price_symbol: str | None = None) -> DataFrame:
    """Label each rating row from its month's peak against the next row's."""
    peaks = rating_monthly_peaks(ratings_numbered, prices, as_of, price_symbol)
    joined = ratings_with_monthly_peak(ratings_numbered, peaks)
    order = Window.partitionBy("symbol").orderBy("month", "row_id")
    return (joined.withColumn("next_close", F.lead("max_close").over(order))
            .withColumn("pct_change", pct_change("max_close", "next_close"))
            .withColumn("trend", trend_label("pct_change", limit)))


# ---------------------------------------------------------------- filings

def estimates_with_results(estimates: DataFrame, statements: DataFrame) -> DataFrame:
    """Each estimate with every statement of its symbol dated in the same month.

    An estimate without such a statement keeps one row with null statement
    fields. All estimate fields are carried; statement fields are the six
    reported measures with the statement's date, period and filing date.
    """
    from sigmill.sources.schemas import ESTIMATE_FIELDS, INCOME_MEASURES
    e = estimates.select(F.col("symbol"), F.col("date").alias("estimate_date"),
                         *ESTIMATE_FIELDS, month_key("date").alias("_e_month"))
    s = statements.select(F.col("symbol").alias("_s_symbol"),
                          F.col("date").alias("statement_date"), "period", "fillingDate",
                          *INCOME_MEASURES, month_key("date").alias("_s_month"))
    return (e.join(s, (e["symbol"] == s["_s_symbol"]) & (e["_e_month"] == s["_s_month"]), "left")
            .drop("_s_symbol", "_s_month", "_e_month"))


def filing_monthly_peaks(estimates: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Centred three-month peaks from each symbol's first estimate date on."""
    starts = first_event_date(estimates, "date")
    return three_month_peak(monthly_max_price(price_history(prices, starts, as_of)))


def filings_with_monthly_peak(pairs: DataFrame, peaks: DataFrame) -> DataFrame:
    p = peaks.select(F.col("symbol").alias("_p_symbol"), F.col("month").alias("_p_month"),
                     F.col("three_month_peak").alias("peak"))
    with_month = pairs.withColumn("filing_month", month_key("fillingDate"))
    return (with_month.join(p, (with_month["symbol"] == p["_p_symbol"])
                            & (with_month["filing_month"] == p["_p_month"]), "left")
            .drop("_p_symbol", "_p_month"))


def filing_order():
    """Newest filing first; the order filing labels and the newest row use."""
    return Window.partitionBy("symbol").orderBy(
        F.desc("filing_month"), F.desc("estimate_date"), F.desc("statement_date"),
        F.desc("fillingDate"), F.asc("period"))


def filing_labels(estimates: DataFrame, statements: DataFrame, prices: DataFrame, as_of,
                  limit: float = 5.0) -> DataFrame:
    """Label each matched filing from its three-month peak against the next newer one."""
    pairs = estimates_with_results(estimates, statements).where(F.col("revenue").isNotNull())
    rows = filings_with_monthly_peak(pairs, filing_monthly_peaks(estimates, prices, as_of))
    return (rows.withColumn("later_peak", F.lag("peak").over(filing_order()))
            .withColumn("pct_change", pct_change("peak", "later_peak"))
            .withColumn("trend", trend_label("pct_change", limit)))
