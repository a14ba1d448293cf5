"""Trades next to what was known about their symbol when they were filed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.operators.asof import known_on
from sigmill.operators.features import FILING_FEATURES, labelled_trades
from sigmill.operators.identities import identify_names
from sigmill.operators.outcomes import settled_records
from sigmill.plans.context import MarketData
from sigmill.plans.features import filing_feature_table
from sigmill.session import materialize
from sigmill.sources.schemas import RATING_COUNTS


def known_features_table(m: MarketData) -> DataFrame:
    """Label rows with the newest rating and matched filing known on the filing date."""
    trades = m.insider_labels.select("symbol", "row_id", "filingDate", "trend")
    days = trades.select("symbol", "filingDate").distinct()
    ratings = m.ratings.select("symbol", F.col("date").alias("rating_date"), F.array(
        *[F.col(c).cast("double") for c in RATING_COUNTS]).alias("counts"))
    days = known_on(days, "filingDate", ratings, "rating_date", [F.asc("rating_date"), F.asc("counts")],
                    ["rating_date", "counts"], "rating")
    # An amended statement has a later filing date and replaces the first one from then on.
    newest = [F.asc_nulls_first(c) for c in ("statement_date", "fillingDate", "estimate_date")] + [F.desc("period")]
    days = known_on(days, "filingDate", filing_feature_table(m), "fillingDate", newest,
                    ["estimate_date", "statement_date", "period", "fillingDate", "features"], "filing")
    gaps = lambda n: F.array_repeat(F.lit(None).cast("double"), n)
    known = days.select(
        F.col("symbol").alias("_symbol"), F.col("filingDate").alias("_day"), "rating.rating_date", "filing.estimate_date",
        "filing.statement_date", "filing.period", "filing.fillingDate",
        F.concat(F.coalesce("rating.counts", gaps(len(RATING_COUNTS))),
                 F.coalesce("filing.features", gaps(len(FILING_FEATURES)))).alias("features"))
    return trades.join(known, (F.col("symbol") == F.col("_symbol")) & (F.col("filingDate") == F.col("_day"))).drop("_symbol", "_day")


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled trade with the rating and the filing known on its day, as 31 features."""
    return known_features_table(MarketData(spark, folder)).select(
        "symbol", "row_id", "filingDate", "trend", "rating_date", "estimate_date", "statement_date", "period",
        "fillingDate", "features")


def insider_track_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade with its person's record on that day: earlier trades that had turned out Buy, of those settled.

    All companies and all spellings of a name count together. A trade without a
    name has no person and no record.
    """
    m = MarketData(spark, folder)
    people = identify_names(m.raw_trades).select(F.col("name").alias("_name"), "person")
    trades = materialize(labelled_trades(m.insider_labels, m.trades).join(people, F.col("name") == F.col("_name"), "left").select(
        "symbol", "row_id", "filingDate", "window_end", "trend", "person"), "trades_of_people")
    records = settled_records(trades.where("person is not null"))
    none = F.lit(0).cast("long")
    return trades.join(records, ["person", "filingDate"], "left").select(
        "symbol", "row_id", "filingDate", "person", F.coalesce("n_settled", none).alias("n_settled"),
        F.coalesce("n_buy", none).alias("n_buy"), F.try_divide("n_buy", "n_settled").alias("buy_share"))
