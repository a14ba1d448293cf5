"""As-of features and streamed labels against slow or whole-table versions of the same work."""

import random

from pyspark.sql import functions as F

from sigmill.plans import history, labels
from sigmill.plans.context import MarketData
from sigmill.plans.features import filing_features
from sigmill.streaming.prices import run_price_stream
from tests.conftest import rows_of


def test_known_features_equal_a_search_for_each_trade(spark, sf01):
    m = MarketData(spark, sf01)
    ratings, filings = {}, {}
    for r in m.ratings.collect():
        ratings.setdefault(r["symbol"], []).append((r["date"], [r[c] for c in r.__fields__ if c.startswith("analyst")]))
    for r in filing_features(spark, sf01).collect():
        filings.setdefault(r["symbol"], []).append(r)
    found = history.point_in_time_features(spark, sf01).collect()
    assert len(found) == labels.insider_trade_labels(spark, sf01).count()
    for r in random.Random(3).sample(found, 3000):
        known = [x for x in ratings.get(r["symbol"], []) if x[0] <= r["filingDate"]]
        date, counts = max(known, key=lambda x: x[0], default=(None, [None] * 5))
        told = [x for x in filings.get(r["symbol"], []) if x["fillingDate"] <= r["filingDate"]]
        told.sort(key=lambda x: x["period"])
        best = max(told, key=lambda x: (x["statement_date"], x["fillingDate"], x["estimate_date"]), default=None)
        assert r["rating_date"] == date and r["features"][:5] == counts
        assert r["features"][5:] == (best["features"] if best else [None] * 26)
        assert (r["statement_date"], r["period"]) == ((best["statement_date"], best["period"]) if best else (None, None))


def test_streamed_labels_equal_the_whole_table(spark, sf001, tmp_path):
    """Prices come in three deliveries, out of order and partly twice; the stream stops in between."""
    prices = spark.read.parquet(f"{sf001}/daily_prices.parquet")
    part = F.pmod(F.hash("symbol", "price_date"), F.lit(3))
    source, market = str(tmp_path / "arrived"), MarketData(spark, sf001)
    prices.where(part > 0).coalesce(2).write.parquet(source)
    tables = run_price_stream(market, source, str(tmp_path / "tables"), files_per_batch=1)
    before = tables.labels().count()
    prices.where(part <= 1).coalesce(1).write.mode("append").parquet(source)
    tables = run_price_stream(market, source, str(tmp_path / "tables"))
    assert before <= tables.labels().count()
    expected = labels.all_source_labels(spark, sf001)
    assert rows_of(tables.labels(), expected.columns) == rows_of(expected, expected.columns)
    assert tables.prices(market.as_of).count() == prices.where(F.col("price_date") < market.as_of).count()
    again = run_price_stream(market, source, str(tmp_path / "tables"))
    assert again.labels().count() == expected.count()
