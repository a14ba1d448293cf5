"""The single-model jobs: which trades they learn from and call."""

from pyspark.sql import functions as F

from sigmill.plans import signals
from sigmill.plans.context import MarketData
from sigmill.plans.features import insider_features, stratified_trade_split


def test_rows_with_null_features_are_left_out_and_counted(spark, sf001):
    feats = insider_features(spark, sf001)
    whole = feats.where(~F.exists("features", lambda x: x.isNull()))
    keys = lambda df: {(r["symbol"], r["row_id"]) for r in df.select("symbol", "row_id").collect()}
    split = stratified_trade_split(spark, sf001)
    network = signals.train_neural_net(spark, sf001)
    assert keys(network) == (keys(split.where("split = 'test'")) | keys(feats.where("latest"))) & keys(whole)
    assert all(abs(sum(r["probability"]) - 1) < 1e-9 for r in network.collect())
    gaps = signals.complete_run(MarketData(spark, sf001), "mlp").gaps
    used = keys(split) | keys(feats.where("latest"))
    assert (gaps.agg(F.sum("n_rows")).first()[0] or 0) == len(used - keys(whole))
