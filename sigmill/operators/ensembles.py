"""Combining model predictions: gathering, soft and hard votes, position alignment.

Predictions are long tables with one row per scored row and model:
``source, model, symbol, row_id, label, prediction, probability`` where
``probability`` is ``[P(Buy), P(Hold)]`` (or a triple with ``P(Sell)``).
Votes group by ``(symbol, row_id)``, a key with no hot value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.functions.columns import BUY, CLASSES, argmax_class, class_name
from sigmill.operators.sequence import number_rows_bucketed

BASE_MODELS = ["gbt", "random_forest", "mlp"]


def collect_predictions(parts: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Union model predictions under ``source`` and ``model`` columns.

    ``parts`` maps ``(source, model)`` to a frame with ``symbol, row_id,
    label, prediction, probability``.
    """
    frames = [df.select(F.lit(src).alias("source"), F.lit(model).alias("model"), "symbol",
                        "row_id", "label", "prediction", "probability")
              for (src, model), df in parts.items()]
    return reduce(DataFrame.unionByName, frames)


def _per_model(preds: DataFrame, models, col: str):
    return [F.first(F.when(F.col("model") == m, F.col(col)), ignorenulls=True).alias(f"_{col}_{m}")
            for m in models]


def soft_vote(preds: DataFrame, models=tuple(BASE_MODELS), keys=("symbol", "row_id")
              ) -> DataFrame:
    """Mean of the models' probability vectors, summed in ``models`` order.

    The predicted class is the one with the largest mean, the first class
    (Buy) winning a tie. Rows missing a model's probability get a null vote.
    """
    keys = list(keys)
    wide = (preds.where(F.col("model").isin(list(models)))
            .groupBy(*keys).agg(F.first("label", ignorenulls=True).alias("label"),
                                *_per_model(preds, models, "probability")))
    total = reduce(lambda acc, m: F.zip_with(acc, F.col(f"_probability_{m}"), lambda a, b: a + b),
                   models[1:], F.col(f"_probability_{models[0]}"))
    mean = F.transform(total, lambda x: x / F.lit(float(len(models))))
    return (wide.select(*keys, "label", mean.alias("probability"))
            .withColumn("prediction", class_name(argmax_class("probability"))))


def majority_vote(preds: DataFrame, models=tuple(BASE_MODELS), keys=("symbol", "row_id"),
                  n_classes: int = 2) -> DataFrame:
    """Most frequent predicted class per row; ties go to the smaller class code."""
    keys = list(keys)
    counts = [F.count(F.when(F.col("prediction") == c, 1)).cast("double") for c in
              CLASSES[:n_classes]]
    voted = (preds.where(F.col("model").isin(list(models)))
             .groupBy(*keys).agg(F.first("label", ignorenulls=True).alias("label"),
                                 F.array(*counts).alias("_counts")))
    return voted.select(*keys, "label",
                        F.col("_counts")[0].cast("int").alias("n_buy_votes"),
                        class_name(argmax_class("_counts")).alias("prediction"))


def align_by_position(preds: DataFrame, voters: list[tuple[str, str]]) -> DataFrame:
    """Number each voter's test rows by ``row_id`` and cut all to the shortest.

    A symbol lacking any of ``voters`` gives no rows. Positions start at 1.
    """
    cond = reduce(lambda a, b: a | b,
                  [(F.col("source") == s) & (F.col("model") == m) for s, m in voters])
    rows = preds.where(cond)
    numbered = number_rows_bucketed(rows, ["symbol", "source", "model"], ["row_id"],
                                    F.floor(F.col("row_id") / 1024), "pos")
    sizes = (rows.groupBy("symbol", "source", "model").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(F.col("symbol").alias("_s_symbol"))
             .agg(F.min("_n").alias("n_min"), F.count(F.lit(1)).alias("_voters"))
             .where(F.col("_voters") == len(voters)))
    out = numbered.join(sizes, numbered["symbol"] == sizes["_s_symbol"])
    return (out.where(F.col("pos") <= F.col("n_min"))
            .withColumn("pos", F.col("pos").cast("int"))
            .drop("_s_symbol", "_voters", "n_min"))


def position_vote(aligned: DataFrame, label_source: str = "insider") -> DataFrame:
    """Majority of all voters at each aligned position, ties to Buy, scored per symbol.

    The label of a position is that of ``label_source``'s row there.
    """
    per_pos = aligned.groupBy("symbol", "pos").agg(
        F.count(F.when(F.col("prediction") == BUY, 1)).cast("int").alias("n_buy_votes"),
        F.count(F.lit(1)).alias("_voters"),
        F.first(F.when(F.col("source") == label_source, F.col("label")), ignorenulls=True)
        .alias("label"))
    voted = per_pos.withColumn(
        "vote", F.when(F.col("n_buy_votes") * 2 >= F.col("_voters"), F.lit(BUY))
        .otherwise(F.lit(CLASSES[1])))
    acc = (voted.groupBy(F.col("symbol").alias("_a_symbol"))
           .agg(F.avg((F.col("vote") == F.col("label")).cast("double")).alias("accuracy")))
    return (voted.join(acc, voted["symbol"] == acc["_a_symbol"])
            .select("symbol", "pos", "n_buy_votes", "vote", "label", "accuracy"))

