"""Hold-out metrics and display fields over prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.functions.columns import buy_call, good_accuracy, round_half_even_2


def accuracy(preds: DataFrame, keys=("symbol", "model")) -> DataFrame:
    """Share of rows whose prediction equals the label, per ``keys``."""
    keys = list(keys)
    return (preds.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_test")))


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(preds: DataFrame, keys=("symbol", "model")) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted means.

    Classes are those among a group's labels or predictions; a metric whose
    denominator is 0 is 0.
    """
    keys = list(keys)
    entries = preds.select(*keys, F.explode(F.array(
        F.struct(F.col("label").alias("class_name"), F.lit(1).alias("is_label"),
                 F.lit(0).alias("is_pred"),
                 (F.col("label") == F.col("prediction")).cast("int").alias("hit")),
        F.struct(F.col("prediction").alias("class_name"), F.lit(0).alias("is_label"),
                 F.lit(1).alias("is_pred"), F.lit(0).alias("hit")))).alias("_e")).select(
        *keys, "_e.*")
    per_class = (entries.groupBy(*keys, "class_name")
                 .agg(F.sum("is_label").cast("long").alias("support"),
                      F.sum("is_pred").alias("_n_pred"), F.sum("hit").alias("_tp")))
    per_class = (per_class
                 .withColumn("precision", _safe_div(F.col("_tp"), F.col("_n_pred")))
                 .withColumn("recall", _safe_div(F.col("_tp"), F.col("support")))
                 .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))
                 .select(*keys, "class_name", "precision", "recall", "f1", "support"))
    total = F.sum("support")
    macro = per_class.groupBy(*keys).agg(
        F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        total.cast("long").alias("support"))
    weighted = per_class.groupBy(*keys).agg(
        F.lit("weighted avg").alias("class_name"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.cast("long").alias("support"))
    return per_class.unionByName(macro).unionByName(weighted)


def signal_flags(calls: DataFrame, accuracies: DataFrame, keys=("symbol", "model")) -> DataFrame:
    """The newest row's call with rounded accuracy and the two display flags.

    ``calls`` has ``keys`` and ``trend``; ``accuracies`` has ``keys`` and an
    unrounded ``accuracy`` (missing means no test rows).
    """
    keys = list(keys)
    out = calls.join(accuracies.select(*keys, "accuracy"), keys, "left")
    rounded = round_half_even_2("accuracy")
    return out.select(*keys, "trend", rounded.alias("accuracy"),
                      buy_call("trend").alias("buy_call"),
                      good_accuracy(rounded).alias("good_accuracy"))
