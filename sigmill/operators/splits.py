"""Train / test splits per symbol: stratified by class for trades and filings,
chronological for ratings, plus validation tails, walk-forward and stacking folds.

Trade splits pick rows of a class by a hash of the row key, numbered with
``number_rows_bucketed`` on a hash prefix, so a symbol holding a large share of
the trades is numbered in many small slices and the choice never depends on
partitioning. Rating and filing series are short (one row per month or fiscal
period) and use plain windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmill.functions.columns import class_code, hash_order
from sigmill.operators.sequence import number_rows_bucketed


def _n_test(n):
    """``ceil(0.2 n)`` in integer arithmetic."""
    return F.floor((F.col(n) + 4) / 5).cast("long")


def class_quotas(rows: DataFrame, label: str = "trend") -> DataFrame:
    """Training places per symbol and class by largest remainder.

    With ``n`` rows, ``ceil(0.2 n)`` are test. Class ``c`` gets
    ``floor(n_train * n_c / n)`` training places; the places left over go one
    each to the classes with the largest remainders, smaller class code first
    on ties. The table has one row per symbol and class.
    """
    per_class = rows.groupBy("symbol", label).agg(F.count(F.lit(1)).alias("n_c"))
    per_symbol = Window.partitionBy("symbol")
    q = (per_class.withColumn("n", F.sum("n_c").over(per_symbol))
         .withColumn("n_train", F.col("n") - _n_test("n"))
         .withColumn("_num", F.col("n_train") * F.col("n_c"))
         .withColumn("base", F.floor(F.col("_num") / F.col("n")).cast("long"))
         .withColumn("rem", F.col("_num") - F.col("base") * F.col("n")))
    q = q.withColumn("left", F.col("n_train") - F.sum("base").over(per_symbol))
    by_rem = per_symbol.orderBy(F.desc("rem"), class_code(label))
    q = q.withColumn("quota", F.col("base") + F.when(
        F.row_number().over(by_rem) <= F.col("left"), 1).otherwise(0))
    return q.select("symbol", label, "n_c", "quota")


def split_order(seed: int = 42):
    """Hash order of rows within a class; its first hex digits slice the numbering."""
    return hash_order(seed, F.col("symbol"), F.col("row_id"))


def stratified_split(rows: DataFrame, label: str = "trend", seed: int = 42) -> DataFrame:
    """Add ``split`` (train / test) with exact class quotas and ``split_rank``.

    ``split_rank`` is the row's position within its symbol and class in hash
    order; the first ``quota`` rows of each class train.
    """
    keyed = rows.withColumn("_h", split_order(seed))
    ranked = number_rows_bucketed(keyed, ["symbol", label], ["_h", "row_id"],
                                  F.conv(F.substring("_h", 1, 5), 16, 10).cast("long"),
                                  "split_rank")
    q = class_quotas(rows, label).select(F.col("symbol").alias("_q_symbol"),
                                         F.col(label).alias("_q_label"), "quota")
    out = ranked.join(F.broadcast(q), (ranked["symbol"] == q["_q_symbol"]) & (ranked[label] == q["_q_label"]))
    return (out.withColumn("split", F.when(F.col("split_rank") <= F.col("quota"), "train")
                           .otherwise("test"))
            .drop("_q_symbol", "_q_label", "quota"))


def validation_tail_by_hash(split_rows: DataFrame, seed: int = 42) -> DataFrame:
    """Among training rows in split (hash) order, mark the trailing fifth.

    The first ``floor(4 m / 5)`` of ``m`` training rows get ``role`` fit, the
    rest monitor.
    """
    train = split_rows.where(F.col("split") == "train").withColumn("_h", split_order(seed))
    ranked = number_rows_bucketed(train, ["symbol"], ["_h", "row_id"],
                                  F.conv(F.substring("_h", 1, 5), 16, 10).cast("long"), "_pos")
    m = train.groupBy(F.col("symbol").alias("_m_symbol")).agg(F.count(F.lit(1)).alias("_m"))
    out = ranked.join(m, ranked["symbol"] == m["_m_symbol"])
    return (out.withColumn("role", F.when(F.col("_pos") <= F.floor(F.col("_m") * 4 / 5), "fit")
                           .otherwise("monitor"))
            .drop("_m_symbol", "_m", "_pos", "_h"))


def stacking_folds(split_rows: DataFrame, folds: int = 5, label: str = "trend") -> DataFrame:
    """Cut training rows into ``folds`` stratified, unshuffled folds per symbol.

    Within a symbol and class, rows in split order are cut into contiguous
    blocks whose sizes differ by at most one.
    """
    train = split_rows.where(F.col("split") == "train")
    n_c = train.groupBy(F.col("symbol").alias("_f_symbol"), F.col(label).alias("_f_label")).agg(
        F.count(F.lit(1)).alias("_n_c"))
    out = train.join(n_c, (train["symbol"] == n_c["_f_symbol"]) & (train[label] == n_c["_f_label"]))
    return (out.withColumn("fold", F.floor((F.col("split_rank") - 1) * folds / F.col("_n_c"))
                           .cast("int"))
            .drop("_f_symbol", "_f_label", "_n_c"))


# ---------------------------------------------------------------- ratings

def chronological_split(rows: DataFrame) -> DataFrame:
    """Order by month then ``row_id``; the newest ``ceil(0.2 n)`` rows are test."""
    order = Window.partitionBy("symbol").orderBy("month", "row_id")
    n = Window.partitionBy("symbol")
    return (rows.withColumn("position", F.row_number().over(order).cast("int"))
            .withColumn("_n", F.count(F.lit(1)).over(n))
            .withColumn("split", F.when(F.col("position") > F.col("_n") - _n_test("_n"), "test")
                        .otherwise("train"))
            .drop("_n"))


def validation_tail(train_rows: DataFrame, position: str = "position") -> DataFrame:
    """First ``floor(4 m / 5)`` of ``m`` training rows in order fit, the rest monitor."""
    order = Window.partitionBy("symbol").orderBy(position)
    n = Window.partitionBy("symbol")
    return (train_rows.withColumn("_i", F.row_number().over(order))
            .withColumn("_m", F.count(F.lit(1)).over(n))
            .withColumn("role", F.when(F.col("_i") <= F.floor(F.col("_m") * 4 / 5), "fit")
                        .otherwise("monitor"))
            .drop("_i", "_m"))


def walk_forward_splits(rows: DataFrame, n_splits: int = 6, position: str = "position"
                        ) -> DataFrame:
    """Expanding-window folds: test blocks of ``n div (n_splits + 1)`` rows at the end.

    Fold ``f`` tests positions ``n - (S - f) k + 1 .. n - (S - f - 1) k`` and
    trains on positions ``1 .. n - (S - f) k``. Symbols with ``k = 0`` give none.
    """
    s = n_splits
    n = Window.partitionBy("symbol")
    sized = (rows.withColumn("_n", F.count(F.lit(1)).over(n))
             .withColumn("_k", F.floor(F.col("_n") / (s + 1)))
             .where(F.col("_k") > 0)
             .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(s - 1)))))
    end_train = F.col("_n") - (F.lit(s) - F.col("fold")) * F.col("_k")
    role = (F.when(F.col(position) <= end_train, "train")
            .when(F.col(position) <= end_train + F.col("_k"), "test"))
    return (sized.withColumn("role", role).where(F.col("role").isNotNull())
            .withColumn("fold", F.col("fold").cast("int")).drop("_n", "_k"))
