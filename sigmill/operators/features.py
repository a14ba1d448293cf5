"""Feature tables for the three signal sources, and per-symbol min-max scaling.

Encodings are fitted per symbol, as each symbol is its own market: insider
names are coded by their sorted position among the symbol's names, and the
transaction-code indicators cover the codes seen in the symbol's rows. Both
are computed from small aggregates (distinct names, distinct codes), never by
sorting a symbol's trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmill.operators.labels import filing_order
from sigmill.sources.schemas import ESTIMATE_FIELDS, INCOME_MEASURES, RATING_COUNTS

INSIDER_NUMERIC = ["change", "name_code", "share", "transactionPrice"]


def name_codes(rows: DataFrame) -> DataFrame:
    """Per symbol and name: 0-based position among the symbol's sorted names.

    Names are compared exactly (case, accents, white space), upper case first.
    """
    names = rows.groupBy("symbol", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.partitionBy("symbol").orderBy(F.col("name").asc_nulls_first())
    return names.withColumn("name_code", (F.dense_rank().over(order) - 1).cast("int"))


def symbol_codes(rows: DataFrame) -> DataFrame:
    """Per symbol, its distinct transaction codes sorted by code point."""
    return (rows.groupBy("symbol")
            .agg(F.array_sort(F.collect_set("transactionCode")).alias("codes")))


def code_indicators(rows: DataFrame) -> DataFrame:
    """One 0/1 indicator row per trade and code of its symbol, long layout."""
    codes = symbol_codes(rows)
    return (rows.select("symbol", "row_id", "transactionCode").join(codes, "symbol")
            .select("symbol", "row_id", "transactionCode", F.explode("codes").alias("_code"))
            .select("symbol", "row_id",
                    F.concat(F.lit("transactionCode_"), F.col("_code")).alias("feature"),
                    (F.col("_code") == F.col("transactionCode")).cast("int").alias("value")))


def labelled_trades(labels: DataFrame, trades: DataFrame) -> DataFrame:
    """Label rows with the trade columns the insider features read."""
    t = trades.select(F.col("symbol").alias("_t_symbol"), F.col("row_id").alias("_t_row"),
                      "change", "name", "share", "transactionCode")
    return (labels.join(t, (labels["symbol"] == t["_t_symbol"]) & (labels["row_id"] == t["_t_row"]))
            .drop("_t_symbol", "_t_row"))


def insider_features(rows: DataFrame, latest: DataFrame, codes: DataFrame | None = None
                     ) -> DataFrame:
    """Unscaled insider feature arrays per labelled-table row.

    ``rows`` are label rows joined with their trades (``labelled_trades``);
    ``latest`` holds one ``(symbol, row_id)`` per symbol. ``codes`` defaults to
    each symbol's own codes; pass one shared code list per symbol (for example
    the union over all symbols) to get a fixed width for pooled models.
    """
    nc = name_codes(rows).select(F.col("symbol").alias("_n_symbol"), F.col("name").alias("_n"),
                                 "name_code")
    with_codes = rows.join(nc, (rows["symbol"] == nc["_n_symbol"])
                           & rows["name"].eqNullSafe(nc["_n"]))
    codes = symbol_codes(rows) if codes is None else codes
    with_codes = with_codes.join(codes, with_codes["symbol"] == codes["symbol"]).drop(
        codes["symbol"])
    onehot = F.transform("codes", lambda c: F.when(c == F.col("transactionCode"), 1.0)
                         .otherwise(0.0))
    lt = F.broadcast(latest.select(F.col("symbol").alias("_l_symbol"), F.col("row_id").alias("_l_row")))
    out = with_codes.join(lt, (with_codes["symbol"] == lt["_l_symbol"])
                          & (with_codes["row_id"] == lt["_l_row"]), "left")
    return out.select(
        "symbol", "row_id", F.col("_l_row").isNotNull().alias("latest"), "trend",
        F.concat(F.array(*[F.col(c).cast("double") for c in INSIDER_NUMERIC]), onehot)
        .alias("features"))


def rating_features(labels: DataFrame, splits: DataFrame | None) -> DataFrame:
    """The five analyst counts as features, with the newest-month flag."""
    last = Window.partitionBy("symbol").orderBy(F.desc("month"), F.desc("row_id"))
    out = labels.withColumn("latest", F.row_number().over(last) == 1)
    if splits is not None:
        s = splits.select(F.col("symbol").alias("_s_symbol"), F.col("row_id").alias("_s_row"),
                          "split")
        out = out.join(s, (out["symbol"] == s["_s_symbol"]) & (out["row_id"] == s["_s_row"]),
                       "left").drop("_s_symbol", "_s_row")
    return out.withColumn("features", F.array(*[F.col(c).cast("double") for c in RATING_COUNTS]))


FILING_FEATURES = ESTIMATE_FIELDS + INCOME_MEASURES


def filing_features(labels: DataFrame) -> DataFrame:
    """Twenty estimate fields and six reported measures per matched filing."""
    first = filing_order()
    return (labels.withColumn("latest", F.row_number().over(first) == 1)
            .withColumn("features", F.array(*[F.col(c).cast("double") for c in FILING_FEATURES])))


# ---------------------------------------------------------------- scaling

def training_bounds(rows: DataFrame, is_train) -> DataFrame:
    """Per symbol, element-wise min and max of the training feature arrays.

    One row per symbol: the table is as small as the number of symbols.
    """
    exploded = rows.where(is_train).select("symbol", F.posexplode("features").alias("pos", "x"))
    per_pos = exploded.groupBy("symbol", "pos").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    return (per_pos.groupBy("symbol")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "lo", "hi"))).alias("bounds")))


def min_max_scale(rows: DataFrame, bounds: DataFrame, out: str = "features",
                  keep_unbounded: bool = False) -> DataFrame:
    """Scale ``features`` with per-symbol bounds: ``(x - lo) / (hi - lo)``.

    A zero range divides by 1; nothing is clipped, so rows outside the
    training range leave [0, 1]. Symbols without bounds (no training rows) are
    dropped, or kept with null features when ``keep_unbounded``.
    """
    b = F.broadcast(bounds.select(F.col("symbol").alias("_b_symbol"), "bounds"))
    joined = rows.join(b, rows["symbol"] == b["_b_symbol"],
                       "left" if keep_unbounded else "inner").drop("_b_symbol")

    def scale(x, bd):
        span = bd["hi"] - bd["lo"]
        return F.when(span == 0, x - bd["lo"]).otherwise((x - bd["lo"]) / span)

    return joined.withColumn(out, F.zip_with("features", "bounds", scale)).drop("bounds")


def fill_missing(rows: DataFrame, is_train, out: str = "features") -> DataFrame:
    """Fill null and NaN features from the training rows and mark the rows that had any.

    A gap gets the mean of the symbol's training rows, else of all training
    rows, else 0. One more feature, 1 for rows with a gap, is appended. A null
    array counts as all gaps, so every row can be scored. Only the overall
    means, one number for each feature, go through the driver.
    """
    width = rows.agg(F.max(F.size("features"))).first()[0] or 0
    known = (rows.where(is_train).select("symbol", F.posexplode("features").alias("pos", "x"))
             .where(F.col("x").isNotNull() & ~F.isnan("x")))
    overall = {r["pos"]: r["mean"] for r in known.groupBy("pos").agg(F.avg("x").alias("mean")).collect()}
    own = (known.groupBy(F.col("symbol").alias("_m_symbol"), "pos").agg(F.avg("x").alias("mean"))
           .groupBy("_m_symbol").agg(F.map_from_entries(F.collect_list(F.struct("pos", "mean"))).alias("_own")))
    known_value = lambda i: F.nullif(F.get("features", F.lit(i)), F.lit(float("nan")))
    gap = F.lit(False)
    for i in range(width):
        gap = gap | known_value(i).isNull()
    filled = [F.coalesce(known_value(i), F.try_element_at("_own", F.lit(i)), F.lit(float(overall.get(i, 0.0))))
              for i in range(width)]
    joined = rows.join(own, rows["symbol"] == own["_m_symbol"], "left")
    return joined.withColumn(out, F.array(*filled, gap.cast("double"))).drop("_m_symbol", "_own")
