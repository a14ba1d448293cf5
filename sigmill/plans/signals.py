"""Signal jobs: train the classifiers of each source and report their calls.

For each source the feature rows are split per symbol (train / test) plus one
newest row per symbol that is only scored. Models are fitted on the pooled
training rows of the symbols passed in, then score the test rows and the
newest rows. ``signals`` gives, per symbol and model, the call on the newest
row, the hold-out accuracy and the number of test rows.

The prepared table is written to the shared folder before fitting: every
fit reads it many times, and the checkpoint also cuts the lineage so a lost
executor never replays the label pipeline.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.ml.functions import array_to_vector

from sigmill.functions.columns import class_code, round_half_even_2
from sigmill.operators import ensembles as EN
from sigmill.operators import features as FE
from sigmill.operators import models as MD
from sigmill.operators import splits as SP
from sigmill.operators.labels import filing_order
from sigmill.plans.context import MarketData
from sigmill.plans.features import (filing_feature_table, insider_feature_table,
                                    insider_rows, rating_feature_table)
from sigmill.session import materialize, new_output_path, shared_folder

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = ["source", "model", "symbol", "row_id", "split", "label", "prediction",
                      "probability"]
SIGNAL_COLUMNS = ["source", "symbol", "model", "trend", "accuracy", "n_test"]


@dataclass
class ModelSettings:
    """Model settings of one source."""
    source: str
    forest_depth: int = 43
    rounds: int = 100
    trees: int = 100
    network_iterations: int = 50
    stacking: bool = True
    average: bool = True
    folds: int = 5
    n_classes: int = 2
    models: list[str] = field(default_factory=lambda: ["gbt", "random_forest", "mlp"])
    complete_only: bool = False  # leave rows with a gap out of the results, too
    variant: str = ""


# ---------------------------------------------------------------- preparation

def global_codes(rows: DataFrame) -> DataFrame:
    """Every symbol mapped to the sorted union of all codes: one fixed width.

    Transaction codes form a short vocabulary, so the distinct codes are the
    one list that is brought to the driver, to become a literal array.
    """
    codes = sorted(r[0] for r in rows.select("transactionCode").distinct().collect()
                   if r[0] is not None)
    union = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")
    return rows.select("symbol").distinct().select("symbol", union.alias("codes"))


def scaled_by_training_rows(labelled_split: DataFrame, latest: DataFrame) -> DataFrame:
    """Split rows and newest rows, scaled by the bounds of each symbol's training rows."""
    rows = labelled_split.unionByName(latest, allowMissingColumns=True)
    bounds = FE.training_bounds(rows, F.col("split") == "train")
    # A symbol without training rows keeps its rows, scaled to null; they are
    # filled from the other symbols before training.
    return FE.min_max_scale(rows, bounds, keep_unbounded=True)


def prepare_insider(m: MarketData, three_way: bool = False, folds: int = 5) -> DataFrame:
    """Scaled insider rows with ``split`` (train / test / latest), fit role and fold."""
    if three_way:
        from sigmill.operators.labels import insider_trade_labels
        labels = insider_trade_labels(m.trades, m.prices, m.as_of, m.limit, three_way=True)
        rows = FE.labelled_trades(labels, m.trades)
        from sigmill.operators.selection import latest_trade
        latest = latest_trade(rows.select("symbol", "row_id", "filingDate"))
        feats = FE.insider_features(rows, latest, global_codes(rows))
    else:
        rows = insider_rows(m)
        feats = insider_feature_table(m, global_codes(rows))
    feats = materialize(feats.withColumn("gap", MD.has_null_feature()), "insider_features")
    labelled = feats.where(F.col("trend").isNotNull() & ~F.col("latest"))
    split = materialize(SP.stratified_split(labelled), "insider_split")
    roles = SP.validation_tail_by_hash(split).select(
        F.col("symbol").alias("_r_symbol"), F.col("row_id").alias("_r_row"), "role")
    fold = SP.stacking_folds(split, folds).select(
        F.col("symbol").alias("_f_symbol"), F.col("row_id").alias("_f_row"), "fold")
    split = (split.join(roles, (split["symbol"] == roles["_r_symbol"])
                        & (split["row_id"] == roles["_r_row"]), "left")
             .join(fold, (split["symbol"] == fold["_f_symbol"])
                   & (split["row_id"] == fold["_f_row"]), "left")
             .select("symbol", "row_id", "trend", "features", "gap", "split", "role", "fold"))
    latest = feats.where(F.col("latest")).select("symbol", "row_id", "trend", "features", "gap",
                                                 F.lit("latest").alias("split"))
    return scaled_by_training_rows(split, latest)


def prepare_ratings(m: MarketData, folds: int = 5) -> DataFrame:
    """Unscaled rating rows with chronological split, network role and folds."""
    feats = rating_feature_table(m)
    labelled = feats.where(F.col("trend").isNotNull() & F.col("split").isNotNull())
    train = labelled.where(F.col("split") == "train")
    role = SP.validation_tail(train.select("symbol", "row_id", F.struct("month", "row_id")
                                           .alias("position"))).select(
        F.col("symbol").alias("_r_symbol"), F.col("row_id").alias("_r_row"), "role")
    by_class = Window.partitionBy("symbol", "trend").orderBy("month", "row_id")
    n_c = Window.partitionBy("symbol", "trend")
    train = (train.withColumn("_rank", F.row_number().over(by_class))
             .withColumn("fold", F.floor((F.col("_rank") - 1) * folds / F.count(F.lit(1)).over(n_c))
                         .cast("int")).drop("_rank"))
    train = train.join(role, (train["symbol"] == role["_r_symbol"])
                       & (train["row_id"] == role["_r_row"]), "left")
    test = labelled.where(F.col("split") == "test")
    latest = feats.where(F.col("latest")).withColumn("split", F.lit("latest"))
    cols = ["symbol", "row_id", "trend", "features", "split"]
    return (train.select(*cols, "role", "fold")
            .unionByName(test.select(*cols), allowMissingColumns=True)
            .unionByName(latest.select(*cols), allowMissingColumns=True))


def prepare_filings(m: MarketData, folds: int = 5) -> DataFrame:
    """Scaled filing rows with stratified split, network role and fold; ``row_id``
    is the filing's rank newest first."""
    feats = filing_feature_table(m).withColumn("row_id", F.row_number().over(filing_order())
                                               .cast("long"))
    labelled = feats.where(F.col("trend").isNotNull() & ~F.col("latest"))
    split = SP.stratified_split(labelled.select("symbol", "row_id", "trend", "features"))
    roles = SP.validation_tail_by_hash(split).select(
        F.col("symbol").alias("_r_symbol"), F.col("row_id").alias("_r_row"), "role")
    fold = SP.stacking_folds(split, folds).select(
        F.col("symbol").alias("_f_symbol"), F.col("row_id").alias("_f_row"), "fold")
    split = (split.join(roles, (split["symbol"] == roles["_r_symbol"])
                        & (split["row_id"] == roles["_r_row"]), "left")
             .join(fold, (split["symbol"] == fold["_f_symbol"])
                   & (split["row_id"] == fold["_f_row"]), "left")
             .select("symbol", "row_id", "trend", "features", "split", "role", "fold"))
    latest = feats.where(F.col("latest")).select("symbol", "row_id", "trend", "features",
                                                 F.lit("latest").alias("split"))
    return scaled_by_training_rows(split, latest)


# ---------------------------------------------------------------- training

@dataclass
class TrainedSource:
    predictions: DataFrame      # PREDICTION_COLUMNS, test and latest rows
    labelled_symbols: DataFrame  # one row per symbol with a labelled row
    oof: DataFrame | None = None
    held: DataFrame | None = None  # training rows kept in memory; release when done
    gaps: DataFrame | None = None  # rows with a null feature, per symbol and split
    filled: DataFrame | None = None  # written rows that the models read
    fitted: dict = field(default_factory=dict)  # models by name; None where no row could teach


def _finalise(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label_code", class_code("trend"))


def train_source(prepared: DataFrame, settings: ModelSettings,
                 parallelism: int = 8) -> TrainedSource:
    """Fit the source's models on its training rows and score test and latest rows.

    Every test and latest row is scored: gaps in features are filled from the
    training rows, and a model without training rows predicts their most
    frequent class (the first class if there is none). Rows marked in a column
    ``gap`` teach no model; with ``complete_only`` they are not scored either.
    """
    spark = prepared.sparkSession
    shared_folder(spark)
    prepared = materialize(prepared, f"{settings.source}_prepared")
    labelled_symbols = prepared.where(F.col("trend").isNotNull()).select("symbol").distinct()
    gap = F.col("gap") if "gap" in prepared.columns else F.lit(False)
    gaps = prepared.where(gap).groupBy("symbol", "split").agg(F.count("*").alias("n_rows"))
    # Every model and every scoring reads these rows; they are filled once.
    filled = materialize(FE.fill_missing(prepared, F.col("split") == "train"), f"{settings.source}_filled")
    clean = MD.with_vector(_finalise(filled))
    train = clean.where((F.col("split") == "train") & ~gap)
    scored = clean.where(F.col("split").isin("test", "latest"))
    if settings.complete_only:
        scored = scored.where(~gap)
    n_train = train.count()
    train = MD.sized_for_fitting(train, n_train).persist()
    nc = settings.n_classes
    first = clean.select("features").first()
    if first is None:
        return TrainedSource(spark.createDataFrame([], _prediction_schema(nc)), labelled_symbols)
    n_features = len(first[0])
    shares = MD.class_shares(train, nc)
    role = F.col("role") if "role" in train.columns else F.lit(None)
    builders = {
        "gbt": lambda: (MD.boosted_trees(settings.rounds, n_classes=nc), train),
        "random_forest": lambda: (MD.random_forest(settings.trees, settings.forest_depth, n_classes=nc),
                                  train),
        "mlp": lambda: (MD.network(n_features, nc, settings.network_iterations),
                        train.where(F.coalesce(role, F.lit("fit")) == "fit")),
    }
    needed = [x for x in settings.models if x != "stacking"]
    stack = settings.stacking and nc == 2 and "stacking" in settings.models
    if stack:
        needed += [x for x in ("gbt", "random_forest") if x not in needed]
    jobs = {name: builders[name]() for name in needed}
    if stack:
        for f in range(settings.folds):
            rest = train.where(F.col("fold") != f)
            jobs[("gbt", f)] = (MD.boosted_trees(settings.rounds), rest)
            jobs[("random_forest", f)] = (MD.random_forest(settings.trees,
                                                           settings.forest_depth), rest)
    fitted = MD.fit_all(jobs, parallelism)

    parts = {}
    for name in needed:
        parts[name] = MD.score(fitted[name], scored, nc, shares=shares)
    oof = None
    if stack:
        oof_parts = []
        for f in range(settings.folds):
            held = train.where(F.col("fold") == f)
            g = MD.score(fitted[("gbt", f)], held, nc, shares=shares).select(
                "symbol", "row_id", F.col("probability")[1].alias("gbt_hold_probability"))
            r = MD.score(fitted[("random_forest", f)], held, nc, shares=shares).select(
                F.col("symbol").alias("_s"), F.col("row_id").alias("_r"), "fold", "label_code",
                F.col("probability")[1].alias("rf_hold_probability"))
            oof_parts.append(g.join(r, (g["symbol"] == r["_s"]) & (g["row_id"] == r["_r"]))
                             .drop("_s", "_r"))
        oof = materialize(reduce(DataFrame.unionByName, oof_parts), "oof")
        meta_rows = oof.withColumn("meta_vec", array_to_vector(
            F.array("gbt_hold_probability", "rf_hold_probability")))
        meta = MD.fit_all({"stacking": (MD.meta_logistic(oof.count()), meta_rows)})["stacking"]
        base = parts["gbt"].select("symbol", "row_id", "split", "trend", "label_code",
                                   F.col("probability")[1].alias("_g")).join(
            parts["random_forest"].select(F.col("symbol").alias("_s"), F.col("row_id").alias("_r"),
                                          F.col("probability")[1].alias("_f")),
            (F.col("symbol") == F.col("_s")) & (F.col("row_id") == F.col("_r")))
        base = base.withColumn("meta_vec", array_to_vector(F.array("_g", "_f")))
        parts["stacking"] = MD.score(meta, base, nc, shares=shares)
    preds = _collect(settings.source, {name: parts[name] for name in settings.models if name in parts})
    if settings.average:
        voters = tuple(x for x in settings.models if x != "stacking")
        avg_in = preds.where(F.col("model").isin(*voters))
        voted = EN.soft_vote(avg_in, models=voters,
                             keys=("symbol", "row_id", "split"))
        preds = preds.unionByName(voted.select(
            F.lit(settings.source).alias("source"), F.lit("average").alias("model"), "symbol",
            "row_id", "split", "label", "prediction", "probability"))
    return TrainedSource(preds.select(*PREDICTION_COLUMNS), labelled_symbols, oof, train, gaps, filled,
                         {name: fitted[name] for name in needed})


def _collect(source: str, parts: dict) -> DataFrame:
    frames = [df.select(F.lit(source).alias("source"), F.lit(name).alias("model"), "symbol",
                        "row_id", "split", F.col("trend").alias("label"), "prediction",
                        "probability") for name, df in parts.items()]
    return reduce(DataFrame.unionByName, frames)


def _prediction_schema(n_classes: int) -> str:
    return ("source string, model string, symbol string, row_id bigint, split string, "
            "label string, prediction string, probability array<double>")


def signals(trained: TrainedSource, models: list[str], source: str) -> DataFrame:
    """Per symbol with a labelled row and model: newest-row call, accuracy, test count."""
    preds = trained.predictions
    test = preds.where(F.col("split") == "test").groupBy("symbol", "model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("_acc"))
    calls = preds.where(F.col("split") == "latest").groupBy("symbol", "model").agg(
        F.first("prediction").alias("trend"))
    grid = trained.labelled_symbols.select(
        "symbol", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    return (grid.join(calls, ["symbol", "model"], "left").join(test, ["symbol", "model"], "left")
            .select(F.lit(source).alias("source"), "symbol", "model", "trend",
                    round_half_even_2("_acc").alias("accuracy"),
                    F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test")))


def _write(df: DataFrame, name: str) -> DataFrame:
    path = new_output_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- sources

INSIDER = ModelSettings("insider", forest_depth=43,
                        models=["gbt", "random_forest", "mlp", "stacking"])
RATING = ModelSettings("rating", forest_depth=12,
                       models=["gbt", "random_forest", "mlp", "stacking"])
ESTIMATE = ModelSettings("estimate", forest_depth=43, stacking=False, average=False,
                         models=["gbt", "random_forest", "mlp"])


def _report_models(settings: ModelSettings) -> list[str]:
    return settings.models + (["average"] if settings.average else [])


@dataclass
class SourceRun:
    """Written outputs of one source's training run."""
    signals: DataFrame
    predictions: DataFrame
    oof: DataFrame | None
    gaps: DataFrame | None = None
    filled: DataFrame | None = None
    fitted: dict = field(default_factory=dict)


# Written runs of this process, by session, input files, source and parameters. A
# report that needs a source's models reads the run another job already wrote
# instead of fitting them again.
_RUNS: dict[tuple, SourceRun] = {}


def _run(m: MarketData, settings: ModelSettings, prepare) -> SourceRun:
    key = (id(m.spark), m.folder, m.version, m.as_of, m.limit, m.symbols, settings.source,
           settings.n_classes, tuple(settings.models), settings.variant)
    if key in _RUNS:
        return _RUNS[key]
    trained = train_source(prepare(m), settings)
    preds = _write(trained.predictions, f"{settings.source}_predictions")
    trained.predictions = preds
    sig = _write(signals(trained, _report_models(settings), settings.source),
                 f"{settings.source}_signals")
    oof = _write(trained.oof, f"{settings.source}_oof") if trained.oof is not None else None
    if trained.held is not None:
        trained.held.unpersist()
    gaps = _write(trained.gaps, f"{settings.source}_gaps") if trained.gaps is not None else None
    run = SourceRun(sig, preds, oof, gaps, trained.filled, trained.fitted)
    _RUNS[key] = run
    return run


def insider_run(m: MarketData) -> SourceRun:
    return _run(m, INSIDER, prepare_insider)


def rating_run(m: MarketData) -> SourceRun:
    return _run(m, RATING, prepare_ratings)


def estimate_run(m: MarketData) -> SourceRun:
    return _run(m, ESTIMATE, prepare_filings)


THREE_WAY = ModelSettings("insider", forest_depth=43, stacking=False, n_classes=3,
                          models=["gbt", "random_forest", "mlp"])


def insider_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Five insider-trade models per symbol: call on the newest trade and accuracy."""
    return insider_run(MarketData(spark, folder)).signals.select(*SIGNAL_COLUMNS)


def recommendation_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Five rating-count models per symbol: call on the newest month and accuracy."""
    return rating_run(MarketData(spark, folder)).signals.select(*SIGNAL_COLUMNS)


def estimate_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Three estimate-and-results models per symbol: call on the newest filing."""
    return estimate_run(MarketData(spark, folder)).signals.select(*SIGNAL_COLUMNS)


STACKED_ESTIMATE = replace(ESTIMATE, stacking=True, average=True, models=["gbt", "random_forest", "mlp", "stacking"])


def filing_stacking_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate-and-results models combined by stacking and by averaging: call on the newest filing."""
    run = _run(MarketData(spark, folder), STACKED_ESTIMATE, prepare_filings)
    return run.signals.where(F.col("model").isin("stacking", "average")).select(*SIGNAL_COLUMNS)


def three_way_insider_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Insider models on Sell / Hold / Buy labels: three-way call and accuracy."""
    run = _run(MarketData(spark, folder), THREE_WAY,
               lambda m: prepare_insider(m, three_way=True))
    return run.signals.select("symbol", "model", "trend", "accuracy", "n_test")


def complete_run(m: MarketData, model: str) -> SourceRun:
    """One insider model, fitted and tried on trades without null features.

    The run's ``gaps`` table counts the trades left out, per symbol and split.
    """
    return _run(m, replace(INSIDER, models=[model], average=False, complete_only=True, variant="complete"), prepare_insider)


def _model_rows(spark: SparkSession, folder: str, model: str) -> DataFrame:
    return complete_run(MarketData(spark, folder), model).predictions.select(
        "symbol", "row_id", "split", "label", "prediction", "probability")


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree scores of the insider test trades and newest trades."""
    return _model_rows(spark, folder, "gbt")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest scores of the insider test trades and newest trades."""
    return _model_rows(spark, folder, "random_forest")


def train_neural_net(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward network scores of the insider test trades and newest trades."""
    return _model_rows(spark, folder, "mlp")


def train_stacking(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked logistic regression scores of the insider test and newest trades."""
    return _model_rows(spark, folder, "stacking")


def stacking_oof_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold Hold probabilities of both base models per insider training row."""
    return complete_run(MarketData(spark, folder), "stacking").oof.select(
        "symbol", "row_id", "fold", "gbt_hold_probability", "rf_hold_probability")


BALANCED_FOREST = ModelSettings("estimate", forest_depth=43, stacking=False, average=False,
                                models=["random_forest"], variant="balanced")


def prepare_balanced_filings(m: MarketData) -> DataFrame:
    """Filing rows whose training part is balanced with synthetic minority rows.

    The real stratified split and training bounds are used; test and newest
    rows are never oversampled.
    """
    from sigmill.operators.oversample import smote
    prepared = materialize(prepare_filings(m), "filings_prepared")
    train = prepared.where((F.col("split") == "train") & ~MD.has_null_feature())
    balanced = smote(train.select("symbol", "row_id", "trend", "features")).select(
        "symbol", F.lit(None).cast("long").alias("row_id"), "trend", "features",
        F.lit("train").alias("split"))
    return balanced.unionByName(prepared.where(F.col("split") != "train").select(
        "symbol", "row_id", "trend", "features", "split"))


def smote_forest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest on oversampled filing rows: newest-filing call and accuracy."""
    run = _run(MarketData(spark, folder), BALANCED_FOREST, prepare_balanced_filings)
    return run.signals.select("symbol", F.lit("random_forest_balanced").alias("model"), "trend",
                              "accuracy", "n_test")
