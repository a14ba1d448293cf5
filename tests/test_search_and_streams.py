"""Neighbour search against brute force, oversampling rules, stream restarts
and a small model fit, all on rows built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigmill.operators.features import fill_missing
from sigmill.operators.neighbours import (_Cells, _planes, approximate_neighbours, minority_rows,
                                          nearest_neighbours)
from sigmill.operators.oversample import smote
from sigmill.plans.answers import answer_questions
from sigmill.plans.context import MarketData
from sigmill.plans.signals import ModelSettings, signals, train_source
from sigmill.plans.streams import stream_chat_answers
from sigmill.session import materialize
from sigmill.streaming.filings import FilingStreamPaths, run_filing_ingest
from sigmill.streaming.prices import TouchedSymbols
from sigmill.sources.schemas import TRADES


def _points(spark, n=300, dims=4, seed=11, grid=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sym = "A" if i % 3 else "B"
        # Coarse grid values make many equal distances, to exercise tie-breaks.
        rows.append((sym, i, [float(rnd.randint(0, 6)) / 6 if grid else rnd.random()
                              for _ in range(dims)]))
    return rows, spark.createDataFrame(rows, "symbol string, row_id long, features array<double>")


def _brute(rows, k):
    out = {}
    for sym in {r[0] for r in rows}:
        grp = [r for r in rows if r[0] == sym]
        for a in grp:
            d = sorted((round(math.dist(a[2], b[2]), 12), b[1]) for b in grp if b[1] != a[1])
            out[(sym, a[1])] = d[:k]
    return out


def test_exact_neighbours_match_brute_force(spark):
    rows, df = _points(spark)
    got = {}
    for r in nearest_neighbours(df, ["symbol"], k=5, first_window=2).collect():
        got.setdefault((r.symbol, r.row_id), []).append((r.neighbour_rank, r.distance,
                                                         r.neighbour_row_id))
    expected = _brute(rows, 5)
    assert set(got) == set(expected)
    for key, exp in expected.items():
        ranked = [(d, n) for _, d, n in sorted(got[key])]
        assert [n for _, n in ranked] == [n for _, n in exp], key
        assert all(abs(a[0] - b[0]) < 1e-9 for a, b in zip(ranked, exp))


def test_approximate_neighbours_find_most_pairs(spark):
    rows, df = _points(spark, n=3000, dims=6, seed=5, grid=False)
    exact = _brute(rows, 5)
    got = {}
    for r in approximate_neighbours(df, ["symbol"], k=5).collect():
        got.setdefault((r.symbol, r.row_id), set()).add(r.neighbour_row_id)
    found = sum(len({n for _, n in exp} & got.get(key, set())) for key, exp in exact.items())
    assert found / sum(len(v) for v in exact.values()) >= 0.9
    assert all(got.get(key) for key in exact)


def test_many_equal_rows_are_searched_without_copying_them_around(spark):
    rnd = random.Random(3)
    same = [("A", i, [0.5, 0.5]) for i in range(0, 600, 2)]
    rows = same + [("A", i, [rnd.random(), rnd.random()]) for i in range(1, 600, 2)] + [("B", 1, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "symbol string, row_id long, features array<double>")
    got, exact = {}, _brute(rows, 5)
    for r in nearest_neighbours(df, ["symbol"], k=5, first_window=8).collect():
        got.setdefault((r.symbol, r.row_id), {})[r.neighbour_rank] = r.neighbour_row_id
    assert {key: [n for _, n in found] for key, found in exact.items() if found} == {
        key: [found[i] for i in sorted(found)] for key, found in got.items()}


def test_few_cells_are_reached_by_a_row():
    points = np.random.default_rng(4).random((20_000, 3))
    axis, place, child = _planes(points[::32])
    cells = _Cells([{"axis": axis, "place": place, "child": child}])
    cell = cells.of(np.zeros(len(points), np.int64), points)
    assert np.bincount(cell).max() < 2_000
    visits = 0
    for c in np.unique(cell):
        own = points[cell == c]
        visits += len(cells.reached(c, own, np.full(len(own), 0.04), None)[0])
    assert visits < 3 * len(points)


def test_smote_balances_classes_on_segments(spark):
    rnd = random.Random(2)
    data = [("X", i, "Buy" if i < 12 else "Hold", [rnd.random(), rnd.random()]) for i in range(40)]
    df = spark.createDataFrame(data, "symbol string, row_id long, trend string, "
                                     "features array<double>")
    out = smote(df).collect()
    counts = {}
    for r in out:
        counts[r.trend] = counts.get(r.trend, 0) + 1
    assert counts == {"Buy": 28, "Hold": 28}
    minority = [d[3] for d in data if d[2] == "Buy"]
    for r in out:
        if r.synthetic:
            # Each synthetic row lies on a segment between two minority rows.
            assert any(_on_segment(r.features, a, b) for a in minority for b in minority if a != b)
    assert minority_rows(df).count() == 12


def _on_segment(p, a, b, tol=1e-9):
    ab = [y - x for x, y in zip(a, b)]
    ap = [y - x for x, y in zip(a, p)]
    denom = sum(v * v for v in ab)
    u = sum(x * y for x, y in zip(ab, ap)) / denom
    return -tol <= u <= 1 + tol and all(abs(ap[i] - u * ab[i]) < 1e-7 for i in range(len(ab)))


def test_filing_stream_resumes_without_duplicates(spark, tmp_path):
    # Made-up filings, written as two arriving files.
    rows = [(i, None, None, None, None, f"N{i}", i, "sec", "S" if i % 4 else None, "P", None, 1.0)
            for i in range(10)]
    import datetime as dt
    rows = [r[:2] + (dt.date(2020, 1, 1 + r[0]),) + r[3:] for r in rows]
    rows.append(rows[1])  # a repeated row stays repeated
    src = tmp_path / "incoming"
    first = spark.createDataFrame(rows[:6], TRADES)
    second = spark.createDataFrame(rows[6:], TRADES)
    first.coalesce(1).write.parquet(str(src / "batch1"))
    paths = FilingStreamPaths(source=str(src / "*"), table=str(tmp_path / "table"),
                              quarantine=str(tmp_path / "quarantine"),
                              checkpoint=str(tmp_path / "ckpt"))
    run_filing_ingest(spark, paths)
    second.coalesce(1).write.parquet(str(src / "batch2"))
    run_filing_ingest(spark, paths)
    run_filing_ingest(spark, paths)
    table = spark.read.parquet(paths.table)
    valid = [r for r in rows if r[8] is not None]
    assert table.count() == len(valid)
    assert spark.read.parquet(paths.quarantine).count() == len(rows) - len(valid)


def test_models_learn_a_planted_signal(spark):
    rnd = random.Random(4)
    data = []
    for i in range(400):
        x = rnd.random()
        split = "latest" if i == 0 else ("test" if i % 5 == 0 else "train")
        data.append(("X", i, "Buy" if x > 0.5 else "Hold", [x, rnd.random()], split,
                     "fit", i % 5))
    df = spark.createDataFrame(data, "symbol string, row_id long, trend string, "
                                     "features array<double>, split string, role string, fold int")
    settings = ModelSettings("insider", rounds=5, trees=10, network_iterations=30,
                             models=["gbt", "random_forest", "mlp", "stacking"])
    preds = train_source(df, settings).predictions
    probs = preds.select(F.aggregate("probability", F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in probs.collect())
    acc = (preds.where("split = 'test'").groupBy("model")
           .agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")))
    scores = {r.model: r.a for r in acc.collect()}
    assert scores["gbt"] > 0.85 and scores["random_forest"] > 0.85
    assert set(scores) == {"gbt", "random_forest", "mlp", "stacking", "average"}


@pytest.mark.parametrize("n_train", [0, 1, 3])
def test_small_symbols_keep_every_test_row_and_call(spark, n_train):
    rows = [("X", i, "Hold", [float(i), None if i % 2 else 1.0], "train", "monitor" if i == 0 else "fit", i)
            for i in range(n_train)]
    rows += [("X", 10, "Buy", [None, 2.0], "test", None, None), ("X", 11, None, None, "latest", None, None)]
    df = spark.createDataFrame(rows, "symbol string, row_id long, trend string, "
                                     "features array<double>, split string, role string, fold int")
    trained = train_source(df, ModelSettings("insider", rounds=2, trees=2, network_iterations=3,
                                             models=["gbt", "random_forest", "mlp", "stacking"]))
    found = signals(trained, ["gbt", "random_forest", "mlp", "stacking", "average"], "insider").collect()
    assert len(found) == 5
    assert all(r.n_test == 1 and r.trend == ("Hold" if n_train else "Buy") for r in found)


def test_gaps_are_filled_from_training_rows(spark):
    rows = [("A", 1, [1.0, 4.0], True), ("A", 2, [3.0, None], True), ("A", 3, [None, 9.0], False), ("B", 4, None, False)]
    df = spark.createDataFrame(rows, "symbol string, row_id long, features array<double>, seen boolean")
    found = {r.row_id: r.features for r in fill_missing(df, F.col("seen")).collect()}
    assert found == {1: [1.0, 4.0, 0.0], 2: [3.0, 4.0, 1.0], 3: [2.0, 9.0, 1.0], 4: [2.0, 4.0, 1.0]}


def test_answer_stream_started_again_repeats_nothing(spark, sf001, tmp_path):
    first = stream_chat_answers(spark, sf001, str(tmp_path / "answers")).count()
    again = stream_chat_answers(spark, sf001, str(tmp_path / "answers")).count()
    assert first == again == answer_questions(spark, sf001).count() > 0


def test_a_batch_of_prices_reads_the_trades_numbered_before(spark, sf001):
    market = MarketData(spark, sf001)
    market.trades = market.trades.where("row_id = 1")
    symbols = market.trades.select("symbol").limit(2)
    assert TouchedSymbols(market, materialize(symbols), market.prices).trades.count() == 2
