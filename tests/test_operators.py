"""Hand-worked cases of the label, feature, split and vote operators on small
rows built here, plus properties that must hold whatever the partitioning."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sigmill.functions import columns as C
from sigmill.functions import text as TX
from sigmill.operators import ensembles as EN
from sigmill.operators import features as FE
from sigmill.operators import labels as L
from sigmill.operators import splits as SP
from sigmill.operators.sequence import number_rows, number_rows_bucketed
from sigmill.operators.timeseries import monthly_max_price, three_month_peak

D = dt.date


def _calendar_peaks(spark, closes_newest_first, rows):
    start = D(2020, 1, 1)
    n = len(closes_newest_first)
    history = spark.createDataFrame(
        [("S", start + dt.timedelta(days=n - 1 - i), c) for i, c in enumerate(closes_newest_first)],
        "symbol string, price_date date, adj_close double")
    no_trades = spark.createDataFrame([], "symbol string, filingDate date, row_id bigint, "
                                          "transactionPrice double")
    out = L.trade_calendar_rows(no_trades, history, rows)
    return [r.peak_price for r in out.orderBy(F.desc("price_date")).collect()]


def test_trailing_peak_worked_example(spark):
    assert _calendar_peaks(spark, [50.0, 10.0, 40.0, 20.0, 30.0, 5.0], 3) == [
        10.0, 40.0, 40.0, 40.0, 30.0, 30.0]
    assert _calendar_peaks(spark, [7.0], 30) == [None]


def test_trailing_peak_matches_row_frame_with_same_day_trades(spark):
    """The day-level evaluation equals a plain row frame, even with dozens of
    trades on one day and days without trades (prices and trades made up)."""
    rnd = random.Random(7)
    days = [D(2021, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    prices = [("S", d, None if rnd.random() < 0.05 else round(rnd.uniform(10, 50), 2))
              for d in days]
    trades, rid = [], 0
    for d in days:
        k = rnd.choice([0, 0, 1, 2, 3, 45])
        for _ in range(k):
            rid += 1
            trades.append(("S", d, rid, round(rnd.uniform(10, 50), 2)))
    history = spark.createDataFrame(prices, "symbol string, price_date date, adj_close double")
    priced = spark.createDataFrame(trades, "symbol string, filingDate date, row_id bigint, "
                                           "transactionPrice double")
    for rows in (30, 5, 3):
        found = L.trade_calendar_rows(priced, history, rows).collect()
        got = {(r.price_date, r.row_id): r.peak_price for r in found}
        ends = {(r.price_date, r.row_id): r.window_end for r in found}
        # Brute force: the joined series newest first, shift, trailing max.
        by_day = {}
        for t in trades:
            by_day.setdefault(t[1], []).append(t[2])
        series = []
        for _, d, close in sorted(prices, key=lambda p: p[1], reverse=True):
            ids = sorted(by_day.get(d, [])) or [None]
            series += [(d, i, close) for i in ids]
        shifted = [series[i + 1][2] if i + 1 < len(series) else None for i in range(len(series))]
        for i, (d, i_d, _) in enumerate(series):
            window = [v for v in shifted[max(0, i - rows + 1): i + 1] if v is not None]
            assert got[(d, i_d)] == (max(window) if window else None), (rows, d, i_d)
            seen = [x[0] for x in series[max(0, i - rows + 1) + 1: i + 2]]
            assert ends[(d, i_d)] == max(seen, default=None), (rows, d, i_d)


def test_monthly_peaks_and_centred_peak(spark):
    daily = spark.createDataFrame(
        [("S", D(2020, 1, 10), 10.0), ("S", D(2020, 1, 12), 12.0), ("S", D(2020, 3, 9), 9.0)],
        "symbol string, price_date date, adj_close double")
    rows = monthly_max_price(daily).orderBy("month").collect()
    assert [(r.month, r.max_close, r.n_days) for r in rows] == [
        (D(2020, 1, 1), 12.0, 2), (D(2020, 2, 1), None, 0), (D(2020, 3, 1), 9.0, 1)]
    monthly = spark.createDataFrame(
        [("S", D(2020, m, 1), v) for m, v in zip(range(1, 7), [50.0, 10.0, 40.0, 20.0, 30.0, 5.0])],
        "symbol string, month date, max_close double")
    peaks = [r.three_month_peak for r in three_month_peak(monthly).orderBy("month").collect()]
    assert peaks == [10.0, 40.0, 40.0, 40.0, 30.0, 30.0]


def test_change_and_labels(spark):
    df = spark.createDataFrame([(95.0, 100.0), (100.0, 105.2), (100.0, 106.0), (100.0, None),
                                (1.0, 0.0)], "base double, later double")
    rows = df.select(C.pct_change("base", "later").alias("p")).select(
        "p", C.trend_label("p").alias("t")).collect()
    assert [None if r.p is None else round(r.p, 2) for r in rows] == [5.0, 4.94, 5.66, None, None]
    assert [r.t for r in rows] == ["Hold", "Hold", "Buy", None, None]
    three = spark.createDataFrame([(-5.0,), (-4.9,), (5.0,), (5.1,)], "p double").select(
        C.trend_label_3way("p").alias("t")).collect()
    assert [r.t for r in three] == ["Sell", "Hold", "Hold", "Buy"]


def test_name_codes_sort_by_code_point(spark):
    rows = spark.createDataFrame([("X", n) for n in ["S", "A", "a", "S", "Lee ", "LEE"]],
                                 "symbol string, name string")
    codes = {r.name: r.name_code for r in FE.name_codes(rows).collect()}
    assert [codes[n] for n in ["S", "A", "a", "S"]] == [3, 0, 4, 3]
    assert codes["LEE"] < codes["Lee "]


def test_min_max_scaling_uses_training_bounds(spark):
    rows = spark.createDataFrame(
        [("X", 1, "train", [1.0, 7.0]), ("X", 2, "train", [3.0, 7.0]), ("X", 3, "test", [5.0, 9.0])],
        "symbol string, row_id int, split string, features array<double>")
    bounds = FE.training_bounds(rows, F.col("split") == "train")
    out = {r.row_id: r.features for r in FE.min_max_scale(rows, bounds).collect()}
    assert out == {1: [0.0, 0.0], 2: [1.0, 0.0], 3: [2.0, 2.0]}


def test_class_quotas_largest_remainder(spark):
    rows = spark.createDataFrame([("X", i, "Buy" if i < 7 else "Hold") for i in range(11)],
                                 "symbol string, row_id long, trend string")
    split = SP.stratified_split(rows)
    counts = {(r.trend, r.split): r["count"] for r in split.groupBy("trend", "split").count()
              .collect()}
    assert counts == {("Buy", "train"): 5, ("Buy", "test"): 2, ("Hold", "train"): 3,
                      ("Hold", "test"): 1}
    one = SP.stratified_split(spark.createDataFrame([("Y", 1, "Buy")],
                                                    "symbol string, row_id long, trend string"))
    assert [r.split for r in one.collect()] == ["test"]


def test_chronological_split_tail_and_walk_forward(spark):
    rows = spark.createDataFrame([("X", i, D(2015, 1, 1) + dt.timedelta(days=31 * i))
                                  for i in range(1, 67)], "symbol string, row_id long, month date")
    split = SP.chronological_split(rows)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 52, "test": 14}
    tail = SP.validation_tail(split.where("split = 'train'"))
    assert {r.role: r["count"] for r in tail.groupBy("role").count().collect()} == {
        "fit": 41, "monitor": 11}
    small = spark.createDataFrame([("X", i, i) for i in range(1, 17)],
                                  "symbol string, row_id long, position int")
    folds = SP.walk_forward_splits(small).groupBy("fold", "role").count().collect()
    sizes = {(r.fold, r.role): r["count"] for r in folds}
    assert [sizes[(f, "test")] for f in range(6)] == [2] * 6
    assert [sizes[(f, "train")] for f in range(6)] == [4, 6, 8, 10, 12, 14]


def _preds(spark, rows):
    return spark.createDataFrame(rows, "source string, model string, symbol string, row_id long, "
                                       "label string, prediction string, probability array<double>")


def test_soft_and_majority_votes(spark):
    preds = _preds(spark, [
        ("insider", "gbt", "X", 1, "Hold", "Buy", [0.6, 0.4]),
        ("insider", "random_forest", "X", 1, "Hold", "Buy", [0.6, 0.4]),
        ("insider", "mlp", "X", 1, "Hold", "Hold", [0.1, 0.9]),
        ("insider", "gbt", "X", 2, "Buy", "Buy", [0.5, 0.5]),
        ("insider", "random_forest", "X", 2, "Buy", "Buy", [0.5, 0.5]),
        ("insider", "mlp", "X", 2, "Buy", "Hold", [0.5, 0.5]),
    ])
    soft = {r.row_id: r.prediction for r in EN.soft_vote(preds).collect()}
    assert soft == {1: "Hold", 2: "Buy"}
    hard = {r.row_id: (r.n_buy_votes, r.prediction) for r in EN.majority_vote(preds).collect()}
    assert hard == {1: (2, "Buy"), 2: (2, "Buy")}
    tie = _preds(spark, [("s", m, "X", 1, "Buy", p, [0.5, 0.5])
                         for m, p in zip(["a", "b", "c", "d"], ["Hold", "Buy", "Hold", "Buy"])])
    assert EN.majority_vote(tie, models=("a", "b", "c", "d")).first().prediction == "Buy"


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.625,), (0.5,)], "a double")
    assert [r.r for r in df.select(C.round_half_even_2("a").alias("r")).collect()] == [
        0.12, 0.62, 0.5]


def test_question_and_answer_text(spark):
    # Questions and replies below are made up for the test.
    q = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, 'say "hi"')],
                              "id long, q string")
    rows = q.select("id", TX.question_accepted("q").alias("ok"),
                    TX.quoted_prompt("q").alias("p")).orderBy("id").collect()
    assert [r.ok for r in rows] == [False, False, True, True]
    assert rows[3].p == '"say "hi""'
    a = spark.createDataFrame([("a SUCCESS: b SUCCESS: c",), ("abc",), ("###a####b###",)],
                              "reply string")
    answers = [r.x for r in a.select(TX.answer_text("reply").alias("x")).collect()]
    assert answers[:2] == [" c", "abc"]
    parts = a.select(TX.split_literal(F.col("reply")).alias("s")).collect()[2].s
    assert parts == ["", "a", "#b", ""]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_row_numbers_do_not_depend_on_partitioning(spark, partitions):
    rnd = random.Random(3)
    data = [("HOT" if rnd.random() < 0.6 else f"S{rnd.randint(1, 5)}", rnd.randint(0, 30),
             rnd.choice(["a", "b", None])) for _ in range(2000)]
    df = spark.createDataFrame(data, "symbol string, v int, w string").repartition(partitions)
    ranged = number_rows(df, ["symbol"], ["v", "w"], "n", partitions=partitions + 2)
    sliced = number_rows_bucketed(df, ["symbol"], ["v", "w"], F.col("v"), "n")
    expected = {}
    for sym in {d[0] for d in data}:
        key = sorted((d for d in data if d[0] == sym),
                     key=lambda d: (d[1], d[2] is not None, d[2] or ""))
        expected[sym] = [(d[1], d[2]) for d in key]
    for out in (ranged, sliced):
        got = {}
        for r in out.collect():
            got.setdefault(r.symbol, {})[r.n] = (r.v, r.w)
        for sym, seq in expected.items():
            assert [got[sym][i + 1] for i in range(len(seq))] == seq


def test_row_numbers_hold_without_exchange_reuse(spark):
    """Every row is kept and numbered once when Spark computes the ranges of each use anew."""
    rows = spark.range(40_000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = (number_rows(rows, ["k"], ["v"], "n", partitions=64).groupBy("k")
               .agg(F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.max("n").alias("last")).collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sum(r.rows for r in got) == 40_000
    assert all(r.rows == r.numbers == r.last for r in got)


def test_numbered_rows_are_not_dealt_out_again(spark, capsys):
    rows = spark.range(200).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    number_rows(rows, ["k"], ["v"], "n").explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_a_day_hands_on_no_more_frames_than_it_has_rows(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(60)]
    history = spark.createDataFrame([("A", d, float(i)) for i, d in enumerate(days)], "symbol string, price_date date, adj_close double")
    trades = spark.createDataFrame([("A", days[i % 20], i) for i in range(1000)], "symbol string, filingDate date, row_id long")
    found = L._calendar_days(trades, history, 30).select("n_rows", F.size("frames").alias("n")).collect()
    assert {(r["n_rows"], r["n"]) for r in found} == {(50, 31), (1, 1)}


def test_quotas_go_to_the_rows_of_a_split(spark, capsys):
    rows = spark.range(50).selectExpr("'A' symbol", "id row_id", "if(id % 2 = 0, 'Buy', 'Hold') trend")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        SP.stratified_split(rows).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in capsys.readouterr().out
