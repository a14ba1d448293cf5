"""Spellings of made-up names, against comparing every pair."""

from itertools import combinations

from sigmill.operators.identities import identify_names, name_form
from sigmill.plans.quality import insider_identities


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def people_of(rows):
    """First form of each form's person, from (symbol, form) pairs."""
    root = {form: form for _, form in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_symbol = {}
    for symbol, form in set(rows):
        by_symbol.setdefault(symbol, []).append(form.split(" "))
    for forms in by_symbol.values():
        for a, b in combinations(forms, 2):
            apart = [(x, y) for x, y in zip(a, b) if x != y]
            if len(a) == len(b) and len(apart) == 1 and min(map(len, apart[0])) >= 5 and one_apart(*apart[0]):
                low, high = sorted((find(" ".join(a)), find(" ".join(b))))
                root[high] = low
    return {form: find(form) for form in root}


NAMES = [("A", n) for n in (
    "MORVAN Elise K", "Morvan, Elise K. ", "Morven Elise K", "Morvan Elise J", "Morvan Elis K", "Morvan Elise", "Morvans Elise K",
    "Morvenn Elise K", "Lee Ann", "Lea Ann", "Lee Ann", "Élodie Brun", "Elodie Brun", "Smithe John", "Smith John", "Smith Johan")]
NAMES += [("B", "Morvans Elise K"), ("B", "Morvanst Elise K"), ("C", "Smythe John"), ("C", ""), ("C", " . ")]


def test_people_equal_comparing_all_pairs(spark):
    trades = spark.createDataFrame(NAMES + NAMES[:3], "symbol string, name string")
    found = {r["name"]: r for r in identify_names(trades).collect()}
    forms = {r["name"]: r["form"] for r in trades.select("name", name_form("name").alias("form")).collect()}
    assert forms["Morvan, Elise K. "] == "morvan elise k" and forms["Lee Ann"] == "lee ann" and forms[" . "] == ""
    expected = people_of([(s, forms[n]) for s, n in NAMES])
    assert {n: r["person"] for n, r in found.items()} == {n: expected[forms[n]] for _, n in NAMES}
    assert found["MORVAN Elise K"]["n_trades"] == 2 and found["Morvanst Elise K"]["person"] == "morvan elise k"


def test_people_of_the_trades_table(spark, sf01):
    trades = spark.read.parquet(f"{sf01}/insider_trades.parquet")
    rows = trades.select("symbol", name_form("name").alias("form")).distinct().collect()
    expected = people_of([(r["symbol"], r["form"]) for r in rows])
    found = insider_identities(spark, sf01).withColumn("form", name_form("name")).collect()
    assert all(r["person"] == expected[r["form"]] for r in found)
    assert len(found) == trades.select("name").distinct().count() and sum(r["n_trades"] for r in found) == trades.count()
