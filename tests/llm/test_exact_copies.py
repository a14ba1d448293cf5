"""Exact copies against grouping the texts in a dictionary."""

import hashlib
import re
from collections import defaultdict

import pytest

from sigmill.llm.exact_copies import add_documents, new_index

SCHEMA = "doc_id long, text string, id string, key long, turn int"


def normal(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


def table(spark, rows):
    """Documents with extra columns whose names the index uses itself."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)


def brute(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[normal(text)].append(i)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


ROWS = [(1, "one  two"), (2, "one two"), (3, "one\ttwo\n"), (4, "one two "), (5, None), (6, ""), (7, " "), (8, "\n"),
        (9, "é"), (10, "é"), (11, "One two"), (-5, "one two"), (12, "word " * 50_000), (13, "word\n" * 50_000),
        *[(100 + i, "common") for i in range(300)], *[(500 + i, f"text {i % 90}") for i in range(200)]]


@pytest.mark.parametrize("key_bits, capacity", [(60, 200_000), (60, 7), (3, 7), (0, 7)])
def test_verdicts_equal_grouping_by_text(spark, key_bits, capacity):
    index, found = add_documents(new_index(spark), table(spark, ROWS), capacity=capacity, key_bits=key_bits)
    assert sorted(map(tuple, found.collect())) == brute(ROWS)
    sizes = [r["count"] for r in index.entries(spark).groupBy("bucket").count().collect()]
    if key_bits == 60:
        assert max(sizes) <= capacity
    assert (len(sizes) > 1) == (capacity == 7 and key_bits > 0)


def test_every_key_has_one_bucket_after_splits(spark):
    index, _ = add_documents(new_index(spark), table(spark, ROWS), capacity=2)
    share = sum(2.0 ** -(r["bucket"].bit_length() - 1) for r in index.directory(spark).collect())
    assert share == 1.0


def test_later_documents_meet_earlier_ones(spark):
    index, first = add_documents(new_index(spark), table(spark, ROWS[5:]), capacity=20)
    later, second = add_documents(index, table(spark, ROWS[:5] + [(0, "new text"), (9, "é")]), capacity=20)
    verdicts = {r["id"]: r for r in second.collect()}
    assert [verdicts[i]["kept"] for i in (1, 2, 3, 4, 5, 9, 0)] == [False, False, True, False, False, False, True]
    assert verdicts[1]["keep_id"] == -5 and verdicts[1]["group_size"] == 3
    texts = {normal(t) for _, t in ROWS} | {"new text"}
    assert later.entries(spark).count() == len(texts)
    assert index.entries(spark).count() == len({normal(t) for _, t in ROWS[5:]})
    assert sum(r["kept"] for r in first.collect() + list(verdicts.values())) == len(texts)


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rows = [(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")]
    _, found = add_documents(new_index(spark), table(spark, rows))
    kept = [r for r in found.collect() if r["kept"]]
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in kept) == [(0, 2), (3, 3)]


def test_empty_table(spark):
    index, found = add_documents(new_index(spark), table(spark, []))
    assert found.count() == 0
    assert add_documents(index, table(spark, ROWS))[1].count() == len(ROWS)
