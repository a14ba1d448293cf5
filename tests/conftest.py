import math
import os
from pathlib import Path

import duckdb
import pytest

from sigmill.session import build_session

TABLES = ["insider_trades", "daily_prices", "analyst_ratings", "analyst_estimates",
          "income_statements", "listed_companies", "chat_questions", "chat_replies"]


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="sigmill-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def assert_same_rows(df, folder: str, sql: str, cols=None):
    dcols, drows = duckdb_rows(folder, sql)
    cols = cols or df.columns
    idx = [dcols.index(c) for c in cols]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in drows), key=repr)
    actual = rows_of(df, cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    diff = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diff, diff[:5]
