"""Each job with a SQL statement of what it computes agrees with DuckDB
running that statement over the same tables."""

from pathlib import Path

import pytest

from sigmill.plans import answers, features, labels, quality
from tests.conftest import assert_same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "sigmill" / "plans" / "sql"
MODULES = [labels, quality, answers, features]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_job_matches_sql(spark, sf01, sql_file):
    df = job(sql_file.stem)(spark, sf01)
    assert_same_rows(df, sf01, sql_file.read_text())
