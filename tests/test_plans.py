"""Plan checks: no Python UDFs or cartesian products in the jobs, and the
as-of bound and column pruning reach the price scan."""

import pytest

from sigmill.plans import answers, features, labels, quality

JOBS = [labels.rating_labels, labels.filing_labels, labels.insider_trade_labels,
        labels.limit_sensitivity, quality.insider_data_quality, features.stratified_trade_split,
        features.insider_features, answers.answer_questions]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_nodes(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in plan


def test_price_scan_is_pruned_and_bounded(spark, sf001):
    plan = labels.rating_labels(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "daily_prices" in line]
    assert scans
    assert any("LessThan(price_date" in line for line in scans)
    assert all("volume" not in line for line in scans)
