"""Track records and followed returns against a plain search for each trade."""

import random
from datetime import date, timedelta

import pytest
from sigmill.plans import history
from sigmill.plans.context import MarketData
from sigmill.plans.quality import insider_identities


def test_records_count_only_what_was_settled_before_the_filing(spark, sf001):
    m = MarketData(spark, sf001)
    person = {r["name"]: r["person"] for r in insider_identities(spark, sf001).collect()}
    name = {(r["symbol"], r["row_id"]): r["name"] for r in m.trades.collect()}
    trades = m.insider_labels.collect()
    own = {}
    for t in trades:
        own.setdefault(person[name[t["symbol"], t["row_id"]]], []).append(t)
    found = history.insider_track_records(spark, sf001).collect()
    assert len(found) == len(trades) and len({(r["symbol"], r["row_id"]) for r in found}) == len(trades)
    assert any(r["n_buy"] for r in found)
    for r in found:
        assert r["person"] == person[name[r["symbol"], r["row_id"]]]
        known = [t["trend"] for t in own[r["person"]] if t["trend"] and t["filingDate"] < r["filingDate"] and t["window_end"] < r["filingDate"]]
        assert (r["n_settled"], r["n_buy"]) == (len(known), known.count("Buy"))
        assert r["buy_share"] == (known.count("Buy") / len(known) if known else None)
