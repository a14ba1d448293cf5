"""Per-symbol picks done as aggregates rather than windows, so a hot symbol is
combined map-side instead of being sorted in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_trade(labels: DataFrame) -> DataFrame:
    """Per symbol, the row with the latest ``filingDate``, ties to the smallest ``row_id``."""
    cols = [c for c in labels.columns if c != "symbol"]
    pick = F.max_by(F.struct(*cols), F.struct(F.col("filingDate"), -F.col("row_id")))
    return labels.groupBy("symbol").agg(pick.alias("_pick")).select("symbol", "_pick.*")
