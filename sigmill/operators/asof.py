"""What was known about a symbol on a given day: as-of lookups over event series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def known_on(days: DataFrame, day: str, events: DataFrame, known_from: str, order: list[Column],
             columns: list[str], out: str) -> DataFrame:
    """Add to each (symbol, ``day``) the event known by then that is last in ``order``.

    An event counts from its ``known_from`` date on, that day included. ``out`` is
    a struct of ``columns``, null before the first event. ``days`` must hold each
    symbol and day once: events and days are then merged on one time line for
    each symbol, whose length the calendar bounds, however many rows are looked
    up by day afterwards.
    """
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(*order))
    told = events.where(F.col(known_from).isNotNull()).select(
        "symbol", F.col(known_from).alias(day), F.struct(rank.alias("_rank"), F.struct(*columns).alias("event")).alias("_event"))
    line = days.withColumn("_event", F.lit(None)).unionByName(told.withColumn("_told", F.lit(True)), allowMissingColumns=True)
    # The default frame includes all rows of the same day.
    so_far = Window.partitionBy("symbol").orderBy(day)
    return (line.withColumn(out, F.max("_event").over(so_far)["event"])
            .where("_told is null").select(*days.columns, out))
