"""Joining rows to values of their group where a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` to ``groups`` by ``key``; null keys meet each other.

    ``groups`` has one row for each key, and ``size`` holds its number of rows.
    At most ``MOST_BROADCAST`` groups can hold more than that fraction of all
    rows. Those go to every task, so their rows stay where they are; only rows
    of the smaller groups are shuffled.
    """
    large = rows.count() / MOST_BROADCAST
    found = groups.withColumnRenamed(key, "_group")
    same = F.col(key).eqNullSafe(F.col("_group"))
    hot = F.broadcast(found.where(F.col(size) > large))
    cold = found.where(F.col(size) <= large)
    rest = rows.join(hot.select("_group"), same, "left_anti")
    return rows.join(hot, same).unionByName(rest.join(cold, same)).drop("_group")
