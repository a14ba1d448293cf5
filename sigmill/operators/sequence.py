"""Row numbering that scales with hot groups.

``Window.partitionBy(key).orderBy(...)`` places every row of one key in one
task. When one symbol can carry a third of all insider trades, that task holds
a third of the table. ``number_rows`` instead range-partitions the rows on
``(keys, order)``, so a hot key is spread over many tasks, numbers the rows of
each task locally and adds, per key, the row counts of the earlier tasks. The
counts form a table of at most ``partitions + keys`` rows.

The order must be total, or ties must be whole-row copies; then the numbers do
not depend on file layout, partition count or task retries. The range bounds
are sampled from the input, so the input must be a deterministic scan (a table
read or a projection and filter of one); derived inputs use
``number_rows_bucketed``, whose groups come from a deterministic bucket column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmill.session import materialize


def _order_exprs(order) -> list[Column]:
    out = []
    for o in order:
        out.append(F.col(o).asc_nulls_first() if isinstance(o, str) else o)
    return out


def number_rows(df: DataFrame, keys: list[str], order, name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group in ``order``.

    ``order`` holds column names (ascending, nulls first) or sort expressions.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_first() for k in keys] + _order_exprs(order)
    # Both uses below read one written table: range bounds are sampled anew each
    # time the rows are dealt out, and would not agree.
    tagged = materialize(
        df.repartitionByRange(partitions, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_mono", F.monotonically_increasing_id()), "numbered")
    counts = (tagged.groupBy("_seq_part", *keys)
              .agg(F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_mono").alias("_seq_first")))
    earlier = Window.partitionBy(*keys).orderBy("_seq_part").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_seq_before", F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)))
    counts = counts.select(*[F.col(k).alias(f"_seq_k_{i}") for i, k in enumerate(keys)],
                           F.col("_seq_part").alias("_seq_p"), "_seq_first", "_seq_before")
    # Few rows, so the numbered table itself is never dealt out again, however often it is read.
    counts = F.broadcast(materialize(counts, "numbered_counts"))
    cond = [tagged["_seq_part"] == counts["_seq_p"]]
    cond += [tagged[k].eqNullSafe(counts[f"_seq_k_{i}"]) for i, k in enumerate(keys)]
    out = tagged.join(counts, on=cond, how="inner")
    numbered = out.withColumn(
        name, (F.col("_seq_before") + F.col("_seq_mono") - F.col("_seq_first") + 1).cast("long"))
    return numbered.drop(*[c for c in numbered.columns if c.startswith("_seq_")])


def number_rows_bucketed(df: DataFrame, keys: list[str], order, bucket, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within ``keys`` in ``order``, for any input.

    ``bucket`` is an expression that never decreases along ``order`` and cuts a
    key into small slices (for instance ``row_id div 1024``, or a prefix of a
    hash the order is by). Rows are numbered by a window within each slice and
    offset by the row counts of the earlier slices of the key, an aggregate of
    one row per slice. Nothing is sampled, so the numbers are the same in every
    branch of a plan and after task retries.
    """
    with_bucket = df.withColumn("_seq_bucket", bucket)
    counts = with_bucket.groupBy(*keys, "_seq_bucket").agg(F.count(F.lit(1)).alias("_seq_n"))
    earlier = Window.partitionBy(*keys).orderBy("_seq_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_seq_bucket",
                           F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_before"))
    local = Window.partitionBy(*keys, "_seq_bucket").orderBy(*_order_exprs(order))
    numbered = with_bucket.withColumn("_seq_local", F.row_number().over(local))
    cond = [numbered["_seq_bucket"] == counts["_seq_bucket"]]
    cond += [numbered[k].eqNullSafe(counts[k]) for k in keys]
    out = numbered.join(counts, on=cond, how="inner").select(
        numbered["*"], (counts["_seq_before"] + numbered["_seq_local"]).cast("long").alias(name))
    return out.drop("_seq_bucket", "_seq_local")
