"""Loading a folder of raw feed files into the tables the signal jobs read.

The folder holds, per symbol, insider trades as ``*.csv`` and ratings, estimates
and statements as JSON arrays (``*_RCMD.json``, ``*_EST.json``,
``*_INCOME_STATEMENT.json``), at any depth. Dates are read as text and checked,
so a record with an impossible date is set aside instead of losing the date.

A load is named by the files it read (paths, sizes and times). Loading an
unchanged folder again finds the earlier load and changes nothing; a changed
folder gets a new load beside it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigmill.sources import ingest
from sigmill.sources.schemas import ESTIMATES, INCOME, RATINGS, TRADES


@dataclass(frozen=True)
class Feed:
    """One kind of file: where it is, what it holds and how its table is made."""

    name: str
    files: str
    schema: T.StructType
    date: str
    table: str
    store: object


FEEDS = [
    Feed("insider", "*.csv", TRADES, "filingDate", "insider_trades", ingest.ingest_trades),
    Feed("rating", "*_RCMD.json", RATINGS, "date", "analyst_ratings", ingest.ingest_ratings),
    Feed("estimate", "*_EST.json", ESTIMATES, "date", "analyst_estimates", ingest.ingest_estimates),
    Feed("income", "*_INCOME_STATEMENT.json", INCOME, "date", "income_statements", ingest.ingest_statements),
]


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """All records of a feed under its schema, with ``file``; a date that is none becomes null.

    Text keeps commas, quotes, line breaks and outer white space. An empty CSV field is null.
    """
    dates = [f.name for f in feed.schema if isinstance(f.dataType, T.DateType)]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in dates else f.dataType) for f in feed.schema])
    reader = (spark.read.schema(as_text).option("multiLine", True).option("recursiveFileLookup", True)
              .option("pathGlobFilter", feed.files).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"))
    is_csv = feed.files.endswith(".csv")
    rows = reader.option("header", True).option("escape", '"').csv(folder) if is_csv else reader.json(folder)

    def value(field):
        column = F.col(field.name)
        if field.name in dates:
            return F.try_to_date(column, "yyyy-MM-dd").alias(field.name)
        if is_csv and isinstance(field.dataType, T.StringType):
            return F.nullif(column, F.lit("")).alias(field.name)
        return column

    return rows.select(*[value(f) for f in feed.schema], F.col("_metadata.file_path").alias("file"))


def load_report(rows: DataFrame, feed: Feed) -> DataFrame:
    """Per symbol: accepted and rejected records, nulls among the accepted, and their first and last date."""
    good = F.col("symbol").isNotNull() & F.col(feed.date).isNotNull()
    nulls = reduce(lambda a, b: a + b, [F.col(f.name).isNull().cast("long") for f in feed.schema])
    day = F.when(good, F.col(feed.date))
    return rows.groupBy("symbol").agg(
        F.count_if(good).alias("n_rows"), F.count_if(~good).alias("n_rejected"),
        F.coalesce(F.sum(F.when(good, nulls)), F.lit(0)).alias("n_nulls"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(F.lit(feed.name).alias("feed"), "*")


def folder_state(spark: SparkSession, folder: str) -> str:
    """A name for the files in the folder as they are now, from their paths, sizes and times."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.{csv,json}")
             .load(folder).select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    n, low, high = files.agg(F.count("*"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright("h", 32))).first()
    return f"{n}-{(low or 0) & 0xFFFFFFFFFFFF:x}-{(high or 0) & 0xFFFFFFFFFFFF:x}"


def finished_load(spark: SparkSession, path: str) -> str | None:
    """The first load under ``path`` whose report, written last, is complete."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{path}/*/report/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    loads = sorted(status.getPath().getParent().getParent().getName() for status in found or [])
    return f"{path}/{loads[0]}" if loads else None


def load_feed_folder(spark: SparkSession, folder: str, output: str) -> str:
    """Load the folder unless this was done; return the load's path.

    It holds the tables insider_trades, analyst_ratings, analyst_estimates and
    income_statements as the ingest jobs define them, rejected records with
    their file and feed (``rejected``), and ``report``.
    """
    state = f"{output}/{folder_state(spark, folder)}"
    earlier = finished_load(spark, state)
    if earlier:
        return earlier
    load = f"{state}/{uuid.uuid4().hex}"
    reports = []
    for feed in FEEDS:
        rows = read_feed(spark, folder, feed)
        rows.write.parquet(f"{load}/records/{feed.name}")
        rows = spark.read.parquet(f"{load}/records/{feed.name}")
        good = F.col("symbol").isNotNull() & F.col(feed.date).isNotNull()
        feed.store(rows.where(good).drop("file"), f"{load}/{feed.table}")
        rejected = rows.where(~good).select(F.lit(feed.name).alias("feed"), "file", "symbol", F.to_json(
            F.struct(*feed.schema.names)).alias("record"))
        rejected.write.mode("append").parquet(f"{load}/rejected")
        reports.append(load_report(rows, feed))
    reduce(DataFrame.unionByName, reports).write.parquet(f"{load}/report")
    return load
