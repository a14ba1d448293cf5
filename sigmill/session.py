"""Spark session helpers and the shared storage folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "sigmill",
                  shuffle_partitions: int | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Return a session configured for the signal jobs.

    On a cluster the master and most settings come from the launcher; only
    settings the jobs rely on are pinned here: UTC session time, adaptive query
    execution with skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A local session that names none, as in tests, gets a fresh
    folder, registered as the checkpoint directory. On a cluster that would be
    another folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="sigmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one written table of one run."""
    return f"{shared_folder(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


# Tables written by ``materialize`` in this process, by the DataFrame that reads them.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Tables that several branches of a job read are computed once this way, and
    the read-back plan starts from files, so a lost executor re-reads them
    instead of replaying the lineage that produced them. Parquet keeps the
    write columnar and single-pass.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    table = df.sparkSession.read.parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned and nothing will read again.

    Any other DataFrame, one derived from such a table included, is left alone.
    """
    for table in tables:
        path = _WRITTEN.pop(table, None)
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
