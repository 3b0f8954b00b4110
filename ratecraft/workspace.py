"""Where jobs keep intermediate files and per-run tables.

Everything goes under the shared folder named by the session's
``spark.checkpoint.dir``, which on a cluster points at storage every executor
can reach.  When the setting is missing (a bare local session) a folder under
the session's warehouse directory becomes the checkpoint
directory, so ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ratecraft_scratch"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_id() -> str:
    """A short random id that keeps one run's paths and tables apart from others."""
    return uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{run_id()}"


def run_database(spark: SparkSession, name: str) -> str:
    """Create a fresh database located under the scratch root and return its name.

    Jobs write their tables there, so reruns never collide with earlier runs
    and nothing outside the scratch folder is touched."""
    db = f"{name}_{run_id()}"
    location = f"{scratch_root(spark)}/warehouse/{db}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the scratch root and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running, and nothing is computed twice."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
