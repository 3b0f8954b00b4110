"""Table writes with explicit semantics.

Tables are catalog tables stored as Parquet.  Plain Parquet has no
transactions, so "replace all at once" is done by writing the new rows to a
staging table first and swapping only after that write has succeeded: a
failed query never touches the old rows.  The swap itself (two renames) is
metadata work, not a data copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.workspace import run_id


class TableNotEmpty(RuntimeError):
    """A write that needs an absent or empty destination found rows in it."""


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (".".join(parts[:-1]) or None, parts[-1])


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the namespace if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def ensure_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()) -> bool:
    """Create the namespace and an empty Parquet table if absent.

    An existing table is left exactly as it is, even when its schema differs.
    Returns True when the table was created."""
    db, _ = _split(name)
    if db:
        ensure_database(spark, db)
    if spark.catalog.tableExists(name):
        return False
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet{part}")
    return True


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace the table's rows, names and types with ``df``, all or nothing.

    ``df`` is written to a staging table first (it may read ``name`` itself);
    only when that succeeds is the old table renamed aside, the staging table
    renamed into place and the old one dropped.  If the staging table can't take
    its place, the old one gets its name back.  Not atomic for concurrent
    readers of ``name``."""
    spark = df.sparkSession
    db, table = _split(name)
    if db:
        ensure_database(spark, db)
    staging = f"{db + '.' if db else ''}{table}__staging_{run_id()}"
    try:
        df.write.format("parquet").mode("errorifexists").saveAsTable(staging)
    except Exception:
        _remove_failed_staging(spark, db, staging)
        raise
    old = staging.replace("__staging_", "__old_") if spark.catalog.tableExists(name) else None
    if old:
        _rename(spark, name, old)
    try:
        _rename(spark, staging, name)
    except Exception:
        if old:
            _rename(spark, old, name)
        raise
    if old:
        spark.sql(f"DROP TABLE {_quote(old)}")


def _rename(spark: SparkSession, name: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(new)}")


def _remove_failed_staging(spark: SparkSession, db: str | None, staging: str) -> None:
    """Remove what a failed write left of the staging table made by this run."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
    rows = spark.sql(f"DESCRIBE DATABASE `{db or spark.catalog.currentDatabase()}`").collect()
    location = next((r[1] for r in rows if r[0] == "Location"), None)
    if not location:
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location.rstrip("/") + "/" + _split(staging)[1].lower())
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df``; the first append creates the table with ``df``'s names
    and types, later ones match columns by name.  A rerun appends again."""
    db, _ = _split(name)
    if db:
        ensure_database(df.sparkSession, db)
    df.write.format("parquet").mode("append").saveAsTable(name)


def recreate_table(df: DataFrame, name: str) -> None:
    """Drop the destination if present (whatever its schema), then create it from ``df``."""
    spark = df.sparkSession
    db, _ = _split(name)
    if db:
        ensure_database(spark, db)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    df.write.format("parquet").mode("errorifexists").saveAsTable(name)


def write_if_empty(df: DataFrame, name: str) -> None:
    """Write into a destination that is absent (created) or empty (filled);
    raise ``TableNotEmpty`` and change nothing if it holds any row.

    ``errorifexists`` alone would also refuse an existing empty table."""
    spark = df.sparkSession
    db, _ = _split(name)
    if db:
        ensure_database(spark, db)
    if spark.catalog.tableExists(name):
        if not spark.table(name).isEmpty():
            raise TableNotEmpty(f"{name} already holds rows")
        df.write.format("parquet").mode("append").saveAsTable(name)
    else:
        df.write.format("parquet").mode("errorifexists").saveAsTable(name)


def write_dated_snapshot(df: DataFrame, name: str, run_date: dt.date | str,
                         date_column: str = "run_date") -> None:
    """Replace the rows of one run date in a date-partitioned table.

    The table is created on first use with ``df``'s columns plus
    ``date_column``.  A static-partition ``INSERT OVERWRITE`` touches only that
    date: an empty ``df`` empties the date and other dates never change
    (a dynamic overwrite would keep stale rows for an empty input)."""
    spark = df.sparkSession
    schema = T.StructType(list(df.schema.fields) + [T.StructField(date_column, T.DateType(), True)])
    ensure_table(spark, name, schema, partition_by=(date_column,))
    day = dt.date.fromisoformat(str(run_date)) if not isinstance(run_date, dt.date) else run_date
    view = f"__snapshot_{run_id()}"
    stored = [f.name for f in spark.table(name).schema.fields if f.name != date_column]
    df.select(*stored).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} "
                  f"PARTITION ({date_column} = DATE'{day.isoformat()}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def read_dated_snapshot(spark: SparkSession, name: str, run_date: dt.date | str,
                        date_column: str = "run_date") -> DataFrame:
    """Rows of one run date (partition-pruned), without the date column."""
    t = spark.table(name)
    return t.where(t[date_column] == F.lit(str(run_date)).cast("date")).drop(date_column)


def move_dated_rows(spark: SparkSession, source: str, name: str, run_dates: list[dt.date], date_column: str = "run_date") -> None:
    """Put the files that ``source`` holds for these dates in place of those of table ``name``.

    Both tables have the same columns and are partitioned by ``date_column``.  No row is
    written again.  A date that ``source`` lacks ends up without rows.  A call that stopped
    halfway can be repeated with the dates that ``source`` still holds."""
    folders = [spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(t)}").where("col_name = 'Location'").first()["data_type"] for t in (source, name)]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    # Finds dates that an earlier call moved or was about to drop when it stopped.
    spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    for day in run_dates:
        partition = f"PARTITION ({date_column} = DATE'{day.isoformat()}')"
        spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS {partition}")
        new, place = (path(f"{folder}/{date_column}={day.isoformat()}") for folder in folders)
        fs = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(new):
            if fs.exists(place) or not fs.rename(new, place):
                raise OSError(f"can't move {new.toString()} to {place.toString()}")
            spark.sql(f"ALTER TABLE {_quote(name)} ADD {partition}")


def move_table(spark: SparkSession, source: str, name: str) -> None:
    """Let table ``source`` take the place and name of table ``name``, if that still exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    _rename(spark, source, name)
