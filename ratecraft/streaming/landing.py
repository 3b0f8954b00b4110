"""Continuous ingestion of landing CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.loans import LOAN_COLUMNS
from ratecraft.operators.prepare import surrogate_key
from ratecraft.plans.ingest import clean_loan_records

CORRUPT = "_corrupt_record"


def landing_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                   columns: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """Every ``*.csv`` file at any depth under ``root`` as a stream of raw text
    records: an id and then ``columns``, by position (header skipped, values untrimmed), with the source ``path`` and,
    for records with the wrong field count, their raw text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", *columns)]
                          + [T.StructField(CORRUPT, T.StringType())])
    r = (spark.readStream.schema(schema).option("header", True).option("multiLine", True)
         .option("quote", '"').option("escape", '"').option("recursiveFileLookup", True)
         .option("pathGlobFilter", "*.csv").option("mode", "PERMISSIVE")
         .option("columnNameOfCorruptRecord", CORRUPT))
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.csv(root).select("*", F.col("_metadata.file_path").alias("path"))


def classify_records(rows: DataFrame) -> DataFrame:
    """Trim and type raw records (as ``clean_loan_records``) and give each a
    ``reason`` when it cannot be loaded: ``field_count`` or ``int_rate``
    (non-empty, not a number).  The raw text is kept as ``record`` (rebuilt
    as CSV when the reader did not flag the record)."""
    fields = [c for c in rows.columns if c not in (CORRUPT, "path")]
    record = F.coalesce(F.col(CORRUPT), F.to_csv(F.struct(*[F.col(f"`{c}`") for c in fields]),
                                                 {"quote": '"', "escape": '"'}))
    cleaned = clean_loan_records(rows.select("*", record.alias("record")), keep=("path", "record", CORRUPT), columns=fields[1:])
    reason = F.when(F.col(CORRUPT).isNotNull(), "field_count").when(~F.col("__rate_ok"), "int_rate")
    return cleaned.select(*(f"`{c}`" for c in fields[1:]), "path", "record", reason.alias("reason"))


def stream_ingest(stream: DataFrame, loans_out: str, quarantine_out: str, checkpoint: str,
                  available_now: bool = True):
    """Append typed, keyed loan rows; set aside records with a non-numeric rate
    or a wrong field count, with their file path and raw text.

    Each micro-batch is written under its batch id with a dynamic partition
    overwrite, so replaying a batch after a crash replaces its own output
    instead of adding to it; the file source's checkpoint makes every file
    read once."""
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        classified = classify_records(batch).persist()
        try:
            good = surrogate_key(classified.where(F.col("reason").isNull()).drop("path", "record", "reason"))
            bad = classified.where(F.col("reason").isNotNull()).select("path", "record", "reason")
            for df, out in ((good, loans_out), (bad, quarantine_out)):
                (df.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(out))
        finally:
            classified.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by a batch-partitioned stream output."""
    return spark.read.parquet(path).drop("batch_id")
