"""One current row per loan application, merged from landing drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.numeric import credit_rating, strip_space, term_months
from ratecraft.loans import LOAN_COLUMNS, RAW_COLUMNS, loan_schema
from ratecraft.plans.ingest import bad_rate, clean_loan_records, parsed_records
from ratecraft.sinks.tables import ensure_table, overwrite_table
from ratecraft.workspace import stored

#: The loan columns that a newer record of an application replaces.
FIELDS = LOAN_COLUMNS[1:]


def _table_schema() -> T.StructType:
    day, text = T.DateType(), T.StringType()
    return T.StructType([T.StructField("id", text), *loan_schema().fields, T.StructField("first_drop", day), T.StructField("last_drop", day),
                         T.StructField("path", text), T.StructField("line_no", T.LongType())])


def checked_records(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The CSV records under ``root/folder``, stored, with the ``reason`` why one is bad (NULL if it's good)."""
    reason = (F.when(F.col("fields") != len(RAW_COLUMNS), "field_count").when(F.coalesce(strip_space("r.id"), F.lit("")) == "", "id")
              .when(bad_rate(F.col("r.int_rate")), "int_rate"))
    return stored(parsed_records(spark, root, folder, RAW_COLUMNS).withColumn("reason", reason), "checked-records")


def good_records(checked: DataFrame) -> DataFrame:
    """Cleaned loan fields of the good records, with their id, drop date (the ``dt=`` part of the path), path and line."""
    day = F.regexp_extract("path", r"(?:^|/)dt=([0-9-]+)/", 1).try_cast("date")
    good = checked.where("reason IS NULL").select(*(f"r.{c}" for c in FIELDS), strip_space("r.id").alias("id"), day.alias("drop_date"), "path", "line_no")
    return clean_loan_records(good, keep=("id", "drop_date", "path", "line_no"), columns=FIELDS).drop("__rate_ok")


def rates_by_drop(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Per drop date, term and credit rating: ``loans`` with a rate and their mean ``actual_rate``.

    An application counts once a drop, by its newest good record there."""
    newest = F.max_by(F.struct("term", "sub_grade", "int_rate"), F.struct("path", "line_no"))
    loans = good_records(checked_records(spark, root, folder)).where("drop_date IS NOT NULL").groupBy("drop_date", "id").agg(newest.alias("loan"))
    return loans.where("loan.int_rate IS NOT NULL").groupBy(
        "drop_date", term_months("loan.term").cast("double").alias("term"), credit_rating("loan.sub_grade").cast("double").alias("cc_rating")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg(F.col("loan.int_rate").cast("double")).alias("actual_rate"))


def merge_drops(spark: SparkSession, root: str, folder: str, target: str, quarantine: str) -> DataFrame:
    """Merge the CSV records under ``root/folder`` into ``target``, one row per application id.

    The newest record of an id wins: latest drop date (the ``dt=`` part of its
    path), then greatest path, then greatest line.  An application gets a random
    ``member_id`` when it first arrives and keeps it, so merging a drop again
    changes nothing and drops may come in any order.  Records with a wrong number
    of fields, a blank id or a rate that isn't a number go to ``quarantine`` with
    their path and reason.  Returns the merged table without its bookkeeping."""
    ensure_table(spark, target, _table_schema())
    ensure_table(spark, quarantine, T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
                                                  T.StructField("record", T.StringType()), T.StructField("reason", T.StringType())]))
    checked = checked_records(spark, root, folder)
    bad = checked.where("reason IS NOT NULL").select("path", "line_no", "record", "reason")
    overwrite_table(spark.table(quarantine).unionByName(bad).dropDuplicates(["path", "line_no"]), quarantine)

    dates = {"first_drop": F.col("drop_date"), "last_drop": F.col("drop_date"), "member_id": F.lit(None).cast("string")}
    arrived = good_records(checked).withColumns(dates).drop("drop_date")
    newest = F.max_by(F.struct(*FIELDS, "path", "line_no"), F.struct("last_drop", "path", "line_no"))
    merged = spark.table(target).unionByName(arrived).groupBy("id").agg(
        F.max("member_id").alias("known"), newest.alias("newest"), F.min("first_drop").alias("first_drop"), F.max("last_drop").alias("last_drop"))
    overwrite_table(merged.select("id", F.coalesce("known", F.expr("uuid()")).alias("member_id"), *(f"newest.{c}" for c in FIELDS),
                                  "first_drop", "last_drop", "newest.path", "newest.line_no"), target)
    return spark.table(target).drop("path", "line_no")
