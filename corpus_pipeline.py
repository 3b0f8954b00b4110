"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder): the documents its predecessor kept and
the folder with the other tables.  ``run`` writes each stage's result as Parquet
and reads it again, so a stage can be rerun and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import decontamination, languages, mixing, near_dedup, secrets
from ratecraft.llm.keys import join_back, text_key
from ratecraft.sources.tables import read_table
from ratecraft.workspace import scratch_path, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are not close to any language of the corpus, or hold no letter."""
    named = languages.identify(docs, languages.fit(docs))
    return named.where("lang_accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the least doc_id, a NULL one only if there is no other.

    Rows equal in doc_id and text count as one, also where the text has no words.
    They are reduced before they are dealt out, so no group is gathered."""
    groups = near_dedup.near_duplicates(docs, percent=80)
    row = F.struct(F.col("doc_id").isNull().alias("__no_id"), F.coalesce("doc_id", F.lit(0)).alias("__id"), F.col("text_key").alias("__text_key"))
    wordless = F.when(F.col("group_id").isNull(), row)
    chosen = groups.groupBy("group_id", wordless.alias("wordless")).agg(F.min(row).alias("row")).select("row.*")
    keys = ["__no_id", "__id", "__text_key"]
    keyed = docs.withColumns({"__no_id": F.col("doc_id").isNull(), "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "__text_key": text_key()})
    return keyed.dropDuplicates(keys).join(chosen, keys, "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontamination.remove_passages(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    ledger = scratch_path(spark, "secret-ledger")
    secrets.scan_new(docs.select(F.col("doc_id").alias("key"), F.col("text").alias("content")), ledger)
    found = secrets.findings(spark, ledger).withColumnRenamed("spans", "__spans")
    found = found.withColumnRenamed("blob", "__blob")
    rows = join_back(docs.withColumn("__blob", secrets.blob(F.col("text"))), found, ["__blob"])
    masked = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(secrets.mask(F.col("text"), F.col("__spans")))
    return rows.withColumn("text", masked).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights, in the order a trainer reads them."""
    return mixing.mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents.

    Parquet keeps no order, so a trainer reads the result sorted by ``finish_time``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
