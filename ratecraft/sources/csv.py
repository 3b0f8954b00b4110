"""CSV readers built on Spark's CSV source.

Conventions shared by all readers: comma-separated, one header line per
file, quoted fields may hold commas and line breaks, and a doubled quote
inside quotes is one quote (``escape='"'`` on reading as on writing).  Values
are never trimmed and an empty field is NULL.  ``multiLine`` is on because
quoted fields may span lines; it makes each file one task, which suits
landing folders of many moderate files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.numeric import INTEGER_PATTERN, NUMBER_PATTERN, strip_space

CORRUPT = "_corrupt_record"


class LoadError(RuntimeError):
    """A strict load found records that do not fit the declared schema."""


def _reader(spark: SparkSession, recursive: bool, pattern: str | None, multiline: bool):
    r = (spark.read.option("header", True).option("sep", ",").option("quote", '"')
         .option("escape", '"').option("multiLine", multiline)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if recursive:
        r = r.option("recursiveFileLookup", True)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    return r


def _empty_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in columns])


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False,
                  pattern: str | None = "*.csv", multiline: bool = True,
                  with_path: bool = False) -> DataFrame:
    """All-text table named from the header.  ``recursive`` reads files at any
    depth; ``pattern`` filters file names (``*.csv`` skips ``x.csv.bak`` and
    notes; ``*.csv*`` would keep them).  Names starting with ``_`` or ``.``
    are always skipped.  ``with_path`` adds the source file as ``path``."""
    df = _reader(spark, recursive, pattern, multiline).csv(paths if isinstance(paths, str) else list(paths))
    cols = df.columns
    if with_path:
        return df.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in cols],
                         F.col("_metadata.file_path").alias("path"))
    return _empty_to_null(df, cols)


def read_csv_positional(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                        recursive: bool = True, pattern: str | None = "*.csv",
                        multiline: bool = True) -> DataFrame:
    """All-text table whose columns are ``columns`` by position (each file's
    header is skipped, its names ignored), plus ``_corrupt_record`` holding
    the raw text of records with the wrong number of fields."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns]
                          + [T.StructField(CORRUPT, T.StringType(), True)])
    r = (_reader(spark, recursive, pattern, multiline).schema(schema)
         .option("enforceSchema", True).option("mode", "PERMISSIVE")
         .option("columnNameOfCorruptRecord", CORRUPT))
    df = r.csv(paths if isinstance(paths, str) else list(paths))
    return df.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in columns],
                     F.col(CORRUPT))


def strict_value(c: str, dtype: T.DataType):
    """(typed value, ok flag) for text column ``c``: numbers may carry
    surrounding white space; text passes unchanged; NULL is always fine."""
    raw = F.col(f"`{c}`")
    if isinstance(dtype, T.StringType):
        return raw, F.lit(True)
    t = strip_space(raw)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        typed = F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))
    elif isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        typed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))
    else:
        typed = t.try_cast(dtype)
    return typed, raw.isNull() | typed.isNotNull()


def typed_records(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Type a positional all-text table.  Adds ``__ok`` (every field typed and
    the field count right) and ``__raw`` (the record as CSV text) next to the
    typed columns."""
    typed_cols, ok = [], F.col(CORRUPT).isNull()
    for f in schema.fields:
        v, good = strict_value(f.name, f.dataType)
        typed_cols.append(v.alias(f.name))
        ok = ok & good
    raw = F.coalesce(F.col(CORRUPT), F.to_csv(F.struct(*[F.col(f"`{c}`") for c in schema.fieldNames()])))
    return text.select(*typed_cols, ok.alias("__ok"), raw.alias("__raw"))


BAD_RECORD = "record does not fit the declared schema"


def load_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
               recursive: bool = True, pattern: str | None = "*.csv") -> DataFrame:
    """Read CSV files into ``schema`` by position; any bad record fails the
    query that consumes the rows.

    Every record is checked, whichever columns are read later (Spark's
    FAILFAST mode only checks the columns a query reads): each output value
    carries the check, so a write of these rows fails on the first record
    with a wrong field count or a value that does not fit its type, naming
    that record."""
    text = read_csv_positional(spark, paths, schema.fieldNames(), recursive, pattern)
    typed = typed_records(text, schema)
    fail = F.raise_error(F.concat(F.lit(BAD_RECORD + ": "), F.col("__raw")))
    return typed.select(*[F.when(F.col("__ok"), F.col(f"`{f.name}`")).otherwise(fail.cast(f.dataType)).alias(f.name)
                          for f in schema.fields])


def infer_types(text: DataFrame) -> DataFrame:
    """Inferred type per column of an all-text table: ``bigint`` when every
    non-empty value (spaces ignored) is a 64-bit integer literal, else
    ``double`` when every one is a decimal or exponent literal, else
    ``string``; a column with no non-empty value is ``string``.  One
    aggregate pass over all columns."""
    aggs = []
    for i, c in enumerate(text.columns):
        t = strip_space(F.col(f"`{c}`"))
        present = t.isNotNull() & (t != "")
        is_int = t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()
        is_num = t.rlike(NUMBER_PATTERN)
        aggs += [F.count_if(present).alias(f"n{i}"),
                 F.count_if(present & ~is_int).alias(f"i{i}"),
                 F.count_if(present & ~is_num).alias(f"d{i}")]
    row = text.agg(*aggs)
    entries = []
    for i, c in enumerate(text.columns):
        kind = (F.when(F.col(f"n{i}") == 0, "string").when(F.col(f"i{i}") == 0, "bigint")
                .when(F.col(f"d{i}") == 0, "double").otherwise("string"))
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                kind.alias("inferred_type")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def has_broken_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False,
                     pattern: str | None = "*.csv") -> bool:
    """Whether any quoted field may hold a line break: only then does a line have
    an odd number of quotes, or a carriage return.  Reads the files in splits."""
    r = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive)
    lines = (r.option("pathGlobFilter", pattern) if pattern else r).text(paths if isinstance(paths, str) else list(paths))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(lines.agg(F.bool_or((quotes % 2 == 1) | F.contains("value", F.lit("\r")))).first()[0])


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False,
                      pattern: str | None = "*.csv", known: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV files as text, infer each column's type with ``infer_types``
    and cast (numbers may carry surrounding spaces).  Columns in ``known`` get
    the type given there, whatever their values look like.

    Many tasks share a large file, unless a quoted field holds a line break."""
    text = read_csv_text(spark, paths, recursive=recursive, pattern=pattern,
                         multiline=has_broken_lines(spark, paths, recursive, pattern))
    known = dict(known or {})
    open_columns = [c for c in text.columns if c not in known]
    kinds = known | {r["column_name"]: r["inferred_type"] for r in infer_types(text.select(*(f"`{c}`" for c in open_columns))).collect()}
    out = []
    for c in text.columns:
        col = F.col(f"`{c}`")
        if kinds[c] == "string":
            out.append(col.alias(c))
        else:
            out.append(strip_space(col).try_cast(kinds[c]).alias(c))
    return text.select(*out)
