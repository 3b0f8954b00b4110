"""Scoring requests: JSON text bodies to typed feature rows.

Each body is parsed once into a VARIANT with ``try_parse_json`` (NULL for
broken, cut-off or empty text), as the first element of an array that a fixed
second one closes: the parser ignores text after a complete value, so anything
that follows the object has to show up there.  The checks then run in order and the first
failure names the error:

* ``not_object``  -- the body is not one JSON object and nothing else (broken,
  empty, an array, text after the object, a repeated key);
* ``missing_key`` -- a feature name is not a key (names are case-sensitive);
* ``not_number``  -- a feature value is neither a JSON number nor null
  (``"60"`` is text, not a number).

Extra keys and key order are ignored.  An explicit ``null`` is a valid value
that scores as missing.  Everything is JVM-side; no Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.loans import FEATURES

NOT_OBJECT = "not_object"
MISSING_KEY = "missing_key"
NOT_NUMBER = "not_number"


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$[0]['{escaped}']"


def _is_number_type(type_name: Column) -> Column:
    return (type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "VOID")
            | type_name.startswith("DECIMAL"))


def _all_numbers(features: Sequence[str]) -> str:
    """Pattern for the type of an object that holds the features, all of them numbers or null, and nothing else."""
    number = r"(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|VOID|DECIMAL\(\d+,\d+\))"
    return "^OBJECT<" + ", ".join(f"{re.escape(f)}: {number}" for f in sorted(features)) + ">$"


def _parse(df: DataFrame, body: str, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Parse each body once.  The type of the whole object tells whether it is as
    simple as most are (``__plain``); only from other bodies are the feature values
    pulled out one by one, as small variants that the later checks read."""
    closed = F.concat(F.lit("["), F.col(body), F.lit(',"end"]'))
    parsed = df.select(*keep, F.col(body).alias("__body"), F.try_parse_json(closed).alias("__v"))
    typed = parsed.select("*", F.schema_of_variant(F.try_variant_get("__v", "$[0]", "variant")).alias("__type"))
    alone = (F.try_variant_get("__v", "$[1]", "string") == "end") & F.try_variant_get("__v", "$[2]", "variant").isNull()
    judged = typed.select("*", F.coalesce(alone & F.col("__type").startswith("OBJECT<"), F.lit(False)).alias("__object"))
    plain = judged.select("*", (F.col("__object") & F.coalesce(F.col("__type").rlike(_all_numbers(features)), F.lit(False))).alias("__plain"))
    return plain.select("*", F.when(~F.col("__plain"), F.col("__v")).alias("__odd")).select(
        *keep, "__body", "__v", "__object", "__plain",
        *[F.try_variant_get("__odd", _path(f), "variant").alias(f"__f{i}") for i, f in enumerate(features)],
    )


def _error(n_features: int) -> Column:
    present = F.lit(True)
    numbers = F.lit(True)
    for i in range(n_features):
        val = F.col(f"__f{i}")
        present = present & val.isNotNull()
        numbers = numbers & F.coalesce(_is_number_type(F.schema_of_variant(val)), F.lit(False))
    return (F.when(F.col("__plain"), F.lit(None).cast("string"))
            .when(~F.col("__object"), F.lit(NOT_OBJECT))
            .when(~present, F.lit(MISSING_KEY))
            .when(~numbers, F.lit(NOT_NUMBER)))


def request_errors(df: DataFrame, body: str = "body", features: Sequence[str] = FEATURES,
                   keep: Sequence[str] = ("request_id", "client_id")) -> DataFrame:
    """``keep`` columns and the first failing check (``error``, NULL when valid)."""
    parsed = _parse(df, body, features, keep)
    return parsed.select(*keep, _error(len(features)).alias("error"))


def json_records(df: DataFrame, body: str = "body", features: Sequence[str] = FEATURES,
                 keep: Sequence[str] = ("request_id", "received_at"), number: str = "double") -> DataFrame:
    """One row per input row: ``keep`` columns, the features as ``number`` (doubles
    by default) and ``error``.  Features are NULL for an invalid body, and where a
    value does not fit the type."""
    parsed = _parse(df, body, features, keep)
    checked = parsed.select(*keep, "__body", "__v", _error(len(features)).alias("error"))
    valid = F.col("error").isNull()
    if number != "double":
        return checked.select(*keep, *[F.when(valid, F.try_variant_get("__v", _path(f), number)).alias(f) for f in features], "error")
    # All doubles at once; the body is known to hold nothing but numbers and nulls there.
    doubles = T.StructType([T.StructField(f, T.DoubleType()) for f in features])
    read = checked.select(*keep, F.from_json(F.when(valid, F.col("__body")), doubles, {"mode": "PERMISSIVE"}).alias("__values"), "error")
    return read.select(*keep, *[(F.col("__values").getField(f) + F.lit(0.0)).alias(f) for f in features], "error")
