import os

import pytest
from edge import edge_loans
from pyspark.sql import functions as F

from ratecraft.loans import loan_schema
from ratecraft.operators.prepare import SchemaMismatch, union_by_position
from ratecraft.sinks.tables import (
    TableNotEmpty,
    append_table,
    ensure_table,
    overwrite_table,
    read_dated_snapshot,
    recreate_table,
    write_dated_snapshot,
    write_if_empty,
)
from ratecraft.workspace import run_database


def test_union_checks_types_by_position(spark):
    a = spark.createDataFrame([("1", 2)], "x string, y int")
    b = spark.createDataFrame([("3", 4)], "p string, q int")
    assert union_by_position(a, b).columns == ["x", "y"]
    with pytest.raises(SchemaMismatch):
        union_by_position(a, spark.createDataFrame([(1, 2)], "x int, y int"))
    with pytest.raises(SchemaMismatch):
        union_by_position(a, spark.createDataFrame([("1",)], "x string"))


def test_overwrite_is_all_or_nothing(spark):
    t = f"{run_database(spark, 'test_overwrite')}.t"
    overwrite_table(spark.range(3), t)
    overwrite_table(spark.table(t).union(spark.range(10, 12)), t)  # reads its own target
    assert sorted(r.id for r in spark.table(t).collect()) == [0, 1, 2, 10, 11]
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom")))
                                    .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        overwrite_table(failing, t)
    assert sorted(r.id for r in spark.table(t).collect()) == [0, 1, 2, 10, 11]
    overwrite_table(spark.createDataFrame([("a",)], "other string"), t)
    assert spark.table(t).columns == ["other"]


def test_append_and_recreate(spark):
    db = run_database(spark, "test_append")
    t = f"{db}.t"
    append_table(spark.range(2), t)
    append_table(spark.range(2), t)
    assert spark.table(t).count() == 4
    recreate_table(spark.createDataFrame([("x",)], "s string"), t)
    assert spark.table(t).columns == ["s"] and spark.table(t).count() == 1


def test_write_if_empty(spark):
    db = run_database(spark, "test_empty")
    t = f"{db}.t"
    ensure_table(spark, t, spark.range(1).schema)
    write_if_empty(spark.range(3), t)
    assert spark.table(t).count() == 3
    with pytest.raises(TableNotEmpty):
        write_if_empty(spark.range(5), t)
    assert spark.table(t).count() == 3
    write_if_empty(spark.range(2), f"{db}.fresh")
    assert spark.table(f"{db}.fresh").count() == 2


def test_ensure_table_leaves_existing(spark):
    t = f"{run_database(spark, 'test_ensure')}.loans"
    assert ensure_table(spark, t, loan_schema())
    assert spark.table(t).count() == 0
    append_table(edge_loans(spark), t)
    assert not ensure_table(spark, t, spark.range(1).schema)
    assert spark.table(t).count() == 8 and spark.table(t).schema == loan_schema()


def test_dated_snapshot_replaces_one_date(spark):
    t = f"{run_database(spark, 'test_snap')}.snap"
    a = spark.createDataFrame([("a",), ("a",)], "k string")
    b = spark.createDataFrame([("b",)], "k string")
    write_dated_snapshot(a, t, "2024-01-01")
    write_dated_snapshot(b, t, "2024-01-02")
    write_dated_snapshot(a, t, "2024-01-02")
    write_dated_snapshot(a.limit(0), t, "2024-01-03")
    got = sorted((str(r.run_date), r.k) for r in spark.table(t).collect())
    assert got == [("2024-01-01", "a")] * 2 + [("2024-01-02", "a")] * 2
    write_dated_snapshot(a.limit(0), t, "2024-01-02")
    assert read_dated_snapshot(spark, t, "2024-01-02").count() == 0
    assert read_dated_snapshot(spark, t, "2024-01-01").count() == 2
