"""A feature table kept current by differences, against one built anew for each date."""

import datetime as dt
import random

import pytest
from edge import edge_loans

from ratecraft.loans import FEATURE_COLUMNS
from ratecraft.operators import feature_upkeep
from ratecraft.operators.feature_upkeep import apply_difference, current_features
from ratecraft.operators.features import feature_table
from ratecraft.workspace import run_database, stored


def test_each_date_equals_a_new_build(spark):
    rng = random.Random(8)
    schema = edge_loans(spark).schema
    pool = edge_loans(spark).collect()
    pool += [type(pool[0])(**r.asDict() | {"purpose": "moving", "home_ownership": "OWN"}) for r in pool[:3]]  # same row, other counts
    pool.append(type(pool[0])(**pool[0].asDict() | {"member_id": None}))
    table = f"{run_database(spark, 'upkeep_test')}.features"
    held, since, before = [], {}, {}
    for day in (dt.date(2024, 1, d) for d in range(1, 5)):
        removed = rng.sample(held, len(held) // 2)
        added = rng.choices(pool, k=6)
        for row in removed:
            held.remove(row)
        held += added
        sides = {"added": spark.createDataFrame(added, schema), "removed": spark.createDataFrame(removed, schema) if removed else None}
        apply_difference(spark, table, day, **sides)
        now = {tuple(r)[:6]: tuple(r)[6:] for r in feature_table(spark.createDataFrame(held, schema)).collect()}
        since = {key: since[key] if before.get(key) == counts else day for key, counts in now.items()}
        wanted = sorted(((*key, *counts, since[key]) for key, counts in now.items()), key=repr)
        assert sorted(map(tuple, current_features(spark, table).collect()), key=repr) == wanted
        before = now
    apply_difference(spark, table, day, **sides)  # the last date again
    assert sorted(map(tuple, current_features(spark, table).collect()), key=repr) == wanted
    assert current_features(spark, table).columns == [*FEATURE_COLUMNS, "changed_on"]
    with pytest.raises(Exception, match="never in the table"):
        apply_difference(spark, table, dt.date(2024, 1, 9), removed=spark.createDataFrame(held + pool, schema))
    assert sorted(map(tuple, current_features(spark, table).collect()), key=repr) == wanted


def test_rows_are_dealt_out_once_a_side(spark, monkeypatch):
    table, plans = f"{run_database(spark, 'upkeep_plan')}.features", []

    def watched(df, name):
        kept = stored(df, name)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(feature_upkeep, "stored", watched)
    monkeypatch.setattr(feature_upkeep, "write_dated_snapshot", lambda *_: None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        apply_difference(spark, table, dt.date(2024, 1, 1), added=edge_loans(spark))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) == 2
