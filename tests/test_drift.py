"""Distances between distributions against a plain count at every value."""

import math
import random
from itertools import cycle

import pytest

from ratecraft.operators.drift import distribution_distance, running_totals


def plain(before, after):
    usable = [[v for v in side if v is not None and not math.isnan(v)] for side in (before, after)]
    if not all(usable):
        return *map(len, usable), None, None, None
    gaps = {v: abs(sum(x <= v for x in usable[0]) * len(usable[1]) - sum(x <= v for x in usable[1]) * len(usable[0])) for v in usable[0] + usable[1]}
    widest = max(gaps.values())
    n, m = map(len, usable)
    distance = widest / (n * m)
    return n, m, distance, min(v for v in gaps if gaps[v] == widest), distance > math.sqrt(-math.log(0.005) / 2 * (n + m) / (n * m))


def test_distances_match_plain_counts(spark):
    rng, evenly = random.Random(2), cycle(range(10))
    columns = {
        "same": lambda side: float(next(evenly)),
        "moved": lambda side: rng.gauss(side, 1),
        "few": lambda side: rng.choice([0.0, 1.0, 1.0, 2.0, None]),
        "gone": lambda side: None if side else 1.5,
        "odd": lambda side: rng.choice([float("nan"), float("inf"), -0.0, 0.0, -1e300]),
        "never": lambda side: None,
    }
    sides = [[tuple(make(side) for make in columns.values()) for _ in range(rows)] for side, rows in ((0, 300), (1, 170))]
    before, after = (spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)) for rows in sides)
    got = {r.feature: tuple(r)[1:] for r in distribution_distance(before, after, list(columns)).collect()}
    want = {c: plain(*([row[i] for row in rows] for rows in sides)) for i, c in enumerate(columns)}
    assert got == {c: pytest.approx(w) for c, w in want.items()}
    assert got["moved"][-1] and not got["same"][-1]


def test_empty_tables_have_no_distance(spark):
    nothing = spark.createDataFrame([], "x int, y int")
    some = spark.createDataFrame([(1, 2)], "x int, y int")
    assert sorted(map(tuple, distribution_distance(nothing, some, ["x", "y"]).collect())) == [("x", 0, 1, None, None, None), ("y", 0, 1, None, None, None)]
    assert [tuple(r) for r in distribution_distance(nothing, nothing, ["x"]).collect()] == [("x", 0, 0, None, None, None)]


def test_totals_carry_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5_000).selectExpr("IF(id % 10 = 0, 'small', 'large') AS g", "id AS at", "id % 7 AS n")
        got = running_totals(rows, "g", "at", ["n"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    so_far = {"small": 0, "large": 0}
    for r in sorted(got, key=lambda r: r["at"]):
        so_far[r.g] += r.n
        assert r.n_so_far == so_far[r.g]
    assert len(got) == 5_000
