"""Shares of features against averages over all sets of known features."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from edge import edge_loans, stand_in_model

from ratecraft.loans import FEATURES, MODEL_NODE_SCHEMA
from ratecraft.operators import attribution
from ratecraft.operators.attribution import explain, leaf_paths, shapley_shares, share_tables
from ratecraft.operators.features import feature_table
from ratecraft.operators.scoring import load_tree_ensemble, score

NAMES = FEATURES[:6]


def grown_trees(rng, trees: int = 12) -> list[tuple]:
    """Made-up trees that test features repeatedly; a missing value may have a branch of its own."""
    nodes = []
    for t in range(trees):
        waiting, used = [(0, 0)], 1
        while waiting:
            node, depth = waiting.pop()
            if depth == 5 or rng.random() < 0.15 * depth:
                nodes.append((t, node, None, None, None, None, None, float(rng.integers(-64, 64)) / 64))
                continue
            own = rng.random() < 0.2
            yes, no, other = used, used + 1, used + 2 if own else used + int(rng.integers(0, 2))
            used += 3 if own else 2
            waiting += [(c, depth + 1) for c in {yes, no, other}]
            nodes.append((t, node, str(rng.choice(NAMES)), float(rng.integers(0, 8)), yes, no, other, None))
    return nodes


def plain_shares(model, row: np.ndarray) -> np.ndarray:
    n = len(row)
    sets = [s for size in range(n + 1) for s in combinations(range(n), size)]
    x = np.full((len(sets), n), np.nan, dtype=np.float32)
    for i, s in enumerate(sets):
        x[i, list(s)] = row[list(s)]
    value = dict(zip(sets, model.predict(x)[0].astype(float)))
    shares = np.zeros(n)
    for s in sets:
        for f in set(range(n)) - set(s):
            shares[f] += factorial(len(s)) * factorial(n - len(s) - 1) / factorial(n) * (value[tuple(sorted((*s, f)))] - value[s])
    return shares


def test_shares_equal_averages_over_all_orders(spark):
    rng = np.random.default_rng(8)
    model = load_tree_ensemble(spark.createDataFrame(grown_trees(rng), MODEL_NODE_SCHEMA), NAMES)
    x = rng.integers(-1, 9, (60, len(NAMES))).astype(np.float32)
    x[rng.random(x.shape) < 0.25] = np.nan
    x[0], x[1] = np.nan, np.inf
    got = shapley_shares(x, leaf_paths(model))
    assert np.allclose(got, [plain_shares(model, row) for row in x], atol=1e-9)
    assert (got[np.isnan(x)] == 0).all()


@pytest.mark.parametrize("most_cases", [1, 60, 1024])
def test_looked_up_shares_are_the_same(spark, monkeypatch, most_cases):
    monkeypatch.setattr(attribution, "MAX_CASES", most_cases)
    rng = np.random.default_rng(9)
    paths = leaf_paths(load_tree_ensemble(spark.createDataFrame(grown_trees(rng), MODEL_NODE_SCHEMA), NAMES))
    x = rng.integers(-1, 9, (3000, len(NAMES))).astype(np.float32)
    x[rng.random(x.shape) < 0.25] = np.nan
    x[0], x[1], x[2] = np.nan, np.inf, -np.inf
    tables = share_tables(paths)
    assert np.allclose(tables.look_up(x), shapley_shares(x, paths), atol=1e-12)
    assert all(len(shares) <= most_cases for shares in tables.shares)
    if most_cases == 1024:
        assert not tables.rest and len(tables.shares) < len(paths.values) / 2


def test_shares_add_up_to_the_prediction(spark):
    model = load_tree_ensemble(stand_in_model(spark))
    features = feature_table(edge_loans(spark), safe_ratio=True)
    got = explain(features, model)
    assert got.columns == [*features.columns, "pred_int_rate", "base_rate", *(f"{f}_share" for f in FEATURES)]
    rows = got.collect()
    assert len({r.base_rate for r in rows}) == 1 and len(rows) == features.count()
    wanted = sorted((str(r.uuid), r.pred_int_rate) for r in score(features, model).collect())
    assert sorted((str(r.uuid), r.pred_int_rate) for r in rows) == wanted
    for r in rows:
        assert r.base_rate + sum(r[f"{f}_share"] for f in FEATURES) == pytest.approx(r.pred_int_rate, abs=1e-6)
        assert all(r[f"{f}_share"] == 0 for f in FEATURES if r[f] is None)
    assert explain(features.limit(0), model).count() == 0


def test_broken_branches_give_null(spark):
    nodes = [(0, 0, NAMES[0], 5.0, 1, 9, 1, None), (0, 1, None, None, None, None, None, 2.0)]  # node 9 doesn't exist
    model = load_tree_ensemble(spark.createDataFrame(nodes, MODEL_NODE_SCHEMA), NAMES)
    rows = spark.createDataFrame([(1.0, *[0.0] * 5), (7.0, *[0.0] * 5)], [*NAMES])
    low, high = sorted(explain(rows, model).collect(), key=lambda r: r[0])
    assert (low.pred_int_rate, low.base_rate, low[f"{NAMES[0]}_share"]) == (2.5, 2.5, 0.0)
    assert high.pred_int_rate is None and high[f"{NAMES[0]}_share"] is None and high[f"{NAMES[1]}_share"] == 0.0
