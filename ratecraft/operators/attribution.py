"""Split a tree ensemble's predictions exactly among the features.

A feature's share is its Shapley value: how much the prediction changes when the
feature becomes known, averaged over all orders in which the features can.  An
unknown feature takes each split's branch for missing values.

A row reaches a leaf only if some of the path's features are known (those for
which the row goes the leaf's way but a missing value wouldn't) and some are
not (the other way round).  So the leaf's value is split among these features
alone, by their two numbers, and no set of features is ever listed.

The shares are sums over leaves, and a few leaves test few features against few
thresholds.  So leaves are put in groups, the shares of every case that a group
can tell apart are worked out once per model, and a row only looks its cases up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratecraft.operators.scoring import TreeEnsemble, feature_matrix, with_double_features
from ratecraft.shipping import ship_package

#: Rows handled at once, and fewer where leaves are gone through one by one.
BLOCK = 512
PLAIN_BLOCK = 256
#: Cases of one group of leaves, and groups, at most.
MAX_CASES = 2048
MAX_GROUPS = 4096


@dataclass(frozen=True)
class LeafPaths:
    """For each feature, the leaves whose paths test it, and what a value must be to stay on the path."""

    values: np.ndarray  #: value of each leaf
    leaves: list[np.ndarray]
    low: list[np.ndarray]  #: least value on the path
    high: list[np.ndarray]  #: values from here on leave the path
    missing: list[np.ndarray]  #: whether a missing value stays on the path
    most: int  #: features on a path, at most

    def part(self, first: int, end: int) -> LeafPaths:
        """The leaves from ``first`` up to ``end``."""
        at = [slice(*np.searchsorted(leaves, (first, end))) for leaves in self.leaves]
        return LeafPaths(self.values[first:end], [leaves[i] - first for leaves, i in zip(self.leaves, at)],
                         *([column[i] for column, i in zip(columns, at)] for columns in (self.low, self.high, self.missing)), self.most)

    def thresholds(self) -> list[np.ndarray]:
        """For each feature, the values at which a path begins or ends."""
        ends = [np.unique(np.concatenate(pair)) for pair in zip(self.low, self.high)]
        return [t[np.isfinite(t)] for t in ends]


def leaf_paths(model: TreeEnsemble) -> LeafPaths:
    """Walk every tree once.  Branches that no value can take are left out.

    A path that ends in no valid leaf has the value NaN."""
    tests, values = [], []
    stack = [(int(root), {}, 0) for root in model.roots]
    while stack:
        node, path, depth = stack.pop()
        f = int(model.feature_index[node])
        if f < 0 or depth > model.max_steps:
            values.append(float(model.leaf[node]) if f < 0 else np.nan)
            tests.append(path)
            continue
        low, high, missing = path.get(f, (-np.inf, np.inf, True))
        yes, no, other, threshold = int(model.yes[node]), int(model.no[node]), int(model.missing[node]), float(model.threshold[node])
        if np.isnan(threshold) or f == len(model.features):  # nothing is below an absent threshold, and a split without a feature sees no value
            yes, threshold = no, -np.inf
        for child in {yes, no, other} if f < len(model.features) else {other}:
            below, above = (low, min(high, threshold)), (max(low, threshold), high)
            span = (low, high) if child == yes == no else below if child == yes else above if child == no else (np.inf, -np.inf)
            stays = missing and child == other
            if span[0] < span[1] or stays:
                stack.append((child, {**path, f: (*span, stays)} if f < len(model.features) else path, depth + 1))
    columns = []
    for f in range(len(model.features)):
        at = [i for i, path in enumerate(tests) if f in path]
        columns.append((np.array(at, dtype=np.int64), *(np.array([tests[i][f][k] for i in at], dtype=kind) for k, kind in enumerate((np.float32, np.float32, bool)))))
    return LeafPaths(np.array(values), *map(list, zip(*columns)), max(map(len, tests), default=0))


def shapley_shares(x: np.ndarray, paths: LeafPaths) -> np.ndarray:
    """Share of each feature in each row's prediction."""
    x = np.clip(x, *np.finfo(np.float32).max * np.array([-1, 1], dtype=np.float32))  # an infinite value has no upper end to stay below
    shape = len(x), len(paths.values)
    known, unknown = np.zeros(shape, dtype=np.int8), np.zeros(shape, dtype=np.int8)
    reached = np.ones(shape, dtype=bool)
    needs = []
    for f, leaves in enumerate(paths.leaves):
        value = x[:, f, None]
        with_value = np.where(np.isnan(value), paths.missing[f], (value >= paths.low[f]) & (value < paths.high[f]))
        needs.append((with_value & ~paths.missing[f], ~with_value & paths.missing[f]))
        known[:, leaves] += needs[-1][0]
        unknown[:, leaves] += needs[-1][1]
        reached[:, leaves] &= with_value | paths.missing[f]
    # Of k features that must be known and u that must not, one of the k comes last of them in 1 of k * comb(k + u, k) orders.
    size = range(paths.most + 1)
    gain = np.array([[1 / (k * comb(k + u, k)) if k else 0.0 for u in size] for k in size])
    joined, left_out = np.zeros(shape), np.zeros(shape)
    joined[reached] = gain[known[reached], unknown[reached]]
    left_out[reached] = gain.T[known[reached], unknown[reached]]
    shares = np.zeros((len(x), len(paths.leaves)))
    for f, leaves in enumerate(paths.leaves):
        parts = np.where(needs[f][0], joined[:, leaves], 0) - np.where(needs[f][1], left_out[:, leaves], 0)
        shares[:, f] = np.where(parts != 0, parts * paths.values[leaves], 0).sum(axis=1)
    return shares


@dataclass(frozen=True)
class ShareTables:
    """The shares of every case that a group of leaves can tell apart."""

    thresholds: list[np.ndarray]  #: per feature, over all groups
    steps: list[np.ndarray]  #: per feature: what each range of values (the last: missing) adds to the case's number, per group
    shares: list[np.ndarray]  #: per group: a row per case, a column per feature
    rest: list[LeafPaths]  #: leaves with too many cases

    def look_up(self, x: np.ndarray) -> np.ndarray:
        """Share of each feature in each row's prediction."""
        case = np.zeros((len(x), len(self.shares)), dtype=np.int32)
        for f, (thresholds, steps) in enumerate(zip(self.thresholds, self.steps)):
            if len(thresholds) or steps.any():
                value = x[:, f]
                case += steps.take(np.where(np.isnan(value), len(thresholds) + 1, np.searchsorted(thresholds, value, side="right")), axis=0)
        found = np.zeros(x.shape)
        for shares, row in zip(self.shares, np.ascontiguousarray(case.T)):
            found += shares.take(row, axis=0)
        for paths in self.rest:
            for at in range(0, len(x), PLAIN_BLOCK):
                found[at:at + PLAIN_BLOCK] += shapley_shares(x[at:at + PLAIN_BLOCK], paths)
        return found


def share_tables(paths: LeafPaths) -> ShareTables:
    """Group neighbouring leaves as long as they have few cases together, and work out the shares of each case."""
    def cases(group: LeafPaths) -> int:
        return prod(len(t) + 2 for t, leaves in zip(group.thresholds(), group.leaves) if len(leaves))

    groups, rest, first = [], [], 0
    while first < len(paths.values):
        end = first + 1
        if len(groups) == MAX_GROUPS:
            rest.append(paths.part(first, len(paths.values)))
            break
        while end < len(paths.values) and cases(paths.part(first, end + 1)) <= MAX_CASES:
            end += 1
        group = paths.part(first, end)
        (groups if cases(group) <= MAX_CASES else rest).append(group)
        first = end
    every = paths.thresholds()
    steps = [np.zeros((len(t) + 2, len(groups)), dtype=np.int32) for t in every]
    shares = []
    for g, group in enumerate(groups):
        x, step = np.full((cases(group), len(every)), np.nan, dtype=np.float32), 1
        for f, thresholds in enumerate(group.thresholds()):
            if not len(group.leaves[f]):
                continue
            # One value of each range, the lowest first, and a missing one.
            values = np.concatenate([[-np.inf], thresholds, [np.nan]])
            x[:, f] = values[np.arange(len(x)) // step % len(values)]
            at = np.searchsorted(thresholds, np.concatenate([[-np.inf], every[f]]), side="right")
            steps[f][:, g] = np.append(at, len(values) - 1) * step
            step *= len(values)
        shares.append(shapley_shares(x, group))
    return ShareTables(every, steps, shares, rest)


def explain(features: DataFrame, model: TreeEnsemble, output: str = "pred_int_rate", digits: int = 9) -> DataFrame:
    """Add the prediction, ``base_rate`` (that of a row without any value) and ``<feature>_share`` for every feature.

    ``base_rate`` and the shares add up to the prediction.  A feature that is NULL
    in the row has share 0.  Where a prediction depends on a broken branch of the
    model, it and the shares concerned are NULL.  Rows are handled one by one,
    without a shuffle; columns with these names are replaced."""
    ship_package()
    tables = share_tables(leaf_paths(model))
    base = float(model.leaf[model.predict(np.full((1, len(model.features)), np.nan, dtype=np.float32))[1]].astype(np.float64).sum() + model.base_score)
    names = [output, "base_rate", *(f"{f}_share" for f in model.features)]
    keep = [f for f in features.schema.fields if f.name not in names]
    schema = T.StructType([*keep, T.StructField(output, T.FloatType()), *(T.StructField(n, T.DoubleType()) for n in names[1:])])
    staged, columns = with_double_features(features, model.features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                piece = batch.slice(at, BLOCK)
                x = feature_matrix(piece, columns)
                shares = np.round(tables.look_up(x), digits) + 0.0
                found = [model.predict(x)[0], np.full(len(x), base), *shares.T]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(f.name) for f in keep), *(pa.array(v, mask=np.isnan(v)) for v in found)], schema.names)

    return staged.mapInArrow(run, schema)
