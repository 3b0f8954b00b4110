"""Tree-ensemble scoring.

The model is a node table (``tree_id, node_id, feature, threshold, yes_id,
no_id, missing_id, leaf``).  A prediction starts at node 0 of every tree; at a
split a NULL or NaN value follows ``missing_id``, a value below the threshold
(both as 32-bit floats) ``yes_id``, anything else ``no_id``; the leaves reached
are added to a base score.

The node table is small and of bounded size (checked before it is collected),
so it is packed into NumPy arrays on the driver and shipped with the task
closure.  Scoring runs in ``mapInArrow``: each Arrow batch is scored for all
trees at once with vectorised NumPy indexing, and every other column passes
through untouched, so there is no shuffle and no per-row Python.

A feature's value rules out some leaves of each tree, whatever the other values
are.  These are worked out once per model for every range between thresholds, as
one bit per leaf, so a row takes one lookup per feature instead of one per split.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.loans import BASE_SCORE, FEATURE_KEY, FEATURES
from ratecraft.shipping import ship_package

# Refuse to collect node tables beyond this many rows.
MAX_MODEL_NODES = 2_000_000


# Trees with more leaves than bits, and models whose leaf bits would take more bytes, are walked split by split.
LEAF_BITS = 64
MAX_LEAF_BIT_BYTES = 64_000_000
# Rows scored at once; what they need fits the processor's cache.
BLOCK = 512


class InvalidModel(ValueError):
    """The node table does not describe walkable trees."""


@dataclass(frozen=True)
class LeafBits:
    """The leaves of each tree that a feature's value leaves open, one bit per leaf."""

    leaves: np.ndarray  #: node position of each leaf, LEAF_BITS places per tree
    whole: np.ndarray  #: all leaves of each tree
    tests: list[tuple[int, np.ndarray, np.ndarray]]  #: feature, its thresholds, and open leaves per range (the last row: missing) and tree

    def reached(self, x: np.ndarray) -> np.ndarray:
        """Node position of the leaf reached per row and tree."""
        still_open = np.broadcast_to(self.whole, (len(x), len(self.whole))).copy()
        for f, thresholds, kept in self.tests:
            value = x[:, f]
            still_open &= kept[np.where(np.isnan(value), len(kept) - 1, np.searchsorted(thresholds, value, side="right"))]
        # One bit is left; the number of bits below it is its place.
        place = np.bitwise_count(still_open - np.uint64(1)) + np.arange(len(self.whole)) * LEAF_BITS
        return self.leaves[place]


@dataclass(frozen=True)
class TreeEnsemble:
    """A node table packed into flat arrays indexed by global node position.

    The last position is a "dead end" leaf with no value: a child id that
    names no node, or a walk that never reaches a leaf, lands there and makes
    the prediction NULL.  A split without a feature name treats the value as
    missing (the extra last feature column is always NaN)."""

    features: tuple[str, ...]
    feature_index: np.ndarray  # int32, -1 at a leaf
    threshold: np.ndarray      # float32
    yes: np.ndarray            # int32 global index
    no: np.ndarray
    missing: np.ndarray
    leaf: np.ndarray           # float32, NaN for a leaf without value
    roots: np.ndarray          # int32 global index of node 0, per tree
    tree_ids: np.ndarray       # int32
    node_ids: np.ndarray       # int32 node id within its tree, per global index (-1: dead end)
    base_score: float
    max_steps: int

    @property
    def dead(self) -> int:
        return len(self.leaf) - 1

    @cached_property
    def leaf_bits(self) -> LeafBits | None:
        """Open leaves per feature value; None if a tree is too large or runs in a cycle."""
        trees = len(self.roots)
        used = [f for f in range(len(self.features)) if (self.feature_index == f).any()]
        thresholds = {f: np.unique(self.threshold[(self.feature_index == f) & ~np.isnan(self.threshold)]) for f in used}
        if sum(len(t) + 2 for t in thresholds.values()) * trees * 8 > MAX_LEAF_BIT_BYTES:
            return None
        every = 2**LEAF_BITS - 1
        kept = {f: np.full((len(t) + 2, trees), every, dtype=np.uint64) for f, t in thresholds.items()}
        leaves, whole = np.full((trees, LEAF_BITS), self.dead, dtype=np.int32), np.zeros(trees, dtype=np.uint64)

        def visit(tree: int, node: int, depth: int, found: list[int]) -> int:
            """Bits of the leaves below ``node``, which are added to ``found``."""
            f = int(self.feature_index[node])
            if f < 0:
                found.append(node)
            if depth > LEAF_BITS or len(found) > LEAF_BITS:
                raise OverflowError
            if f < 0:
                return 1 << (len(found) - 1)
            yes, no, missing = int(self.yes[node]), int(self.no[node]), int(self.missing[node])
            if f == len(self.features):  # a split without a feature sees no value
                return visit(tree, missing, depth + 1, found)
            below = {child: visit(tree, child, depth + 1, found) for child in dict.fromkeys((yes, no, missing))}
            bits = sum(below.values())
            t = self.threshold[node]
            # Nothing is below an absent threshold.
            first_no = 0 if np.isnan(t) else int(np.searchsorted(thresholds[f], t)) + 1
            for rows, child in ((slice(0, first_no), yes), (slice(first_no, -1), no), (slice(-1, None), missing)):
                kept[f][rows, tree] &= np.uint64(every & ~bits | below[child])
            return bits

        for tree, root in enumerate(self.roots):
            found: list[int] = []
            try:
                whole[tree] = visit(tree, int(root), 0, found)
            except OverflowError:
                return None
            leaves[tree, :len(found)] = found
        return LeafBits(leaves.ravel(), whole, [(f, thresholds[f], kept[f]) for f in used])

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score a float32 matrix (rows x features).  Returns the float32
        predictions (NaN where a walk met a dead end) and the global leaf
        index reached per row and tree."""
        node = np.empty((len(x), len(self.roots)), dtype=np.int32)
        total = np.empty(len(x), dtype=np.float32)
        reached = self.leaf_bits.reached if self.leaf_bits else self.walk
        for at in range(0, len(x), BLOCK):
            rows = slice(at, at + BLOCK)
            node[rows] = reached(x[rows])
            total[rows] = self.leaf[node[rows]].astype(np.float64).sum(axis=1) + self.base_score
        return total, node

    def walk(self, x: np.ndarray) -> np.ndarray:
        """Global index of the leaf reached per row and tree, split by split."""
        n = x.shape[0]
        x = np.concatenate([x, np.full((n, 1), np.nan, dtype=np.float32)], axis=1)
        node = np.broadcast_to(self.roots, (n, len(self.roots))).copy()
        rows = np.arange(n)[:, None]
        for _ in range(self.max_steps + 1):
            f = self.feature_index[node]
            active = f >= 0
            if not active.any():
                break
            val = x[rows, np.where(active, f, 0)]
            nxt = np.where(np.isnan(val), self.missing[node],
                           np.where(val < self.threshold[node], self.yes[node], self.no[node]))
            node = np.where(active, nxt, node)
        return np.where(self.feature_index[node] >= 0, self.dead, node)  # walked in a cycle


def load_tree_ensemble(
    nodes: DataFrame,
    features: Sequence[str] = FEATURES,
    base_score: float = BASE_SCORE,
    max_nodes: int = MAX_MODEL_NODES,
    strict: bool = False,
) -> TreeEnsemble:
    """Collect and pack a node table.  Its row count is checked against
    ``max_nodes`` first, so only a bounded table ever reaches the driver.

    A node is a leaf when it has a leaf value or no yes/no children.  With
    ``strict=True`` any dead end (a child that names no node, a leaf without
    value, a tree without node 0) raises ``InvalidModel``; by default such
    paths give NULL predictions.  A split on a name that is not a model
    feature always raises: it means the model and the features disagree."""
    n = nodes.count()
    if n > max_nodes:
        raise InvalidModel(f"model has {n} nodes, more than the {max_nodes} allowed")
    pdf = (nodes.select("tree_id", "node_id", "feature", "threshold", "yes_id", "no_id",
                        "missing_id", "leaf")
           .where(F.col("tree_id").isNotNull() & F.col("node_id").isNotNull())
           .dropDuplicates(["tree_id", "node_id"])
           .toPandas()
           .sort_values(["tree_id", "node_id"], kind="stable")
           .reset_index(drop=True))
    features = tuple(features)
    fpos = {f: i for i, f in enumerate(features)}
    unknown = set(pdf["feature"].dropna()) - set(fpos)
    if unknown:
        raise InvalidModel(f"model splits on unknown features: {sorted(unknown)}")
    size = len(pdf)
    dead = size
    index = {(int(t), int(k)): i for i, (t, k) in enumerate(zip(pdf["tree_id"], pdf["node_id"]))}
    is_leaf = (pdf["leaf"].notna() | (pdf["yes_id"].isna() & pdf["no_id"].isna())).to_numpy()

    def problem(msg: str) -> None:
        if strict:
            raise InvalidModel(msg)

    def child(col: str) -> np.ndarray:
        out = np.full(size + 1, dead, dtype=np.int32)
        for i, (t, c) in enumerate(zip(pdf["tree_id"], pdf[col])):
            if is_leaf[i]:
                continue
            key = None if c is None or (isinstance(c, float) and np.isnan(c)) else (int(t), int(c))
            if key in index:
                out[i] = index[key]
            else:
                problem(f"tree {t}: {col} {c} names no node of the tree")
        return out

    no_feature = len(features)
    feature_index = np.full(size + 1, -1, dtype=np.int32)
    for i, (f, leaf_node) in enumerate(zip(pdf["feature"], is_leaf)):
        if not leaf_node:
            feature_index[i] = fpos[f] if isinstance(f, str) else no_feature
            if not isinstance(f, str):
                problem("a split node has no feature")
    leaf = np.append(pdf["leaf"].to_numpy(dtype=np.float32, na_value=np.nan), np.float32(np.nan))
    if np.isnan(leaf[:size][is_leaf]).any():
        problem("a leaf node has no leaf value")
    threshold = np.append(pdf["threshold"].to_numpy(dtype=np.float32, na_value=np.nan),
                          np.float32(np.nan))
    tree_ids = np.array(sorted(pdf["tree_id"].unique()), dtype=np.int32)
    roots = []
    for t in tree_ids:
        if (int(t), 0) not in index:
            problem(f"tree {t} has no node 0")
        roots.append(index.get((int(t), 0), dead))
    max_steps = int(pdf.groupby("tree_id").size().max()) if size else 0
    return TreeEnsemble(
        features=features,
        feature_index=feature_index,
        threshold=threshold,
        yes=child("yes_id"), no=child("no_id"), missing=child("missing_id"),
        leaf=leaf,
        roots=np.array(roots, dtype=np.int32),
        tree_ids=tree_ids,
        node_ids=np.append(pdf["node_id"].to_numpy(dtype=np.int32), np.int32(-1)),
        base_score=float(base_score),
        max_steps=max_steps,
    )


def feature_matrix(batch: pa.RecordBatch, cols: Sequence[str]) -> np.ndarray:
    """The named columns as 32-bit floats, NaN for a NULL."""
    mats = [batch.column(c).to_numpy(zero_copy_only=False) for c in cols]
    x = np.empty((batch.num_rows, len(cols)), dtype=np.float32)
    for j, m in enumerate(mats):
        x[:, j] = np.asarray(m, dtype=np.float64)  # nulls arrive as NaN
    return x


_TMP = "__rc_f_"


def with_double_features(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Append each feature as a double column; returns their names too.  Spark's decimal
    to double cast is correctly rounded; NumPy then rounds to the nearest 32-bit float."""
    names = [_TMP + f for f in features]
    return df.select("*", *[F.col(f).cast("double").alias(n) for f, n in zip(features, names)]), names


def float32_text(values: np.ndarray) -> list[str | None]:
    """Shortest decimal text that reads back as each 32-bit float, always
    with a digit after the point (``17.0``, ``9.984375``); NaN gives None."""
    return [None if np.isnan(v) else np.format_float_positional(v, unique=True, trim="0")
            for v in values.astype(np.float32)]


def score(df: DataFrame, model: TreeEnsemble, output: str = "pred_int_rate",
          text_output: str | None = None) -> DataFrame:
    """Append ``output`` (float) with the model's prediction to every row,
    and with ``text_output`` also its shortest decimal text.

    All input columns are kept unchanged; the feature columns are looked up by
    the model's feature names."""
    ship_package()
    staged, tmp = with_double_features(df, model.features)
    keep = [f.name for f in df.schema.fields]
    extra = [T.StructField(output, T.FloatType(), True)]
    if text_output:
        extra.append(T.StructField(text_output, T.StringType(), True))
    out_schema = T.StructType(list(df.schema.fields) + extra)
    names = keep + [f.name for f in extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pred, _ = model.predict(feature_matrix(b, tmp))
            arrays = [b.column(c) for c in keep] + [pa.array(pred, type=pa.float32(), mask=np.isnan(pred))]
            if text_output:
                arrays.append(pa.array(float32_text(pred), type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return staged.mapInArrow(run, out_schema)


def score_side_by_side(df: DataFrame, models: Mapping[str, TreeEnsemble], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and, per entry of ``models``, a column of that name with its
    predictions.  All models take the same features, so each row is handed over once."""
    ship_package()
    features = next(iter(models.values())).features
    staged, keep = df.select(*keep, *[F.col(f).cast("double").alias(_TMP + f) for f in features]), list(keep)
    out_schema = T.StructType([df.schema[k] for k in keep] + [T.StructField(name, T.FloatType(), True) for name in models])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = feature_matrix(b, [_TMP + f for f in features])
            found = [model.predict(x)[0] for model in models.values()]
            arrays = [b.column(k) for k in keep] + [pa.array(pred, type=pa.float32(), mask=np.isnan(pred)) for pred in found]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *models])

    return staged.mapInArrow(run, out_schema)


def score_without_each(df: DataFrame, model: TreeEnsemble, output: str = "pred_int_rate",
                       without: str = "pred_without") -> DataFrame:
    """Append the model's prediction and ``without``, an array with the prediction
    for each model feature, in order, if that one were missing from the row."""
    ship_package()
    staged, tmp = with_double_features(df, model.features)
    keep = df.columns
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField(output, T.FloatType(), True), T.StructField(without, T.ArrayType(T.FloatType()), True)])
    tested = [j for j in range(len(tmp)) if (model.feature_index == j).any()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = feature_matrix(b, tmp)
            pred, _ = model.predict(x)
            each = np.repeat(pred[:, None], len(tmp), axis=1)
            for j in tested:
                values = x[:, j].copy()
                x[:, j] = np.nan
                each[:, j], _ = model.predict(x)
                x[:, j] = values
            flat = each.ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(b.num_rows + 1) * len(tmp), type=pa.int32()),
                                             pa.array(flat, type=pa.float32(), mask=np.isnan(flat)))
            arrays = [b.column(c) for c in keep] + [pa.array(pred, type=pa.float32(), mask=np.isnan(pred)), lists]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, output, without])

    return staged.mapInArrow(run, out_schema)


def leaf_contributions(df: DataFrame, model: TreeEnsemble,
                       key: Sequence[str] = FEATURE_KEY) -> DataFrame:
    """One row per input row and tree: ``key`` columns, ``tree_id``, the
    ``leaf_node`` reached and its ``leaf`` value.  ``base_score`` plus the sum
    of ``leaf`` over a row's trees is its prediction.

    Python returns one row per input row with its leaves as a list, which Spark
    then spreads, so the key columns don't pass through Python once per tree."""
    ship_package()
    key = list(key)
    needed = key + [f for f in model.features if f not in key]
    staged, tmp = with_double_features(df.select(*needed), model.features)
    leaves = T.ArrayType(T.StructType([
        T.StructField("tree_id", T.IntegerType(), True),
        T.StructField("leaf_node", T.IntegerType(), True),
        T.StructField("leaf", T.FloatType(), True),
    ]))
    out_schema = T.StructType([df.schema[k] for k in key] + [T.StructField("__leaves", leaves)])
    n_trees = len(model.roots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            _, node = model.predict(feature_matrix(b, tmp))
            leaf_node = model.node_ids[node].reshape(-1)
            leaf = model.leaf[node].reshape(-1)
            each = pa.StructArray.from_arrays([
                pa.array(np.tile(model.tree_ids, b.num_rows), type=pa.int32()),
                pa.array(leaf_node, type=pa.int32(), mask=leaf_node < 0),
                pa.array(leaf, type=pa.float32(), mask=np.isnan(leaf)),
            ], names=["tree_id", "leaf_node", "leaf"])
            ends = pa.array(np.arange(b.num_rows + 1) * n_trees, type=pa.int32())
            yield pa.RecordBatch.from_arrays([*(b.column(k) for k in key), pa.ListArray.from_arrays(ends, each)], names=[*key, "__leaves"])

    return staged.mapInArrow(run, out_schema).select(*key, F.inline("__leaves"))
