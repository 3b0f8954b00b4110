"""Inspecting and training tree-ensemble node tables.

Validation groups the nodes by tree and walks each tree from its root.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.loans import BASE_SCORE, FEATURES, MODEL_NODE_SCHEMA
from ratecraft.operators.scoring import TreeEnsemble, load_tree_ensemble, score_side_by_side
from ratecraft.shipping import ship_package
from ratecraft.workspace import stored


def split_counts(nodes: DataFrame) -> DataFrame:
    """Split nodes per feature and the number of trees using it."""
    splits = nodes.where(F.col("feature").isNotNull() & F.col("leaf").isNull())
    return splits.groupBy("feature").agg(F.count(F.lit(1)).alias("splits"),
                                         F.count_distinct("tree_id").alias("trees"))


def _validate_tree(tree: pd.DataFrame) -> pd.DataFrame:
    """Walk one tree from node 0, level by level."""
    children: dict[int, set[int]] = defaultdict(set)
    parents: dict[int, set[int]] = defaultdict(set)
    leaves, sound = set(), True
    for node in tree.astype(object).where(tree.notna(), None).itertuples():
        is_leaf = node.leaf is not None
        if is_leaf:
            leaves.add(node.node_id)
            sound &= node.yes_id is None and node.no_id is None and node.missing_id is None
        else:
            sound &= (node.feature is not None and node.threshold is not None and node.yes_id is not None
                      and node.no_id is not None and node.missing_id in (node.yes_id, node.no_id))
        for child in {node.yes_id, node.no_id} - {None}:
            children[node.node_id].add(child)
            parents[child].add(node.node_id)
    ids = set(tree.node_id.dropna())
    reached, level, depth, longest = set(), ids & {0}, 0, None
    while level and depth <= len(tree):
        reached |= level
        longest = depth if level & leaves else longest
        level = {child for node in level for child in children[node]}
        depth += 1
    cyclic = bool(level)  # still walking after more levels than the tree has nodes
    valid = (sound and not cyclic and 0 in ids and set(parents) <= ids and len(reached & ids) == len(tree)
             and all(len(parents[node]) == 1 for node in ids - {0}))
    return pd.DataFrame({"tree_id": tree.tree_id.iloc[:1], "nodes": len(tree), "leaves": int(tree.leaf.notna().sum()),
                         "depth": pd.array([None if cyclic else longest], dtype="Int32"), "reachable": len(reached & ids), "valid": bool(valid)})


def validate_trees(nodes: DataFrame) -> DataFrame:
    """Per tree: nodes, leaves, depth (longest root-to-leaf path; NULL with a
    cycle), nodes reachable from node 0, and whether it is a well-formed tree.

    A tree is small, so each is checked whole, in one pass over the table."""
    ship_package()
    return nodes.select(*MODEL_NODE_SCHEMA.fieldNames()).groupBy("tree_id").applyInPandas(
        _validate_tree, "tree_id int, nodes bigint, leaves bigint, depth int, reachable bigint, valid boolean")


# Stand-in for a missing input during training: below every real value, so
# any split sends it to the ``x <= t`` side, which becomes ``missing_id``.
MISSING_SENTINEL = -1.0e30


def _next_float32_above(t: float) -> np.float32:
    f = np.float32(t)
    if float(f) <= t:
        f = np.nextafter(f, np.float32(np.inf))
    return f


# Most ranges that training tells apart per feature.
MAX_BINS = 64


def range_bounds(data: DataFrame, features: Sequence[str], bins: int = MAX_BINS) -> dict[str, list[float]]:
    """Per feature, the ascending lower bounds of at most ``bins`` ranges but the lowest, which is for missing inputs.

    A feature with few values gets a range for each, others about equally filled ones."""
    places = [i / (bins - 2) for i in range(1, bins - 2)]
    values = data.agg(*[F.approx_count_distinct(f).alias(f) for f in features]).first()
    ends = data.agg(*[(F.collect_set(f) if values[f] < bins else F.percentile_approx(f, places, 1000)).alias(f) for f in features]).first()
    bounds = {}
    for f in features:
        found = sorted(set(ends[f] or ()))
        found = found[::-(-len(found) // (bins - 2)) or 1]  # the count of distinct values is approximate
        if values[f] < bins:  # every value is known, so the bounds can lie midway
            found = [(a + b) / 2 for a, b in pairwise(found)]
        bounds[f] = sorted({float(_next_float32_above(v)) for v in (MISSING_SENTINEL, *found)})
    return bounds


def equal_rows(data: DataFrame, bounds: dict[str, list[float]], label: str, weight: str | None = None) -> DataFrame:
    """One row per combination of ranges (numbered from 0) with its mean ``label`` and, as ``weight``, its number of rows
    or their summed ``weight``.

    Trees that split between ranges treat such rows alike, so they come out the same
    as from single rows, while the combinations grow more slowly than the data."""
    from pyspark.ml.feature import Bucketizer

    names = list(bounds)
    ranges = Bucketizer(inputCols=names, outputCols=[f"{f}_range" for f in names],
                        splitsArray=[[-float("inf"), *b, float("inf")] for b in bounds.values()])
    counted = (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight")
    numbered = ranges.transform(data).select(*[F.col(f"{f}_range").cast("int").alias(f) for f in names], label, counted).where(F.col(label).isNotNull())
    return numbered.groupBy(*names).agg((F.sum(F.col(label) * F.col("weight")) / F.sum("weight")).alias(label), F.sum("weight").alias("weight"))


def gbt_to_nodes(spark, gbt_model, bounds: dict[str, list[float]], base_score: float = BASE_SCORE) -> DataFrame:
    """Convert a Spark ML GBT regression model fitted on ``equal_rows`` to a node table.

    Spark ML splits between two numbered ranges; the node table sends values below
    the upper range's bound to ``yes_id``.  Missing inputs are in the lowest range,
    which always goes there, so missing follows ``yes_id``.
    Leaves are scaled by the tree weights; the base score is taken out of the
    first tree so that base plus leaves equals Spark ML's prediction."""
    rows, features = [], list(bounds)
    weights = list(gbt_model.treeWeights)
    for tree_id, (tree, w) in enumerate(zip(gbt_model.trees, weights)):
        stack = [(tree._java_obj.rootNode(), 0)]
        next_id = 1
        while stack:
            node, nid = stack.pop()
            if node.getClass().getSimpleName() == "InternalNode":
                split = node.split()
                yes_id, no_id = next_id, next_id + 1
                next_id += 2
                feature = features[split.featureIndex()]
                rows.append((tree_id, nid, feature, bounds[feature][int(split.threshold())], yes_id, no_id, yes_id, None))
                stack.append((node.leftChild(), yes_id))
                stack.append((node.rightChild(), no_id))
            else:
                value = float(node.prediction()) * w - (base_score if tree_id == 0 else 0.0)
                rows.append((tree_id, nid, None, None, None, None, None, float(np.float32(value))))
    return spark.createDataFrame(rows, MODEL_NODE_SCHEMA)


def train_tree_ensemble(rows: DataFrame, label: str = "int_rate", features: Sequence[str] = FEATURES,
                        trees: int = 30, depth: int = 5, step: float = 0.3, seed: int = 7,
                        base_score: float = BASE_SCORE, weight: str | None = None) -> DataFrame:
    """Fit gradient-boosted regression trees with Spark ML (distributed) and
    return them as a node table.  NULL inputs become ``MISSING_SENTINEL`` and
    so take the missing branch, as in scoring.

    ``rows`` is read several times, so store it first if it takes work.  The trees
    are fitted on its ``equal_rows``, each with the weight of all rows it stands for.
    ``weight`` names a column that says how often a row counts (above 0; once by default)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    if trees > 100 or depth > 6:
        raise ValueError("at most 100 trees of depth 6")
    def filled(f: str):
        v = F.col(f).cast("double").cast("float").cast("double")  # as scoring compares it
        return F.when(v.isNull() | F.isnan(v), F.lit(MISSING_SENTINEL)).otherwise(v).alias(f)

    data = rows.select(*[filled(f) for f in features], F.col(label).cast("double").alias("label"),
                       *[F.col(w).alias("weight") for w in (weight,) if w]).where(F.col("label").isNotNull())
    bounds = range_bounds(data, features)
    combined = stored(equal_rows(data, bounds, "label", weight and "weight"), "training-rows")
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(combined)
    fitted = GBTRegressor(maxIter=trees, maxDepth=depth, stepSize=step, seed=seed, weightCol="weight",
                          maxBins=MAX_BINS, subsamplingRate=1.0).fit(assembled.select("features", "label", "weight"))
    return gbt_to_nodes(rows.sparkSession, fitted, bounds, base_score)


def _group(key: str, folds: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folds))


def train_with_unseen(labelled: DataFrame, key: str = "uuid", folds: int = 2, **options) -> tuple[DataFrame, list[DataFrame]]:
    """A new model of all ``labelled`` rows and, per group of keys, one that saw no row of these keys.

    Keys are dealt into ``folds`` groups by hash, the others of which must hold at
    least one row.  ``options`` are those of ``train_tree_ensemble``.  The models are
    trained at the same time, as the many short steps of one leave machines idle."""
    rows = [labelled, *[labelled.where(_group(key, folds) != i) for i in range(folds)]]
    tasks = [inheritable_thread_target(labelled.sparkSession)(partial(train_tree_ensemble, part, **options)) for part in rows]
    with ThreadPoolExecutor(len(tasks)) as pool:
        everything, *unseen = pool.map(lambda task: task(), tasks)
    return everything, unseen


def score_unseen(rows: DataFrame, models: Mapping[str, TreeEnsemble], unseen: Sequence[DataFrame], keep: Sequence[str],
                 key: str = "uuid", output: str = "new_pred") -> DataFrame:
    """The ``keep`` columns with the predictions of ``models`` and, as ``output``, that of
    the model from ``train_with_unseen`` that saw no row of the same key."""
    parts = [score_side_by_side(rows.where(_group(key, len(unseen)) == i), {**models, output: load_tree_ensemble(nodes)}, keep)
             for i, nodes in enumerate(unseen)]
    return reduce(DataFrame.unionByName, parts)
