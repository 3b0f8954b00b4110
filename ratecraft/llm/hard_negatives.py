"""Mine hard negatives: rows of other classes that score almost as high as an anchor's best rows of its own.

A score is the inner product of two vectors of whole numbers.  Anchors are held
in trees that join each to a near one.  Where an anchor's score with a row is
known, or bounded, its child's score differs by at most the distance of the two
anchors times the row's norm; only rows whose bounds reach into the range asked
for are scored.

All rows meet all anchors in blocks: as many trees as fit a fixed size are sent
to every task, each task keeps the few best rows of an anchor, and only those
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.vectors import vector_length, whole_vectors
from ratecraft.shipping import ship_package
from ratecraft.workspace import scratch_path, stored

#: Anchors in a tree, on average.
TREE_ANCHORS = 512
#: Numbers in the anchors' vectors sent to each task at once.
SENT_NUMBERS = 1 << 20
#: Rows scored at once, at most.
BLOCK = 2048

_FOUND = "anchor_id long, range int, id long, score long"


@dataclass
class Tree:
    """Anchors in an order in which each follows its parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray  #: whole numbers as doubles, so products are exact and fast
    parents: np.ndarray  #: place of the parent; the first anchor has none (-1)
    edges: np.ndarray  #: distance to the parent

    def levels(self) -> list[np.ndarray]:
        """Places of the anchors at each depth."""
        depth = np.zeros(len(self.ids), dtype=np.int64)
        for i in range(1, len(depth)):
            depth[i] = depth[self.parents[i]] + 1
        return [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def grow_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The tree of least total length that joins all anchors."""
    n = len(ids)
    square = (vectors * vectors).sum(axis=1)
    order, parents, edges = np.zeros(n, dtype=np.int64), np.full(n, -1), np.zeros(n)
    left = np.ones(n, dtype=bool)
    gap, near = np.full(n, np.inf), np.zeros(n, dtype=np.int64)
    at = 0
    for i in range(n):
        order[i], left[at] = at, False
        if i:
            parents[i], edges[i] = near[at], np.sqrt(gap[at])
        new = square + square[at] - 2 * (vectors @ vectors[at])
        closer = left & (new < gap)
        gap[closer], near[closer] = new[closer], i
        at = int(np.where(left, gap, np.inf).argmin())
    return Tree(ids[order], labels[order], vectors[order], parents, edges)


class BestRows:
    """The ``most`` best rows of every anchor of a tree within each of its score ranges."""

    def __init__(self, tree: Tree, low: np.ndarray, high: np.ndarray, most: int, same_label: bool):
        self.tree, self.low, self.high, self.most, self.same = tree, low.astype(float), high.astype(float), most, same_label
        self.levels = tree.levels()
        self.found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)) for _ in range(low.shape[1])]

    def scores(self, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(score, whether it is known) of each anchor with each row; all that can matter are known."""
        tree = self.tree
        alike = tree.labels[:, None] == labels if self.same else tree.labels[:, None] != labels
        below, above = self.low.min(axis=1), self.high.max(axis=1)
        least = np.empty((len(tree.ids), len(labels)))
        most, known = np.empty_like(least), np.zeros(least.shape, dtype=bool)
        for level in self.levels:
            if tree.parents[level[0]] < 0:
                wanted = np.ones(len(labels), dtype=bool)
            else:
                reach = np.ceil(np.multiply.outer(tree.edges[level], norms) * (1 + 1e-9))
                least[level], most[level] = least[tree.parents[level]] - reach, most[tree.parents[level]] + reach
                wanted = (alike[level] & (most[level] >= below[level, None]) & (least[level] <= above[level, None])).any(axis=0)
            cells = np.ix_(level, np.flatnonzero(wanted))
            least[cells] = most[cells] = tree.vectors[level] @ vectors[wanted].T
            known[cells] = True
        return least, known & alike

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        """Take rows into account.  A row with an anchor's own id is never its partner."""
        score, known = self.scores(labels, vectors, norms)
        for r, (anchor, points, row_id) in enumerate(self.found):
            a, c = np.nonzero(known & (score >= self.low[:, r, None]) & (score <= self.high[:, r, None]))
            other = self.tree.ids[a] != ids[c]
            a, c = a[other], c[other]
            anchor, points, row_id = np.concatenate([anchor, a]), np.concatenate([points, score[a, c]]), np.concatenate([row_id, ids[c]])
            order = np.lexsort((row_id, -points, anchor))
            anchor, points, row_id = anchor[order], points[order], row_id[order]
            new = np.ones(len(anchor), dtype=bool)  # a repeated row counts once
            new[1:] = (np.diff(anchor) != 0) | (np.diff(points) != 0) | (np.diff(row_id) != 0)
            anchor, points, row_id = anchor[new], points[new], row_id[new]
            place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            top = place < self.most
            self.found[r] = anchor[top], points[top], row_id[top]
            full = place == self.most - 1
            self.low[anchor[full], r] = points[full]  # lower scores can't get in any more

    def rows(self) -> Iterator[pa.RecordBatch]:
        for r, (anchor, points, row_id) in enumerate(self.found):
            if len(anchor):
                yield pa.RecordBatch.from_arrays([pa.array(self.tree.ids[anchor]), pa.array(np.full(len(anchor), r, np.int32)), pa.array(row_id),
                                                  pa.array(points.astype(np.int64))], ["anchor_id", "range", "id", "score"])


def _usable(rows: DataFrame, id: str, label: str, vector: str) -> DataFrame:
    return rows.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"))


def _trees(anchors: DataFrame, length: int, scale: int) -> DataFrame:
    """The anchors, one for each id, in trees of about ``TREE_ANCHORS``, stored with each tree's number."""
    most = isqrt((1 << 53) // (4 * length))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = whole_vectors(batch.column("v"), length, scale, most)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns[:2], pa.ListArray.from_arrays(
                np.arange(len(at) + 1, dtype=np.int32) * length, vectors.ravel())], ["id", "label", "v"])

    plain = anchors.mapInArrow(whole, "id long, label long, v array<long>")
    single = stored(plain.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"), "anchors")
    trees = max(1, -(-single.count() // TREE_ANCHORS))

    def grow(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        vectors = group["v"].combine_chunks().flatten().to_numpy().reshape(-1, length).astype(float)
        tree = grow_tree(group["id"].to_numpy(), group["label"].to_numpy(), vectors)
        values = pa.ListArray.from_arrays(np.arange(len(tree.ids) + 1, dtype=np.int32) * length, tree.vectors.astype(np.int64).ravel())
        return pa.table({"tree": group["tree"], "place": np.arange(len(tree.ids)), "id": tree.ids, "label": tree.labels,
                         "v": values, "parent": tree.parents, "edge": tree.edges})

    numbered = single.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int"))
    return stored(numbered.groupBy("tree").applyInArrow(
        grow, "tree int, place long, id long, label long, v array<long>, parent long, edge double"), "anchor-trees")


def _best(rows: DataFrame, trees: list[Tree], ranges: list[tuple[np.ndarray, np.ndarray]], length: int, scale: int, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best rows of each anchor and range over all rows: by score, then by smaller id."""
    limit = isqrt((1 << 53) // (4 * length))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestRows(tree, low, high, most, same_label) for tree, (low, high) in zip(trees, ranges)]
        size = 64  # the first rows settle what is worth scoring
        for batch in batches:
            at, vectors = whole_vectors(batch.column("v"), length, scale, limit)
            ids, labels = batch.column("id").to_numpy()[at], batch.column("label").to_numpy()[at]
            vectors = vectors.astype(float)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            i = 0
            while i < len(at):
                for tree in best:
                    tree.add(ids[i: i + size], labels[i: i + size], vectors[i: i + size], norms[i: i + size])
                i, size = i + size, min(2 * size, BLOCK)
        for tree in best:
            yield from tree.rows()

    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, _FOUND).withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= most)
    return found.dropDuplicates(["anchor_id", "range", "rank"])


def mine(rows: DataFrame, anchors: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256,
         positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """The best ``negatives`` for each of an anchor's best ``positives``.

    ``anchors`` selects the anchors among ``rows``; each component x counts as
    floor(scale * x).  An anchor's positives are the rows of its label with the
    highest scores.  A positive's negatives are the rows of other labels with the
    highest scores from ``percent[0]`` to ``percent[1]`` percent of the
    positive's.  Ties go to the smaller id.  Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.

    Rows with a NULL id, label or vector, a NULL or non-finite component, or a
    vector of another length than the first take no part.  Rows equal in id and
    score count once, and of anchors that share an id the one with the least
    label and vector counts.  Other columns are ignored."""
    ship_package()
    spark = rows.sparkSession
    length = vector_length(rows, id, vector)
    usable = _usable(rows, id, label, vector)
    planted = _trees(_usable(rows.where(anchors), id, label, vector), max(length, 1), scale)
    numbers = [r.tree for r in planted.select("tree").distinct().orderBy("tree").collect()]
    at_once = max(1, SENT_NUMBERS // (TREE_ANCHORS * max(length, 1)))
    path = scratch_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for i in range(0, len(numbers), at_once):
        trees = []
        table = planted.where(F.col("tree").isin(numbers[i: i + at_once])).toArrow().sort_by([("tree", "ascending"), ("place", "ascending")])
        starts = np.flatnonzero(np.diff(table["tree"].to_numpy(), prepend=-1))
        for start, end in zip(starts, [*starts[1:], table.num_rows]):
            part = table.slice(start, end - start)
            vectors = part["v"].combine_chunks().flatten().to_numpy().reshape(-1, length).astype(float)
            trees.append(Tree(*(part[c].to_numpy() for c in ("id", "label")), vectors, *(part[c].to_numpy() for c in ("parent", "edge"))))
        anywhere = [(np.full((len(t.ids), 1), -np.inf), np.full((len(t.ids), 1), np.inf)) for t in trees]
        best = stored(_best(usable, trees, anywhere, length, scale, positives, True), "positives")
        known = {(r.anchor_id, r["rank"]): r.score for r in best.select("anchor_id", "rank", "score").collect()}
        ranges = []
        for t in trees:
            score = np.array([[known.get((a, k + 1), -1) for k in range(positives)] for a in t.ids.tolist()], dtype=np.int64)
            ranges.append((-(-percent[0] * score // 100), percent[1] * score // 100))
        found = _best(usable, trees, ranges, length, scale, negatives, False)
        chosen = best.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.join(chosen, ["anchor_id", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
