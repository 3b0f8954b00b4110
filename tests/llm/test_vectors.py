"""Hard negatives and vector codes against plain versions, on rows made up for the tests."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import hard_negatives, jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, score string, tree string"
BROKEN = [None, [], [0.5], [None, *[0.1] * 7], [math.nan, *[0.1] * 7], [math.inf, *[0.1] * 7]]


def made_rows(n: int, length: int = 8, seed: int = 3) -> list[tuple]:
    """Vectors around a few centres, with ties, repeated rows, NULL labels and unusable vectors."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(6)]
    rows = [(i, [round(x + rng.gauss(0, 0.2), 2) for x in rng.choice(centres)], rng.choice([0, 0, 1, 2, None]), "s", "t") for i in range(n)]
    rows += [(n + i, v, 0, "s", "t") for i, v in enumerate(BROKEN)] + rows[5:25]
    return rows + [(n + 50 + i, rows[3][1], rows[3][2], "s", "t") for i in range(20)]


def usable(vector, length: int = 8) -> bool:
    return vector is not None and len(vector) == length and all(x is not None and math.isfinite(x) for x in vector)


def whole(vector, scale: int) -> list[int]:
    return [math.floor(scale * float(np.float32(x))) for x in vector]


def plain_negatives(rows, every: int) -> list[tuple]:
    known = {i: (label, whole(v, 256)) for i, v, label, *_ in rows if label is not None and usable(v)}
    out = []
    for a in (i for i in known if i % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(known[a][1], v)), i, label == known[a][0]) for i, (label, v) in known.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fit = [(n, i) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(a, positive, r + 1, i, -p, -n) for r, (n, i) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("tree_anchors", [7, 512])
def test_negatives_equal_a_full_search(spark, monkeypatch, tree_anchors):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree_anchors)
    monkeypatch.setattr(hard_negatives, "SENT_NUMBERS", tree_anchors * 8 * 4)
    rows = made_rows(600)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 10)


def test_bounds_spare_rows_of_far_clusters():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 200, (20, 16)).round()
    anchors = np.repeat(centres, 10, axis=0) + rng.integers(-2, 3, (200, 16))
    rows = np.repeat(centres, 50, axis=0) + rng.integers(-2, 3, (1000, 16))
    tree = hard_negatives.grow_tree(np.arange(200), np.zeros(200, int), anchors)
    assert all(p < i for i, p in enumerate(tree.parents)) and sorted(tree.ids) == list(range(200))
    best = hard_negatives.BestRows(tree, np.full((200, 1), 5e5), np.full((200, 1), np.inf), 5, True)
    score, known = best.scores(np.zeros(1000, int), rows, np.linalg.norm(rows, axis=1))
    exact = tree.vectors @ rows.T
    assert (score[known] == exact[known]).all() and known[exact >= 5e5].all() and known.mean() < 0.7


def test_no_negatives_without_anchors(spark):
    table = spark.createDataFrame(made_rows(30), SCHEMA)
    for rows in (table.limit(0), table.where("embedding IS NULL"), table.where("label = 0")):
        assert hard_negatives.mine(rows, F.col("vec_id") % 10 == 0).count() == 0


def plain_codes(rows, parts: int = 4, entries: int = 256, rounds: int = 4):
    """(codebooks, {id: (code, error)}) by comparing every part with every entry."""
    kept = sorted((i, whole(v, 1024)) for i, v, *_ in rows if usable(v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size: (p + 1) * size] for p in range(parts)] for _, v in kept]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = defaultdict(list)
            for v in cut:
                mine[near(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(mine[k]) for x in zip(*mine[k])] if k in mine else e for k, e in enumerate(book)]
    found = {}
    for (i, _), v in zip(kept, cut):
        best = [near(v[p], books[p]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best))
    return books, found


def test_transform_is_in_order_of_sign_changes():
    for n in (1, 2, 8, 32):
        rows = vector_codes.transform(np.eye(n, dtype=np.int64)).T
        assert [(np.diff(r) != 0).sum() for r in rows] == list(range(n))
    parts = np.random.default_rng(1).integers(-50, 50, (9, 5))
    assert (vector_codes.transform(parts) ** 2).sum(axis=1).tolist() == (8 * (parts ** 2).sum(axis=1)).tolist()


def test_codes_equal_a_full_comparison(spark):
    rows = made_rows(300)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("old")).repartition(3)
    books = vector_codes.fit(table, entries=30)
    wanted, codes = plain_codes(rows, entries=30)
    assert books.entries.tolist() == wanted
    coded = vector_codes.encode(table, books)
    assert coded.columns == ["vec_id", "embedding", "label", "score", "tree", "code", "code_error"] and coded.count() == len(rows)
    assert {r.vec_id: (r.code, r.code_error) for r in coded.collect()} == {i: codes.get(i, (None, None)) for i, *_ in rows}


def test_codes_without_usable_vectors(spark):
    table = spark.createDataFrame([(i, v, 0, "s", "t") for i, v in enumerate([None, [], [None, 1.0]])], SCHEMA)
    for rows in (table.limit(0), table):
        books = vector_codes.fit(rows)
        assert {r.code for r in vector_codes.encode(rows, books).collect()} <= {None}
    huge = spark.createDataFrame([(1, [1e30, 0.0], 0, "s", "t")], SCHEMA)
    with pytest.raises(Exception, match="vector component exceeds"):
        vector_codes.fit(huge)


def test_report_of_coded_vectors(spark, tmp_dir):
    rows = [r for r in made_rows(280) if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values())
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/embeddings.parquet")
    books, codes = plain_codes(rows)
    label = {r[0]: r[2] for r in rows}
    sums = defaultdict(int)
    for i, (_, error) in codes.items():
        sums[label[i]] += error
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    got = jobs.coded_vectors(spark, tmp_dir)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted((i, c, e, sums[label[i]], digest) for i, (c, e) in codes.items())
