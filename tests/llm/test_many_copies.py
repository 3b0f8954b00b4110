"""Repeated rows and very many matches cost no more than they should."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from ratecraft.llm import near_dedup, quality_rules, secrets, url_templates


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_equal_texts_share_a_set_wherever_they_stand(spark):
    rows = [(i, prose(i)) for i in range(50)] + [(100 + i, prose(7)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    sets = near_dedup._sketches(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), 5)
    assert sets.where("doc_id = 7 OR doc_id >= 100").select("set_key").distinct().count() == 1


def test_repeated_rows_give_one_text(spark):
    rows = [(1, prose(1)), (2, prose(1) + " end"), (None, prose(3))]
    docs = spark.createDataFrame(rows * 300, "doc_id long, text string").repartition(3).withColumn("text_key", F.xxhash64("text"))
    sets = docs.distinct().select(F.xxhash64("text").alias("id"), "doc_id", "text_key")
    assert sorted(r.text for r in near_dedup._texts(docs, sets).collect()) == sorted(t for _, t in rows)
    got = near_dedup.near_duplicates(docs.drop("text_key")).groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("c")).collect()
    assert {(r.doc_id, r.n, r.c) for r in got} == {(1, 300, 1), (2, 300, 1), (None, 300, None)}


def test_running_results(spark):
    rng = random.Random(5)
    lists = [[rng.randrange(100) for _ in range(n)] for n in (0, 1, 2, 16, 17, 18, 99, 100, 101, 1000)]
    table = spark.createDataFrame([(x,) for x in lists], "v array<int>")
    got = table.select("v", secrets.running(F.col("v"), lambda a, b: a + b).alias("sums"), secrets.running(F.col("v"), F.greatest).alias("most")).collect()
    assert all(r.sums == np.cumsum(r.v, dtype=int).tolist() and r.most == np.maximum.accumulate([*r.v] or [0])[:len(r.v)].tolist() for r in got)


def test_very_many_secrets_in_one_text(spark):
    hashes = [f"{i * 7919:032x}" for i in range(30_000)]  # made up to look like checksums
    text = " é ".join(hashes)
    row = spark.createDataFrame([(text,)], "text string").select("text", secrets.find_spans(F.col("text")).alias("spans"))
    found = row.select(F.size("spans").alias("n"), F.col("spans")[29_999].alias("last"), secrets.mask(F.col("text"), F.col("spans")).alias("masked")).first()
    assert found.n == 30_000 and (found.last.start, found.last.end) == (len(text) - 32, len(text))
    assert found.masked == " é ".join(["[secret]"] * 30_000)


def test_masks_over_piece_borders(spark):
    rng = random.Random(6)
    rows = []
    for n in (0, 10, 4095, 4096, 4097, 12_288, 20_000):
        text = "".join(rng.choices("aé😀 ", k=n))
        starts = sorted(rng.randrange(n) for _ in range(12)) if n else []
        rows.append((text, [(a, 0, "made", min(n, a + rng.choice([1, 50, 5000]))) for a in starts]))
    table = spark.createDataFrame(rows, f"text string, spans array<{secrets.SPAN}>")
    for r in table.withColumn("masked", secrets.mask(F.col("text"), F.col("spans"))).collect():
        at, out = 0, []
        for s in r.spans:
            if s.start >= at:
                out += [r.text[at: s.start], "[secret]"]
            at = max(at, s.end)
        assert r.masked == "".join([*out, r.text[at:]])


def test_few_labels_with_a_clear_signal():
    rng = random.Random(7)
    rows = pd.DataFrame([{m: rng.random() for m in quality_rules.MEASURES} for _ in range(200)])
    assert len(quality_rules.learn_rules(rows.assign(bad=rows.symbols > 0.85))) == 1
    assert quality_rules.learn_rules(rows.assign(bad=[rng.random() < 0.2 for _ in range(200)])) == []
    assert quality_rules.surely_bad(0, 0) == 0 < quality_rules.surely_bad(4, 4) < 0.6 < quality_rules.surely_bad(5, 5) < quality_rules.surely_bad(50, 50) < 1


def test_rules_judge_documents(spark):
    rules = [(quality_rules.Test("symbols", True, 0.5),)]
    rows = [(1, "word " * 5), (2, " ".join(f"w{i}" for i in range(30))), (3, " ".join(f"#w{i}" for i in range(30))), (4, None), (5, "one two three four five six seven eight " * 9)]
    got = {r.doc_id: (r.base_failed, r.rule, r.kept) for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"), rules).collect()}
    assert got == {1: (True, 0, False), 2: (False, 0, True), 3: (False, 1, False), 4: (True, 0, False), 5: (True, 0, False)}


def test_long_paths_add_no_levels(spark):
    """Templates equal those of a level-by-level pass in plain Python, with a path of 2,000 segments among them."""
    rng = random.Random(8)
    shapes = {}
    for _ in range(400):
        path = [rng.choice("ab"), rng.choice("cdef"), *rng.choices("gh*", k=rng.randint(0, 3))][: rng.randint(0, 5)]
        n = rng.randint(0, 60)
        shapes[rng.choice(["x", "y"]), tuple(path)] = (n, n if path[:2] == ["a", "c"] else rng.randint(0, n // 4))
    shapes["x", ("a", *["deep"] * 2000)] = (1, 0)
    table = spark.createDataFrame([(h, list(p), n, n, b) for (h, p), (n, b) in shapes.items()], "host string, shape array<string>, pages long, labelled long, blocked long")
    got = {(r.host, tuple(r["shape"])): r.template for r in url_templates.learn_templates(table).collect()}
    wanted = {s: () for s in shapes}
    for level in range(2001):
        nodes, branches = {}, {}
        for (host, path), template in wanted.items():
            if len(template) == level:
                for sums, key in ((nodes, (host, template)), (branches, (host, template, path[level: level + 1]))):
                    n, b = sums.get(key, (0, 0))
                    sums[key] = n + shapes[host, path][0], b + shapes[host, path][1]
        for (host, path), template in wanted.items():
            if len(template) == level < len(path):
                n, bad = nodes[host, template]
                share = (bad + 1) / (n + 2)
                n, bad = branches[host, template, path[level: level + 1]]
                apart = abs(bad - n * share) > 3 * (n * share * (1 - share)) ** 0.5
                wanted[host, path] = (*template, path[level] if apart else "*")
    assert got == {s: "/" + "/".join(t) for s, t in wanted.items()} and len({t for t in got.values() if "c" in t}) > 1


def test_benchmark_windows_are_packed():
    from ratecraft.llm.decontamination import phrases

    texts = ["a b c d", "b c d", "x", None, "", "a b c d"]
    found = phrases(pa.table({"item_id": list("123456"), "text": texts}), 3)
    windows = {tuple(found.symbols[a:b].tolist()): found.owners[i: j].tolist() for a, b, i, j in zip(found.starts, found.ends, found.owned, found.owned[1:])}
    assert sorted(windows.values()) == [[0, 1, 5], [0, 5], [2]] and sorted(map(len, windows)) == [1, 3, 3]
