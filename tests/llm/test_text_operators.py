"""Corpus operators against plain Python versions, on texts made up for the tests."""

import random

import pyarrow as pa
import pytest
from brute import contamination, copies, near, secrets, sha, stats
from pyspark.sql import functions as F

from ratecraft.llm import decontamination, near_dedup, quality_rules, substring_dedup
from ratecraft.llm import secrets as secret_scan
from ratecraft.llm.keys import join_back
from ratecraft.llm.text_stats import text_stats
from ratecraft.workspace import scratch_path

SCHEMA = "doc_id long, text string, words string, block int"  # two columns whose names the operators use inside


def corpus(seed: int = 3) -> list[tuple]:
    """Random texts with shared passages, copies, near copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)] + ["the", "of", "a"] * 30
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [prose(n) for n in (19, 20, 21, 45)]
    texts = [None, "", " \n\t ", "one", "a " * 60, "a b " * 40, "x\x85y z\u2003q", "same line\nsame line\n\nsame line", "\x00 odd \x1c byte"]
    for _ in range(60):
        parts = [prose(rng.randint(1, 60)), rng.choice(passages), prose(rng.randint(0, 30)), rng.choice(passages + [""])]
        texts.append(rng.choice(["\n", "  ", "\t"]).join(parts))
    base = prose(200).split(" ")
    for edits in [0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8] * 3:
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts.append(" ".join([prose(3000), passages[3], prose(3000)]))
    rng.shuffle(texts)
    return [(i * 3 - 20, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(d, t, "extra", 1) for d, t in rows], SCHEMA).repartition(5)


def test_statistics(rows, docs):
    got = {r.doc_id: tuple(r)[1:6] for r in text_stats(docs).collect()}
    assert got == {d: stats(t) for d, t in rows}


def test_repeated_passages(rows, docs):
    found = substring_dedup.remove_copies(docs)
    assert found.columns[:4] == docs.columns
    assert {r.doc_id: (r.n_words, r.n_removed, sha(r.kept_text)) for r in found.collect()} == copies(rows)


def test_repeated_passages_over_many_blocks(monkeypatch, rows, docs):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 2_000)
    found = substring_dedup.remove_copies(docs, size=5)
    assert {r.doc_id: (r.n_words, r.n_removed, sha(r.kept_text)) for r in found.collect()} == copies(rows, 5)


def framed(i: int) -> str:
    """20 words: one phrase that all texts share, in a context of its own."""
    return " ".join([*(f"x{i}{c}" for c in "abcdef"), *(f"line37656{c}" for c in "abcdefgh"), *(f"y{i}{c}" for c in "abcdef")])


def test_windows_match_by_their_whole_hash(spark):
    # The hashes of these two windows agree in their low 32 bits.
    docs = spark.createDataFrame([(1, framed(210443)), (2, framed(253214))], "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert [r.n_removed for r in substring_dedup.remove_copies(docs).collect()] == [0, 0]


def test_a_common_phrase_is_split_over_blocks(monkeypatch, spark):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 2_000)
    rows = [(i, framed(i % 900)) for i in range(1000)]
    docs, blocks = spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 60
    crowded = substring_dedup.crowded_cells(docs, 20, blocks)
    piece = pa.RecordBatch.from_arrays([pa.array([d for d, _ in rows]), pa.array([t for _, t in rows]), pa.array([0] * len(rows))], ["doc_id", "text", "text_key"])
    sizes = [len(w) for batch in substring_dedup._index_shard(piece, 20, blocks, crowded, substring_dedup.SentWindows()) for w in batch.column("windows").to_pylist() if w]
    assert len(crowded) == 1 and max(sizes) < sum(sizes) / 10
    found = substring_dedup.remove_copies(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, sha(r.kept_text)) for r in found.collect()} == copies(rows)


@pytest.mark.parametrize("held", [1 << 18, 40])
def test_common_windows_reach_their_blocks_once_a_task(monkeypatch, held):
    monkeypatch.setattr(substring_dedup, "HELD", held)
    import numpy as np
    rng, sent, first = np.random.default_rng(4), substring_dedup.SentWindows(), {}
    for _ in range(60):
        keys = rng.choice(60, 20, replace=False).astype(np.uint64)
        doc, start = rng.integers(0, 50, 20), rng.integers(0, 9, 20)
        later, source, source_start = sent.settle(keys, doc, start)
        copies_before = zip(keys[later], doc[later], start[later], source, source_start)
        assert all((d, s) in first[k] and (d, s) < (own, at) for k, own, at, d, s in copies_before)
        if held > 60:
            assert all((own, at) <= min(first.get(k, [(own, at)])) for k, own, at in zip(keys[~later], doc[~later], start[~later]))
        for k, d, s in zip(keys, doc, start):
            first.setdefault(k, []).append((d, s))


def test_a_passage_in_every_text_over_many_slices(monkeypatch, spark):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr("ratecraft.llm.words.slices.__defaults__", ("text", 3_000, 1000))
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(i * 37 % 1000, f"own{i} {passage} end{i % 7} {passage}") for i in range(1000)]
    found = substring_dedup.remove_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: (r.n_words, r.n_removed, sha(r.kept_text)) for r in found.collect()} == copies(rows)


def test_near_duplicates(monkeypatch, rows, docs):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)  # so that a band is compared in several blocks
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    want = {d: (n, root, d == root) for d, (n, root) in near(rows).items()}
    assert got == want and len({root for _, root, _ in want.values()}) < len(rows) - 20


def test_similarity_estimate_follows_the_real_one():
    import numpy as np
    rng = np.random.default_rng(5)
    for shared in (100, 500, 900):
        a = rng.integers(0, 2**63, 1000, dtype=np.uint64)
        b = np.concatenate([a[:shared], rng.integers(0, 2**63, 1000 - shared, dtype=np.uint64)])
        hashes = np.concatenate([np.sort(a), np.sort(b)])
        registers = near_dedup.sketch(hashes, np.array([0, 1000, 2000]))
        assert abs(near_dedup.estimate(registers[0], registers[1]) - shared / (2000 - shared)) < 0.13


def test_benchmark_passages(monkeypatch, spark, rows, docs):
    long = next(t for _, t in rows if t and len(t) > 20_000).split(" ")
    items = [(1, " ".join(long[50:80])), (2, " ".join(long[60:66]).upper()), (10, "of the-of"), (3, None), (4, "?!"), (5, "never seen " * 9),
             (6, " ".join(long[70:80]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = contamination(rows, items)
    for block_bytes in (decontamination.BLOCK_BYTES, 100):  # one pass, and several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        found = decontamination.find_passages(docs, benchmark).collect()
        got = {r.doc_id: (r.n_words, sum(b - a for a, b in r.hit_spans), len(r.hit_items), sha(",".join(r.hit_items)), bool(r.hit_spans)) for r in found}
        assert got == want
    cleaned = {r.doc_id: r.text for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert all(cleaned[d] == t for d, t in rows if not want[d][-1])
    clean_rows = [(d, t) for d, t in cleaned.items() if want[d][-1]]
    assert clean_rows and all(len(t) < len(dict(rows)[d]) for d, t in clean_rows)


def test_benchmark_items_without_an_id(spark):
    passage = " ".join(f"b{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {passage} after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (5, "something else")], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).first()
    assert (found.hit_spans, found.hit_items) == ([[1, 13]], [])
    assert decontamination.remove_passages(docs, benchmark).first().text == "before  after"


def test_empty_tables(spark, docs):
    nothing = docs.limit(0)
    assert text_stats(nothing).count() == substring_dedup.remove_copies(nothing).count() == near_dedup.near_duplicates(nothing).count() == 0
    benchmark = nothing.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_passages(docs, benchmark).where("size(hit_spans) > 0").count() == 0
    assert quality_rules.fit(docs, spark.createDataFrame([], "doc_id long, quality int")) == []


def test_repeated_rows_and_keys(spark):
    text = " ".join(f"t{i}" for i in range(30))
    other = " ".join(f"o{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (None, text), (2, other)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.text[0], r.n_removed) for r in substring_dedup.remove_copies(docs).collect())
    # Equal rows stand at the same place, so neither is the earlier one; a missing id comes last.
    assert removed == [(0, "t", 30), (1, "o", 0), (1, "t", 0), (1, "t", 0), (2, "o", 30)]
    groups = sorted((r.doc_id or 0, r.component_id) for r in near_dedup.near_duplicates(docs).collect())
    assert groups == [(0, 1), (1, 1), (1, 1), (1, 1), (2, 1)]


# Credentials made up for the tests; none was ever in use.
SECRETS = [
    "password = hunter22 and token: token: abcdefgh", "API_KEY='AbC/123+x=' Secret:\"longer-value\"", "é𝄞 passwd=éabcdefg secret=12345 secret=123456",
    "AKIA" + "Q7" * 8 + " AKIA" + "Q7" * 7, "deadbeef" * 3 + " " + "deadbeef" * 2 + "g" + "0" * 24, "token=" + "ab12" * 8, None, "", "apikey : x",
    "-----BEGIN RSA PRIVATE KEY----- db://user:pass@host",
]


def test_secrets_and_ledger(spark):
    rows = [(i, t) for i, t in enumerate(SECRETS * 2)]
    versions = spark.createDataFrame(rows, "key long, content string")
    ledger = scratch_path(spark, "ledger")
    secret_scan.scan_new(versions.where("key < 5"), ledger)
    secret_scan.scan_new(versions, ledger)
    secret_scan.scan_new(versions, ledger)
    scanned = secret_scan.read_ledger(spark, ledger)
    assert scanned.count() == len({t or "" for t in SECRETS})  # each content once, over all runs
    secret_scan.scan_new(versions, ledger, secret_scan.RULES[:1])
    assert secret_scan.read_ledger(spark, ledger).count() == 2 * len({t or "" for t in SECRETS})  # other rules scan anew
    named = versions.withColumn("blob", secret_scan.blob(F.col("content")))
    found = join_back(named, secret_scan.findings(spark, ledger), ["blob"]).withColumn("masked", secret_scan.mask(F.col("content"), F.col("spans")))
    for r in found.collect():
        base = [s for s in r.spans or [] if s.rank < 3]
        count = [sum(s.kind == k for s in base) for k in ("assign", "access", "hex")]
        assert (*count, sha(",".join(f"{s.kind}:{s.start}:{s.end}" for s in base))) == secrets(r.content)
        if r.spans:
            covered = {i for s in r.spans for i in range(s.start, s.end)}
            assert r.masked.replace("[secret]", "") == "".join(c for i, c in enumerate(r.content) if i not in covered)


def test_private_keys_are_masked_whole(spark):
    # Key blocks made up for the test; they hold no key.
    lines = ["MIIEfake" + "Ab1+/xYz" * 7] * 3 + ["Zz9fake="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FFfake\n\n"
    blocks = ["\n".join([begin, *lines, end]), "\r\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), f"{begin}\n{headers}" + "\n".join([*lines, end]),
              "\n".join([begin, *lines]), f"{begin}\n{headers}" + "\n".join(lines), begin + "\n" + "\n".join([*lines[:1] * 60_000, lines[-1]])]
    rows = [(i, f"before é {b}\nafter it -----") for i, b in enumerate(blocks)] + [(-1, f"before é {begin} after it -----")]
    found = spark.createDataFrame(rows, "id long, text string").withColumn("spans", secret_scan.find_spans(F.col("text")))
    masked = {r.id: r.masked for r in found.select("id", secret_scan.mask(F.col("text"), F.col("spans")).alias("masked")).collect()}
    assert masked.pop(-1) == "before é [secret] after it -----"
    assert set(masked.values()) == {"before é [secret]\nafter it -----"}
