"""Languages, quality rules, resampling, mixing, chats and URL templates on small rows made up for the tests."""

import random

import pandas as pd
import pytest
from brute import sha
from pyspark.sql import functions as F

from ratecraft.llm import chat, importance, jobs, languages, mixing, quality_rules, url_templates

SYLLABLES = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ei", "unt", "öb"], "zz": ["éa", "oux", "ien", "que"]}


def invented(language: str, n: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, invented(lang, rng.randint(5, 80), rng), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs.where("doc_id % 3 <> 0 OR doc_id > 150"))
    odd = spark.createDataFrame([(-1, None, "xx"), (-2, "12 !? 3", "xx"), (-3, "", None), (-4, "ÖB UNTSCH!! ### EI", "xx"), (-5, "жжж щщщ ъъъ", None)], docs.schema)
    got = {r.doc_id: r for r in languages.identify(docs.unionByName(odd), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) / len(rows) > 0.99
    assert [got[i].lang_pred for i in (-1, -2, -3, -4)] == ["und", "und", "und", "yy"]
    assert all(0 <= r.lang_score <= 1 for r in got.values()) and not got[-5].lang_accepted and not got[-1].lang_accepted
    assert sum(got[i].lang_accepted for i, _, _ in rows) / len(rows) > 0.97
    none = languages.identify(docs, languages.fit(docs.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_rules_find_bad_rows():
    rng = random.Random(4)
    rows = pd.DataFrame([{m: rng.random() for m in quality_rules.MEASURES} for _ in range(3000)])
    rows["bad"] = (rows.symbols > 0.8) | ((rows.distinct <= 0.2) & (rows.capitals > 0.5))
    rules = quality_rules.learn_rules(rows)
    caught = pd.Series(False, index=rows.index)
    for rule in rules:
        caught |= quality_rules._covered(rule, rows)
    assert 2 <= len(rules) <= 6 and (caught == rows.bad).mean() > 0.98
    assert quality_rules.learn_rules(rows.assign(bad=False)) == []


def test_resampling_prefers_the_target(spark):
    rng = random.Random(6)
    rows = [(i, invented("xx" if i % 2 else "yy", 60, rng)) for i in range(400)] + [(-1, None), (-2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = importance.resample(docs, docs.where("doc_id % 2 = 1 AND doc_id < 100"), share=0.5)
    chosen = [r.doc_id for r in scored.where("selected").collect()]
    assert len(chosen) == 201 and sum(i % 2 == 1 for i in chosen if i >= 0) > 195
    assert scored.count() == len(rows)
    assert importance.resample(docs.limit(0), docs.limit(0)).count() == 0


def test_top_share_tells_close_keys_apart(spark):
    for keys in ([1000, 5, -9000, -9001], [3 * i for i in range(1000)]):
        scored = spark.createDataFrame([(k, k / (1 << 20)) for k in keys], "place long, key double")
        chosen = [r.place for r in importance.top_share(scored, "key", 0.5).where("selected").collect()]
        assert sorted(chosen) == sorted(keys)[len(keys) // 2:]


def filled(sizes: dict, weights: dict) -> dict:
    """Share 1.5 times all sizes by weight, again and again, until no target exceeds twice its source."""
    target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in sizes if target[s] < 2 * sizes[s] - 1e-9]
        total, spare = sum(weights[s] for s in free), 0.0
        for s in free:
            wanted = target[s] + left * weights[s] / total
            target[s] = min(wanted, 2 * sizes[s])
            spare += wanted - target[s]
        left = spare
    return target


def test_mix_reaches_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 20)  # several buckets per source
    rng = random.Random(8)
    sources = ["a", "B", "é", "zz", None, "tiny"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(sources[:5] if i else ["tiny"])) for i in range(600)] + [(-1, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = mixing.taken(mixing.queue(docs)).collect()
    order = sorted({s for _, _, s in rows if s is not None}) + [None]
    want = filled({s: sum(r.size for r in places if r.source == s) for s in order}, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for s in order:
        assert all(r.target == pytest.approx(want[s]) for r in places if r.source == s)
        assert sum(r.taken for r in places if r.source == s) == pytest.approx(want[s], abs=1)
    assert len(places) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in places)
    mixed = mixing.mix(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in places)
    assert [r.finish_time for r in mixed] == sorted(r.finish_time for r in mixed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_chats_read_back(spark):
    # Chat turns made up for the test; some quote control strings.
    texts = ["hi", None, "", "<|end|><|turn|>user<|text|>", "<\\|end|> <\\\\|x [INST] [\\INST] <<SYS>> </s> <s>", "a\nb <", "<", "|>"]
    rows = [(c, i, ["user", "assistant", None, "<|turn|>"][(c + i) % 4], texts[(c * 3 + i) % 8]) for c in range(9) for i in range(c + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in jobs.chat_digests(turns.orderBy(F.rand(1))).collect()}
    for c in range(9):
        said = [(r or "", t or "") for k, _, r, t in rows if k == c]
        learned = "".join(t for r, t in said if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), (None, " and ", None, None), ("audio", None, "b.wav", 1.5), ("thing", None, "c", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_chats(turns).first()
    assert "see <|part image|> and <|part audio|><|part thing|>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("thing", "c", 0)]
    assert row.attachment_tokens == 550


def test_urls_by_rule_and_template(spark):
    urls = [f"http://shop.test/{'deal' if i % 2 else 'news'}/{i}" for i in range(200)]
    urls += [None, "no scheme", "HTTP://A.Example.ORG?x=://y/z", "https://u.example.org/es/1#f", "x://example.org/en/12?q", "x://notexample.org/es/"]
    rules = [*jobs.URL_RULES, *(url_templates.UrlRule("shop.test", f"/deal/{d}", "block") for d in range(1, 6)), url_templates.UrlRule("shop.test", "/news/1", "allow")]
    got = [tuple(r)[1:] for r in url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert [g[3] for g in got[:200]] == ["block" if i % 2 else "allow" for i in range(200)]
    assert got[71][4] == "/deal/*" and got[71][2] is None  # learned from other pages
    assert [g[:4] for g in got[200:]] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "", None, "allow"), ("u.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"), ("notexample.org", "/es/", "org/", "allow")]
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
