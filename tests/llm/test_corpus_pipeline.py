"""Stages of the corpus pipeline on small rows made up for the tests."""

import random

import corpus_pipeline


def prose(name: str, n: int = 200, edited: int = 0) -> str:
    """``n`` words of which the last ``edited`` differ from those of the plain text."""
    return " ".join(f"{name}{i}" + "x" * (i >= n - edited) for i in range(n))


def test_documents_four_fifths_alike_are_near_duplicates(spark):
    # 196 shingles each, 176 of them shared: 176 of 216 are 81 percent.
    docs = spark.createDataFrame([(1, prose("a")), (2, prose("a", edited=20)), (3, prose("b")), (4, prose("b", edited=30))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3, 4]


def test_one_row_of_each_group_stays(spark):
    rows = [(1, prose("a")), (1, prose("a")), (1, prose("a", edited=2)), (2, prose("a")), (1, prose("b")), (None, prose("b")),
            (None, prose("c")), (None, prose("c")), (None, prose("c", edited=2)), (None, prose("d")), (7, None), (8, None), (8, None)]
    docs = spark.createDataFrame([(d, t, "source") for d, t in rows], "doc_id long, text string, source string").repartition(4)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in kept.collect()) == [(0, "c"), (0, "d"), (1, "a"), (1, "b"), (7, "-"), (8, "-")]


def plain_folder(spark, folder: str, docs) -> None:
    """The tables of a small corpus folder.  The benchmark sentence is made up for the test."""
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", BENCHMARK), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


BENCHMARK = "which of these twelve invented rivers flows north past the old glass tower at dawn"
#: A login made up for the test.
LOGIN = "https://user:" + "p" * 300 + "@host.example/x"
CLASHING = "doc_id long, text string, lang string, source string, n_words string, hit_spans string, blob string, text_key string, finish_time string"


def corpus(spark, repeats: int = 1):
    rng = random.Random(3)
    words = {"xx": ["kato", "miru", "toka", "rumi", "kaka"], "yy": ["schei", "unten", "eisch", "undei", "schunt"]}

    def text(lang, n=60):
        return " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) for _ in range(n))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    rows += [(100, f"{text('xx')} {BENCHMARK} {text('xx')}", "xx"), (105, f"{text("yy")} {LOGIN} {text('yy')}", "yy"), (102, rows[4][1], "xx"), (103, None, "xx"), (104, "", None)]
    return spark.createDataFrame([(*r, f"s{r[0] % 3}", *["own"] * 5) for r in rows * repeats], CLASHING)


def test_stages_keep_columns_with_clashing_names(spark, tmp_dir):
    docs = corpus(spark)
    plain_folder(spark, tmp_dir, docs)
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, tmp_dir)
        own = [c for c in docs.columns if name != "mixing" or c != "finish_time"]
        assert [c for c in got.columns if c in own] == own and len(set(got.columns)) == len(got.columns), name
        assert {tuple(r) for r in got.select("n_words", "hit_spans", "blob", "text_key").distinct().collect()} == {("own",) * 4}, name
        assert stage(spark, docs.limit(0), tmp_dir).count() == 0, name


def test_all_stages_together(spark, tmp_dir):
    plain_folder(spark, tmp_dir, corpus(spark, repeats=2))
    rows = corpus_pipeline.run(spark, tmp_dir).collect()
    kept = {r.doc_id for r in rows}
    # The source with the least weight is not taken whole.
    assert kept >= {i for i in (*range(80), 100, 105) if i % 3 < 2} and not kept & {102, 103, 104}
    texts = " ".join(r.text for r in rows)
    assert "invented rivers" not in texts and "pppp" not in texts and "[secret]" in texts


def test_repeated_rows_are_mixed_each(spark):
    docs = corpus(spark, repeats=3).where("doc_id < 10")
    rows = corpus_pipeline.mix_sources(spark, docs, "").collect()
    words = 10 * 3 * 60
    assert abs(sum(r.taken_words for r in rows) - 1.5 * words) <= 3
    assert max(sum(r.taken_words for r in rows if r.doc_id == i) for i in range(10)) <= 2 * 3 * 60
