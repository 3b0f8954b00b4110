"""Byte-pair tokens against the tokenizers library and an exact round trip."""

import os
import random

import numpy as np
import pytest
from brute import sha
from tokenizers import Tokenizer

from ratecraft.llm import byte_pairs, jobs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(FILE)


def odd_texts() -> list[str | None]:
    """Texts made up for the test: special tokens, long runs, rare spaces and letters."""
    rng = random.Random(1)
    letters = [*"aaabbe \n\t'stll  d123.,!é漢字　\x1c\x85😀#", "<|endoftext|>", " the", "'ve", "\r\n"]
    fixed = [None, "", " ", "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|>", "a" * 10_001, " " * 33 + "x", "ab" * 999]
    return fixed + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1000)]


def test_tokens_equal_those_of_the_library(vocabulary):
    texts, library = odd_texts(), Tokenizer.from_file(FILE)
    ids, bounds = byte_pairs.encode_texts(texts, vocabulary)
    wanted = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == wanted
    assert byte_pairs.decode_ids(ids, bounds, vocabulary) == [t or "" for t in texts]


def test_any_ids_decode_as_in_the_library(vocabulary):
    rng, library = random.Random(2), Tokenizer.from_file(FILE)
    lists = [[rng.randrange(50_257) for _ in range(rng.randint(0, 30))] for _ in range(300)] + [[-1, 5, 99_999_999]]
    bounds = np.append(0, np.cumsum([len(x) for x in lists]))
    got = byte_pairs.decode_ids(np.array(sum(lists, [])), bounds, vocabulary)
    assert got == [library.decode([i for i in x if 0 <= i < 50_257], skip_special_tokens=False) for x in lists]


def test_columns_pass_through(spark, vocabulary):
    rows = [(i, t, [i], "x") for i, t in enumerate(odd_texts()[:40])]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, token_ids array<int>, n_words string")
    tokens = byte_pairs.encode(docs, vocabulary)
    assert tokens.columns == ["doc_id", "n_words", "token_ids"]
    back = byte_pairs.decode(tokens, vocabulary)
    assert sorted((r.doc_id, r.text, r.n_words) for r in back.collect()) == sorted((i, t or "", x) for i, t, _, x in rows + rows[:2])
    missing = spark.createDataFrame([(None,), ([],), ([None, 64],)], "token_ids array<int>")
    assert sorted(r.text for r in byte_pairs.decode(missing, vocabulary).collect()) == ["", "", "a"]
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_digests_of_documents(spark, tmp_dir):
    texts = odd_texts()[:60]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    wanted = [e.ids for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = jobs.tokenized_documents(spark, tmp_dir).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(w), sha(",".join(map(str, w))), sha(texts[i] or "")) for i, w in enumerate(wanted)]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
