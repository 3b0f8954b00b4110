"""Encode texts as byte-pair tokens and decode them again.

The vocabulary comes from a tokenizer file (JSON, byte-level BPE).  A slice of
texts is cut into words, and each distinct word is merged once: an index maps
every mergeable pair to all its places in the slice's words, the pairs are
applied in ascending rank, each at all its places together, and the pairs that
this makes join the index.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.words import slices
from ratecraft.shipping import ship_package

#: What byte-level tokenizers take as a word: contractions, runs of letters, digits or signs with a space before, white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Text bytes merged together.
SLICE_BYTES = 2 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.  Pairs are listed by rank and, for look-up, by their key."""

    pieces: list[bytes]  #: what each token id stands for
    byte_ids: np.ndarray  #: token id of each single byte
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray  #: token id of each pair
    keys: np.ndarray  #: sorted keys of the pairs
    ranks: np.ndarray  #: rank of each key
    special: dict[str, int]  #: texts that are one token wherever they stand

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 if it doesn't merge."""
        key = left * (len(self.pieces) + 1) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file.  Raises ``ValueError`` if it isn't plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, cut, added = content["model"], content["pre_tokenizer"] or {}, content["added_tokens"]
    plain = model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
    odd = [content["normalizer"], *(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))]
    if not plain or any(odd) or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added) or not model["merges"]:
        raise ValueError(f"{path} is not plain byte-level BPE")
    letters, ids = byte_letters(), model["vocab"]
    special = {t["content"]: t["id"] for t in added}
    pieces = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        pieces[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        pieces[i] = token.encode()
    pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
    left, right, merged = (np.array([ids[t] for t in tokens], dtype=np.int64) for tokens in zip(*((a, b, a + b) for a, b in pairs)))
    key = left * (len(pieces) + 1) + right
    order = np.argsort(key, kind="stable")
    by_byte = {b: ids[c] for c, b in letters.items()}
    return Vocabulary(pieces, np.array([by_byte[b] for b in range(256)]), left, right, merged, key[order], order, special)


class PairIndex:
    """The symbols of many words, linked in order, and the places of every pair that may still merge."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray, vocabulary: Vocabulary):
        n = len(symbols)
        self.vocabulary, self.first = vocabulary, first
        self.symbols = np.append(symbols, len(vocabulary.pieces))  # the last place is the neighbour of words' ends
        self.after, self.before = np.minimum(np.arange(1, n + 2), n), np.append(np.arange(-1, n - 1), n)
        self.after[first[1:] - 1] = self.before[first[:-1]] = n
        self.fresh = np.zeros(n + 1, dtype=bool)
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.list_pairs(np.arange(n))

    def list_pairs(self, at: np.ndarray) -> None:
        """List the pairs that begin at some places under their ranks."""
        rank = self.vocabulary.rank(self.symbols[at], self.symbols[self.after[at]])
        order = np.argsort(rank, kind="stable")
        order = order[np.searchsorted(rank[order], 0):]
        if not len(order):
            return
        at, rank = at[order], rank[order]
        cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
        for start, end in zip(cuts, cuts[1:]):
            r = int(rank[start])
            if r in self.places:
                self.places[r].append(at[start:end])
            else:
                self.places[r] = [at[start:end]]
                heappush(self.active, r)

    def apply(self, rank: int) -> None:
        """Merge one pair at all its places."""
        lists = self.places.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        left, right = self.vocabulary.left[rank], self.vocabulary.right[rank]
        at = at[(self.symbols[at] == left) & (self.symbols[self.after[at]] == right)]  # others have merged otherwise
        if left == right and len(at) > 1:  # of a run of equal symbols, every second place
            at = np.sort(at)
            i = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.append(False, self.after[at[:-1]] == at[1:]), 0, i))
            at = at[(i - start) % 2 == 0]
        if not len(at):
            return
        gone = self.after[at]
        self.symbols[at], self.symbols[gone] = self.vocabulary.merged[rank], -1
        self.after[at] = self.after[gone]
        self.before[self.after[at]] = at
        self.fresh[at] = True
        before = self.before[at]
        before = before[~self.fresh[before]]
        self.fresh[at] = False
        self.list_pairs(np.concatenate([before, at]))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all pairs; returns (token ids, where each word's begin)."""
        while self.active:
            self.apply(heappop(self.active))
        left = self.symbols[:-1] >= 0
        return self.symbols[:-1][left], np.append(0, np.cumsum(left))[self.first]


def _gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans of ``values`` in a row, and where each begins; one more entry closes the last."""
    stops = np.append(0, np.cumsum(ends - starts))
    return values[np.arange(stops[-1]) + np.repeat(starts - stops[:-1], ends - starts)], stops


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(token ids of all texts, where each text's begin)."""
    index: defaultdict[str | int, int] = defaultdict()
    index.default_factory = index.__len__
    word = regex.compile(WORD_PATTERN)
    marks = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
    used, counts = [], [0]
    for text in texts:
        n = at = 0
        for mark in [*marks.finditer(text or ""), None]:
            plain = (text or "")[at: mark.start() if mark else None]
            part = np.fromiter(map(index.__getitem__, map(itemgetter(0), word.finditer(plain))), dtype=np.int64)
            if mark:
                part, at = np.append(part, index[vocabulary.special[mark[0]]]), mark.end()
            used.append(part)
            n += len(part)
        counts.append(n)
    pieces = [b"\0" if isinstance(w, int) else w.encode() for w in index]
    first = np.append(0, np.cumsum([len(p) for p in pieces], dtype=np.int64))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    for w, i in index.items():
        if isinstance(w, int):
            symbols[first[i]] = w
    ids, bounds = PairIndex(symbols, first, vocabulary).merge()
    use = np.concatenate([np.zeros(0, dtype=np.int64), *used])
    tokens, stops = _gather(ids, bounds[use], bounds[use + 1])
    return tokens, stops[np.cumsum(counts)]


def decode_ids(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The text of each span of ``ids``.  Unknown ids are skipped; bytes that form no character become U+FFFD."""
    sizes = np.append(0, np.cumsum([len(p) for p in vocabulary.pieces], dtype=np.int64))
    known = np.where((ids >= 0) & (ids < len(vocabulary.pieces)), ids, len(vocabulary.pieces))
    data, stops = _gather(np.frombuffer(b"".join(vocabulary.pieces), dtype=np.uint8), np.append(sizes[:-1], 0)[known], np.append(sizes[1:], 0)[known])
    ends = stops[bounds].tolist()
    return [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def _replaced(rows: DataFrame, old: str, new: T.StructField) -> tuple[DataFrame, list[str], T.StructType]:
    """(rows with ``old`` last, the other columns, the schema with ``new`` in its place)."""
    keep = [c for c in rows.columns if c not in (old, new.name)]
    return rows.select(*keep, old), keep, T.StructType([*rows.select(*keep).schema.fields, new])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace each row's text by its token ids; a NULL text has none.

    Strings of special tokens inside a text become these tokens.  All other
    columns stay, but one named as ``ids`` gives way."""
    ship_package()
    rows, keep, schema = _replaced(docs, text, T.StructField(ids, T.ArrayType(T.IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text, SLICE_BYTES, 10_000):
            tokens, bounds = encode_texts(piece.column(text).to_pylist(), vocabulary)
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32()))
            yield pa.RecordBatch.from_arrays([*map(piece.column, keep), column], schema.names)

    return rows.mapInArrow(run, schema)


def decode(rows: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Replace each row's token ids by their text; NULL ids give an empty one.

    Other columns stay, but one named as ``text`` gives way."""
    ship_package()
    rows, keep, schema = _replaced(rows.withColumn(ids, F.col(ids).cast("array<int>")), ids, T.StructField(text, T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                column = piece.column(ids)
                sizes = column.value_lengths().fill_null(0).to_numpy()
                tokens = column.drop_null().flatten().fill_null(-1).to_numpy().astype(np.int64)
                texts = decode_ids(tokens, np.append(0, np.cumsum(sizes)), vocabulary)
                yield pa.RecordBatch.from_arrays([*map(piece.column, keep), pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(run, schema)
