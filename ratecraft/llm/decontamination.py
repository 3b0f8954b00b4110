"""Remove benchmark passages from training texts with one FM-index per shard.

Each shard of texts is indexed where it lies, so no text moves.  Words that no
benchmark item holds can't be part of a match; the index covers the stretches
of known words that are long enough to hold one.  All benchmark windows are
then searched backwards at once, their places are located, and overlapping
places merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ratecraft.llm.fm_index import FmIndex
from ratecraft.llm.words import SpanHasher, alphanumeric, covered, find_words, lower_ascii, slices, text_buffer
from ratecraft.shipping import ship_package

#: Benchmark text searched in one pass; a larger benchmark takes more passes over the same shards.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of benchmark items: spans of one array of words, where word ``i`` of ``known`` is i + 1."""

    known: np.ndarray  #: sorted hashes of all benchmark words
    symbols: np.ndarray  #: the words of all items, one after another
    starts: np.ndarray  #: where each window begins
    ends: np.ndarray
    owners: np.ndarray  #: numbers of the items that hold each window, window by window
    owned: np.ndarray  #: where each window's owners begin; one more entry closes the last
    items: list[str | None]


def _words(texts: pa.Array):
    data, offsets = text_buffer(texts)
    return find_words(lower_ascii(data), offsets, alphanumeric())


def phrases(items: pa.Table, size: int) -> Phrases | None:
    """Windows of ``size`` words of every item; a shorter item is one window, one without words none."""
    parts = [_words(piece.column("text")) for piece in slices(iter(items.select(["text"]).to_batches()))]
    if not sum(len(w.hashes) for w in parts):
        return None
    hashes, counts = np.concatenate([w.hashes for w in parts]), np.concatenate([w.counts() for w in parts])
    known, symbols = np.unique(hashes, return_inverse=True)
    windows = np.where(counts > size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(counts) - counts)[owner] + nth
    ends = starts + np.minimum(counts, size)[owner]
    _, shown, which = np.unique(SpanHasher(hashes)(starts, ends), return_index=True, return_inverse=True)
    pairs = np.unique(which * len(counts) + owner)
    return Phrases(known, (symbols + 1).astype(np.int32), starts[shown].astype(np.int32), ends[shown].astype(np.int32), (pairs % len(counts)).astype(np.int32),
                   np.searchsorted(pairs // len(counts), np.arange(len(shown) + 1)), items.column("item_id").to_pylist())


def search_shard(hashes: np.ndarray, first: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, first word, number of words) of every place in a shard where a window occurs."""
    nothing = np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(wanted.known, hashes), len(wanted.known) - 1)
    symbols = np.where(wanted.known[at] == hashes, at + 1, 0)
    edge = np.ones(len(symbols) + 1, dtype=bool)
    edge[1:-1] = (symbols[1:] == 0) | (symbols[:-1] == 0)
    edge[first] = True
    cuts = np.flatnonzero(edge)
    long = (np.diff(cuts) >= (wanted.ends - wanted.starts).min()) & (symbols[cuts[:-1]] > 0) if len(symbols) else np.zeros(0, dtype=bool)
    starts, sizes = cuts[:-1][long], np.diff(cuts)[long]
    if not len(starts):
        return nothing, nothing, nothing
    # Copy the stretches one after another, each closed by a 0.
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    origin = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], sizes + 1)
    text = symbols[np.minimum(origin, len(symbols) - 1)]
    text[begins[1:] - 1] = 0
    index = FmIndex(text)
    low, high = index.search(wanted.symbols, wanted.starts, wanted.ends)
    found = np.flatnonzero(high > low)
    times = (high - low)[found]
    rows = np.repeat(low[found] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    window = np.repeat(found, times)
    return window, origin[index.locate(rows)], (wanted.ends - wanted.starts)[window].astype(np.int64)


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, split by a hash of the item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for block in range(count):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()


#: Columns that ``find_passages`` adds, or replaces where documents have them.
ADDED = ("n_words", "hit_spans", "hit_items")


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with n_words, hit_spans and hit_items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case.  hit_spans are merged stretches [first word, word after the
    last] that occurrences of a window cover; hit_items are the distinct ids,
    sorted as strings, of items with a window that occurs.  A NULL text, on either side, has no words.
    The passages of an item without an id count in hit_spans; hit_items leaves it out."""
    ship_package()
    docs = docs.drop(*ADDED)
    spans, strings = ArrayType(ArrayType(IntegerType())), ArrayType(StringType())
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("hit_spans", spans), StructField("hit_items", strings)])
    result = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(spans).alias("hit_spans"), F.array().cast(strings).alias("hit_items"))

    def searcher(wanted: Phrases | None):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches, rows=20_000):
                words = _words(piece.column("text"))
                hit_spans, hit_items = piece.column("hit_spans"), piece.column("hit_items")
                if wanted is not None:
                    window, at, length = search_shard(words.hashes, words.first, wanted)
                    if len(window):
                        hit_spans, hit_items = _merge(words.first, window, at, length, wanted, hit_spans.to_pylist(), hit_items.to_pylist())
                columns = [*piece.columns[:-3], pa.array(words.counts().astype(np.int64)), hit_spans, hit_items]
                yield pa.RecordBatch.from_arrays(columns, piece.schema.names)
        return search

    for block in _blocks(benchmark):
        result = result.mapInArrow(searcher(phrases(block, size)), schema)
    return result


def _merge(first: np.ndarray, window: np.ndarray, at: np.ndarray, length: np.ndarray, wanted: Phrases, spans: list, items: list) -> tuple[pa.Array, pa.Array]:
    """Add a shard's places to the spans and items that its documents have so far."""
    doc = np.searchsorted(first, at, side="right") - 1
    order = np.argsort(doc, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1):
        d = int(doc[places[0]])
        old = np.array(spans[d], dtype=np.int64).reshape(-1, 2)
        starts = np.concatenate([at[places] - first[d], old[:, 0]])
        sizes = np.concatenate([length[places], old[:, 1] - old[:, 0]])
        edges = np.diff(np.concatenate([[0], covered(starts, sizes, int(first[d + 1] - first[d])), [0]]).astype(np.int8))
        spans[d] = np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)], axis=1).tolist()
        items[d] = sorted({*items[d], *(wanted.items[i] for w in np.unique(window[places]) for i in wanted.owners[wanted.owned[w]: wanted.owned[w + 1]] if wanted.items[i] is not None)})
    return pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(items, pa.list_(pa.string()))


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; other texts stay as they are."""
    found = find_passages(docs.withColumnsRenamed({c: f"__own_{c}" for c in ADDED}), benchmark, size)
    names, place = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, rows=20_000):
            texts, spans = piece.column("text").to_pylist(), piece.column("hit_spans").to_pylist()
            for i in (i for i, s in enumerate(spans) if s):
                words, raw, at, kept = _words(pa.array([texts[i]])), texts[i].encode(), 0, []
                for first, end in spans[i]:
                    kept.append(raw[at: words.starts[first]])
                    at = int(words.ends[end - 1])
                texts[i] = b"".join([*kept, raw[at:]]).decode()
            columns = piece.columns[:-3]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return found.mapInArrow(cut, docs.schema)
