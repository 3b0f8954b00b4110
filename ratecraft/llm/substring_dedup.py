"""Remove passages that already stand earlier in the corpus, found by windows of words.

All windows of the corpus, in order of doc_id, are indexed in blocks.  A window
that also stands earlier is a duplicate.  Neighbouring windows join into one
factor while their earliest copies follow one another too, so a factor is not
always the longest copy that starts there.

A window is indexed in the block that its rarest-looking phrase (the one with
the least hash) chooses.  Equal windows choose the same block, and neighbours
mostly share one, so a block receives runs of windows, packed as arrays, and
answers with factors.  Where a phrase stands in so many contexts that its
windows would crowd a block, each window's own hash chooses instead.  Each shard
first settles repeats among its own texts, and a task remembers the crowded
windows that its earlier shards have sent.  So a passage that stands everywhere
reaches its block only where a task finds a copy that is earlier than those it knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratecraft.llm.keys import join_back, text_key
from ratecraft.llm.words import Words, covered, find_words, mix, slices, spaces_only, text_buffer
from ratecraft.shipping import ship_package

#: Text bytes whose windows one block of the index holds.
BLOCK_BYTES = 4 << 20
#: Phrases are counted in this many cells per block.
CELLS = 4
#: Text bytes that stand for one window when a cell is judged.
WINDOW_BYTES = 6
PHRASE = 8
#: Cells counted, or crowded windows remembered, by a task before it starts afresh.
HELD = 1 << 18

RUN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("tag", "<u2"), ("size", "u1")])
FACTOR = np.dtype([("start", "<u4"), ("size", "<u4"), ("source", "<i8"), ("source_start", "<u4")])
_LAST = np.iinfo(np.int64).max


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)


def least_phrase(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """The least hash among the phrases of each window that starts at ``at``."""
    phrase_size = min(PHRASE, size)
    starts = np.arange(len(words.hashes) - phrase_size + 1)
    least = words.pairs(starts, starts + phrase_size)
    span, wide = 1, size - phrase_size + 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[at], least[at + wide - span])


def _first_of_equal(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, first): places whose key also stands earlier, and where its earliest copy is."""
    if not len(keys):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    some = order[same[1:] | same[:-1]]
    some = some[np.lexsort((start[some], doc[some], keys[some]))]
    head = np.concatenate([[True], keys[some][1:] != keys[some][:-1]])[:len(some)]
    first = some[head][np.cumsum(head) - 1]
    later = (doc[some] != doc[first]) | (start[some] != start[first])
    return some[later], first[later]


def _factors(doc: np.ndarray, tag: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> pa.RecordBatch:
    """Windows with an earlier copy, joined where window and copy both go on; one row per document."""
    order = np.lexsort((start, tag, doc))
    doc, tag, start, source, source_start = (x[order].astype(np.int64) for x in (doc, tag, start, source, source_start))
    own = np.concatenate([[True], (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])])
    fresh = own | np.concatenate([[True], (start[1:] != start[:-1] + 1) | (source[1:] != source[:-1]) | (source_start[1:] != source_start[:-1] + 1)])
    at = np.flatnonzero(fresh)
    packed = np.zeros(len(at), dtype=FACTOR)
    packed["start"], packed["size"] = start[at], np.diff(np.append(at, len(start)))
    packed["source"], packed["source_start"] = source[at], source_start[at]
    rows = np.flatnonzero(own[at])
    offsets = np.append(rows, len(at)).astype(np.int64) * FACTOR.itemsize
    binary = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(doc[at[rows]]), pa.array(tag[at[rows]].astype(np.int32)), binary], ["doc", "tag", "factors"])


def _cells(phrase: np.ndarray, blocks: int) -> np.ndarray:
    """The cell that each phrase is counted in; a cell's phrases share a block."""
    return (mix(phrase) % np.uint64(blocks * CELLS)).astype(np.int64)


def _added_up(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by("cell").aggregate([("n", "sum")]).select(["cell", "n_sum"]).rename_columns(["cell", "n"])


def crowded_cells(docs: DataFrame, size: int, blocks: int) -> np.ndarray:
    """Cells whose phrases choose more windows than a block should hold, sorted.  Each task adds up its own counts before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for piece in slices(batches):
            words = find_words(*text_buffer(piece.column("text")), spaces_only())
            at, _ = words.windows(size)
            if len(at):
                cells, n = np.unique(_cells(least_phrase(words, at, size), blocks), return_counts=True)
                held.append(pa.table({"cell": cells, "n": n}))
            if sum(t.num_rows for t in held) > HELD:
                held = [_added_up(held)]
                if held[0].num_rows > HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from _added_up(held).to_batches()

    counts = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return np.array(sorted(r.cell for r in counts.where(F.col("n") > BLOCK_BYTES // WINDOW_BYTES).collect()), dtype=np.int64)


class SentWindows:
    """Crowded windows that a task has sent to their blocks, with the earliest place of each."""

    def __init__(self) -> None:
        self.keys, self.doc, self.start = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def settle(self, keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(later, source, source_start): which windows follow a copy sent before, and where those copies are.

        ``keys`` are distinct.  The other windows are remembered; a full table starts afresh with them."""
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        later, old = known.copy(), at[known]
        later[known] = (doc[known] > self.doc[old]) | ((doc[known] == self.doc[old]) & (start[known] > self.start[old]))
        source, source_start = self.doc[at[later]], self.start[at[later]]
        earlier, new = known & ~later, np.flatnonzero(~known)
        self.doc[at[earlier]], self.start[at[earlier]] = doc[earlier], start[earlier]
        if len(self.keys) + len(new) > HELD:
            self.keys, self.doc, self.start = self.keys[:0], self.doc[:0], self.start[:0]
            at = np.zeros_like(at)
        new = new[np.argsort(keys[new])]
        self.keys, self.doc, self.start = (np.insert(held, at[new], x[new]) for held, x in ((self.keys, keys), (self.doc, doc), (self.start, start)))
        return later, source, source_start


def _index_shard(piece: pa.RecordBatch, size: int, blocks: int, crowded: np.ndarray, sent: SentWindows) -> Iterator[pa.RecordBatch]:
    """Send a shard's windows to their blocks; answer repeats inside the shard, and of crowded windows sent before, at once."""
    words = find_words(*text_buffer(piece.column("text")), spaces_only())
    at, keys = words.windows(size)
    if not len(at):
        return
    row = words.doc_of()[at]
    doc, start = _ids(piece.column("doc_id"))[row], (at - words.first[row]).astype(np.int64)
    tag = piece.column("text_key").to_numpy(zero_copy_only=False)[row].astype(np.uint16)
    phrase = least_phrase(words, at, size)
    places, first = _first_of_equal(keys, doc, start)
    new = np.ones(len(at), dtype=bool)
    new[places] = False
    cells = _cells(phrase, blocks)
    apart = np.isin(cells, crowded)
    common = np.flatnonzero(new & apart)
    common = common[np.unique(keys[common], return_index=True)[1]]
    later, source, source_start = sent.settle(keys[common], doc[common], start[common])
    new[common[later]] = False
    places, source, source_start = (np.concatenate(x) for x in ((places, common[later]), (doc[first], source), (start[first], source_start)))
    if len(places):
        known = _factors(doc[places], tag[places], start[places], source, source_start)
        yield pa.RecordBatch.from_arrays([pa.array((known.column("doc").to_numpy() % blocks).astype(np.int32)), *known.columns,
                                          pa.nulls(known.num_rows, pa.binary())], ["block", "doc", "tag", "factors", "windows"])
    at, row, keys, cells, apart, doc, start, tag = (x[new] for x in (at, row, keys, cells, apart, doc, start, tag))
    if not len(at):
        return
    block = np.where(apart, (keys % np.uint64(blocks)).astype(np.int64), cells % blocks)
    edge = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (block[1:] != block[:-1]) | (row[1:] != row[:-1]) | (at[1:] % 128 == 0)])
    heads = np.flatnonzero(edge)
    runs = np.zeros(len(heads), dtype=RUN)
    runs["doc"], runs["start"], runs["tag"] = doc[heads], start[heads], tag[heads]
    runs["size"] = np.diff(np.append(heads, len(at)))
    order, window_order = np.argsort(block[heads], kind="stable"), np.argsort(block, kind="stable")
    runs, keys = runs[order], keys[window_order]
    # Only the blocks present count, so a shard costs the same however many blocks there are.
    used, run_at = np.unique(block[heads][order], return_index=True)
    run_at, window_at = np.append(run_at, len(runs)), np.append(np.unique(block[window_order], return_index=True)[1], len(keys))
    packed = [np.uint32(run_at[i + 1] - run_at[i]).tobytes() + runs[run_at[i]: run_at[i + 1]].tobytes() + keys[window_at[i]: window_at[i + 1]].tobytes()
              for i in range(len(used))]
    none = pa.nulls(len(used))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.binary()),
                                      pa.array(packed, pa.binary())], ["block", "doc", "tag", "factors", "windows"])


def _parse_block(table: pa.Table) -> pa.Table:
    """Find each window's earliest copy in one block of the index."""
    known = table.filter(table.column("factors").is_valid()).select(["doc", "tag", "factors"])
    runs, keys = [np.zeros(0, dtype=RUN)], [np.zeros(0, dtype=np.uint64)]
    for blob in table.column("windows").drop_null():
        raw = blob.as_buffer()
        count = int(np.frombuffer(raw, dtype=np.uint32, count=1)[0])
        runs.append(np.frombuffer(raw, dtype=RUN, count=count, offset=4))
        keys.append(np.frombuffer(raw, dtype=np.uint64, offset=4 + count * RUN.itemsize))
    runs, keys = np.concatenate(runs), np.concatenate(keys)
    sizes = runs["size"].astype(np.int64)
    run = np.repeat(np.arange(len(runs), dtype=np.int32), sizes)
    start = runs["start"][run].astype(np.int64) + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places, first = _first_of_equal(keys, runs["doc"][run], start)
    if not len(places):
        return known
    found = _factors(runs["doc"][run[places]], runs["tag"][run[places]], start[places], runs["doc"][run[first]], start[first])
    return pa.concat_tables([known, pa.Table.from_batches([found])])


def joined_factors(packed: list[bytes], size: int) -> np.ndarray:
    """The factors of one document from left to right, as rows of ``FACTOR`` in words.

    Pieces that go on from the same source join; factors may overlap."""
    pieces = np.sort(np.concatenate([np.frombuffer(p, dtype=FACTOR) for p in packed]), order="start")
    starts = pieces["start"].astype(np.int64)
    goes_on = (starts[1:] == starts[:-1] + pieces["size"][:-1]) & (pieces["source"][1:] == pieces["source"][:-1]) & (
        pieces["source_start"][1:] == pieces["source_start"][:-1] + pieces["size"][:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    factors = pieces[heads].copy()
    factors["size"] = np.add.reduceat(pieces["size"], heads) + size - 1
    return factors


def find_copies(docs: DataFrame, size: int = 20) -> DataFrame:
    """doc_id, text_key and factors (packed pieces) of every document that repeats earlier text.

    ``docs`` has an integer doc_id and text.  Earlier means a smaller doc_id,
    or an earlier start in the same document; a NULL doc_id comes last."""
    ship_package()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    crowded = crowded_cells(docs, size, blocks)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = SentWindows()
        for piece in slices(batches):
            yield from _index_shard(piece, size, blocks, crowded, sent)

    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    sent = keyed.mapInArrow(index, "block int, doc long, tag int, factors binary, windows binary")
    found = sent.groupBy("block").applyInArrow(_parse_block, "doc long, tag int, factors binary")
    return found.groupBy("doc", "tag").agg(F.collect_list("factors").alias("factors"))


def remove_copies(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` with n_words, n_removed, n_factors and kept_text.

    Words are runs of anything but ASCII white space.  A word goes when a
    window of ``size`` words that covers it also stands earlier in the input;
    kept_text joins the others by one space.  A NULL text has no words."""
    ship_package()
    added = ("n_words", "n_removed", "n_factors", "kept_text")
    docs = docs.drop(*added)
    keyed = docs.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "__tag": text_key().bitwiseAND(0xFFFF).cast("int")})
    copies = find_copies(docs, size).withColumnsRenamed({"doc": "__doc", "tag": "__tag", "factors": "__factors"}).hint("shuffle_hash")
    joined = join_back(keyed, copies, ["__doc", "__tag"]).drop("__doc", "__tag")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = find_words(*text_buffer(piece.column("text")), spaces_only())
            gone, factors = np.zeros(len(words.starts), dtype=bool), np.zeros(piece.num_rows, dtype=np.int64)
            packed = piece.column("__factors")
            for i in np.flatnonzero(packed.is_valid().to_numpy(zero_copy_only=False)):
                found = joined_factors(packed[i].as_py(), size)
                first, end = words.first[i], words.first[i + 1]
                gone[first:end] = covered(found["start"].astype(np.int64), found["size"].astype(np.int64), end - first)
                factors[i] = len(found)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(words.counts().astype(np.int64)), pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])),
                 pa.array(factors), words.joined(~gone)], [*piece.schema.names[:-1], *added])

    schema = StructType([*docs.schema.fields, *(StructField(f.name, f.dataType) for f in StructType.fromDDL(
        "n_words long, n_removed long, n_factors long, kept_text string"))])
    return joined.mapInArrow(remove, schema)
