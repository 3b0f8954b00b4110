"""Find near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

A document's set is its distinct word shingles.  The sketch deals the set's
hashes into registers and keeps the least of each, compressed to its number of
leading zeros and the mantissa bits that follow; empty registers borrow from
others.  Documents that agree on a band of registers are candidates, and their
similarity is estimated from all registers, corrected for chance agreement.

Groups of copies can be very large, so candidates are settled in two steps.
First each document is compared with the hubs of its bands, the documents that
share most bands with others.  Where that leaves the members of a band in one
component, no link can be missing.  The other bands are compared in full, in
blocks, and only pairs between different components that could reach the
threshold are checked on their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.batches import small_batches
from ratecraft.llm.components import components
from ratecraft.llm.keys import join_back, text_key
from ratecraft.llm.words import find_words, lower_ascii, mix, slices, spaces_only, text_buffer
from ratecraft.shipping import ship_package
from ratecraft.workspace import stored

REGISTERS = 256
MANTISSA_BITS = 10
BANDS, ROWS = 32, 6
#: Members of a band compared in one block.
BLOCK = 1000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): distinct shingles of each text, sorted, and where each text's begin.

    A text with fewer words than ``size`` has all of them as one shingle."""
    data, offsets = text_buffer(texts)
    words = find_words(lower_ascii(data), offsets, spaces_only())
    at, hashes = words.windows(size)
    doc, counts = words.doc_of()[at], words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    doc = np.concatenate([doc, short])
    hashes = np.concatenate([hashes, words.pairs(words.first[short], words.first[short + 1])])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    doc, hashes = doc[fresh], hashes[fresh]
    return hashes, np.searchsorted(doc, np.arange(len(counts) + 1))


def compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros and the next mantissa bits of 56-bit values."""
    exponent = np.frexp(least.astype(np.float64) + 1)[1].astype(np.int64)
    zeros = np.clip(57 - exponent, 0, 63)
    shift = np.maximum(exponent - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (least >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa.astype(np.uint16)


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of compressed registers per set; all 0 for an empty set."""
    n = len(first) - 1
    mixed = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    doc = np.repeat(np.arange(n), np.diff(first))
    least = np.full(n * REGISTERS, _EMPTY, dtype=np.uint64)
    place = doc * REGISTERS + (mixed >> np.uint64(56)).astype(np.int64)
    np.minimum.at(least, place, mixed & np.uint64((1 << 56) - 1))
    least = least.reshape(n, REGISTERS)
    own, full = least.copy(), np.diff(first) > 0
    row, column = np.nonzero((own == _EMPTY) & full[:, None])
    attempt = 0
    while len(row):  # each empty register looks at others in a fixed order of its own
        attempt += 1
        other = (mix(column.astype(np.uint64) + np.uint64(attempt << 8)) % np.uint64(REGISTERS)).astype(np.int64)
        value = own[row, other]
        found = value != _EMPTY
        least[row[found], column[found]] = value[found]
        row, column = row[~found], column[~found]
    least[~full] = 0
    return compress(least)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the agreement that different sets reach by chance."""
    agree = (a == b).mean(axis=-1)
    chance = 2.0 ** -(MANTISSA_BITS + 1)
    return (agree - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """The estimate from which a pair may reach ``percent``: four standard deviations below it, in whole percent."""
    return (percent - math.ceil(4 * math.sqrt(percent * (100 - percent) / REGISTERS))) / 100


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (16 bytes that name the set) and registers of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            hashes, first = shingle_sets(piece.column("text"), size)
            sums = [np.append(np.zeros(1, dtype=np.uint64), np.cumsum(h, dtype=np.uint64)) for h in (hashes, mix(hashes))]
            names = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)
            registers = sketch(hashes, first)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:2], pa.array(np.diff(first).astype(np.int64)), pa.array([x.tobytes() for x in names], pa.binary()),
                 pa.array([x.tobytes() for x in registers], pa.binary())], ["doc_id", "text_key", "n_shingles", "set_key", "registers"])

    return docs.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_key binary, registers binary")


def _bands(sets: DataFrame) -> DataFrame:
    """band (a 64-bit key), number and id: one row for each band of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                registers = _matrix(batch.column("registers"))[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
                for i in range(ROWS):
                    key = mix(key * np.uint64(1 << 16) + registers[:, :, i] + np.uint64(1))
                ids = np.repeat(batch.column("id").to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)),
                                                  pa.array(ids)], ["band", "number", "id"])

    return sets.select("id", "registers").mapInArrow(run, "band long, number int, id long")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(iter([batch]), "text_a"):
                left, first = shingle_sets(piece.column("text_a"), size)
                _, shown, which = np.unique(piece.column("b").to_numpy(), return_index=True, return_inverse=True)
                right, begins = shingle_sets(piece.column("text_b").take(pa.array(shown)), size)
                kept = []
                for i, w in enumerate(which):
                    x, y = left[first[i]: first[i + 1]], right[begins[w]: begins[w + 1]]
                    both = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                    kept.append(100 * both >= percent * (len(x) + len(y) - both))
                yield piece.select(["a", "b"]).filter(pa.array(kept))

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _hub_pairs(bands: DataFrame) -> DataFrame:
    """Each set with the hub of every band it is in: the member that shares most bands with most others."""
    weight = bands.groupBy("id").agg(F.sum("members").alias("weight"))
    weighed = bands.join(weight, "id")
    hubs = weighed.groupBy("band").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("b"))
    return bands.join(hubs, "band").where("id <> b").select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()


def _probable(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose estimated similarity is at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = estimate(_matrix(batch.column("ra")), _matrix(batch.column("rb"))) >= least
                yield batch.select(["a", "b"]).filter(pa.array(near))

    sides = [sets.select(F.col("id").alias(s), F.col("registers").alias(f"r{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "ra", "rb").mapInArrow(run, "a long, b long")


def _rest_pairs(bands: DataFrame, roots: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Probable pairs between different components inside bands that hold more than one."""
    placed = join_back(bands, roots.withColumnRenamed("node", "id"), ["id"]).withColumn("root", F.coalesce("root", "id"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    open_bands = placed.join(split, "band")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = open_bands.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = dealt.select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "number", "id", "root",
                        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))
    rows = cell.join(sets.select("id", "registers"), "id").repartition("cell").sortWithinPartitions("cell", "side", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            cells = table.column("cell").to_numpy()
            last = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on in the next batch
            rest = table.slice(last)
            if last:
                yield from _near_in_cells(table.slice(0, last), least)
        if rest is not None and rest.num_rows:
            yield from _near_in_cells(rest, least)

    return rows.select("cell", "number", "side", "id", "root", "registers").mapInArrow(compare, "a long, b long")


def _near_in_cells(table: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    """Compare each row with the rows after it in its cell, all rows at the same distance at once.

    A pair may share many bands; the first one reports it.  No pair of different
    components shares a band that was left out, so none is lost."""
    cell, number, side, ids, root = (table.column(c).to_numpy() for c in ("cell", "number", "side", "id", "root"))
    registers = _matrix(table.column("registers"))
    at, distance = np.arange(len(cell) - 1), 1
    while len(at):
        at = at[at + distance < len(cell)]
        at = at[cell[at] == cell[at + distance]]
        open_pairs = at[(root[at] != root[at + distance]) & ((side[at] == 0) | (side[at] != side[at + distance]))]
        for part in np.array_split(open_pairs, len(open_pairs) // 20_000 + 1):
            near = part[estimate(registers[part], registers[part + distance]) >= least]
            agree = (registers[near] == registers[near + distance])[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).all(axis=2)
            near = near[agree.argmax(axis=1) == number[near]]
            if len(near):
                pair = np.sort(np.stack([ids[near], ids[near + distance]]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pair[1]), pa.array(pair[0])], ["a", "b"])
        distance += 1


def _texts(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """id and text of each set, from one row, however often that row is repeated."""
    key = [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc"), "text_key"]
    single = rows.select(*key, "text").dropDuplicates(["no_id", "doc", "text_key"])
    return single.join(sets.select("id", *key).hint("shuffle_hash"), ["no_id", "doc", "text_key"]).select("id", "text")


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """doc_id, text_key, n_shingles, group_id, component_id and kept for every row of ``docs``.

    ``docs`` has an integer doc_id and text.  Words are runs of anything but
    ASCII white space, with A-Z in lower case; a set is the distinct shingles of
    ``size`` words, or all words as one if there are fewer.  Sets are linked when
    100 * intersection >= ``percent`` * union.  group_id names the
    sets that links connect, NULL for an empty set; component_id is the least
    doc_id among them; kept marks the document that has it.  A text without
    words, or a NULL one, has an empty set and is linked with nothing.  A NULL
    doc_id is its own component unless a link leads to another id."""
    ship_package()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    with small_batches(docs.sparkSession):
        sketches = stored(_sketches(rows, size), "sketches")
        first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row")
        sets = stored(sketches.where("n_shingles > 0").groupBy("set_key").agg(first_row, F.first("registers").alias("registers"))
                      .select(F.xxhash64("set_key").alias("id"), "set_key", "row.doc_id", "row.text_key", "registers"), "sets")
        every = _bands(sets)
        shared = every.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
        bands = stored(every.join(shared, "band"), "bands")
        texts = stored(_texts(rows, sets.join(bands.select("id").distinct(), "id")), "candidate-texts")
        least = least_estimate(percent)
        links = stored(_confirmed(_probable(_hub_pairs(bands), sets, least), texts, size, percent), "hub-links")
        more = stored(_confirmed(_rest_pairs(bands, components(links), sets, least), texts, size, percent), "rest-links")
    roots = components(links.unionByName(more)).withColumnRenamed("node", "id")
    rooted = stored(join_back(sets.select("set_key", "id", "doc_id"), roots, ["id"]).select("set_key", "doc_id", F.coalesce("root", "id").alias("root")), "roots")
    least_id = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = rooted.join(least_id, "root").select("set_key", F.col("root").alias("group_id"), "component_id")
    placed = join_back(sketches.drop("registers"), by_set, ["set_key"])
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return placed.select("doc_id", "text_key", "n_shingles", "group_id", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
