"""Compress vectors to a few bytes: one index into a learned codebook for each part.

Vectors become whole numbers and are cut into equal parts.  Every part is
replaced by the nearest of its position's codebook entries.  Distances are
exact: parts and entries are padded with zeros to a power of two and go through
an integer Walsh-Hadamard transform, which multiplies every squared distance by
the padded length.  Squared differences are added from the slowest to the
fastest changing component, and an entry drops out once its sum exceeds the
full distance of another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.vectors import vector_length, whole_vectors
from ratecraft.shipping import ship_package

#: Parts compared with all entries at once.
BLOCK = 1024


def slow_to_fast(n: int) -> np.ndarray:
    """Places of the ``n`` natural-order Walsh-Hadamard components by their number of sign changes."""
    bits = n.bit_length() - 1
    gray = np.arange(n) ^ (np.arange(n) >> 1)
    return sum((((gray >> b) & 1) << (bits - 1 - b) for b in range(bits)), np.zeros(n, dtype=np.int64))


def transform(parts: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of the last axis, padded with zeros to a power of two."""
    length = parts.shape[-1]
    n = 1 << (length - 1).bit_length()
    x = np.pad(parts.reshape(-1, length), ((0, 0), (0, n - length)))
    step = 1
    while step < n:
        x = x.reshape(-1, n // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(*parts.shape[:-1], n)[..., slow_to_fast(n)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest entry to each part, both transformed; the lower index of equal ones."""
    n = parts.shape[1]
    head = max(1, n // 4)
    total = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for k in range(head):
        gap = parts[:, k, None] - entries[None, :, k]
        total += gap * gap
    best = ((parts - entries[total.argmin(axis=1)]) ** 2).sum(axis=1)
    part, entry = np.nonzero(total <= best[:, None])
    total = total[part, entry]
    for k in range(head, n):
        gap = parts[part, k] - entries[entry, k]
        total += gap * gap
        left = total <= best[part]
        part, entry, total = part[left], entry[left], total[left]
    order = np.lexsort((entry, total, part))
    chosen = order[np.flatnonzero(np.diff(part[order], prepend=-1))]
    return entry[chosen], total[chosen] // n


@dataclass(frozen=True)
class Codebooks:
    """What vectors are coded with."""

    length: int  #: components of a vector
    scale: int  #: a component x counts as floor(scale * x)
    entries: np.ndarray  #: whole numbers by part, entry and place in the part

    def cut(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row numbers, parts by vector, part and place) of the usable vectors."""
        count, _, size = self.entries.shape
        padded = 1 << (size - 1).bit_length()
        rows, whole = whole_vectors(vectors, self.length, self.scale, isqrt(((1 << 63) - 1) // (4 * padded * padded)))
        return rows, np.pad(whole, ((0, 0), (0, count * size - self.length))).reshape(-1, count, size)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of the nearest entry, by vector and part."""
        at, off = np.zeros(parts.shape[:2], dtype=np.int64), np.zeros(parts.shape[:2], dtype=np.int64)
        for p, entries in enumerate(transform(self.entries)):
            for i in range(0, len(parts), BLOCK):
                at[i: i + BLOCK, p], off[i: i + BLOCK, p] = nearest(transform(parts[i: i + BLOCK, p]), entries)
        return at, off

    def digest(self) -> str:
        """SHA-256 of all numbers in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _moved(rows: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay.

    Each task adds up its own parts first, so the shuffle and the driver get no
    more than the size of the codebooks from it."""
    count, each, size = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count * each, size + 1), dtype=np.int64)
        for batch in batches:
            parts = books.cut(batch.column(0))[1]
            if len(parts):
                cell = (books.assign(parts)[0] + np.arange(count) * each).ravel()
                order = np.argsort(cell, kind="stable")
                first = np.flatnonzero(np.diff(cell[order], prepend=-1))
                ones = np.ones((len(cell), 1), dtype=np.int64)
                sums[cell[order][first]] += np.add.reduceat(np.hstack([parts.reshape(-1, size), ones])[order], first)
        used = np.flatnonzero(np.repeat(sums[:, -1] > 0, size + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    found = rows.select(F.col(vector).cast("array<double>").alias("v")).mapInArrow(add_up, "place long, total long")
    totals = found.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((count * each, size + 1), dtype=np.int64)
    sums.ravel()[totals["place"].to_numpy()] = totals["total"].to_numpy()
    used = sums[:, -1] > 0
    entries = books.entries.reshape(-1, size).copy()
    entries[used] = sums[used, :-1] // sums[used, -1:]
    return Codebooks(books.length, books.scale, entries.reshape(count, each, size))


def fit(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
        rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks of up to 256 ``entries`` for each of ``parts`` equal parts.

    They start as the parts of the vectors with the least ids (a NULL id last)
    and move to the means of their parts, over all rows, in each of ``rounds``.
    Vectors that are NULL, empty, hold NULL or non-finite components, or differ
    in length from the first usable one take no part.  If the length isn't a
    multiple of ``parts``, zeros are added.  Repeated rows count each.  Without
    usable vectors the codebooks are empty."""
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    ship_package()
    length = vector_length(rows, id, vector)
    size = max(1, -(-length // parts))
    books = Codebooks(length, scale, np.zeros((parts, 0, size), dtype=np.int64))
    if not length:
        return books

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(books.cut(batch.column("v"))[0]))

    vectors = rows.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    first = vectors.mapInArrow(keep, vectors.schema).orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).toArrow()
    start = books.cut(first["v"].combine_chunks())[1].swapaxes(0, 1)
    books = Codebooks(length, scale, np.ascontiguousarray(start))
    for _ in range(rounds):
        books = _moved(rows, vector, books)
    return books


def encode(rows: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Add each vector's ``code``, two hex digits for each part, and ``code_error``, its squared distance to the coded vector.

    Both are NULL where the vector can't be coded.  Columns of these names are replaced."""
    ship_package()
    keep = [c for c in rows.columns if c not in ("code", "code_error")]
    schema = T.StructType([*rows.select(*keep).schema.fields, T.StructField("code", T.StringType()), T.StructField("code_error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.full(batch.num_rows, None, dtype=object), np.full(batch.num_rows, None, dtype=object)
            if books.entries.size:
                at, parts = books.cut(batch.column("__vector"))
                index, off = books.assign(parts)
                code[at], error[at] = [bytes(i).hex() for i in index.astype(np.uint8)], off.sum(axis=1)
            columns = [batch.column(c) for c in keep] + [pa.array(code, pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.select(*keep, F.col(vector).cast("array<double>").alias("__vector")).mapInArrow(run, schema)
