"""Statistics of whole texts that quality rules judge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.words import covered, find_words, mix, repeated, slices, spaces_only, text_buffer
from ratecraft.shipping import ship_package

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper", "n_digits", "n_distinct_words")


def count_slice(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every document in a text buffer."""
    n = len(offsets) - 1
    words = find_words(data, offsets, spaces_only())

    def of_bytes(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])

    def among(values: bytes | range) -> np.ndarray:
        table = np.zeros(256, dtype=bool)
        table[list(values)] = True
        return of_bytes(table)

    def own(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return keys ^ mix(doc.astype(np.uint64))  # equal only within one document

    at, window = words.windows(WINDOW)
    doc = words.doc_of()
    again = covered(at[repeated(own(window, doc[at]))[0]], WINDOW, len(doc))

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, starts)])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    line_doc = np.searchsorted(offsets, starts, side="right") - 1
    same_line = repeated(own(words.spans(starts, ends), line_doc))[1]

    character = (np.arange(256) & 0xC0) != 0x80
    return dict(zip(COUNTS, (
        words.counts(), of_bytes(character & ~spaces_only()), among(SYMBOLS), np.bincount(line_doc[same_line], minlength=n),
        np.bincount(doc[again], minlength=n), np.bincount(line_doc, minlength=n),
        among([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xF5)]), among(range(0x41, 0x5B)), among(range(0x30, 0x3A)),
        np.bincount(doc[~repeated(own(words.hashes, doc))[1]], minlength=n)), strict=True))


def text_stats(docs: DataFrame) -> DataFrame:
    """doc_id and ``COUNTS`` for every row; a NULL text counts as empty.

    Words are runs of anything but ASCII white space.  word_chars are code
    points inside words; n_dup_lines are lines with a word that equal an
    earlier line; n_repeat_words are words in 8-word windows found twice or
    more in the text, the first included.  Other columns are ignored."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found = count_slice(*text_buffer(piece.column("text")))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
