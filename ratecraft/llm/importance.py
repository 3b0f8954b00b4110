"""Select training documents that look like a target corpus, by importance resampling.

Two generative models over hashed word n-grams, one of the target and one of
all raw text, give each document the log ratio of its probabilities.  Adding
Gumbel noise to the log ratios and keeping the top k samples documents in
proportion to their importance, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.keys import text_key
from ratecraft.llm.words import Words, find_words, lower_ascii, mix, slices, spaces_only, text_buffer
from ratecraft.shipping import ship_package
from ratecraft.workspace import stored

BUCKETS = 10_000


def _grams(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """(words, bucket, document) of every single word and every pair of neighbours."""
    data, offsets = text_buffer(texts)
    words = find_words(lower_ascii(data), offsets, spaces_only())
    doc = words.doc_of()
    at, pairs = words.windows(2)
    return words, (np.concatenate([mix(words.hashes), pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([doc, doc[at]])


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Each task adds up its own before the shuffle."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for piece in slices(batches):
            total += np.bincount(_grams(piece.column("text"))[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability of each bucket, one count added to each."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def target_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """Texts of at most ``sample_rows`` documents labelled as good and not toxic: the least hashes of doc_id."""
    good = labels.where("doc_id IS NOT NULL AND quality = 1 AND NOT coalesce(toxic = 1, false)").select("doc_id")
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)  # bounded, so it may be broadcast
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def weigh(docs: DataFrame, ratios: np.ndarray, seed: int = 0, evidence: int | None = None) -> DataFrame:
    """doc_id, n_grams, log_weight and sampling_key of every row.

    log_weight is the log ratio of the text's probabilities: the sum over its
    n-grams.  With ``evidence`` it is the mean times at most that many n-grams,
    for corpora where length alone would decide.  The key adds
    Gumbel noise drawn from a hash of doc_id and text, so reruns agree.  A NULL
    or empty text has no evidence either way and weighs 0."""
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            _, bucket, doc = _grams(piece.column("text"))
            n = np.bincount(doc, minlength=piece.num_rows)
            total = np.bincount(doc, ratios[bucket], minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("text_key"), pa.array(n.astype(np.int64)),
                                              pa.array(total if evidence is None else total / np.maximum(n, 1) * np.minimum(n, evidence))], ["doc_id", "text_key", "n_grams", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, n_grams long, log_weight double")
    uniform = (F.xxhash64("doc_id", "text_key", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    return weighed.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform))).drop("text_key")


def top_share(scored: DataFrame, key: str, share: float) -> DataFrame:
    """``scored`` with selected: whether a row is among the top ``share`` of all by ``key``.

    The threshold comes from counts alone.  Keys become whole numbers in the
    same order, and each pass counts at most 4096 ranges inside the range that holds
    the threshold, so nothing is sorted.  Rows that tie with it are selected."""
    scored = stored(scored, "scored")
    scale = 1 << 20
    number = F.round(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), F.col(key))) * scale).cast("long")
    wanted = round(scored.count() * share)
    low, width = -(1 << 51), 1 << 52
    while wanted and width > 1:
        end = low + width
        width //= 4096 if width >= 4096 else width
        inside = scored.where((number >= low) & (number < end))
        counts = inside.groupBy(((number - low) / width).cast("long").alias("range")).count().collect()
        for row in sorted(counts, key=lambda r: -r["range"]):
            if row["count"] >= wanted:
                low += row["range"] * width
                break
            wanted -= row["count"]
    return scored.withColumn("selected", (number >= low) if wanted else F.lit(False))


def resample(docs: DataFrame, target: DataFrame, share: float = 0.8, seed: int = 0, evidence: int | None = None) -> DataFrame:
    """``weigh`` of every row of ``docs`` with selected: the sampled ``share`` of all rows."""
    ratios = log_ratios(gram_counts(target), gram_counts(docs))
    return top_share(weigh(docs, ratios, seed, evidence), "sampling_key", share)
