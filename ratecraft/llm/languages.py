"""Identify languages by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its byte n-grams (one to three
bytes, hashed into a fixed number of buckets).  Each language's sample is
clustered into a few centroids, so that prose, lists and other styles each
have their own.  A text gets the language of the centroid with the greatest
cosine, and is rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ratecraft.llm.words import alphanumeric, slices, text_buffer
from ratecraft.shipping import ship_package
from ratecraft.workspace import stored

DIMENSIONS = 1 << 12
GROUP = 256
#: Groups of input partitions in which the texts to learn from are ranked first.
RANKINGS = 16
_BLANK = alphanumeric()
_BLANK[0x30:0x3A] = True


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  #: language of each centroid
    centroids: np.ndarray  #: one normalised row per centroid
    idf: np.ndarray
    floors: np.ndarray  #: least cosine at which each centroid accepts a text

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(nearest centroid, cosine, accepted) of every row of n-gram counts."""
        cosine = normalised(counts, self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(cosine)), best], 0, 1)
        return best, score, score >= self.floors[best]


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of the byte n-grams of every text, in lower case.

    Whatever isn't a letter, in ASCII, separates words; each separation is one blank."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    n = len(offsets) - 1
    blank = _BLANK[data]
    again = np.zeros(len(data), dtype=bool)
    again[1:] = blank[1:] & blank[:-1]
    kept = np.flatnonzero(~again)
    codes = np.where(blank, 0x20, data)[kept].astype(np.uint32)
    doc = np.repeat(np.arange(n, dtype=np.int64), np.diff(np.searchsorted(kept, offsets)))
    counts = np.zeros(n * DIMENSIONS, dtype=np.float32)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for size in (1, 2, 3):
        gram = gram[: len(codes) - size + 1] * np.uint32(256) + codes[size - 1:]
        if not len(gram):
            break
        inside = doc[: len(gram)] == doc[size - 1:]
        bucket = ((gram + np.uint32(size << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount((doc[: len(gram)] * DIMENSIONS + bucket)[inside], minlength=len(counts))
    return counts.reshape(n, DIMENSIONS)


def normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: normalised centroids, started from vectors far from each other."""
    centroids = vectors.mean(axis=0, keepdims=True)
    for _ in range(min(k, len(vectors)) - 1):
        far = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[far]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.vstack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit(docs: DataFrame, per_language: int = 400, clusters: int = 3) -> LanguageModel:
    """Learn from at most ``per_language`` whole texts of each value of ``lang``.

    ``docs`` has doc_id, text and lang; rows with a NULL are left out.  The
    sample is the same in every run: the least hashes of doc_id.  Counting and
    clustering run per language on executors; only centroids and one vector of
    document counts per language come to the driver."""
    ship_package()
    usable = docs.select("doc_id", "text", "lang", F.xxhash64("doc_id").alias("ticket")).where("lang IS NOT NULL")

    def least(rows: DataFrame, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("ticket"))
        return rows.withColumn("place", place).where(F.col("place") <= per_language)

    # Input partitions are ranked in groups first, so a language's last ranking stays small however many there are.
    dealt = usable.select("lang", "ticket", (F.spark_partition_id() % RANKINGS).alias("ranking"))
    last = least(least(dealt, "lang", "ranking"), "lang")
    limits = stored(last.groupBy("lang").agg(F.max("ticket").alias("last")).withColumnRenamed("lang", "language"), "language-limits")
    chosen = usable.join(limits, (F.col("lang") == F.col("language")) & (F.col("ticket") <= F.col("last"))).where("text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, rows=GROUP):
            rows = ngram_counts(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "counts"])

    sample = stored(chosen.select("lang", "text").mapInArrow(count, "lang string, counts binary"), "language-sample")

    def matrix(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.float32).reshape(-1, DIMENSIONS)

    def documents_with(table: pa.Table) -> pa.Table:
        rows = matrix(table)
        return pa.table({"texts": [len(rows)], "with_gram": pa.array([(rows > 0).sum(axis=0).astype(np.float64).tobytes()], pa.binary())})

    seen = sample.groupBy("lang").applyInArrow(documents_with, "texts long, with_gram binary").collect()
    if not seen:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(0))
    texts = sum(r.texts for r in seen)
    idf = np.log((1 + texts) / (1 + sum(np.frombuffer(r.with_gram) for r in seen))).astype(np.float32) + 0.1

    def centroids_of(table: pa.Table) -> pa.Table:
        vectors = normalised(matrix(table), idf)
        found = cluster(vectors, clusters)
        cosine = vectors @ found.T
        nearest = cosine.argmax(axis=1)
        # Half of what nearly all of the cluster's own texts reach: short texts lie far out too.
        floors = [float(np.quantile(cosine[nearest == i, i], 0.01)) / 2 if (nearest == i).any() else 0.0 for i in range(len(found))]
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(found), pa.string()), "floor": floors,
                         "centroid": pa.array([c.astype(np.float64).tobytes() for c in found], pa.binary())})

    rows = sample.groupBy("lang").applyInArrow(centroids_of, "lang string, floor double, centroid binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.centroid)))
    return LanguageModel([r.lang for r in rows], np.vstack([np.frombuffer(r.centroid) for r in rows]), idf, np.array([r.floor for r in rows]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, lang_score (cosine, 0 to 1) and lang_accepted.

    Whole texts are judged by their bytes alone.  A text that is NULL or holds
    no letter gets ``und``, score 0 and is not accepted; so does every text when
    the model knows no language.  Existing columns of these names are replaced."""
    ship_package()
    added = ("lang_pred", "lang_score", "lang_accepted")
    docs = docs.drop(*added)
    marked = docs.withColumn("__letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], dtype=object)
        for piece in slices(batches, rows=GROUP):
            usable = piece.column("__letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score, accepted = np.full(len(usable), -1), np.zeros(len(usable)), np.zeros(len(usable), dtype=bool)
            if model.languages:
                best, score, accepted = model.predict(ngram_counts(piece.column("text")))
            columns = [*piece.columns[:-1], pa.array(names[np.where(usable, best, -1)], pa.string()),
                       pa.array(np.where(usable, score, 0.0)), pa.array(accepted & usable)]
            yield pa.RecordBatch.from_arrays(columns, [*piece.schema.names[:-1], *added])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()),
                         StructField("lang_accepted", BooleanType())])
    return marked.mapInArrow(predict, schema)

