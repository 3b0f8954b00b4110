"""The corpus operators applied to the tables of a corpus folder.

Each job takes a session and a folder with the Parquet tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings``, runs one operator over whole tables
and whole texts, and returns one row per input row: verdicts, counts, and
SHA-256 digests (lowercase hex) of texts and spans that are too long to list.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import (
    byte_pairs,
    chat,
    decontamination,
    hard_negatives,
    importance,
    languages,
    mixing,
    near_dedup,
    quality_rules,
    secrets,
    substring_dedup,
    url_templates,
    vector_codes,
)
from ratecraft.llm.keys import join_back
from ratecraft.llm.url_templates import UrlRule
from ratecraft.sources.tables import read_table
from ratecraft.workspace import scratch_path, stored

#: Hosts and sections with a verdict of their own; they also label the pages that URL templates learn from.
URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a sample that resembles good, non-toxic texts takes, with their weights."""
    docs = read_table(spark, folder, "documents")
    return importance.resample(docs, importance.target_documents(docs, read_table(spark, folder, "labels")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.fit(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five by a checksum of its id; a NULL id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = languages.fit(docs.where(~held_out()))
    named = languages.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and report what the formatted text gives back."""
    typed = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    formatted = chat.format_chats(typed).withColumn("__turns", chat.read_turns(F.col("formatted"))).withColumn(
        "__learned", chat.read_loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("__turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", F.size("__turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                            F.length("__learned").cast("long").alias("loss_chars"), F.sha2("__learned", 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_copies(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "n_factors")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by its URL alone."""
    return url_templates.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets.  Spans read kind:start:end, by start and then rank of the kind."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = scratch_path(spark, "secret-ledger")
    secrets.scan_new(docs.select(F.col("doc_id").alias("key"), F.col("text").alias("content")), ledger)
    found = secrets.findings(spark, ledger)
    rows = join_back(docs.select("doc_id", secrets.blob(F.col("text")).alias("blob")), found, ["blob"])
    base = ("assign", "access", "hex")
    spans = F.coalesce("spans", F.array().cast(f"array<{secrets.SPAN}>"))

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, base), F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"), listed(spans).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    places = mixing.taken(mixing.queue(read_table(spark, folder, "documents")))
    return places.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document is in, and which one stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document, and what they decode to.

    ``tokenizer`` is a tokenizer file, by default byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names."""
    vocabulary = byte_pairs.read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = byte_pairs.encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    counted = tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "token_ids")
    return byte_pairs.decode(counted, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def mined_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for one in a hundred of the rows (vec_id, embedding, label), searched among all."""
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors and those of their label together."""
    rows = read_table(spark, folder, "embeddings")
    books = vector_codes.fit(rows)
    coded = stored(vector_codes.encode(rows, books).where("code IS NOT NULL").select("vec_id", "label", "code", F.col("code_error").alias("error")), "vector-codes")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_back(coded, sums, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
