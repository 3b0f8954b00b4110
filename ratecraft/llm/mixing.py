"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has sent by its end,
divided by the source's target.  At virtual time 1 each source has sent
exactly its target and all together the whole budget, so the mix is what was
sent by then, sorted by finish time.  The document a source is sending at
that moment is cut there.

Running totals need no global or per-source sort: documents fall into buckets
of shuffled order, bucket totals are summed first, and only rows of one bucket
are ordered together, so a source with a third of all rows spreads over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.keys import WORD, join_back, text_key
from ratecraft.workspace import stored

#: Rows per bucket of shuffled order.
BUCKET_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """One row per source: source, rows, source_size, target.

    ``sizes`` has source and size.  Sources take the ``weights`` in turn by
    code point order, NULL last.  The budget is ``share`` times all sizes.  A
    target stops at ``repeats`` times its source's size and the excess goes to
    the others by weight: with sources sorted by how soon they fill up, the
    level at which the budget is spent follows from running sums."""
    totals = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    ranked = totals.withColumn("__rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("__rank") % len(weights) + 1).cast("int"))
    capped = ranked.select("source", "rows", "source_size", weight.cast("double").alias("__weight"),
                           (F.col("source_size") * repeats).cast("double").alias("__cap"))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("__cap") / F.col("__weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))) / (
        F.sum("__weight").over(everything) - F.coalesce(F.sum("__weight").over(earlier), F.lit(0.0)))
    # Sources before the first one that the level doesn't fill are full; that source's level holds for all after it.
    levels = capped.withColumn("__level", level)
    final = F.max(F.when(F.col("__level") * F.col("__weight") <= F.col("__cap"), F.col("__level"))).over(everything)
    target = F.least(F.col("__cap"), F.coalesce(final * F.col("__weight"), F.col("__cap")))
    return levels.select("source", "rows", "source_size", target.alias("target"))


def queue(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Each document's place in its source's queue.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    Returns doc_id, text_key, source, size (words; 0 for a NULL or empty text),
    source_size, target and before: the words its source sends ahead of it.
    Shuffled order depends only on ``seed``, doc_id and text, so reruns agree;
    copies of a row take the places of each other.  An empty table gives no rows."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", text_key().alias("text_key"), "source", size.alias("size")), "mix-sizes")
    planned = join_back(sizes, source_targets(sizes, **targets), ["source"])
    ticket = F.xxhash64("doc_id", "text_key", F.lit(seed))
    buckets = F.ceil(F.col("rows") / BUCKET_ROWS)
    placed = planned.withColumn("__ticket", ticket).withColumn("__bucket", F.pmod(F.xxhash64("__ticket"), buckets))
    sums = placed.groupBy("source", "__bucket").agg(F.sum("size").alias("__sum"))
    ahead = F.sum("__sum").over(Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select("source", "__bucket", F.coalesce(ahead, F.lit(0)).alias("__ahead"))
    inside = F.sum("size").over(Window.partitionBy("source", "__bucket").orderBy("__ticket", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, -1))
    return join_back(placed, starts, ["source", "__bucket"]).select(
        "doc_id", "text_key", "source", "size", "source_size", "target", (F.col("__ahead") + F.coalesce(inside, F.lit(0))).alias("before"))


def taken(places: DataFrame, repeats: int = 2) -> DataFrame:
    """``places`` of ``queue`` with sent, the uses that the mix takes (pass n, words, finish), and taken, their words together.

    In the order of finish times, the uses that end by virtual time 1 are taken
    whole.  The budget ends there: each source is then at one document, which
    keeps the words sent so far, so every source has sent exactly its target."""
    uses = []
    for n in range(repeats):
        end = F.col("before") + F.col("source_size") * n + F.col("size")
        over = F.greatest(end - F.round("target").cast("long"), F.lit(0).cast("long"))  # words after virtual time 1
        uses.append(F.struct(F.lit(n).alias("n"), (F.col("size") - over).alias("words"), (end / F.nullif("target", F.lit(0.0))).alias("finish")))
    return places.withColumn("sent", F.filter(F.array(*uses), lambda u: u["words"] > 0)).withColumn(
        "taken", F.aggregate("sent", F.lit(0).cast("long"), lambda words, u: words + u["words"]))


def mix(docs: DataFrame, repeats: int = 2, **options) -> DataFrame:
    """The mixed corpus: ``docs`` rows in order of virtual finish time.

    Adds pass_number (0 for a document's first use), finish_time and
    taken_words, in place of columns with these names.  A document used twice
    gives two rows.  Where the budget ends inside a document, its text keeps the
    words taken, joined by one space.  Documents without words carry nothing
    and are left out.  Each copy of a repeated row has a place of its own."""
    places = stored(taken(queue(docs, repeats=repeats, **options), repeats), "mix-queue")
    keys = ["doc_id", "__text_key"]
    served = places.select("doc_id", F.col("text_key").alias("__text_key"), "size", F.col("sent").alias("__sent"))
    keyed = docs.withColumn("__text_key", text_key())
    if not served.groupBy(*keys).count().where("count > 1").isEmpty():
        copy = F.row_number().over(Window.partitionBy(*keys).orderBy("__text_key"))
        served, keyed, keys = served.withColumn("__copy", copy), keyed.withColumn("__copy", copy), [*keys, "__copy"]
    own = [c for c in docs.columns if c not in ("pass_number", "finish_time", "taken_words")]
    uses = F.transform("__sent", lambda u: F.struct("size", u["n"].alias("n"), u["words"].alias("words"), u["finish"].alias("finish")))
    served = served.where(F.size("__sent") > 0).select(*keys, uses.alias("__uses"))
    rows = join_back(keyed, served, keys).select(*own, F.explode("__uses").alias("__use"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("__use.words").cast("int")), " ")
    text = F.when(F.col("__use.words") < F.col("__use.size"), cut).otherwise(F.col("text"))
    return rows.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in own), F.col("__use.n").alias("pass_number"),
                       F.col("__use.finish").alias("finish_time"), F.col("__use.words").alias("taken_words")).orderBy("finish_time", "doc_id")
