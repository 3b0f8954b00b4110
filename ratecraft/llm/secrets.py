"""Find secrets through an incremental ledger of content-addressed blobs.

The history of a corpus holds the same content under many paths and versions.
Each content is one blob, named by its SHA-256.  The ledger records which
(blob, rule version) pairs have been scanned and what was found, so a run
scans only unseen pairs, each once, and the findings are joined back to every
path that holds the blob.

All work is done by built-in SQL functions.  Text moves only for unseen blobs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.workspace import path_exists, run_id

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java regular expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The rest of a private key after its first line: all up to its last line, or, where that is missing, the lines that hold key data.
_KEY_BODY = (r"(?:(?>(?s:.*?)-----)END [A-Z ]{0,40}PRIVATE KEY-----"
             r"|(?:(?:\s|\\[nr])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+))++(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{1,15}+(?=\s*+$|[\r\n\\]))?|)")

#: Rules in order of rank.  The last two find key blocks and passwords in links.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----" + _KEY_BODY),
    Rule("link_login", r"://[^\x00-\x20/:@]++:[^\x00-\x20/@]++@"),
)


def rule_version(rules: Sequence[Rule] = RULES) -> str:
    """A name for a set of rules that changes with any of them."""
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """The results of joining each whole number of an array, from 0 on, to all before it.

    A growing array is copied at each step, so long ones are cut into about as
    many parts as a part has numbers, and no long array ever grows."""

    def grown(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, start, lambda done, x: F.struct(
            join(done["last"], x).alias("last"), F.concat(done["all"], F.array(join(done["last"], x))).alias("all")), lambda done: done["all"])

    def in_parts(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        parts = F.transform(F.sequence(F.lit(1), F.size(v), size), lambda at: grown(F.slice(v, at, size)))
        return _bound(parts, lambda own: _bound(grown(F.transform(own, lambda part: F.element_at(part, -1))), lambda before: F.flatten(
            F.transform(own, lambda part, i: F.when(i == 0, part).otherwise(
                _bound(F.get(before, i - 1), lambda ahead: F.transform(part, lambda x: join(ahead, x))))))))

    return _bound(values, lambda v: F.when(F.size(v) <= 16, grown(v)).otherwise(in_parts(v)))


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as spans in code points.

    The text around the matches, split off by the same pattern, gives the
    positions: each match ends after all gaps and matches up to it."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    gaps = F.split(text, rule.pattern, -1)

    def placed(matches: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m))
        sized = F.zip_with(matches, judged, lambda m, j: F.struct(F.length(m).alias("size"), F.length(j).alias("judged")))
        spans = F.zip_with(running(steps, lambda a, b: a + b), sized, lambda end, m: F.struct(
            (end - m["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"), m["judged"].alias("judged")))
        return F.transform(F.filter(spans, lambda m: m["judged"] >= rule.least), lambda m: F.struct(*(m[c].alias(c) for c in ("start", "rank", "kind", "end"))))

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), _bound(found, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """All secrets of a text, by start and then rank of the rule; none for a NULL text."""
    return F.sort_array(F.concat(*(_spans(F.coalesce(text, F.lit("")), i, r) for i, r in enumerate(rules))))


def blob(content: Column) -> Column:
    """The content's address: its SHA-256; NULL content is the empty blob."""
    return F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows: blob, rule_version, spans.  A missing ledger is empty."""
    schema = f"blob binary, rule_version string, spans array<{SPAN}>"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def scan_new(versions: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan the blobs of ``versions`` (columns key and content) that the ledger lacks for these rules.

    ``key`` is any value that names a row.  For each unseen blob the row with
    the least key stands for all, so each content is scanned once however many
    rows hold it.  Each run adds a folder of its own to the ledger."""
    spark, version = versions.sparkSession, rule_version(rules)
    named = versions.select("key", "content", blob(F.col("content")).alias("blob"))
    known = read_ledger(spark, path).where(F.col("rule_version") == version).select("blob")
    chosen = (named.groupBy("blob").agg(F.min("key").alias("chosen")).join(known, "blob", "left_anti")
              .withColumnRenamed("blob", "chosen_blob").hint("shuffle_hash"))
    fresh = named.join(chosen, (F.col("blob") == F.col("chosen_blob")) & F.col("key").eqNullSafe(F.col("chosen")), "left_semi")
    found = fresh.select("blob", F.lit(version).alias("rule_version"), find_spans(F.col("content"), rules).alias("spans"))
    found.write.parquet(f"{path.rstrip('/')}/run-{run_id()}")


def findings(spark: SparkSession, path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """blob and spans of the blobs that hold secrets under these rules."""
    mine = read_ledger(spark, path).where((F.col("rule_version") == rule_version(rules)) & (F.size("spans") > 0))
    return mine.groupBy("blob").agg(F.first("spans").alias("spans"))


#: Characters of a piece of text; positions inside a long text are counted from the start of their piece.
PIECE = 4096


def mask(text: Column, spans: Column, placeholder: str = "[secret]") -> Column:
    """The text with every stretch covered by spans replaced by one placeholder.

    ``spans`` are in order of their starts, as ``find_spans`` gives them."""

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
        inside = F.substring(F.get(pieces, first), start % PIECE + 1, end - start)
        across = F.concat(F.substring(F.get(pieces, first), start % PIECE + 1, F.lit(PIECE)), F.array_join(F.slice(pieces, first + 2, last - first - 1), ""),
                          F.coalesce(F.substring(F.get(pieces, last), F.lit(1), end % PIECE), F.lit("")))
        return F.coalesce(F.when(first == last, inside).otherwise(across), F.lit(""))

    def masked(ends: Column) -> Column:
        # Up to a span's start, the text is kept from the furthest end of the spans before it.
        before = F.concat(F.array(F.lit(0)), ends)
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.greatest(F.length(text), F.element_at(ends, -1))))
        kept = F.filter(F.zip_with(before, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end"))), lambda k: k["start"] <= k["end"])
        pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
        return _bound(pieces, lambda p: F.array_join(F.transform(kept, lambda k: between(p, k["start"], k["end"])), placeholder))

    return F.when(F.size(spans) > 0, _bound(running(F.transform(spans, lambda s: s["end"]), F.greatest), masked)).otherwise(text)
