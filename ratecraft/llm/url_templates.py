"""Judge URLs by path templates learned per host.

The paths of each host form a tree.  Going down level by level, a segment
stays literal only where the labelled pages below it differ from those below
its siblings by more than chance; identifiers and branches that behave alike
merge into the wildcard ``*``.  A template is rejected when its share of
blocked labels, smoothed towards the share over all hosts, is high enough.

Pages are first counted per distinct path shape, so the tree is built from
counts and a host with a third of all pages costs no more than its shapes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.keys import join_back
from ratecraft.workspace import stored


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Text after the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[UrlRule], host: Column, path: Column, value: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits, else NULL.  Rules are a short list kept by hand."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(getattr(rule, value))).otherwise(chosen)
    return chosen


def _shape(path: Column) -> Column:
    """Path segments with identifiers (any segment with a digit) as ``*`` and the empty ones dropped."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def learn_templates(shapes: DataFrame, z: float = 3.0, smoothing: float = 5.0, reject_at: float = 0.7) -> DataFrame:
    """host, shape, template, purity and verdict for every distinct (host, shape).

    ``shapes`` has host, shape, pages, labelled and blocked.  At each level a
    segment stays when its blocked share lies more than ``z`` standard errors
    from that of all pages under the same parent; a segment without labels
    joins the wildcard.  ``smoothing`` is the weight, in pages, of the blocked
    share over all hosts.

    Levels are judged one after the other, but only below parents whose labels
    are mixed and many enough for some segment to stay.  Below all others every
    segment becomes a wildcard at once, so long paths cost nothing extra."""
    node = ["host", "template"]
    # One page of each verdict is added so that pure branches have a standard error too.
    share = (F.col("__bad") + 1) / (F.col("__n") + 2)
    # Nothing lies further from the share than a segment with all blocked labels, or with all others.
    settled = F.greatest(F.col("__bad") * (1 - share) / share, (F.col("__n") - F.col("__bad")) * share / (1 - share)) <= z * z
    left, done, level = shapes.withColumn("template", F.array().cast("array<string>")), [], 0
    while True:
        parents = left.groupBy(*node).agg(F.sum("labelled").alias("__n"), F.sum("blocked").alias("__bad"))
        parents = parents.select(*node, settled.alias("__settled"), share.alias("__share"))
        tree = stored(join_back(left, parents, node), "url-tree")
        ends = F.col("__settled") | (F.size("shape") <= level)
        rest = F.array_repeat(F.lit("*"), F.size("shape") - level)
        done.append(tree.where(ends).withColumn("template", F.concat("template", rest)).select(*shapes.columns, "template"))
        left = tree.where(~ends).withColumn("__segment", F.get("shape", F.lit(level)))
        if left.isEmpty():
            break
        branches = left.groupBy(*node, "__segment").agg(F.sum("labelled").alias("__n"), F.sum("blocked").alias("__bad"), F.first("__share").alias("__share"))
        apart = F.abs(F.col("__bad") - F.col("__n") * F.col("__share")) > z * F.sqrt(F.col("__n") * F.col("__share") * (1 - F.col("__share")))
        kept = branches.select(*node, "__segment", F.when(apart, F.col("__segment")).otherwise("*").alias("__next"))
        left = join_back(left, kept, [*node, "__segment"]).select(*shapes.columns, F.concat("template", F.array("__next")).alias("template"))
        level += 1
    tree = reduce(DataFrame.unionByName, done)
    overall = shapes.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("share")).first()[0]
    sums = tree.groupBy("host", "template").agg(F.sum("labelled").alias("__n"), F.sum("blocked").alias("__bad"))
    purity = (F.col("__bad") + smoothing * F.lit(0.5 if overall is None else overall)) / (F.col("__n") + smoothing)
    scored = sums.select("host", "template", purity.alias("purity"))
    return join_back(tree, scored, ["host", "template"]).select(
        "host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
        F.when(F.col("purity") >= reject_at, "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], **options) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity for every row of ``pages``.

    The pages that a rule fits are the labels; their verdict is the rule's.
    All others get their template's.  A NULL url, or one without ``://``, has an
    empty host and path and counts as a host of its own.  Repeated rows stay."""
    host, path = F.col("host"), F.col("path")
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = named.select("*", _shape(path).alias("shape"), matching_rule(rules, host, path, "name").alias("rule"),
                          matching_rule(rules, host, path, "verdict").alias("__ruled"))
    counts = stored(judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("__ruled").alias("labelled"), F.count_if(F.col("__ruled") == "block").alias("blocked")), "url-shapes")
    found = learn_templates(counts, **options).withColumnRenamed("verdict", "__learned")
    return join_back(judged, found, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("__ruled", "__learned").alias("verdict"), "template", "purity")
