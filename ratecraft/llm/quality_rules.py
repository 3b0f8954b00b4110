"""Learn an ordered list of quality rules from labelled text statistics.

Sequential covering: grow a conjunction of thresholds that singles out bad
texts, prune it on held-back rows, set aside what it covers, and go on while
new rules hold up.  The list is short, readable and emitted as one chain of
Spark conditional expressions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text_stats import text_stats

#: What rules may test: SQL over the columns of ``text_stats``, each per word.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated": "n_repeat_words / greatest(n_words, 1)",
    "distinct": "n_distinct_words / greatest(n_words, 1)",
    "letters": "n_letters / greatest(word_chars, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "line_copies": "n_dup_lines / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Test:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Test, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), dtype=bool), *(t.holds(rows) for t in rule)])


def _grow(rows: pd.DataFrame, bad: np.ndarray, most_tests: int) -> Rule:
    """Add the test with the greatest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), dtype=bool)
    while len(rule) < most_tests and (inside & ~bad).any():
        base = np.log2((bad & inside).sum() / inside.sum())
        best, best_gain = None, 1e-9
        for measure in MEASURES:
            values = rows[measure].to_numpy()[inside]
            order = np.argsort(values, kind="stable")
            ranked, hits = values[order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
            for above in (False, True):
                caught = (hits[-1] - hits[cuts] if above else hits[cuts]).astype(float)
                total = len(ranked) - 1 - cuts if above else cuts + 1
                gain = caught * (np.log2(np.maximum(caught, 1e-9) / total) - base)
                if len(gain) and gain.max() > best_gain:
                    at = int(gain.argmax())
                    best_gain = gain[at]
                    best = Test(measure, above, float((ranked[cuts[at]] + ranked[cuts[at] + 1]) / 2))
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(rows)
    return rule


def surely_bad(hits: int, covered: int, z: float = 1.64) -> float:
    """The bad share of what a rule covers, less what chance may have added: the lower end of its Wilson interval."""
    if not covered:
        return 0.0
    share, spread = hits / covered, z * z / covered
    return (share + spread / 2 - z * sqrt((share * (1 - share) + spread / 4) / covered)) / (1 + spread)


def _judged(rule: Rule, rows: pd.DataFrame) -> tuple[float, float]:
    """(lower bound, share) of bad rows among those that the rule covers."""
    inside = _covered(rule, rows)
    hits = int((inside & rows.bad.to_numpy()).sum())
    return surely_bad(hits, int(inside.sum())), hits / max(int(inside.sum()), 1)


def learn_rules(rows: pd.DataFrame, precision: float = 0.9, most_rules: int = 12, most_tests: int = 4, least: float = 0.6) -> list[Rule]:
    """Rules that cover bad rows, in order.  ``rows`` has the ``MEASURES`` and a boolean ``bad``.

    Two thirds of the rows grow rules, the rest prune and judge them.  There, a
    rule's share of bad rows must reach ``precision``, and ``least`` even at the
    lower end of its confidence interval: five hits without a miss are enough,
    fewer are not.  Without such rules the list is empty, which is logged."""
    rows = rows.sort_values([*MEASURES, "bad"], kind="stable").reset_index(drop=True)
    held = np.arange(len(rows)) % 3 == 0
    grow, prune = rows[~held].reset_index(drop=True), rows[held].reset_index(drop=True)
    rules: list[Rule] = []
    while len(rules) < most_rules and grow.bad.any():
        rule = _grow(grow, grow.bad.to_numpy(), most_tests)
        rule = max((rule[:i] for i in range(len(rule), 0, -1)), key=lambda r: _judged(r, prune), default=())
        bound, share = _judged(rule, prune) if rule else (0.0, 0.0)
        if share < precision or bound < least:
            break
        rules.append(rule)
        grow, prune = (part[~_covered(rule, part)].reset_index(drop=True) for part in (grow, prune))
    if not rules:
        logging.getLogger(__name__).warning("no quality rule holds up on %d labelled rows, %d of them bad", len(rows), int(rows.bad.sum()))
    return rules


def decision(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that fits, else 0, over the columns of ``text_stats``."""
    result = None
    for number, rule in enumerate(rules, 1):
        condition = F.expr(" AND ".join(f"({MEASURES[t.measure]}) {'>' if t.above else '<='} {t.threshold!r}D" for t in rule))
        result = F.when(condition, F.lit(number)) if result is None else result.when(condition, F.lit(number))
    return F.lit(0) if result is None else result.otherwise(F.lit(0))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, **options) -> list[Rule]:
    """Learn rules from the texts of at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and quality (0 is bad); rows with a NULL are left out.
    The sample is the same in every run: the least hashes of doc_id."""
    usable = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IS NOT NULL")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows).dropDuplicates(["doc_id"])
    local = sample.toPandas()
    if local.empty:
        return learn_rules(pd.DataFrame(columns=[*MEASURES, "bad"]).astype({"bad": bool}), **options)
    chosen = docs.sparkSession.createDataFrame(local)  # its size is bounded by sample_rows
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    measured = text_stats(texts).selectExpr("doc_id", *(f"{sql} AS {name}" for name, sql in MEASURES.items())).toPandas()
    rows = measured.merge(local, on="doc_id")
    return learn_rules(rows.assign(bad=rows.quality == 0), **options)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``text_stats`` of every row with base_failed, rule and kept.

    base_failed: under 20 words, or over 30% of the words repeated; kept is
    then false, else true where no learned rule fits (rule is 0)."""
    base = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    judged = text_stats(docs).withColumn("base_failed", base).withColumn("rule", decision(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
