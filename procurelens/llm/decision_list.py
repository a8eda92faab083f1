"""Quality rules learned from labelled documents as an ordered decision list.

Statistics of every text are computed with Spark functions. Sequential covering
then learns rules on a bounded sample of labelled rows: a rule grows, one threshold at a time,
on two thirds of them, is pruned on the last third, and the rejected documents
that it covers are set aside before the next rule is learned. The rules become
one conditional Spark expression in the order in which they were learned.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.session import stored
from procurelens.sources.tables import Tables

SPACE = r"\x20\x09-\x0D"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
# Labelled rows that the rules are learned from, at most; chosen by a hash of their ids.
TRAINING_ROWS = 50_000
MOST_RULES, MOST_CONDITIONS, THRESHOLDS = 12, 4, 40
# A rule stays if this share of the rows that it covers, in both parts of the sample, is labelled as bad.
MIN_PRECISION = 0.97
MIN_COVERED = 8

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Low bits of a sort key that hold a word's position; the others come from a hash.
POSITION_BITS = 28

FEATURES = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_word": "n_capitals / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
    "repeated_lines": "double(n_dup_lines)",
    "words": "double(n_words)",
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or, if not ``above``, ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def covers(self, values: np.ndarray) -> np.ndarray:
        value = values[:, list(FEATURES).index(self.feature)]
        return value >= self.threshold if self.above else value < self.threshold


def _removed(pattern: str) -> Column:
    """Number of characters of ``text`` that ``pattern`` matches."""
    return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and counts over each whole text; null counts as empty. One row for each row.

    ``n_repeat_words`` are the words inside windows of three words that occur at
    least twice in the text. Windows are compared by a 64-bit hash.
    """
    trimmed = F.btrim("text", F.lit(SPACE_CHARACTERS))
    words = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+")))

    def window(i: Column) -> Column:
        return F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))

    last = F.size("words") - 3
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = words.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        _removed(r"[#*$%&|<>]").alias("n_symbols"),
        _removed(r"[!?;:~^=+_]").alias("n_marks"),
        _removed(r"\p{Lu}").alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        lines.alias("lines"),
        F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(
            F.array().cast("array<long>")).alias("windows"))

    position = (1 << POSITION_BITS) - 1
    key = F.transform("windows", lambda h, i: h.bitwiseAND(F.lit(~position)).bitwiseOR(i.cast("long")))
    keyed = counted.withColumn("keys", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(key)))

    def hash_of(k: Column) -> Column:
        return F.get("windows", F.get("keys", k).bitwiseAND(F.lit(position)).cast("int"))

    def repeated(_: Column, k: Column) -> Column:
        # A neighbour with the same high bits may be another window; the one after it is then looked at too.
        same = [hash_of(k).eqNullSafe(hash_of(k + step)) & (k + step >= 0) for step in (-2, -1, 1, 2)]
        return reduce(lambda a, b: a | b, same)

    def covered(key: Column) -> Column:
        at = key.bitwiseAND(F.lit(position))
        return F.array(at, at + 1, at + 2)

    repeats = F.size(F.array_distinct(F.flatten(F.transform(F.filter("keys", repeated), covered))))
    counts = ("n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_distinct_words")
    return keyed.select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in counts],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("keys").isNull(), F.lit(0)).otherwise(repeats).cast("long").alias("n_repeat_words"))


def with_features(statistics: DataFrame) -> DataFrame:
    """Statistics with the features that rules may use; all 0 for a text without words."""
    return statistics.withColumns({
        name: F.when(F.col("n_words") > 0, F.expr(value)).otherwise(F.lit(0.0)) for name, value in FEATURES.items()})


def _grow(values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Add the threshold with the best information gain until no good row is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < MOST_CONDITIONS and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best = (0.0, None)
        for column, feature in enumerate(FEATURES):
            cuts = np.unique(np.quantile(values[inside & bad, column], np.linspace(0, 1, THRESHOLDS)))
            for condition in (Condition(feature, above, float(cut)) for cut in cuts for above in (True, False)):
                covered = inside & condition.covers(values)
                q, m = (covered & bad).sum(), (covered & ~bad).sum()
                gain = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0.0
                if gain > best[0]:
                    best = (gain, condition)
        if best[1] is None:
            break
        rule.append(_centred(best[1], values[inside & ~bad]))
        inside &= rule[-1].covers(values)
    return rule


def _centred(condition: Condition, good: np.ndarray) -> Condition:
    """The same condition with its threshold half-way to the nearest good row, for rows not yet seen."""
    value, cut = good[:, list(FEATURES).index(condition.feature)], condition.threshold
    beyond = value[value < cut] if condition.above else value[value >= cut]
    if not len(beyond):
        return condition
    return replace(condition, threshold=float(cut + (beyond.max() if condition.above else beyond.min())) / 2)


def _covers(rule: list[Condition], values: np.ndarray) -> np.ndarray:
    return reduce(lambda a, b: a & b, [c.covers(values) for c in rule], np.ones(len(values), dtype=bool))


def _prune(rule: list[Condition], values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """The beginning of a rule that separates bad from good rows best on rows it has not seen."""
    def worth(length: int) -> float:
        covered = _covers(rule[:length], values)
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def learn_rules(labelled: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> list[list[Condition]]:
    """An ordered list of rules for rows labelled 0, learned from at most ``max_rows`` rows with a label."""
    columns = ["doc_id", label, *FEATURES]
    rows = labelled.where(F.col(label).isNotNull()).select(*columns).orderBy(F.xxhash64("doc_id"), *columns).limit(max_rows).collect()
    values = np.array([row[2:] for row in rows], dtype=float).reshape(-1, len(FEATURES))
    bad = np.array([row[1] == 0 for row in rows], dtype=bool)
    pruning = np.arange(len(rows)) % 3 == 2
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES and bad[~pruning].any():
        rule = _prune(_grow(values[~pruning], bad[~pruning]), values[pruning], bad[pruning])
        covered = _covers(rule, values)
        if not rule or (covered & bad).sum() < max(MIN_COVERED, MIN_PRECISION * covered.sum()):
            break
        rules.append(rule)
        values, bad, pruning = values[~covered], bad[~covered], pruning[~covered]
    return rules


def failed_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that a row with features meets, or null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(reduce(lambda a, b: a & b, [c.column() for c in rule]), F.lit(number)).otherwise(verdict)
    return verdict


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated windows. ``failed_rule`` is the first learned rule
    that rejects the text. ``kept`` is true if neither applies. ``labels(doc_id,
    quality)`` marks bad documents with 0; null labels teach nothing, and
    without labels no rule is learned. Null and empty texts fail. Every row gets a
    result, also repeated ones and those without an id.
    """
    statistics = with_features(stored(text_statistics(documents), "text-statistics"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = statistics.withColumn("base_failed", failed)
    rules = learn_rules(judged.where("not base_failed").join(labels.select("doc_id", "quality"), "doc_id"))
    return judged.withColumn("failed_rule", failed_rule(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    tables = Tables(spark, root)
    return judge_quality(tables.documents, tables.labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")
