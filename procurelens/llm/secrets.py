"""Secret scan with a trigram index.

Every rule's pattern is turned into a Boolean query of trigrams: any of some
alternatives, each of which needs all of its trigrams. The index holds, for the
trigrams that the queries name, the documents that contain them. Intersecting
these postings gives the candidates of each rule, and only their whole texts are
matched with the pattern. Rules without mandatory trigrams match every text.

``re._parser`` is Python's own reader of patterns; patterns use the syntax that
Python and Java share.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.session import stored
from procurelens.sources.tables import Tables

MOST_ALTERNATIVES = 200
# A character class with at most so many members is read as alternatives.
SMALL_CLASS = 8
SPANS = "array<struct<start:int,rule:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; a match contains all trigrams of at least one.

    An alternative without trigrams means that the pattern demands none.
    """
    ends = {(grams | _trigrams(run)) for grams, run in _read(_parser.parse(pattern), {(frozenset(), "")})}
    return sorted((a for a in ends if not any(b < a for b in ends)), key=sorted)


def _trigrams(run: str) -> frozenset[str]:
    return frozenset(run[i : i + 3] for i in range(len(run) - 2))


def _read(nodes, found: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
    """Extend each alternative, its trigrams and the letters read last, by a part of a pattern."""
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            found = {(grams, run + chr(value).lower()) for grams, run in found}
        elif name == "SUBPATTERN":
            found = _read(value[3], found)
        elif name == "BRANCH":
            found = set().union(*[_read(branch, found) for branch in value[1]])
        elif name == "IN" and len(value) <= SMALL_CLASS and all(str(k) == "LITERAL" for k, _ in value):
            found = set().union(*[_read([member], found) for member in value])
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            found = found | _read(value[2], found)
        else:
            if name == "MAX_REPEAT" and value[0] > 0:
                found = _read(value[2], found)
            found = {(grams | _trigrams(run), "") for grams, run in found}
        if len(found) > MOST_ALTERNATIVES:
            found = {(frozenset.intersection(*[grams for grams, _ in found]), "")}
    return found


def _at_each_place(grams: list[str]) -> str:
    """A pattern that finds all given trigrams in one pass, also those that overlap. It looks at the first letter first."""
    firsts = {gram[0]: [re.escape(other[1:]) for other in grams if other[0] == gram[0]] for gram in grams}
    branches = [f"{re.escape(first)}(?:{'|'.join(rest)})" for first, rest in firsts.items()]
    return f"(?=[{''.join(map(re.escape, firsts))}])(?=({'|'.join(branches)}))"


def candidate_rules(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, candidates)``: positions of the indexed rules whose trigram query a document meets."""
    queries = {n: q for n, rule in enumerate(rules) if all(q := trigram_query(rule.pattern))}
    grams = sorted(set().union(*[a for q in queries.values() for a in q]))
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_at_each_place(grams)), F.lit(1))) if grams else F.array().cast("array<string>")
    # The outer form keeps Spark from searching every text a second time to drop those without trigrams.
    postings = documents.select("doc_id", held.alias("grams")).select(
        "doc_id", F.explode_outer("grams").alias("gram")).where("gram is not null")
    met = F.array_compact(F.array(*[
        F.when(_any(F.size(F.array_except(F.array(*map(F.lit, sorted(a))), "grams")) == 0 for a in query), F.lit(n))
        for n, query in queries.items()])).cast("array<int>")
    return postings.groupBy("doc_id").agg(F.collect_set("gram").alias("grams")).select(
        "doc_id", met.alias("candidates")).where(F.size("candidates") > 0)


def _any(conditions) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def _rule_spans(number: int, rule: Rule) -> Column:
    """Spans of a rule's matches in ``text``, in code points, from the lengths of matches and gaps."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        spans = F.when(F.length(piece["value"]) >= rule.min_length, F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda end: end["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(none)


def _scanned(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(document, text, spans)``: each row as a struct, its text without nulls and its secrets."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = stored(candidate_rules(texts, rules), "secret-candidates")
    indexed = {n for n, rule in enumerate(rules) if all(trigram_query(rule.pattern))}
    found = [
        F.when(F.array_contains("candidates", n), _rule_spans(n, rule)).otherwise(F.array().cast(SPANS))
        if n in indexed else _rule_spans(n, rule)
        for n, rule in enumerate(rules)]
    whole = documents.select(F.struct("*").alias("document"))
    return (
        whole.join(candidates, F.col("document.doc_id").eqNullSafe(F.col("doc_id")), "left")
        .select("document", "candidates", F.coalesce("document.text", F.lit("")).alias("text"))
        .select("document", "text", F.array_sort(F.concat(*found)).alias("spans")))


def _others(documents: DataFrame, *replaced: str) -> list[Column]:
    return [F.col(f"document.`{name}`") for name in documents.columns if name not in replaced]


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``spans``: start, rule (its position in ``rules``) and end of every secret, in order.

    Offsets count code points of the whole text, ends are exclusive. Matches of
    one rule do not overlap; those of different rules may. Null and empty texts
    have no spans. Every row is scanned by itself, also repeated ones and those
    without an id. All columns are kept, except that ``spans`` is replaced.
    """
    return _scanned(documents, rules).select(*_others(documents, "spans"), "spans")


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask.

    Texts without secrets stay as they are, null included.
    """
    def cut(so_far: Column, span: Column) -> Column:
        before = F.substring("text", so_far["at"] + 1, span["start"] - so_far["at"])
        fresh = span["start"] >= so_far["at"]
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(so_far["text"], before, F.lit(mask))).otherwise(so_far["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("spans", start, cut, lambda end: F.concat(end["text"], F.substring("text", end["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("document.text"))
    return _scanned(documents, rules).select(*_others(documents, "text"), text.alias("text")).select(documents.columns)


def _count(number: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["rule"] == number)).cast("long")


def _written(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, their digest, and all spans as text."""
    found = secret_spans(Tables(spark, root).documents.select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    counts = [_count(n).alias(f"n_{rule.kind}") for n, rule in enumerate(BASE_RULES)]
    return found.select(
        "doc_id", *counts, F.sha2(_written(base, RULES), 256).alias("base_sha256"), _written(F.col("spans"), RULES).alias("spans"))
