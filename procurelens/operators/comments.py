"""Comment classification and validation as DataFrame steps.

A comment's date is looked for once; the text after it is compared with the
keyword of each rule.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.dates import parse_day_first
from procurelens.functions.flags import in_grace_period
from procurelens.functions.rules import DEFAULT_RULES, EXPIRY_MODES, CommentRule
from procurelens.operators.snapshots import COMMENT_FILE_MARK, SNAPSHOT_KEY, landed_once

DATE_IN_BRACKETS = r"\([0-9]{2}/[0-9]{2}/[0-9]{4}\)"
CLASSIFIED = ("rule", "validity_days", "comment_date", "expires")


def classify(
    df: DataFrame,
    comment: str = "comment",
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    prefix: str = "",
) -> DataFrame:
    """Add ``rule``, ``validity_days``, ``comment_date`` and ``expires`` (each
    name with ``prefix``): the first rule the comment matches, its validity,
    the captured date when it is a real date, and that date plus the validity.
    Unmatched or null comments get nulls."""
    idx = F.col("_rule_idx")
    text = F.col(comment)
    rest = F.when(text.rlike(rf"\A{DATE_IN_BRACKETS} "), F.substr(text, F.lit(len("(dd/mm/yyyy) ") + 1)))
    fits = [F.coalesce(text.rlike(_whole(rule)) if rule.pattern else rest.rlike(_head(rule)) if rule.second_date
                       else rest.startswith(rule.keyword), F.lit(False)) for rule in rules]
    # Not a chain of conditions: the position is never null, so Spark evaluates it once for all derived columns.
    position = F.array_position(F.array(*fits), True).cast("int") if fits else F.lit(0)
    date = F.when(idx > 0, F.substring(text, 2, len("dd/mm/yyyy")))
    for number, rule in enumerate(rules, 1):
        if rule.pattern:
            date = F.when(idx == number, F.regexp_extract(text, _whole(rule), 1)).otherwise(date)
    out = (
        df.withColumn("_rule_idx", position)
        .withColumn(prefix + "rule", F.get(F.array(*[F.lit(r.name) for r in rules]), idx - 1).cast("string"))
        .withColumn(prefix + "validity_days", F.get(F.array(*[F.lit(r.validity) for r in rules]), idx - 1).cast("int"))
        .withColumn(prefix + "comment_date", parse_day_first(date))
        .withColumn(prefix + "expires", F.date_add(F.col(prefix + "comment_date"), F.col(prefix + "validity_days")))
    )
    return out.drop("_rule_idx")


def _whole(rule: CommentRule) -> str:
    return rf"\A(?:{rule.pattern})"


def _head(rule: CommentRule) -> str:
    return rf"\A\Q{rule.keyword}\E {DATE_IN_BRACKETS}"


def validate(
    df: DataFrame,
    comment: str = "comment",
    date_doc: str = "date_doc",
    as_of: str = "batch_date",
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
    grace_days: int = 30,
    with_reason: bool = False,
) -> DataFrame:
    """Add ``comment_valid`` (and with ``with_reason`` also ``rule`` and
    ``reason``) for each row as of its batch date.

    Reasons in order: ``grace`` (order created within ``grace_days``),
    ``no_comment``, ``no_rule``, ``bad_date`` (impossible comment date), then
    ``elapsed`` when ``comment_date + validity <= as_of`` else ``fresh``.
    ``expiry="elapsed"`` counts a comment valid once its validity has elapsed,
    which is what the weekly KPI computes; ``expiry="fresh"`` counts it valid
    while ``as_of <= comment_date + validity``, as the comment guideline reads.
    """
    if expiry not in EXPIRY_MODES:
        raise ValueError(f"expiry must be one of {EXPIRY_MODES}, got {expiry!r}")
    columns = list(df.columns)
    c = classify(df, comment, rules, prefix="_c_")
    b = F.col(as_of)
    grace = in_grace_period(date_doc, as_of, grace_days)
    has_rule = F.col(comment).isNotNull() & F.col("_c_rule").isNotNull()
    if expiry == "elapsed":
        in_time = F.coalesce(F.col("_c_expires") <= b, F.lit(False))
    else:
        in_time = F.coalesce(b <= F.col("_c_expires"), F.lit(False))
    out = c.withColumn("_grace", grace).withColumn(
        "comment_valid", F.col("_grace") | (has_rule & in_time)
    )
    selected = [F.col(x) for x in columns] + [F.col("comment_valid")]
    if with_reason:
        reason = (
            F.when(F.col("_grace"), F.lit("grace"))
            .when(F.col(comment).isNull(), F.lit("no_comment"))
            .when(F.col("_c_rule").isNull(), F.lit("no_rule"))
            .when(F.col("_c_comment_date").isNull(), F.lit("bad_date"))
            .when(F.col("_c_expires") <= b, F.lit("elapsed"))
            .otherwise(F.lit("fresh"))
        )
        selected += [F.col("_c_rule").alias("rule"), reason.alias("reason")]
    return out.select(*selected)


def count_by_line(
    buyer_comments: DataFrame, rules: Sequence[CommentRule] = DEFAULT_RULES, expiry: str = "elapsed", by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Per order line of a batch, or per other columns ``by``: ``comments`` and how many of them are ``in_time``.

    Comments are judged where they are read, so their text is never shuffled.
    """
    if expiry not in EXPIRY_MODES:
        raise ValueError(f"expiry must be one of {EXPIRY_MODES}, got {expiry!r}")
    dated = classify(buyer_comments.where(F.col("source_file").contains(COMMENT_FILE_MARK)), "comment", rules)
    in_time = F.col("expires") <= F.col("batch_date") if expiry == "elapsed" else F.col("batch_date") <= F.col("expires")
    judged = dated.select(
        *by, "source_file", "source_row", "loaded_at", F.coalesce(in_time, F.lit(False)).alias("in_time"))
    return landed_once(judged).groupBy(*by).agg(
        F.count("*").alias("comments"), F.count_if("in_time").alias("in_time"))
