"""Enrichment joins of the weekly order lines: comments, program and owner."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.flags import in_grace_period
from procurelens.functions.rules import DEFAULT_RULES, CommentRule
from procurelens.operators import comments
from procurelens.operators.snapshots import SNAPSHOT_KEY

DEFAULT_PEP = "Others"
DEFAULT_OWNER = "external"


def attach_comments(lines: DataFrame, comments: DataFrame) -> DataFrame:
    """Left join of the batch's lines to its comments on ``(batch_date, po, pos, ev)``.

    Each matching comment gives one row (two buyers' notes on one line give two
    rows); a line without any gives one row with null comment. Comments with a
    null key or naming no line of the batch do not appear.

    Lines are unique per key, but one key may carry very many comments. The
    join is therefore planned as an inner join (whose skewed partitions
    adaptive execution can split) plus the lines with no comment key (an
    anti-join against the distinct comment keys, which collapse map-side),
    plus the lines with a null key part. Both joins reuse the lines'
    partitioning by the key from the snapshot window.
    """
    c = comments.select(
        *SNAPSHOT_KEY,
        F.col("source_file").alias("comment_file"),
        F.col("source_row").alias("comment_row"),
        "comment",
    )
    keys = list(SNAPSHOT_KEY)
    # Lines with a null key part can match no comment. Filtering both join
    # branches the same way keeps their inputs identical, so Spark shuffles
    # the lines once and reuses the exchange.
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    keyed = lines.where(known)
    no_comment = [
        F.lit(None).cast("string").alias("comment_file"),
        F.lit(None).cast("bigint").alias("comment_row"),
        F.lit(None).cast("string").alias("comment"),
    ]
    matched = keyed.join(c, on=keys, how="inner")
    commented = comments.select(*SNAPSHOT_KEY).distinct()
    alone = keyed.join(commented, on=keys, how="left_anti").select(*lines.columns, *no_comment)
    unkeyed = lines.where(~known).select(*lines.columns, *no_comment)
    return matched.select(*alone.columns).unionByName(alone).unionByName(unkeyed)


def validate_comments(
    df: DataFrame,
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
    as_of: str = "batch_date",
    with_reason: bool = False,
) -> DataFrame:
    """Add ``comment_valid`` (and optionally ``rule`` and ``reason``) for each row
    as of its batch date. See ``comments.validate`` for the order of the checks."""
    return comments.validate(
        df, "comment", "date_doc", as_of, rules=rules, expiry=expiry, with_reason=with_reason
    )


def attach_comment_counts(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``copies``, the rows that a line has once its comments are joined, and
    ``valid_copies``, how many of them are valid, without joining any comment."""
    found = lines.join(counts, list(SNAPSHOT_KEY), "left")
    copies = F.greatest(F.coalesce("comments", F.lit(0)), F.lit(1))
    valid = F.when(in_grace_period("date_doc", "batch_date"), copies).otherwise(F.coalesce("in_time", F.lit(0)))
    return found.withColumns({"copies": copies, "valid_copies": valid}).drop("comments", "in_time")


def attach_program(
    lines: DataFrame, programs: DataFrame, default_program: str | None = None
) -> DataFrame:
    """Left lookup of ``program`` by exact ``pep`` text (case and spaces matter).

    A pep listed twice gives one row per distinct program (an entry repeated
    exactly counts once); no match gives a null program. Afterwards a null ``pep`` reads ``Others``; ``program`` stays null
    unless ``default_program`` is given.
    """
    lookup = programs.select("pep", "program").distinct()
    out = lines.join(lookup, on="pep", how="left").withColumn(
        "pep", F.coalesce(F.col("pep"), F.lit(DEFAULT_PEP))
    )
    if default_program is not None:
        out = out.withColumn("program", F.coalesce(F.col("program"), F.lit(default_program)))
    return out


def _owner(column: str) -> Column:
    return F.coalesce(column, F.lit(DEFAULT_OWNER)).alias(column)


def attach_owner(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Left lookup of ``area`` and ``buyer`` by ``supplier_id``; missing or null
    values read ``external``. A supplier with several owners gives one row for
    each that still differs then."""
    lookup = owners.select("supplier_id", _owner("area"), _owner("buyer")).distinct()
    return lines.join(lookup, on="supplier_id", how="left").withColumns(
        {name: _owner(name) for name in ("area", "buyer")})


def attach_program_raw(lines: DataFrame, programs: DataFrame) -> DataFrame:
    """Left lookup of ``program`` by exact ``pep`` (one row per distinct
    program) without any defaulting."""
    lookup = programs.select("pep", "program").distinct()
    return lines.join(lookup, on="pep", how="left")


def attach_buyer_raw(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Left lookup of ``buyer`` by ``supplier_id`` (one row per distinct
    buyer); missing or null reads ``external``."""
    lookup = owners.select("supplier_id", _owner("buyer")).distinct()
    return lines.join(lookup, on="supplier_id", how="left").withColumn("buyer", _owner("buyer"))
