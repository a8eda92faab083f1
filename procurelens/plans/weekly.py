"""The weekly procurement pipeline: exports -> enriched facts -> KPIs.

Stages, each a DataFrame function with the week as a column, so one plan
handles any number of batches:

    po_lines ─> purchase_orders ─┐
    buyer_comments ─> comments ──┴> po_comments ─> po_final ─┬> kpi_deliveries
                                   pep_programs, owners ──┘  ├> kpi_late_parts
                                                             ├> kpi_comment_rate
    quality_notes ─> quality_notifications ─> qn_final ──────┴> kpi_rejections
                                                               ─> kpi_all (stacked)

``stages.run_weeks`` writes every stage table partitioned by ``batch_date``; the
functions named after the reports return DataFrames over every batch.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.rules import DEFAULT_RULES, CommentRule
from procurelens.operators import comments, enrich, kpis, quality, snapshots
from procurelens.sources.tables import Tables

PO_COMMENTS_COLUMNS = (
    "batch_date", "po", "pos", "ev", "date_doc", "comment_file", "comment_row",
    "comment", "comment_valid",
)
PO_FINAL_COLUMNS = (
    "batch_date", "po", "pos", "ev", "comment_file", "comment_row", "supplier_id",
    "supplier", "pep", "program", "area", "buyer", "date_stat", "delivered",
    "comment", "comment_valid",
)


def for_batches(df: DataFrame, batch_dates: Iterable[dt.date | str] | None) -> DataFrame:
    """Restrict a landed table to some batch dates (pushed down to the scan)."""
    if batch_dates is None:
        return df
    dates = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in batch_dates]
    return df.where(F.col("batch_date").isin(dates))


class WeeklyInputs:
    """The five landed procurement tables, optionally restricted to some batches."""

    def __init__(
        self,
        po_lines: DataFrame,
        buyer_comments: DataFrame,
        quality_notes: DataFrame,
        pep_programs: DataFrame,
        supplier_owners: DataFrame,
    ):
        self.po_lines = po_lines
        self.buyer_comments = buyer_comments
        self.quality_notes = quality_notes
        self.pep_programs = pep_programs
        self.supplier_owners = supplier_owners

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, batch_dates: Iterable[dt.date | str] | None = None
    ) -> "WeeklyInputs":
        t = Tables(spark, root)
        dates = list(batch_dates) if batch_dates is not None else None
        return cls(
            for_batches(t.po_lines, dates),
            for_batches(t.buyer_comments, dates),
            for_batches(t.quality_notes, dates),
            t.pep_programs,
            t.supplier_owners,
        )


def lines_with_flags(inputs: WeeklyInputs) -> DataFrame:
    """Snapshot lines with the delivered flag (all columns kept)."""
    return snapshots.with_delivered(snapshots.weekly_lines(inputs.po_lines))


def po_comments_frame(
    inputs: WeeklyInputs,
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
    with_reason: bool = False,
) -> DataFrame:
    """Lines x their comments, validated as of each batch date; carries every
    line column so later stages need not rejoin."""
    joined = enrich.attach_comments(
        lines_with_flags(inputs), snapshots.weekly_comments(inputs.buyer_comments)
    )
    return enrich.validate_comments(joined, rules=rules, expiry=expiry, with_reason=with_reason)


def po_final_frame(
    inputs: WeeklyInputs,
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
    default_program: str | None = None,
) -> DataFrame:
    """The enriched weekly fact table every procurement KPI reads."""
    return enriched_frame(po_comments_frame(inputs, rules, expiry), inputs, default_program)


def enriched_frame(validated: DataFrame, inputs: WeeklyInputs, default_program: str | None = None) -> DataFrame:
    """Validated lines with program, area and buyer."""
    with_program = enrich.attach_program(validated, inputs.pep_programs, default_program)
    return enrich.attach_owner(with_program, inputs.supplier_owners).select(*PO_FINAL_COLUMNS)


def kpi_rows_frame(
    inputs: WeeklyInputs,
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
    default_program: str | None = None,
) -> DataFrame:
    """What the KPIs need of ``po_final_frame``: one row per line and lookup
    entry, with the number of its comment copies instead of the comments."""
    counts = comments.count_by_line(inputs.buyer_comments, rules, expiry)
    lines = enrich.attach_comment_counts(lines_with_flags(inputs), counts)
    with_program = enrich.attach_program(lines, inputs.pep_programs, default_program)
    return enrich.attach_owner(with_program, inputs.supplier_owners)


def positions_frame(inputs: WeeklyInputs, default_program: str | None = None) -> DataFrame:
    """One enriched row per order position with a notification: its first delivery event.

    Equivalent to taking ``first_event_per_position`` of the enriched facts,
    computed with a single shuffle: the row of a position's smallest event and
    latest landing is one ranked window over the raw export rows (with a
    partial top-1 before the shuffle). Comment copies never change a line's
    program, area or buyer, and repeated lookup entries are reduced first to
    the entry the tie-break would pick (smallest area, then buyer; a null
    program before any other), so the result has one row per position."""
    order = [F.col("ev").asc_nulls_last()] + snapshots.latest_first()
    position = ["batch_date", "po", "pos"]
    notified = inputs.po_lines.join(inputs.quality_notes.select(position).distinct(), position, "left_semi")
    first = snapshots.first_by(notified, position, order).select("batch_date", "po", "pos", "ev", "supplier_id", "supplier", "pep")
    return with_first_entries(first, inputs, default_program)


def with_first_entries(positions: DataFrame, inputs: WeeklyInputs, default_program: str | None = None) -> DataFrame:
    """Program, area and buyer of each position: of repeated lookup entries, the one that the tie-break picks."""
    owners = inputs.supplier_owners.groupBy("supplier_id").agg(
        F.min(F.struct(
            F.coalesce("area", F.lit(enrich.DEFAULT_OWNER)).alias("area"),
            F.coalesce("buyer", F.lit(enrich.DEFAULT_OWNER)).alias("buyer"),
        )).alias("_owner")
    ).select("supplier_id", "_owner.area", "_owner.buyer")
    programs = inputs.pep_programs.groupBy("pep").agg(
        F.when(F.count_if(F.col("program").isNull()) > 0, F.lit(None).cast("string"))
        .otherwise(F.min("program")).alias("program")
    )
    return enrich.attach_owner(enrich.attach_program(positions, programs, default_program), owners)


def qn_final_frame(inputs: WeeklyInputs, default_program: str | None = None) -> DataFrame:
    """Notifications attributed to supplier, area, buyer and program."""
    return quality.attribute_notifications(
        snapshots.weekly_notifications(inputs.quality_notes), positions_frame(inputs, default_program)
    )


def kpi_all_frame(
    inputs: WeeklyInputs,
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
    closed: str = "both",
    default_program: str | None = None,
) -> DataFrame:
    """The stacked KPI table of every batch in ``inputs``."""
    return kpis.kpi_stacked(
        kpi_rows_frame(inputs, rules, expiry, default_program), qn_final_frame(inputs, default_program), closed
    )


# ---------------------------------------------------------------------------
# Reports over a data folder: (spark, root) -> DataFrame.


def purchase_orders_flagged(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's order lines with the delivered flag; delivered lines kept."""
    return snapshots.flagged_lines(Tables(spark, root).po_lines)


def po_comments_validated(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's lines joined with buyer comments and marked ``comment_valid``."""
    return po_comments_frame(WeeklyInputs.load(spark, root)).select(*PO_COMMENTS_COLUMNS)


def po_final_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Validated lines enriched with program, area and buyer."""
    return po_final_frame(WeeklyInputs.load(spark, root))


def quality_notifications_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's quality notifications, each landed row once."""
    return snapshots.weekly_notifications(Tables(spark, root).quality_notes)


def qn_final_attributed(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's notifications attributed through their position's first event."""
    return qn_final_frame(WeeklyInputs.load(spark, root))


def kpi_deliveries(spark: SparkSession, root: str, closed: str = "both") -> DataFrame:
    """Lines due in the closing week and how many are delivered, per week and
    key. ``closed="left"`` leaves out lines due exactly at the closing Monday
    00:00, which otherwise count in two consecutive weeks."""
    return kpis.kpi_deliveries(kpi_rows_frame(WeeklyInputs.load(spark, root)), closed)


def kpi_late_parts(spark: SparkSession, root: str) -> DataFrame:
    """Late undelivered lines per week and key."""
    return kpis.kpi_late_parts(kpi_rows_frame(WeeklyInputs.load(spark, root)))


def kpi_late_parts_all_programs(spark: SparkSession, root: str) -> DataFrame:
    """Late lines per week and key, lines without a program counted under ``Others``."""
    return kpis.kpi_late_parts(
        kpi_rows_frame(WeeklyInputs.load(spark, root), default_program=enrich.DEFAULT_PEP)
    )


def kpi_comment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a valid comment and all lines, per week and key."""
    return kpis.kpi_comment_rate(kpi_rows_frame(WeeklyInputs.load(spark, root)))


def comment_rate_fresh(spark: SparkSession, root: str) -> DataFrame:
    """Comment compliance when a comment counts as valid while still fresh."""
    return kpis.kpi_comment_rate(kpi_rows_frame(WeeklyInputs.load(spark, root), expiry="fresh"))


def kpi_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Attributed quality notifications per week and key."""
    return kpis.kpi_rejections(qn_final_frame(WeeklyInputs.load(spark, root)))


def kpi_all_stacked(
    spark: SparkSession,
    root: str,
    batch_date: dt.date | str | None = None,
    closed: str = "both",
    default_program: str | None = None,
) -> DataFrame:
    """One week's (default: every week's) four KPI tables stacked by key."""
    dates = None if batch_date is None else [batch_date]
    return kpi_all_frame(
        WeeklyInputs.load(spark, root, dates), closed=closed, default_program=default_program
    )


def kpi_wide(
    spark: SparkSession, root: str, closed: str = "both", default_program: str | None = None
) -> DataFrame:
    """Per week, one row per key with the six measures side by side."""
    return kpis.kpi_wide(
        kpi_all_frame(WeeklyInputs.load(spark, root), closed=closed, default_program=default_program)
    )


def kpi_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Weekly KPI totals at supplier, area and buyer level."""
    return kpis.kpi_by_level(kpis.kpi_wide(kpi_all_frame(WeeklyInputs.load(spark, root))))
