"""Quality notifications: attribution to order positions and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.snapshots import first_by

QN_FINAL_COLUMNS = (
    "batch_date", "qn_no", "po", "pos", "qty", "ev", "supplier_id", "supplier",
    "area", "buyer", "program",
)


def first_event_per_position(enriched_lines: DataFrame) -> DataFrame:
    """One row per ``(batch_date, po, pos)``: its smallest delivery event; among
    several rows of that event (comment copies, repeated lookup entries) the
    smallest area, then buyer, then program, nulls first. Attributing through
    one row keeps a notification from being counted several times."""
    order = [
        F.col("ev").asc_nulls_last(),
        F.col("area").asc_nulls_first(),
        F.col("buyer").asc_nulls_first(),
        F.col("program").asc_nulls_first(),
    ]
    return first_by(enriched_lines, ["batch_date", "po", "pos"], order)


def attribute_notifications(notifications: DataFrame, positions: DataFrame) -> DataFrame:
    """Inner join of the batch's notifications to its positions on
    ``(batch_date, po, pos)``: a null or unknown position drops the
    notification (see ``unmatched_notifications`` for the quarantine)."""
    p = positions.select(
        "batch_date", "po", "pos", "ev", "supplier_id", "supplier", "area", "buyer", "program"
    )
    return notifications.join(p, on=["batch_date", "po", "pos"], how="inner").select(
        *QN_FINAL_COLUMNS
    )


def unmatched_notifications(notifications: DataFrame, lines: DataFrame) -> DataFrame:
    """Notifications that cannot be attributed, with ``reason``: ``null_pos``
    when the position is null, else ``no_position`` when the batch's export has
    no such ``(po, pos)``."""
    positions = lines.select("batch_date", "po", "pos").distinct()
    unattributed = notifications.join(positions, on=["batch_date", "po", "pos"], how="left_anti")
    return unattributed.select(
        "batch_date", "qn_no", "po", "pos", "qty",
        F.when(F.col("pos").isNull(), F.lit("null_pos")).otherwise(F.lit("no_position")).alias("reason"),
    )
