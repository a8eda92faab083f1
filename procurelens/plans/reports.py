"""Area reports over the KPI history: the tables behind the area charts."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.operators import kpis
from procurelens.plans.history import DEFAULT_END, DEFAULT_START, history_frame
from procurelens.plans.weekly import WeeklyInputs, kpi_all_frame
from procurelens.sources.tables import Tables

DEFAULT_AREAS = ("TOPOS2", "TOPOS3", "TOPOS4")


def area_report_frame(history: DataFrame, contains: str = "TOPOS") -> DataFrame:
    """Weekly sums and rates by area (see ``kpis.area_totals``)."""
    return kpis.area_totals(history, contains)


def order_report(report: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Rows of the listed areas numbered in presentation order: by the area's
    place in ``areas``, then by batch date.

    The position is the area's offset (rows of the areas listed before it)
    plus the row's rank within its area, so the ranking window is partitioned
    by area and only the per-area row counts (one row per listed area) are
    ordered globally.
    """
    listed = report.where(F.col("area").isin(list(areas))).withColumn(
        "_place", F.array_position(F.array(*[F.lit(a) for a in areas]), F.col("area"))
    )
    counts = listed.groupBy("_place").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_place",
        (F.sum("_n").over(Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    ranked = listed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_place").orderBy("batch_date"))
    )
    return ranked.join(F.broadcast(offsets), "_place").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rank")).cast("int").alias("position"),
        *[c for c in report.columns],
    )


def area_report(
    spark: SparkSession,
    root: str,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
    contains: str = "TOPOS",
) -> DataFrame:
    """Weekly rejections, on-time delivery rate and valid-comment rate by area."""
    return area_report_frame(history_frame(spark, WeeklyInputs.load(spark, root), start, end), contains)


def area_report_ordered(
    spark: SparkSession, root: str, areas: Sequence[str] = DEFAULT_AREAS
) -> DataFrame:
    """The area report for chosen areas in presentation order."""
    ordered = order_report(area_report(spark, root), areas)
    return ordered.select("position", "batch_date", "week", "area", "rejections", "otd", "comment_rate")


def area_late_week_delta(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change in late lines per area.

    ``late_prev`` is the area's late count a week earlier: 0 when that batch
    exists but the area has no row, null when the batch is absent."""
    inputs = WeeklyInputs.load(spark, root)
    by_level = kpis.kpi_by_level(kpis.kpi_wide(kpi_all_frame(inputs)), levels=("area",))
    area = by_level.where(F.col("level") == "area").select(
        F.col("name").alias("area"), "batch_date", "late"
    )
    batches = Tables(spark, root).po_lines.select("batch_date").distinct()
    prev = area.select(
        "area",
        F.date_add("batch_date", 7).alias("batch_date"),
        F.col("late").alias("_prev_late"),
    )
    prev_batch = batches.select(
        F.date_add("batch_date", 7).alias("batch_date"), F.lit(True).alias("_prev_exists")
    )
    out = area.join(prev, ["area", "batch_date"], "left").join(prev_batch, "batch_date", "left")
    late_prev = F.when(
        F.col("_prev_exists"), F.coalesce(F.col("_prev_late"), F.lit(0).cast("bigint"))
    )
    return out.select(
        "area", "batch_date", "late",
        late_prev.alias("late_prev"),
        (F.col("late") - late_prev).alias("delta"),
    )
