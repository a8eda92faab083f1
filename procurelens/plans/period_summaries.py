"""Distinct parts and receipt delays for any run of weeks, from stored weekly summaries.

A week's summary holds, for each supplier, a sketch of the parts ordered and how
often each delay occurred. Sketches of several weeks or suppliers merge into one
that still counts each part once, so the order lines are read only once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.operators import enrich, snapshots
from procurelens.plans.analytics import receipt_delay_frame
from procurelens.session import work_folder
from procurelens.sources.sinks import WeeklyTable
from procurelens.sources.tables import Tables

PERIODS = (4, 13, 26)
# Sketches of 2 ** 14 registers are off by 0.8 % on average, and exact for small numbers.
SKETCH_SIZE = 14
PERIOD = ["batch_date", "weeks", "level", "name"]


def summarise_weeks(po_lines: DataFrame, path: str, weeks: Sequence[dt.date]) -> None:
    """Store the summaries of ``weeks`` under ``path``. A line's delay counts in the last week that shows its receipt."""
    spark = po_lines.sparkSession
    parts = snapshots.weekly_lines(po_lines).groupBy("batch_date", "supplier_id").agg(
        F.hll_sketch_agg("pn", F.lit(SKETCH_SIZE)).alias("parts"))
    delays = receipt_delay_frame(po_lines).where("delay_days is not null").groupBy("batch_date", "supplier_id", "delay_days").agg(F.count("*").alias("lines"))
    WeeklyTable(spark, f"{path}/parts").replace_weeks(parts.where(F.col("batch_date").isin(list(weeks))), weeks)
    WeeklyTable(spark, f"{path}/delays").replace_weeks(delays.where(F.col("batch_date").isin(list(weeks))), weeks)


def _levels(owners: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary rows once for all, and once for each area, buyer and supplier that they belong to."""
    names = owners.groupBy("supplier_id").agg(*[F.collect_set(F.coalesce(name, F.lit(enrich.DEFAULT_OWNER))).alias(name) for name in ("area", "buyer")])
    unknown = F.array(F.lit(enrich.DEFAULT_OWNER))
    by_level = {"all": F.array(F.lit("all")), "area": F.coalesce("area", unknown), "buyer": F.coalesce("buyer", unknown),
                "supplier": F.array_compact(F.array(F.col("supplier_id").cast("string")))}

    def named(level: str, found: Column) -> Column:
        return F.transform(found, lambda name: F.struct(F.lit(level).alias("level"), name.alias("name")))

    levels = [named(level, found) for level, found in by_level.items()]
    return summary.join(names, "supplier_id", "left").select(*summary.columns, F.inline(F.flatten(F.array(*levels))))


def _in_periods(weekly: DataFrame, ends: Sequence[dt.date], periods: Sequence[int]) -> DataFrame:
    """Weekly rows once for each period that they fall into, dated to its end."""

    def ends_of(weeks: int) -> Column:
        within = F.filter(F.lit(list(ends)), lambda end: (end >= F.col("week")) & (F.date_sub(end, 7 * weeks) < F.col("week")))
        return F.transform(within, lambda end: F.struct(end.alias("batch_date"), F.lit(weeks).alias("weeks")))

    found = [ends_of(weeks) for weeks in periods]
    rest = [name for name in weekly.columns if name != "batch_date"]
    return weekly.withColumnRenamed("batch_date", "week").select(*rest, F.inline(F.flatten(F.array(*found))))


def period_report(spark: SparkSession, path: str, supplier_owners: DataFrame, ends: Sequence[dt.date], periods: Sequence[int] = PERIODS) -> DataFrame:
    """Distinct ``parts``, number of ``delays`` and their median and 90th percentile, from summaries alone.

    One row for each period of so many ``periods`` weeks up to one of ``ends``,
    and each level and name with order lines in it.
    """
    parts = _levels(supplier_owners, WeeklyTable(spark, f"{path}/parts").current())
    # Merged within a week first: fewer sketches are copied to the periods.
    parts = parts.groupBy("batch_date", "level", "name").agg(F.hll_union_agg("parts").alias("parts"))
    parts = _in_periods(parts, ends, periods).groupBy(*PERIOD).agg(F.hll_sketch_estimate(F.hll_union_agg("parts")).cast("double").alias("parts"))
    delays = WeeklyTable(spark, f"{path}/delays").current()
    if delays is None:
        return parts.selectExpr(*PERIOD, "parts", "0L delays", "int(null) p50", "int(null) p90")
    delays = _levels(supplier_owners, delays).groupBy("batch_date", "level", "name", "delay_days").agg(F.sum("lines").alias("lines"))
    delays = _in_periods(delays, ends, periods).groupBy(*PERIOD, "delay_days").agg(F.sum("lines").alias("lines"))
    whole = Window.partitionBy(*PERIOD)
    ranked = delays.withColumns({"so_far": F.sum("lines").over(whole.orderBy("delay_days")), "delays": F.sum("lines").over(whole)})
    quantiles = ranked.groupBy(*PERIOD).agg(F.max("delays").alias("delays"), *[
        F.min(F.when(F.col("so_far") >= F.ceil(F.lit(share) * F.col("delays")), F.col("delay_days"))).alias(name)
        for share, name in ((0.5, "p50"), (0.9, "p90"))])
    return parts.join(quantiles, PERIOD, "left").select(*PERIOD, "parts", F.coalesce("delays", F.lit(0)).alias("delays"), "p50", "p90")


def period_parts_and_delays(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Parts and delays of the last 4, 13 and 26 weeks at every batch date, after summarising all weeks."""
    tables = Tables(spark, root)
    weeks = sorted(row[0] for row in tables.po_lines.select("batch_date").distinct().collect())
    path = path or work_folder(spark, "weekly-summaries")
    summarise_weeks(tables.po_lines, path, weeks)
    return period_report(spark, path, tables.supplier_owners, weeks)
