"""Why an area's on-time delivery rate changed from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.flags import safe_ratio
from procurelens.operators import kpis
from procurelens.plans import weekly, weekly_sql


def change_drivers(deliveries: DataFrame) -> DataFrame:
    """Split each area's change since the week before into two effects of each supplier.

    ``own_effect`` is the supplier's own better or worse delivery at its present
    share of the lines, ``mix_effect`` its larger or smaller share. All effects
    of an area and week sum to ``area_change``. A supplier without lines in one
    of both weeks is taken to deliver there as in the other. Weeks before or after
    which an area has no lines due are left out.

    ``deliveries`` has ``batch_date, area, supplier, scheduled, delivered``. Each
    row takes part in its own week and the next, so no week is joined to another.
    """
    none = F.lit(0).cast("bigint")

    def part(week, now, before):
        return F.struct(week.alias("batch_date"), *[F.coalesce(value, none).alias(name) for value, name in zip(
            (*now, *before), ("lines", "on_time", "lines_before", "on_time_before"))])

    counts, zeros = (F.col("scheduled"), F.col("delivered")), (none, none)
    weeks = F.array(part(F.col("batch_date"), counts, zeros), part(F.date_add("batch_date", 7), zeros, counts))
    names = ("lines", "on_time", "lines_before", "on_time_before")
    sums = deliveries.select("area", "supplier", F.inline(weeks)).groupBy("batch_date", "area", "supplier").agg(
        *[F.sum(name).alias(name) for name in names])
    area = Window.partitionBy("batch_date", "area")
    both = sums.select("*", *[F.sum(name).over(area).alias("area_" + name) for name in names]).where(
        "area_lines > 0 and area_lines_before > 0 and (lines > 0 or lines_before > 0)")
    now, before = safe_ratio("on_time", "lines"), safe_ratio("on_time_before", "lines_before")
    rates = both.select(
        "batch_date", "area", "supplier",
        F.coalesce(now, before).alias("rate"), F.coalesce(before, now).alias("rate_before"),
        safe_ratio("lines", "area_lines").alias("share"), safe_ratio("lines_before", "area_lines_before").alias("share_before"),
        safe_ratio("area_on_time", "area_lines").alias("area_rate"),
        safe_ratio("area_on_time_before", "area_lines_before").alias("area_rate_before"))
    return rates.select(
        "batch_date", "area", "supplier",
        (F.col("share") * (F.col("rate") - F.col("rate_before"))).alias("own_effect"),
        ((F.col("share") - F.col("share_before")) * (F.col("rate_before") - F.col("area_rate_before"))).alias("mix_effect"),
        (F.col("area_rate") - F.col("area_rate_before")).alias("area_change"))


def otd_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's part in the weekly changes of its area's on-time delivery rate."""
    return change_drivers(kpis.kpi_deliveries(weekly.kpi_rows_frame(weekly.WeeklyInputs.load(spark, root))))


OTD_CHANGE_DRIVERS_SQL = f"""{weekly_sql.BASE},
due AS ({weekly_sql.DELIVERIES_SELECT}),
suppliers AS (SELECT batch_date, area, supplier, sum(scheduled) AS s, sum(delivered) AS d FROM due GROUP BY ALL),
areas AS (SELECT batch_date, area, sum(s) AS s, sum(d) AS d FROM suppliers GROUP BY ALL),
compared AS (
  SELECT a.batch_date, a.area, a.s AS a1, a.d / a.s AS r1, b.s AS a0, b.d / b.s AS r0
  FROM areas a JOIN areas b ON b.area = a.area AND b.batch_date = a.batch_date - 7
),
members AS (
  SELECT batch_date, area, supplier FROM suppliers UNION SELECT CAST(batch_date + 7 AS DATE), area, supplier FROM suppliers
),
rates AS (
  SELECT c.*, m.supplier, coalesce(n.s, 0) / a1 AS share1, coalesce(p.s, 0) / a0 AS share0,
         coalesce(n.d / n.s, p.d / p.s) AS own1, coalesce(p.d / p.s, n.d / n.s) AS own0
  FROM compared c JOIN members m USING (batch_date, area)
  LEFT JOIN suppliers n ON n.batch_date = c.batch_date AND n.area = c.area AND n.supplier = m.supplier
  LEFT JOIN suppliers p ON p.batch_date = c.batch_date - 7 AND p.area = c.area AND p.supplier = m.supplier
)
SELECT batch_date, area, supplier, share1 * (own1 - own0) AS own_effect, (share1 - share0) * (own0 - r0) AS mix_effect, r1 - r0 AS area_change
FROM rates
"""
