"""Weekly pipeline reports against their reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from procurelens.plans import weekly


def test_kpi_laws(spark, small_dir):
    from pyspark.sql import functions as F

    wide = weekly.kpi_wide(spark, small_dir)
    bad = wide.where((F.col("delivered") > F.col("scheduled")) | (F.col("comment_valid") > F.col("total_lines")))
    assert bad.count() == 0
    levels = weekly.kpi_by_level(spark, small_dir)
    totals = levels.groupBy("batch_date", "level").agg(F.sum("late").alias("late"))
    per_date = totals.groupBy("batch_date").agg(F.countDistinct("late").alias("n"))
    assert per_date.where("n > 1").count() == 0


def test_single_week_equals_slice_of_all_weeks(spark, small_dir):
    one = weekly.kpi_all_stacked(spark, small_dir, "2026-03-02")
    all_weeks = weekly.kpi_all_stacked(spark, small_dir).where(
        f"batch_date = DATE'2026-03-02'"
    )
    assert sorted(one.collect()) == sorted(all_weeks.collect())
    assert one.count() > 0


def test_closed_left_drops_only_monday_midnight_lines(spark, medium_dir):
    from pyspark.sql import functions as F

    both = weekly.kpi_deliveries(spark, medium_dir)
    left = weekly.kpi_deliveries(spark, medium_dir, closed="left")
    total = lambda df: df.agg(F.sum("scheduled")).first()[0] or 0
    assert total(left) <= total(both)
    lines = weekly.po_final_enriched(spark, medium_dir).where(
        F.col("supplier").isNotNull() & F.col("program").isNotNull()
        & (F.col("date_stat").substr(1, 10) == F.col("batch_date").cast("string"))
        & F.col("date_stat").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$")
    )
    assert total(both) - total(left) == lines.count()
