"""Invariants: layouts agree, repartitioning changes nothing, stage tables
round-trip through CSV, and fact-table windows are always partitioned."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from procurelens.operators import kpis
from procurelens.plans import weekly
from procurelens.plans.weekly import WeeklyInputs, kpi_all_frame
from procurelens.sources.sinks import WeeklyTable


def test_stacked_and_wide_layouts_have_equal_sums(spark, small_dir):
    stacked = weekly.kpi_all_stacked(spark, small_dir)
    wide = weekly.kpi_wide(spark, small_dir)
    sums = [F.sum(m).alias(m) for m in kpis.MEASURES]
    assert stacked.groupBy("batch_date").agg(*sums).orderBy("batch_date").collect() == \
        wide.groupBy("batch_date").agg(*sums).orderBy("batch_date").collect()


def test_repartitioned_inputs_give_the_same_kpis(spark, odd_dir):
    inputs = WeeklyInputs.load(spark, odd_dir)
    shuffled = WeeklyInputs(
        inputs.po_lines.repartition(7, "supplier"),
        inputs.buyer_comments.repartition(3),
        inputs.quality_notes.repartition(5, "qn_no"),
        inputs.pep_programs.repartition(2),
        inputs.supplier_owners,
    )
    a = Counter(map(tuple, kpi_all_frame(inputs).collect()))
    b = Counter(map(tuple, kpi_all_frame(shuffled).collect()))
    assert a == b


def test_fact_windows_are_partitioned(spark, small_dir):
    for df in (weekly.kpi_all_stacked(spark, small_dir), weekly.po_final_enriched(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
        assert windows and all(part.strip() for part in windows)


def test_versioned_writes_keep_old_versions_readable(spark, tmp_path):
    from procurelens.sources.sinks import VersionedTable

    # made-up one-column tables
    table = VersionedTable(spark, str(tmp_path / "t"))
    first = table.write(spark.createDataFrame([(1,)], "x int"))
    table.write(spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r[0] for r in table.read().collect()) == [2, 3]
    assert [r[0] for r in spark.read.parquet(first).collect()] == [1]


def test_weekly_table_replaces_only_the_written_weeks(spark, tmp_path):
    import datetime as dt

    # made-up weekly rows
    weeks = WeeklyTable(spark, str(tmp_path / "w"))
    a, b = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    weeks.replace_weeks(spark.createDataFrame([(a, 1), (b, 2)], "batch_date date, v int"))
    weeks.replace_weeks(spark.createDataFrame([], "batch_date date, v int"), [a])
    weeks.replace_weeks(spark.createDataFrame([(b, 3)], "batch_date date, v int"))
    assert sorted(tuple(r) for r in weeks.current().select("batch_date", "v").collect()) == [(b, 3)]
