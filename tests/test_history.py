"""History store, pending weeks and area reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelens.functions.dates import calendar_dates
from procurelens.operators import kpis
from procurelens.plans import history, reports, reports_sql
from procurelens.plans.weekly import WeeklyInputs
from tests.oracle import assert_same_rows


def test_calendar_skips_start_and_ends_after_end():
    dates = calendar_dates("2025-12-29", "2026-06-22")
    assert dates[0] == dt.date(2026, 1, 5) and dates[-1] == dt.date(2026, 6, 29)
    assert len(dates) == 26
    assert calendar_dates("2026-06-22", "2025-12-29") == []
    assert calendar_dates("2020-05-11", "2020-07-01", include_start=True)[0] == dt.date(2020, 5, 11)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("area_report", reports_sql.AREA_REPORT_SQL),
        ("area_report_ordered", reports_sql.AREA_REPORT_ORDERED_SQL),
        ("area_late_week_delta", reports_sql.AREA_LATE_WEEK_DELTA_SQL),
    ],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports_match_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(reports, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_forecast_matches_reference_sql(spark, request, which):
    from procurelens.plans import analytics

    root = request.getfixturevalue(which)
    assert_same_rows(analytics.weekly_late_forecast(spark, root), root, reports_sql.WEEKLY_LATE_FORECAST_SQL)


def test_pending_batches(spark, small_dir):
    df = history.pending_batches(spark, small_dir)
    assert df.count() == 23
    assert_same_rows(df, small_dir, reports_sql.PENDING_BATCHES_SQL)


def test_kpi_all_weeks_store_recomputes_nothing_on_rerun(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    first = history.kpi_all_weeks(spark, small_dir, store_path=store)
    assert_same_rows(first, small_dir, reports_sql.KPI_ALL_WEEKS_SQL)
    first_rows = sorted(first.collect())
    inputs = WeeklyInputs.load(spark, small_dir)
    again = history.update_history(
        spark, inputs, history.open_store(spark, store, inputs), calendar_dates(history.DEFAULT_START, history.DEFAULT_END)
    )
    assert again == []
    second = history.kpi_all_weeks(spark, small_dir, store_path=store)
    assert first_rows == sorted(second.collect())


def test_a_week_runs_again_when_its_files_change(spark, small_dir, tmp_path):
    weeks = [dt.date(2026, 3, 2), dt.date(2026, 3, 9)]
    inputs = WeeklyInputs.load(spark, small_dir, weeks)
    store = history.open_store(spark, str(tmp_path), inputs)
    files = [row[0] for row in inputs.buyer_comments.where("batch_date = '2026-03-09'").select("source_file").distinct().orderBy("source_file").collect()]

    def without(file):
        return WeeklyInputs(inputs.po_lines, inputs.buyer_comments.where(F.col("source_file") != file), inputs.quality_notes,
                            inputs.pep_programs, inputs.supplier_owners)

    assert history.update_history(spark, without(files[0]), store, weeks) == weeks
    # As many files as before, but another one is missing.
    assert history.update_history(spark, without(files[1]), store, weeks) == weeks[1:]
    assert history.update_history(spark, inputs, store, weeks) == weeks[1:]
    assert history.update_history(spark, inputs, store, weeks) == []


def test_area_rates_between_zero_and_one(spark, small_dir):
    df = reports.area_report(spark, small_dir)
    assert df.where((F.col("otd") < 0) | (F.col("otd") > 1) | (F.col("comment_rate") > 1)).count() == 0
    assert df.where(~F.col("area").contains("TOPOS")).count() == 0


def test_ordered_positions_have_no_gaps(spark, small_dir):
    pos = [r[0] for r in reports.area_report_ordered(spark, small_dir).select("position").collect()]
    assert sorted(pos) == list(range(1, len(pos) + 1))


def test_own_rules_change_only_valid_comments(spark, small_dir, tmp_path):
    store = str(tmp_path / "rules")
    names = [*kpis.KPI_KEY, "batch_date", "scheduled", "delivered", "late", "rejections", "total_lines"]
    usual = history.kpi_all_weeks(spark, small_dir, store_path=store)
    own = history.kpi_history_own_rules(spark, small_dir, store_path=store)
    assert sorted(map(str, own.select(names).collect())) == sorted(map(str, usual.select(names).collect()))
    assert own.agg(F.sum("comment_valid")).first() != usual.agg(F.sum("comment_valid")).first()
