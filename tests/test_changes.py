"""Signed KPI changes: they equal full runs over what had landed, at any time and after any order of files."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from procurelens.operators import kpis
from procurelens.operators.kpis import MEASURES
from procurelens.plans import changes
from procurelens.plans.weekly import WeeklyInputs, kpi_all_frame
from tests.oracle import assert_same_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def by_measure(inputs):
    rows = kpis.kpi_wide(kpi_all_frame(inputs)).collect()
    return {(r.batch_date, r.supplier, r.area, r.buyer, r.program, name): r[name] for r in rows for name in MEASURES if r[name]}


def stored_values(ledger, until=None):
    return {tuple(row)[:-1]: row.value for row in ledger.kpis(until).collect()}


def test_restatements_equal_two_full_runs(spark, root):
    assert assert_same_rows(changes.kpi_restatements(spark, root), root, changes.KPI_RESTATEMENTS_SQL)


def test_ledger_sums_to_the_kpis(spark, root, tmp_path):
    rows = changes.kpi_change_ledger(spark, root, str(tmp_path))
    assert rows.where("change = 0").isEmpty()
    assert rows.count() == rows.select(*[c for c in rows.columns if c not in ("landed", "change")]).distinct().count()
    ledger = changes.ChangeLedger(spark, str(tmp_path))
    inputs = WeeklyInputs.load(spark, root)
    assert stored_values(ledger) == by_measure(inputs)
    # Nothing new has landed.
    assert ledger.add_files(inputs) == 0


def some_files(inputs, files):
    """The inputs without the files that have not landed yet."""
    return changes._by_table(inputs, lambda _, table: table.where(F.col("source_file").isin(files)))


@pytest.mark.parametrize("listed", [1_000, 3])
def test_ledger_after_any_order_of_files(spark, small_dir, tmp_path, monkeypatch, listed):
    monkeypatch.setattr(changes, "LISTED_ORDERS", listed)
    week = [dt.date(2026, 3, 2), dt.date(2026, 3, 9)]
    inputs = WeeklyInputs.load(spark, small_dir, week)
    files = sorted({row[0] for name in changes.LANDED for row in getattr(inputs, name).select("source_file").distinct().collect()})
    random.Random(listed).shuffle(files)
    ledger = changes.ChangeLedger(spark, str(tmp_path / uuid.uuid4().hex))
    for landed in (len(files) // 3, len(files) // 2, len(files)):
        known = some_files(inputs, files[:landed])
        assert ledger.add_files(known)
        assert stored_values(ledger) == by_measure(known)


def test_one_correction(spark, tmp_path):
    """A line made up for the test gets a comment, is corrected and changes its supplier."""
    at = dt.datetime(2026, 1, 5, 6)
    b = dt.date(2026, 1, 5)
    columns = ("po long, pos int, ev int, pep string, supplier_id long, supplier string, date_doc timestamp_ntz, date_stat string, "
               "qty double, qty_del double, final_delivery string, date_grd string, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")
    lines = spark.createDataFrame([
        (1, 1, 1, "P", 7, "Old name", dt.datetime(2025, 1, 1), "2026-01-02", 5.0, 0.0, None, None, b, "a", 2, at),
        (1, 1, 1, "P", 7, "New name", dt.datetime(2025, 1, 1), "2026-01-02", 5.0, 5.0, None, None, b, "c", 2, at + dt.timedelta(9)),
    ], columns)
    comments = spark.createDataFrame(
        [(1, 1, 1, f"(01/11/2025) SHIPPED {i}", b, "b.xlsx", i, at + dt.timedelta(3)) for i in (2, 3)],
        "po long, pos int, ev int, comment string, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")
    notes = spark.createDataFrame(
        [(9, 1, 1, 1.0, b, "d", 2, at)], "qn_no long, po long, pos int, qty double, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")
    inputs = WeeklyInputs(lines, comments, notes, spark.createDataFrame([("P", "Prog")], "pep string, program string"),
                          spark.createDataFrame([(7, "Area", "Ann")], "supplier_id long, area string, buyer string"))
    ledger = changes.ChangeLedger(spark, str(tmp_path))
    assert ledger.add_files(inputs) == 4
    found = {(row.source_file, row.supplier, row.measure): row.change for row in ledger.read().collect()}
    assert found == {
        ("a", "Old name", "scheduled"): 1, ("a", "Old name", "late"): 1, ("a", "Old name", "total_lines"): 1, ("d", "Old name", "rejections"): 1,
        ("b.xlsx", "Old name", "scheduled"): 1, ("b.xlsx", "Old name", "late"): 1, ("b.xlsx", "Old name", "total_lines"): 1,
        ("b.xlsx", "Old name", "comment_valid"): 2,
        ("c", "Old name", "scheduled"): -2, ("c", "Old name", "late"): -2, ("c", "Old name", "total_lines"): -2, ("c", "Old name", "comment_valid"): -2,
        ("c", "Old name", "rejections"): -1, ("c", "New name", "rejections"): 1,
        ("c", "New name", "scheduled"): 2, ("c", "New name", "delivered"): 2, ("c", "New name", "total_lines"): 2, ("c", "New name", "comment_valid"): 2,
    }


def test_lines_move_once(spark, small_dir):
    """A line's history is put together where its rows and comments meet."""
    inputs = WeeklyInputs.load(spark, small_dir)
    tagged = changes._by_table(inputs, lambda _, table: table.withColumn("landing", F.col("loaded_at")))
    plan = changes._line_changes(tagged)._jdf.queryExecution().executedPlan().toString()
    # Comments: each file row once, then counted by line. Then the lines with their comments, and the sums.
    assert plan.count("Exchange hashpartitioning") == 4
