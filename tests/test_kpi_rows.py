"""Weekly KPIs of small made-up tables, with the expected rows written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelens.operators.snapshots import is_due_last_week
from procurelens.plans import weekly

MONDAY = dt.date(2026, 3, 2)
LANDED = dt.datetime(2026, 3, 2, 8)


@pytest.fixture
def inputs(spark):
    old = dt.datetime(2025, 1, 1)
    # po, pos, ev, supplier, pep, expected date, quantity received of 5
    lines = [
        (1, 10, 1, 7, "A", "2026-02-25 00:00:00", 5.0),
        (1, 20, 1, 7, "none", "2026-02-01 00:00:00", 0.0),
        (2, 10, 1, 8, "A", "TBD", 0.0),
    ]
    po_lines = spark.createDataFrame(
        [(MONDAY, po, pos, ev, s, f"S{s}", pep, old, due, 5.0, got, None, None, "po.xlsx", n, LANDED)
         for n, (po, pos, ev, s, pep, due, got) in enumerate(lines, 2)],
        "batch_date date, po long, pos int, ev int, supplier_id long, supplier string, pep string, date_doc timestamp_ntz, "
        "date_stat string, qty double, qty_del double, date_grd string, final_delivery string, source_file string, "
        "source_row long, loaded_at timestamp_ntz")
    comments = spark.createDataFrame(
        [(1, 10, 1, "(01/01/2026) SHIPPED", MONDAY, "b.xlsx", 2, LANDED), (1, 10, 1, "(01/01/2026) SHIPPED", MONDAY, "b.xlsx", 2, LANDED),
         (1, 10, 1, "free text", MONDAY, "c.xlsx", 2, LANDED), (2, 10, 1, "(01/01/2026) RR", MONDAY, "c.csv", 3, LANDED)],
        "po long, pos int, ev int, comment string, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")
    notes = spark.createDataFrame(
        [(50, 1, 20, 1.0, MONDAY, "q.xlsx", 2, LANDED)],
        "qn_no long, po long, pos int, qty double, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")
    peps = spark.createDataFrame([("A", "P1")], "pep string, program string")
    owners = spark.createDataFrame(
        [(7, "X", None), (7, "X", "external"), (8, "Y", "ann")], "supplier_id long, area string, buyer string")
    return weekly.WeeklyInputs(po_lines, comments, notes, peps, owners)


def rows(frame):
    names = ("supplier", "program", "scheduled", "delivered", "late", "rejections", "comment_valid", "total_lines")
    return sorted(tuple(r[n] for n in names) for r in frame.collect())


def test_comment_copies_count_and_equal_owners_count_once(inputs):
    assert rows(weekly.kpi_all_frame(inputs)) == [
        ("S7", "P1", 0, 0, 0, 0, 1, 2), ("S7", "P1", 2, 2, 0, 0, 0, 0), ("S8", "P1", 0, 0, 0, 0, 0, 1)]


def test_default_program_keeps_notifications(inputs):
    found = rows(weekly.kpi_all_frame(inputs, default_program="Others"))
    assert [r for r in found if r[1] == "Others"] == [
        ("S7", "Others", 0, 0, 0, 0, 0, 1), ("S7", "Others", 0, 0, 0, 1, 0, 0), ("S7", "Others", 0, 0, 1, 0, 0, 0)]


def test_closing_week_ends_on_monday_for_any_day(spark):
    days = spark.createDataFrame(
        [(dt.date(2026, 3, 5), dt.datetime(2026, 2, d)) for d in (22, 23, 28)] + [(dt.date(2026, 3, 5), dt.datetime(2026, 3, 3))],
        "batch_date date, due timestamp_ntz")
    assert [r[0] for r in days.select(is_due_last_week()).collect()] == [False, True, True, False]


def test_comment_text_is_not_shuffled(inputs):
    plan = weekly.kpi_all_frame(inputs).select(F.sum("comment_valid"))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Join" in line or "Window" in line]
    assert windows and not [line for line in windows if "comment#" in line]
