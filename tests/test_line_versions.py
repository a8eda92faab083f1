"""Versions of order lines: small rows made up for the tests, and full round trips over the landed tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelens.operators.snapshots import weekly_lines
from procurelens.plans.line_versions import LANDING_COLUMNS, PO_LINE_VERSIONS_SQL, line_versions, lines_of_week, po_line_versions
from tests.oracle import assert_same_rows


def monday(week):
    return dt.date(2026, 1, 5) + dt.timedelta(7 * week)


@pytest.fixture
def lines(spark):
    def make(rows):
        full = [(*row, monday(week), "f", i, dt.datetime(2026, 1, 5) + dt.timedelta(i)) for i, (week, *row) in enumerate(rows)]
        return spark.createDataFrame(
            full, "po long, pos int, ev int, pn string, qty double, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")

    return make


def versions(table):
    return sorted(((r.po, r.pos, r.valid_from, r.valid_to, r.is_current, r.pn, r.qty) for r in line_versions(table).collect()), key=str)


def test_versions_of_single_lines(lines):
    table = lines([
        (0, 1, 1, 1, "A", 2.0), (1, 1, 1, 1, "A", 2.0), (2, 1, 1, 1, "A ", 2.0), (4, 1, 1, 1, "A ", 2.0), (5, 1, 1, 1, "A", 2.0),
        (0, 2, None, 1, None, None), (1, 2, None, 1, None, None), (1, None, None, None, "total", 9.0),
        (5, 3, 1, 1, "old", 1.0), (5, 3, 1, 1, "new", 1.0), (3, 4, 1, 1, "x", 1.0),
    ])
    assert versions(table) == sorted([
        (1, 1, monday(0), monday(1), False, "A", 2.0), (1, 1, monday(2), monday(2), False, "A ", 2.0),
        (1, 1, monday(4), monday(4), False, "A ", 2.0), (1, 1, monday(5), monday(5), True, "A", 2.0),
        (2, None, monday(0), monday(1), False, None, None), (3, 1, monday(5), monday(5), True, "new", 1.0),
        (4, 1, monday(3), monday(3), False, "x", 1.0),
    ], key=str)


def test_a_week_that_nobody_exported_is_no_gap(lines):
    assert versions(lines([(0, 1, 1, 1, "A", 2.0), (3, 1, 1, 1, "A", 2.0)])) == [(1, 1, monday(0), monday(3), True, "A", 2.0)]
    assert versions(lines([])) == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_versions_give_back_every_week(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{root}/po_lines.parquet")
    found = po_line_versions(spark, root).cache()
    for (batch_date,) in table.select("batch_date").distinct().orderBy("batch_date").collect():
        want = weekly_lines(table.where(F.col("batch_date") == batch_date)).drop(*LANDING_COLUMNS)
        assert Counter(map(str, lines_of_week(found, batch_date).select(*want.columns).collect())) == Counter(map(str, want.collect()))
    assert_same_rows(found, root, PO_LINE_VERSIONS_SQL)
    assert found.count() == found.select("po", "pos", "ev", "valid_from").distinct().count()


def test_lines_move_once(spark, lines):
    """Choosing a week's rows and comparing weeks both happen where a line's rows meet."""
    plan = line_versions(lines([(0, 1, 1, 1, "A", 1.0)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
