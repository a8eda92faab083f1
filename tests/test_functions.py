"""Column functions against plain-Python statements of the same rules, on
generated inputs (one Spark job per batch of examples). The date texts and
buyer comments are made up by the generators for the test."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from procurelens.functions.dates import due_timestamp, parse_day_first, week_label

DIGITS = "0123456789"


def py_due(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return value if value.year >= 1 else None


def py_day_first(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    d, m, y = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


date_like = st.builds(
    lambda y, mo, d, t: f"{y:04d}-{mo:02d}-{d:02d}" + (f" {t[0]:02d}:{t[1]:02d}:{t[2]:02d}" if t else ""),
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
    st.one_of(st.none(), st.tuples(st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))),
)
due_texts = st.one_of(date_like, st.text(alphabet=DIGITS + "-: ./TBDNA#", max_size=21), st.none())


@settings(max_examples=10, deadline=None)
@given(st.lists(due_texts, min_size=1, max_size=60))
def test_due_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(due_timestamp("t")).collect()]
    assert got == [py_due(t) for t in texts]


day_first = st.builds(
    lambda d, m, y: f"{d:02d}/{m:02d}/{y:04d}", st.integers(0, 32), st.integers(0, 13), st.integers(0, 9999)
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(day_first, st.none()), min_size=1, max_size=60))
def test_day_first_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [py_day_first(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(dt.date(1990, 1, 1), dt.date(2040, 12, 31)), min_size=1, max_size=60))
def test_week_label_is_calendar_year_and_iso_week(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r[0] for r in df.select(week_label("d")).collect()]
    assert got == [f"{d.year}-{d.isocalendar()[1]}" for d in dates]
    iso = [r[0] for r in df.select(week_label("d", iso=True)).collect()]
    assert iso == [f"{d.isocalendar()[0]}-{d.isocalendar()[1]:02d}" for d in dates]


def test_a_line_break_after_a_date_makes_it_unreadable(spark):
    df = spark.createDataFrame([("2026-01-05\n",), ("2026-01-05",), ("\n2026-01-05",)], "t string")
    assert [r[0] is None for r in df.select(due_timestamp("t")).collect()] == [True, False, True]
