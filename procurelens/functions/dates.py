"""Date handling for weekly batches, export date texts and comment dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An expected-date text counts as a time only in this exact shape.
DUE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Goods-receipt dates are exported as day.month.year text.
RECEIPT_TEXT_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def due_timestamp(text: Column | str) -> Column:
    """Parse an exported expected-date text into ``timestamp_ntz``.

    Only ``yyyy-MM-dd`` optionally followed by `` HH:mm:ss`` naming a real
    timestamp (year 1 or later) is read; placeholders such as ``TBD``,
    ``#N/A``, ``00.00.0000``, ``31.02.2026``, blanks and null give null, so such
    a line is never due and never late.
    """
    t = _col(text)
    shaped = t.rlike(DUE_TEXT_PATTERN) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(shaped, t.try_cast("timestamp_ntz"))


def parse_day_first(text: Column | str, fmt: str = "dd/MM/yyyy") -> Column:
    """Strict day-first date parse; impossible dates and year 0 give null."""
    d = F.call_function("try_to_date", _col(text), F.lit(fmt))
    return F.when(F.year(d) >= 1, d)


def receipt_date(text: Column | str) -> Column:
    """Goods-receipt text ``dd.mm.yyyy`` as a date, null when not a real date."""
    t = _col(text)
    return F.when(t.rlike(RECEIPT_TEXT_PATTERN), parse_day_first(t, "dd.MM.yyyy"))


def week_label(d: Column | str, iso: bool = False) -> Column:
    """Week label of a date.

    Default: calendar year, ``-``, unpadded ISO week (2026-01-05 -> ``2026-2``;
    2021-01-01 -> ``2021-53``). ``iso=True`` gives the ISO week-year and a
    two-digit week, which never collides across years.
    """
    d = _col(d)
    if iso:
        return F.format_string("%d-%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))
    return F.format_string("%d-%d", F.year(d), F.weekofyear(d))


def last_week_bounds(as_of: Column | str) -> tuple[Column, Column]:
    """Monday of the as-of week and the Monday seven days before it."""
    d = _col(as_of)
    end = F.date_sub(d, F.weekday(d))
    return F.date_sub(end, 7), end


def _as_date(v: str | dt.date) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


def calendar_dates(
    start: str | dt.date, end: str | dt.date, include_start: bool = False
) -> list[dt.date]:
    """Batch dates of a history range.

    Default: ``start + 7k`` for k = 1, 2, ... ending with the first date after
    ``end`` (``start`` itself is skipped). ``include_start=True`` runs from
    ``start`` to ``end`` inclusive. A reversed range has no dates.
    """
    s, e = _as_date(start), _as_date(end)
    if s > e:
        return []
    if include_start:
        n = (e - s).days // 7 + 1
        return [s + dt.timedelta(days=7 * k) for k in range(n)]
    n = (e - s).days // 7 + 1
    return [s + dt.timedelta(days=7 * k) for k in range(1, n + 1)]


def batch_calendar(
    spark: SparkSession,
    start: str | dt.date,
    end: str | dt.date,
    include_start: bool = False,
) -> DataFrame:
    """One-column DataFrame ``batch_date`` with the dates of ``calendar_dates``."""
    dates = calendar_dates(start, end, include_start)
    if not dates:
        return spark.range(0).select(F.lit(None).cast("date").alias("batch_date"))
    first = dates[0]
    return spark.range(len(dates)).select(
        F.date_add(F.lit(first), (F.col("id") * 7).cast("int")).alias("batch_date")
    )
