"""Business flags on order lines, all non-null booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivered_flag(
    date_grd: Column | str = "date_grd",
    final_delivery: Column | str = "final_delivery",
    qty: Column | str = "qty",
    qty_del: Column | str = "qty_del",
) -> Column:
    """True when a goods receipt is dated, the line is closed (any text), or the
    received quantity equals the scheduled one (both present). Over-delivery
    alone is false; 0 scheduled and 0 received is true. Never null."""
    return (
        _col(date_grd).isNotNull()
        | _col(final_delivery).isNotNull()
        | F.coalesce(_col(qty) == _col(qty_del), F.lit(False))
    )


def in_grace_period(
    date_doc: Column | str, as_of: Column | str, days: int = 30
) -> Column:
    """Orders created on or after ``as_of - days`` (00:00) are in their grace
    period. Future dates pass; a null creation date does not."""
    cutoff = F.date_sub(_col(as_of), days).cast("timestamp_ntz")
    return F.coalesce(_col(date_doc) >= cutoff, F.lit(False))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, null when the divisor is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
