"""Column expressions shared by the table operators."""

from procurelens.functions.dates import (
    batch_calendar,
    due_timestamp,
    last_week_bounds,
    parse_day_first,
    receipt_date,
    week_label,
)
from procurelens.functions.flags import delivered_flag, in_grace_period, safe_ratio
from procurelens.functions.rules import DEFAULT_RULES, CommentRule

__all__ = [
    "batch_calendar",
    "due_timestamp",
    "last_week_bounds",
    "parse_day_first",
    "receipt_date",
    "week_label",
    "delivered_flag",
    "in_grace_period",
    "safe_ratio",
    "DEFAULT_RULES",
    "CommentRule",
]
