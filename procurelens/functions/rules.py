"""The guideline for buyer comments, as a list of dated rules.

A comment that follows the guideline starts with its date, ``(dd/mm/yyyy)``, a
space and a keyword. Any text may follow; some keywords need a second date in
brackets. The first rule that fits decides. Case and spacing count.

A rule of another form is a regular expression instead of a keyword. It has to
fit from the beginning of the comment, and its first group is the date.
"""

from __future__ import annotations

from typing import NamedTuple

EXPIRY_MODES = ("elapsed", "fresh")


class CommentRule(NamedTuple):
    """A keyword, the days for which it holds, and whether a second date must follow it; or a ``pattern`` for all of that."""

    name: str
    keyword: str | None
    validity: int
    second_date: bool = False
    pattern: str | None = None


DEFAULT_RULES: tuple[CommentRule, ...] = (
    CommentRule("PENDING OF ACK", "PENDING OF ACK", 15, second_date=True),
    CommentRule("ON GOING", "ON GOING", 30),
    CommentRule("ADVANCE REQUEST TO L", "ADVANCE REQUEST", 7, second_date=True),
    CommentRule("PARTIAL SHIPMENT", "PARTIAL SHIPMENT", 30),
    CommentRule("SHIPPED", "SHIPPED", 30),
    CommentRule("RMA", "RMA", 30),
    CommentRule("RR", "RR", 7),
    CommentRule("DELAY", "DELAY", 30),
    CommentRule("BP - ENGINEERING", "BP - ENGINEERING", 30),
    CommentRule("BP - EXPORT CONTROL", "BP - EXPORT CONTROL", 30),
    CommentRule("BP - COMMERCIAL ISSUE", "BP - COMMERCIAL ISSUE", 30),
    CommentRule("BP - MATERIALS", "BP - MATERIALS", 30),
    CommentRule("BP - LOGISTICS", "BP - LOGISTICS", 30),
    CommentRule("BP - QUOTE APPROVAL", "BP - QUOTE APPROVAL", 30),
    CommentRule("PO TO BE CANCELLED", "PO TO BE CANCELLED", 10000),
    CommentRule("FINAL SCHEDULE NEW EDD", "FINAL SCHEDULE", 1000),
)
