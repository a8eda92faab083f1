"""The comment guideline, case by case. All comments are made up for the tests."""

import datetime as dt

from procurelens.functions.rules import CommentRule
from procurelens.operators import comments

# Comment, rule that it follows, days for which that holds.
CASES = [
    ("(01/04/2020) PENDING OF ACK (05/04/2020)", "PENDING OF ACK", 15),
    ("(01/04/2020) PENDING OF ACK (99/99/9999) called", "PENDING OF ACK", 15),
    ("(01/04/2020) PENDING OF ACK", None, None),
    ("(01/04/2020) PENDING OF ACK(05/04/2020)", None, None),
    ("(01/04/2020) ON GOING", "ON GOING", 30),
    ("(01/04/2020) ONGOING", None, None),
    ("(01/04/2020) ADVANCE REQUEST (05/04/2020)", "ADVANCE REQUEST TO L", 7),
    ("(01/04/2020) ADVANCE REQUEST TO L", None, None),
    ("(01/04/2020) PARTIAL SHIPMENT of two", "PARTIAL SHIPMENT", 30),
    ("(01/04/2020) SHIPPED by air\nsecond line", "SHIPPED", 30),
    ("(01/04/2020) shipped", None, None),
    ("(01/04/2020) SHIPPING", None, None),
    ("(01/04/2020) RMA 77", "RMA", 30),
    ("(01/04/2020) RR", "RR", 7),
    ("(01/04/2020) DELAY", "DELAY", 30),
    ("(01/04/2020) DELAYED", "DELAY", 30),
    ("(01/04/2020) BP - ENGINEERING", "BP - ENGINEERING", 30),
    ("(01/04/2020) BP - EXPORT CONTROL", "BP - EXPORT CONTROL", 30),
    ("(01/04/2020) BP - COMMERCIAL ISSUE", "BP - COMMERCIAL ISSUE", 30),
    ("(01/04/2020) BP - MATERIALS", "BP - MATERIALS", 30),
    ("(01/04/2020) BP - LOGISTICS", "BP - LOGISTICS", 30),
    ("(01/04/2020) BP-LOGISTICS", None, None),
    ("(01/04/2020) BP - QUOTE APPROVAL", "BP - QUOTE APPROVAL", 30),
    ("(01/04/2020) BP - OTHER", None, None),
    ("(01/04/2020) PO TO BE CANCELLED", "PO TO BE CANCELLED", 10000),
    ("(01/04/2020) FINAL SCHEDULE", "FINAL SCHEDULE NEW EDD", 1000),
    (" (01/04/2020) SHIPPED", None, None),
    ("(1/4/2020) SHIPPED", None, None),
    ("(01/04/2020)\u00a0SHIPPED", None, None),
    ("(01/04/2020)  SHIPPED", None, None),
    ("(\u0660\u0661/04/2020) SHIPPED", None, None),
    ("note (01/04/2020) SHIPPED", None, None),
    ("", None, None),
    (None, None, None),
]


def test_every_rule(spark):
    df = spark.createDataFrame([(n, text) for n, (text, _, _) in enumerate(CASES)], "n int, comment string")
    for row in comments.classify(df).collect():
        text, rule, days = CASES[row.n]
        assert (row.rule, row.validity_days) == (rule, days), text
        assert row.comment_date == (dt.date(2020, 4, 1) if rule else None), text


def test_validity(spark):
    old = dt.datetime(2020, 5, 1)
    # Creation of the order, comment, valid once elapsed, valid while fresh; as of 2020-06-01.
    cases = [
        (dt.datetime(2020, 5, 2), None, True, True),
        (old, None, False, False),
        (None, None, False, False),
        (old, "(31/05/2020) SHIPPED", False, True),
        (old, "(02/05/2020) SHIPPED", True, True),
        (old, "(01/04/2020) SHIPPED", True, False),
        (old, "(31/02/2020) SHIPPED", False, False),
        (old, "(01/01/0000) SHIPPED", False, False),
        (old, "(01/04/2020) shipped", False, False),
    ]
    rows = [(n, d, c, dt.date(2020, 6, 1)) for n, (d, c, _, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "n int, date_doc timestamp_ntz, comment string, batch_date date")
    for place, expiry in ((2, "elapsed"), (3, "fresh")):
        for row in comments.validate(df, expiry=expiry).collect():
            assert row.comment_valid == cases[row.n][place], (cases[row.n], expiry)


def test_own_rules_replace_the_list(spark):
    df = spark.createDataFrame([("(01/04/2020) DELAYED",), ("(01/04/2020) SHIPPED",)], "comment string")
    own = [CommentRule("late", "DELAYED", 14), CommentRule("any delay", "DELAY", 3)]
    assert [r.rule for r in comments.classify(df, rules=own).collect()] == ["late", None]
    assert [r.rule for r in comments.classify(df, rules=[]).collect()] == [None, None]


def test_rules_as_patterns(spark):
    own = [
        CommentRule("split", None, 5, pattern=r"\(([0-9/]+)\) (?:SPLIT|PARTIAL) \d+"),
        CommentRule("RR", "RR", 7),
        CommentRule("date last", None, 9, pattern=r"(?s)late.* since ([0-9/]+)"),
    ]
    texts = [
        ("(01/04/2020) SPLIT 3", "split", dt.date(2020, 4, 1)), ("(01/04/2020) PARTIAL x", None, None), ("(02/04/2020) RR", "RR", dt.date(2020, 4, 2)),
        ("late,\nsince\n long since 03/04/2020.", "date last", dt.date(2020, 4, 3)), ("too late since 03/04/2020", None, None),
        ("(31/02/2020) SPLIT 3", "split", None), (None, None, None),
    ]
    df = spark.createDataFrame([(n, text) for n, (text, _, _) in enumerate(texts)], "n int, comment string")
    for row in comments.classify(df, rules=own).collect():
        assert (row.rule, row.comment_date) == texts[row.n][1:], texts[row.n]
