"""Repair of conversations, compared with a search over all edits. All turns are made up for the tests."""

import hashlib
import random
from itertools import groupby

import pytest

from procurelens.llm import conversations
from procurelens.llm.conversations import DELETE, EMPTY, ENDS, FOLLOWS, INSERT, RENAME, Turn, cheapest_edits, repair, repair_report, repaired_turns

FAULTS = (None, None, "truncated", "blank", "duplicate")


def every_way(turns, begin=EMPTY):
    """Least (cost, initials) by trying all edits, column by column."""
    def insert(paths):
        for _ in range(4):
            for last, _, then in FOLLOWS:
                if last in paths and then in (2, 3):
                    way = paths[last][0] + INSERT, paths[last][1] + "I"
                    paths[then] = min(paths.get(then, way), way)
        return paths

    paths = insert({begin: (0, "")})
    for initial, fault in turns:
        after = {}
        for last, (cost, done) in paths.items():
            ways = [(last, cost + DELETE, done + "D")]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                ways += [(then, cost + extra, done + "K") for before, role, then in FOLLOWS if before == last and role == initial]
                ways += [(then, cost + extra + RENAME, done + "R") for before, _, then in FOLLOWS if before == last and then in (2, 3)]
            for then, *way in ways:
                after[then] = min(after.get(then, tuple(way)), tuple(way))
        paths = insert(after)
    return min(paths[end] for end in ENDS if end in paths)


@pytest.mark.parametrize("block", [1, 3, 512])
def test_cheapest_edits_equal_a_search_over_all(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    chance = random.Random(5)
    for _ in range(1500):
        turns = [(chance.choice("suuuaaa x"), chance.choice(FAULTS)) for _ in range(chance.randrange(9))]
        want = every_way(turns)
        assert cheapest_edits(turns, EMPTY, ENDS) == want
        names = {"s": "system", "u": "user", "a": "assistant"}
        rows = list(repair(Turn(1, i, names.get(role, role), "x", fault) for i, (role, fault) in enumerate(turns)))
        assert "".join(row[2] for row in rows) == want[1]
        roles = [row[4] for row in rows if row[4]]
        assert roles[roles[:1] == ["system"]:] == ["user", "assistant"] * (len(roles) // 2)


def test_memory_does_not_grow_with_a_conversation():
    read = 0

    def turns():
        nonlocal read
        for read in range(20_000):
            yield Turn(1, read, ("user", "assistant")[read % 2 ^ (read > 9_000)], "x.", None)

    behind = max(read - (row[1] or 0) for row in repair(turns()) if row[1] is not None)
    assert behind < 3 * conversations.BLOCK_TURNS


def test_report_of_made_up_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Hi."), (2, 4, "assistant", "no end"), (2, 5, "assistant", " \n "), (2, 6, "user", "Hi."),
        (3, None, None, None), (4, 1, "system", "alone."), (None, 7, "user", "One."), (None, 7, "user", "One."),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, fault string")
    found = {row.conv_id: row for row in repair_report(repaired_turns(table)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Why?\nassistant:So."))
    assert tuple(found[2])[1:] == (3, 1, 1, 1, 1, 7, "KKDD", sha("user:Hi.\nassistant:no end"))
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 3, "D", sha(""))
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 3, "D", sha(""))
    assert tuple(found[None])[1:] == (0, 0, 1, 0, 1, 5, "KDI", sha("user:One.\nassistant:"))
    assert repair_report(repaired_turns(table.limit(0))).collect() == []
    assert len(found) == 5


def test_rows_keep_their_order_and_text(spark):
    long_text = "word " * 200_000 + "."
    table = spark.createDataFrame([(1, 1, "assistant", "b."), (1, 0, "user", long_text)], "conv_id long, turn long, role string, text string")
    rows = repaired_turns(table).collect()
    assert [(row.edit, row.role, row.text) for row in rows] == [("K", "user", long_text), ("K", "assistant", "b.")]
    assert [key for key, _ in groupby(row.conv_id for row in rows)] == [1]
