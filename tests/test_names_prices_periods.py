"""Near names, daily prices and period summaries against brute force and plain SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from procurelens.plans import analytics, names, period_summaries, price_days
from procurelens.sources.tables import Tables
from tests.oracle import assert_same_rows


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    # Made up for the test.
    texts = ["", "a", "ab", "ba", "abc", "Abc", "abc ", "Jupe plissée", "Jupe plissee", "Jupe plisséee", "Jupe", "aaaa", "aaaaaa", "aabaaa", "🙂a", "🙂🙂a", "x" * 90, "x" * 89 + "yz"]
    table = spark.createDataFrame([("k", t) for t in texts * 2] + [("k", None), ("other", "abd")], "kind string, name string")
    want = {("k", a, b, distance(a, b)) for a in texts for b in texts if a.encode() < b.encode() and 0 < distance(a, b) <= 2}
    rows = names.near_names(table).collect()
    assert {tuple(row) for row in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_uses_of_names(spark, request, folder):
    root = request.getfixturevalue(folder)
    uses = {(row.kind, row.name): row.uses for row in names.name_uses(Tables(spark, root)).collect()}
    titles = {row.id: row.title for row in Tables(spark, root).title.collect()}
    want = defaultdict(int)
    for row in Tables(spark, root).clothes.distinct().collect():
        want[titles.get(row.title_id)] += 1
    assert {name: uses["title", name] for name in titles.values()} == {name: want[name] for name in titles.values()}
    for row in names.misspelt_names(spark, root).collect():
        assert distance(row.name, row.other) == row.distance and row.name_uses == uses[row.kind, row.name] and row.other_uses == uses[row.kind, row.other]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_prices_equal_a_range_join(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(price_days.brand_daily_prices(spark, root), root, price_days.BRAND_DAILY_PRICES_SQL)


def test_a_variant_that_is_listed_very_often(spark):
    day = dt.date(2026, 1, 1)
    rows = [(1, 100 - i % 50, day + dt.timedelta(i // 1000)) for i in range(50_000)]
    listing = spark.createDataFrame(rows, "clothes_attributes_id long, price int, listed date")
    variants = spark.createDataFrame([(1, None)], "variant long, brand_id long")
    found = price_days.daily_prices(listing, variants, day, day + dt.timedelta(60)).collect()
    assert [(row.variants, row.avg_price, row.reduced) for row in found] == [(1, 100.0, 0)] * 61


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_periods_equal_the_lines_themselves(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    tables = Tables(spark, root)
    owners = defaultdict(lambda: defaultdict(set))
    for row in tables.supplier_owners.collect():
        owners[row.supplier_id]["area"].add(row.area or "external")
        owners[row.supplier_id]["buyer"].add(row.buyer or "external")

    def places(supplier):
        yield "all", "all"
        for level in ("area", "buyer"):
            yield from ((level, name) for name in owners[supplier][level] or {"external"})
        if supplier is not None:
            yield "supplier", str(supplier)

    parts, delays = defaultdict(set), defaultdict(list)
    lines = analytics.snapshot(tables.po_lines).select("batch_date", "supplier_id", "pn").collect()
    received = analytics.receipt_delay(spark, root).where("delay_days is not null").collect()
    ends = [max(row.batch_date for row in lines), dt.date(2026, 2, 9)]
    for end in ends:
        for weeks in period_summaries.PERIODS:
            for rows, found in ((lines, parts), (received, delays)):
                for row in rows:
                    if end - dt.timedelta(7 * weeks) < row.batch_date <= end:
                        for place in places(row.supplier_id):
                            group = found[end, weeks, *place]
                            group.append(row.delay_days) if rows is received else group.add(row.pn)
    report = period_summaries.period_parts_and_delays(spark, root, str(tmp_path)).where(f"batch_date in ({', '.join(repr(str(e)) for e in ends)})").collect()
    assert {tuple(row)[:4] for row in report} == set(parts)
    for row in report:
        key = tuple(row)[:4]
        assert abs(row.parts - len(parts[key] - {None})) <= 0.05 * row.parts
        late = sorted(delays[key])
        assert row.delays == len(late)
        assert (row.p50, row.p90) == (tuple(late[math.ceil(q * len(late)) - 1] for q in (0.5, 0.9)) if late else (None, None))
