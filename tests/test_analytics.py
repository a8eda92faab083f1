"""Snapshot analytics against reference SQL, brute force and exact counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from procurelens.plans import analytics, analytics_sql
from tests.oracle import assert_same_rows, duckdb_for

CASES = [
    ("late_lines_aging", analytics_sql.LATE_LINES_AGING_SQL),
    ("open_backlog_value", analytics_sql.OPEN_BACKLOG_VALUE_SQL),
    ("buyer_backlog", analytics_sql.BUYER_BACKLOG_SQL),
    ("supplier_otd_rolling", analytics_sql.SUPPLIER_OTD_ROLLING_SQL),
    ("top_late_suppliers", analytics_sql.TOP_LATE_SUPPLIERS_SQL),
    ("supplier_scorecard", analytics_sql.SUPPLIER_SCORECARD_SQL),
    ("due_date_changes", analytics_sql.DUE_DATE_CHANGES_SQL),
    ("line_lifecycle", analytics_sql.LINE_LIFECYCLE_SQL),
    ("receipt_delay", analytics_sql.RECEIPT_DELAY_SQL),
    ("rejection_rate_by_part", analytics_sql.REJECTION_RATE_BY_PART_SQL),
    ("notifications_by_supplier_month", analytics_sql.NOTIFICATIONS_BY_SUPPLIER_MONTH_SQL),
    ("program_late_share", analytics_sql.PROGRAM_LATE_SHARE_SQL),
    ("reschedule_rate_by_supplier", analytics_sql.RESCHEDULE_RATE_BY_SUPPLIER_SQL),
    ("part_price_comparison", analytics_sql.PART_PRICE_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(analytics, name)(spark, root), root, sql)


def test_distinct_parts_within_five_percent(spark, medium_dir):
    got = {r[0]: r[1] for r in analytics.approx_distinct_parts_per_supplier(spark, medium_dir).collect()}
    exact = duckdb_for(medium_dir).sql(
        "SELECT supplier_id, count(DISTINCT pn) FROM po_lines WHERE supplier_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for sid, n in exact:
        assert abs(got[sid] - n) <= 0.05 * n


def test_receipt_delay_quantiles_rank_error(spark, medium_dir):
    got = {r["supplier_id"]: r for r in analytics.approx_receipt_delay_quantiles(spark, medium_dir).collect()}
    exact = duckdb_for(medium_dir).sql(
        "WITH " + analytics_sql.RECEIPT_CTE + """
        SELECT supplier_id, list(CAST(receipt_date - expected_date AS INT) ORDER BY receipt_date - expected_date)
        FROM receipt WHERE receipt_date IS NOT NULL AND expected_date IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for sid, delays in exact:
        n = len(delays)
        row = got[sid]
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, d in enumerate(delays) if d == row[name]]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in edges:
        a, b = find(("s", s)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = {}
    for s, p in edges:
        groups.setdefault(find(("s", s)), (set(), set()))
        groups[find(("s", s))][0].add(s)
        groups[find(("s", s))][1].add(p)
    out = {}
    for sups, parts in groups.values():
        for s in sups:
            out[s] = (min(sups), len(sups), len(parts))
    return out


def test_components_match_union_find(spark, small_dir):
    edges = duckdb_for(small_dir).sql(
        "SELECT DISTINCT supplier_id, pn FROM po_lines WHERE po IS NOT NULL AND supplier_id IS NOT NULL "
        "AND pn IS NOT NULL"
    ).fetchall()
    want = _brute_components(edges)
    got = {r[0]: (r[1], r[2], r[3]) for r in analytics.supplier_part_components(spark, small_dir).collect()}
    assert got == want


def test_components_on_a_made_up_graph(spark):
    # made-up edges: two components, one of them a chain needing several rounds
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (9, "z")]
    df = spark.createDataFrame(edges, "supplier_id bigint, pn string")
    got = {r[0]: (r[1], r[2], r[3]) for r in analytics.supplier_components_frame(df).collect()}
    assert got == _brute_components(edges)


def test_weekly_late_forecast_has_one_row_per_area(spark, small_dir):
    f = analytics.weekly_late_forecast(spark, small_dir)
    assert f.count() == f.select("area").distinct().count() > 0
    assert f.where(F.col("forecast_late") < 0).count() == 0


def test_dense_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    from procurelens.operators.ranking import dense_rank_desc

    # made-up scores with ties and nulls, spread over several partitions
    rows = [(i, None if i % 7 == 0 else float((i * 37) % 23)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, score double").repartition(5)
    got = {r["id"]: r["rank"] for r in dense_rank_desc(df, "score").collect()}
    want = {
        r["id"]: (r["rank"] if r["score"] is not None else None)
        for r in df.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("score").desc()))).collect()
    }
    assert got == want


def test_forecast_matches_least_squares_by_hand(spark, small_dir):
    import numpy as np

    from procurelens.plans.history import history_frame
    from procurelens.plans.weekly import WeeklyInputs

    hist = history_frame(spark, WeeklyInputs.load(spark, small_dir))
    series = {}
    for r in hist.groupBy("area", "batch_date").agg(F.sum("late").alias("late")).collect():
        series.setdefault(r["area"], []).append((r["batch_date"], r["late"]))
    got = {r["area"]: r for r in analytics.area_late_forecast(hist).collect()}
    assert set(got) == set(series)
    for area, points in series.items():
        points.sort()
        last = points[-1][0]
        recent = [((d - last).days / 7, v) for d, v in points if (last - d).days < 56]
        x = np.array([p[0] for p in recent])
        y = np.array([p[1] for p in recent], dtype=float)
        if len(recent) >= 2 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
            want = max(intercept + slope, 0.0)
        else:
            want = max(float(y.mean()), 0.0)
        assert abs(got[area]["forecast_late"] - want) < 1e-6
        assert got[area]["weeks_used"] == len(recent)


def test_components_on_a_long_made_up_chain(spark):
    # made-up chain: supplier i shares part i with supplier i + 1
    n = 120
    edges = [(i, f"p{i}") for i in range(n)] + [(i + 1, f"p{i}") for i in range(n - 1)]
    df = spark.createDataFrame(edges, "supplier_id bigint, pn string")
    got = {r[0]: (r[1], r[2], r[3]) for r in analytics.supplier_components_frame(df).collect()}
    assert got == _brute_components(edges)
