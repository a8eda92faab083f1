"""Physical-plan checks: the weekly KPI plan stays on the JVM, prunes columns at
the scan, and limits repeated keys before the shuffle."""

from __future__ import annotations

import datetime as dt

from procurelens.plans import audits, catalog, models, phrasebook, weekly
from procurelens.session import stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sent_to_all_nodes(df) -> list[str]:
    """The part of the plan below each broadcast."""
    lines = [(len(line) - len(line.lstrip(" :+-|")), line) for line in _plan(df).splitlines()]
    found = []
    for at, (depth, line) in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((end for end in range(at + 1, len(lines)) if lines[end][0] <= depth), len(lines))
            found.append("\n".join(text for _, text in lines[at:below]))
    return found


def test_kpi_plan_has_no_python_and_partial_top1(spark, small_dir):
    plan = _plan(weekly.kpi_all_stacked(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = weekly.kpi_late_parts(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    # ack_text is a long free-text column no KPI needs.
    assert "ack_text" not in text
    assert "PushedFilters: [IsNotNull(po)" in text or "isnotnull(po" in text


def test_price_plan_pushes_filters(spark, small_dir):
    text = _plan(catalog.price_as_of(spark, small_dir))
    assert "PushedFilters" in text and "listed" in text


def test_runs_of_texts_are_not_sent_to_all_nodes(spark):
    texts = spark.createDataFrame([(1, "waiting for parts", dt.date(2026, 1, 5)), (2, "still waiting for parts", None)], "id long, text string, since date")
    found = phrasebook.fitting_phrases(stored(texts, "texts"))
    assert not any("Generate" in part for part in _sent_to_all_nodes(found))
    assert sorted(row.text for row in found.collect()) == ["still waiting for parts", "waiting for parts"]


def test_risk_labels_send_only_the_calendar_to_all_nodes(spark, small_dir):
    lines = models.snapshot(spark.read.parquet(small_dir + "/po_lines.parquet"))
    sent = _sent_to_all_nodes(models._labelled_candidates(lines, models.risk_features(lines)))
    assert all("Aggregate" in part for part in sent)


def test_key_conflicts_shuffle_no_contents(spark, small_dir):
    lines = [line for line in _plan(audits.snapshot_key_conflicts(spark, small_dir)).splitlines() if "supplier_id" in line]
    assert lines and all("xxhash64" in line or "FileScan" in line for line in lines)
