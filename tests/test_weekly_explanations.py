"""KPIs on other days, causes of delays, drivers of delivery rates and suggested keywords.

Lines, comments and notes are made up where the test builds them.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from procurelens.plans import analytics, any_day, delay_causes, delivery_drivers, phrasebook, weekly
from tests.oracle import assert_same_rows, rows_of_spark

MONDAYS = [dt.date(2026, 1, 5) + dt.timedelta(7 * i) for i in range(5)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("report, sql", [
    (any_day.kpi_as_of_any_day, any_day.KPI_AS_OF_ANY_DAY_SQL),
    (delay_causes.delay_causes, delay_causes.DELAY_CAUSES_SQL),
    (delivery_drivers.otd_change_drivers, delivery_drivers.OTD_CHANGE_DRIVERS_SQL),
    (phrasebook.comment_phrasebook, phrasebook.COMMENT_PHRASEBOOK_SQL),
])
def test_equals_sql(spark, request, folder, report, sql):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(report(spark, root), root, sql)


def test_mondays_are_the_weekly_kpis_and_other_days_keep_their_counts(spark, small_dir):
    monday = dt.date(2026, 3, 2)
    days = [monday + dt.timedelta(i) for i in range(7)]
    week = any_day.kpi_as_of_any_day(spark, small_dir, days).cache()
    first = week.where(F.col("as_of") == monday).drop("as_of")
    assert rows_of_spark(first) == rows_of_spark(weekly.kpi_all_stacked(spark, small_dir, monday))
    sums = week.groupBy("as_of", "batch_date").agg(*[F.sum(name) for name in ("scheduled", "delivered", "rejections", "total_lines", "late")]).collect()
    assert {row.as_of for row in sums} == set(days) and len({tuple(row)[1:6] for row in sums}) == 1
    late = [row[6] for row in sorted(sums)]
    assert late == sorted(late) and late[0] < late[-1]
    one = any_day.kpi_as_of_any_day(spark, small_dir, [days[5]])
    assert rows_of_spark(one) == rows_of_spark(week.where(F.col("as_of") == days[5]))
    assert any_day.kpi_as_of_any_day(spark, small_dir, [dt.date(2020, 1, 1)]).count() == 0


def test_causes_add_up_to_late_lines(spark, small_dir):
    causes = delay_causes.delay_causes(spark, small_dir)
    assert causes.where("announced > lines or lines > late_weeks").count() == 0
    by_supplier = causes.groupBy("supplier_id").agg(F.sum("late_weeks"))
    aging = analytics.late_lines_aging(spark, small_dir).groupBy("supplier_id").agg(F.sum("lines"))
    assert rows_of_spark(by_supplier) == rows_of_spark(aging)


def test_cause_announced_before_the_line_is_late(spark):
    weeks = [(1, MONDAYS[0], False, "DELAY"), (1, MONDAYS[1], True, "DELAY"), (1, MONDAYS[2], True, "RMA"), (1, MONDAYS[3], True, "DELAY"),
             (2, MONDAYS[0], True, "DELAY"), (2, MONDAYS[1], False, "RMA"), (2, MONDAYS[2], True, "RMA"), (3, MONDAYS[0], False, "RMA")]
    rows = [(po, None, 1, 7, *week) for po, *week in weeks]
    causes = spark.createDataFrame(rows, "po long, pos int, ev int, supplier_id long, batch_date date, late boolean, cause string")
    found = {tuple(row) for row in delay_causes.causes_by_supplier(causes).collect()}
    assert found == {(7, "DELAY", 3, 2, 1), (7, "RMA", 2, 2, 0)}


def test_effects_of_suppliers(spark):
    rows = [(MONDAYS[0], "A", "x", 8, 4), (MONDAYS[0], "A", "y", 2, 2), (MONDAYS[1], "A", "x", 5, 5), (MONDAYS[1], "A", "z", 5, 0),
            (MONDAYS[3], "A", "x", 1, 1), (MONDAYS[1], "B", "x", 1, 1)]
    deliveries = spark.createDataFrame(rows, "batch_date date, area string, supplier string, scheduled long, delivered long")
    found = {row.supplier: row for row in delivery_drivers.change_drivers(deliveries).collect()}
    assert set(found) == {"x", "y", "z"} and {row.batch_date for row in found.values()} == {MONDAYS[1]}
    assert found["x"].own_effect == pytest.approx(0.5 * 0.5) and found["x"].mix_effect == pytest.approx(-0.3 * -0.1)
    assert found["y"].own_effect == 0 and found["y"].mix_effect == pytest.approx(-0.2 * 0.4)
    assert found["z"].own_effect == 0 and found["z"].mix_effect == pytest.approx(0.5 * -0.6)
    assert sum(row.own_effect + row.mix_effect for row in found.values()) == pytest.approx(found["x"].area_change)


def test_effects_sum_to_the_change_of_the_area(spark, small_dir):
    effects = delivery_drivers.otd_change_drivers(spark, small_dir).groupBy("batch_date", "area").agg(
        F.sum(F.col("own_effect") + F.col("mix_effect")).alias("effects"), F.max("area_change").alias("change"))
    assert effects.count() and effects.where("abs(effects - change) > 1e-9").count() == 0


def notes_of(spark, rows):
    return spark.createDataFrame(
        [(comment, restated, batch, "notes.xlsx", n, dt.datetime(2026, 1, 5)) for n, (batch, comment, restated) in enumerate(rows)],
        "comment string, restated string, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")


def test_longest_earlier_phrase_decides(spark):
    sent, late = "(05/01/2026) SHIPPED", "(05/01/2026) DELAY"
    rows = [
        (MONDAYS[0], "Sent", sent), (MONDAYS[0], "will come later", late), (MONDAYS[0], "", sent), (MONDAYS[0], "não vem", "free text"),
        (MONDAYS[1], "it was SENT today", late), (MONDAYS[1], "sent, rest will come LATER", None), (MONDAYS[1], "sent", late), (MONDAYS[1], "não vem", late),
        (MONDAYS[2], "sent", late), (MONDAYS[2], "", None), (MONDAYS[2], "ele diz que NÃO VEM", None), (MONDAYS[3], "sent", None)]
    found = {row.source_row: (row.phrase, row.category, row.times) for row in phrasebook.suggest_keywords(notes_of(spark, rows)).collect()}
    none = (None, None, None)
    assert [found[n] for n in range(len(rows))] == [
        none, none, none, none, ("sent", "SHIPPED", 1), ("will come later", "DELAY", 1), ("sent", "SHIPPED", 1), none,
        ("sent", "DELAY", 1), none, ("não vem", "DELAY", 1), ("sent", "DELAY", 2)]


def test_phrases_equal_a_search_of_all_pairs(spark):
    choose = random.Random(5)
    texts = {"".join(choose.choices("abé ", k=choose.choice((1, 2, 5, 7, 8, 9, 12, 40, 3000)))) for _ in range(300)}
    texts |= {text[5:5 + size] for text in texts for size in (8, 11, 30) if len(text) > 35}
    rows = [(n, text, MONDAYS[0] if n % 3 else None) for n, text in enumerate(sorted(texts))]
    found = phrasebook.fitting_phrases(spark.createDataFrame(rows, "id long, text string, since date")).collect()
    phrases = [text for _, text, since in rows if since]
    assert len(found) == len(set(found))
    assert {(row.text, row.phrase) for row in found} == {(text, phrase) for text in texts for phrase in phrases if phrase in text}


def test_no_notes(spark):
    assert phrasebook.suggest_keywords(notes_of(spark, [])).count() == 0
