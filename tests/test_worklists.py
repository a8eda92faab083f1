"""Worklists for buyers. Lines and comments are made up where the test builds them."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from procurelens.plans.worklists import BUYER_COMMENT_WORKLISTS_SQL, buyer_comment_worklists, with_previous_comment
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_worklists_and_their_files(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    lists = buyer_comment_worklists(spark, root, str(tmp_path / "lists"))
    assert assert_same_rows(lists, root, BUYER_COMMENT_WORKLISTS_SQL)
    files = glob.glob(f"{tmp_path}/lists/*/*/*.csv")
    assert len(files) == lists.select("batch_date", "buyer").distinct().count()
    back = spark.read.csv(str(tmp_path / "lists"), header=True, multiLine=True, escape='"')
    assert back.columns == ["PO", "Pos", "Ev", "OBS SOI", "batch_date", "buyer"]
    assert back.count() == lists.count()
    assert back.where("`OBS SOI` is not null").count() == lists.where("previous_comment <> ''").count()


def test_a_line_with_a_long_history_of_comments(spark):
    first = dt.date(2020, 1, 6)
    weeks = [first + dt.timedelta(7 * i) for i in range(100)]
    notes = [(1, 1, 1, f"week {i}, note {n}\nmore", week, "x.xlsx", n, dt.datetime(2020, 1, 1) + dt.timedelta(i, n))
             for i, week in enumerate(weeks) if i % 3 == 0 for n in range(300)]
    comments = spark.createDataFrame(
        notes, "po long, pos int, ev int, comment string, batch_date date, source_file string, source_row long, loaded_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, 1, week) for week in weeks] + [(1, None, 1, weeks[9]), (2, 1, 1, weeks[9])], "po long, pos int, ev int, batch_date date")
    found = with_previous_comment(lines, comments)
    assert found.count() == len(weeks) + 2
    for row in found.where("po = 1 and pos = 1").collect():
        i = (row.batch_date - first).days // 7
        last = (i - 1) // 3 * 3
        assert (row.previous_comment, row.previous_batch) == ((f"week {last}, note 299\nmore", weeks[last]) if i else (None, None))
    assert found.where("pos is null or po = 2").select(F.count("previous_comment")).first()[0] == 0
