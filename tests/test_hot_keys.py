"""Hot keys stay exact: a line with very many comments, a file row landed many
times, one supplier holding most lines. Inputs are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from procurelens.operators import enrich, kpis, snapshots

B = dt.date(2026, 3, 2)
LOADED = dt.datetime(2026, 3, 3, 6, 0)


def _lines(spark, rows):
    schema = ("batch_date date, po bigint, pos int, ev int, supplier_id bigint, supplier string, pep string, "
              "date_doc timestamp_ntz, date_stat string, qty double, qty_del double, date_grd string, "
              "final_delivery string, source_file string, source_row bigint, loaded_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_many_comments_on_one_line_all_kept(spark):
    lines = _lines(spark, [(B, 1, 10, 1, 7, "S", "P", None, "2026-02-01", 5.0, 0.0, None, None, "f", 2, LOADED),
                           (B, 2, 10, 1, 7, "S", "P", None, "2026-02-01", 5.0, 0.0, None, None, "f", 3, LOADED)])
    n = 3000
    comments = spark.range(n).select(
        F.lit(B).alias("batch_date"), F.lit(1).cast("bigint").alias("po"), F.lit(10).alias("pos"),
        F.lit(1).alias("ev"), F.format_string("(01/02/2026) SHIPPED note %d", "id").alias("comment"),
        F.lit("c.xlsx").alias("source_file"), (F.col("id") + 2).alias("source_row"), F.lit(LOADED).alias("loaded_at"),
    ).repartition(8)
    joined = enrich.attach_comments(snapshots.with_delivered(snapshots.weekly_lines(lines)), comments)
    counts = {r["po"]: r["count"] for r in joined.groupBy("po").count().collect()}
    assert counts == {1: n, 2: 1}


def test_file_row_landed_many_times_counts_once(spark):
    copies = 2000
    row = (B, 1, 10, 1, 7, "S", "P", None, "2026-02-01", 5.0, 0.0, None, None, "f", 2, LOADED)
    lines = _lines(spark, [row] * copies).repartition(8)
    assert snapshots.weekly_lines(lines).count() == 1
    assert snapshots.landed_once(lines).count() == 1


def test_one_supplier_with_most_lines_sums_exactly(spark):
    rows = []
    for i in range(4000):
        supplier = "HOT" if i % 10 else f"S{i}"
        rows.append((B, i, 10, 1, 7, supplier, "P", None, "2026-02-01", 5.0, 0.0, None, None, "f", i + 2, LOADED))
    facts = (
        snapshots.with_delivered(snapshots.weekly_lines(_lines(spark, rows).repartition(8)))
        .withColumn("program", F.lit("PROG")).withColumn("area", F.lit("A")).withColumn("buyer", F.lit("B"))
        .withColumn("comment_valid", F.lit(False))
    )
    late = {r["supplier"]: r["late"] for r in kpis.kpi_late_parts(facts).collect()}
    assert late["HOT"] == 3600 and len(late) == 401
