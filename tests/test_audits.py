"""Data-quality audits against reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelens.plans import audits, audits_sql
from tests.oracle import assert_same_rows

CASES = [
    ("comment_classification", audits_sql.COMMENT_CLASSIFICATION_SQL),
    ("comment_rule_mix", audits_sql.COMMENT_RULE_MIX_SQL),
    ("comment_validation_reasons", audits_sql.COMMENT_VALIDATION_REASONS_SQL),
    ("comment_duplicate_keys", audits_sql.COMMENT_DUPLICATE_KEYS_SQL),
    ("comment_file_quality", audits_sql.COMMENT_FILE_QUALITY_SQL),
    ("latest_comment_per_line", audits_sql.LATEST_COMMENT_PER_LINE_SQL),
    ("orphan_comments", audits_sql.ORPHAN_COMMENTS_SQL),
    ("lookup_duplicate_keys", audits_sql.LOOKUP_DUPLICATE_KEYS_SQL),
    ("unmapped_peps", audits_sql.UNMAPPED_PEPS_SQL),
    ("unowned_suppliers", audits_sql.UNOWNED_SUPPLIERS_SQL),
    ("supplier_name_changes", audits_sql.SUPPLIER_NAME_CHANGES_SQL),
    ("unmatched_notifications", audits_sql.UNMATCHED_NOTIFICATIONS_SQL),
    ("unparsed_due_dates", audits_sql.UNPARSED_DUE_DATES_SQL),
    ("snapshot_key_conflicts", audits_sql.SNAPSHOT_KEY_CONFLICTS_SQL),
    ("correction_impact", audits_sql.CORRECTION_IMPACT_SQL),
    ("stale_comments", audits_sql.STALE_COMMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(audits, name)(spark, root), root, sql)


def test_audit_sample_is_reproducible_and_bounded(spark, small_dir):
    a = audits.comment_audit_sample(spark, small_dir, k=3, seed=5)
    b = audits.comment_audit_sample(spark, small_dir, k=3, seed=5)
    rows = sorted(a.collect())
    assert rows == sorted(b.collect()) and rows
    per_file = a.groupBy("source_file").count().agg(F.max("count")).first()[0]
    assert per_file <= 3
    assert all(".xlsx" in r["source_file"] for r in rows)
    eligible = audits.classified_comments(
        spark.read.parquet(small_dir + "/buyer_comments.parquet")
        .where(F.col("source_file").contains(".xlsx") & F.col("comment").isNotNull())
    ).where(F.col("rule").isNull())
    expected = eligible.groupBy("source_file").count().select(F.least("count", F.lit(3)).alias("n"))
    assert a.count() == expected.agg(F.sum("n")).first()[0]


def test_conflicting_rows_differ_when_a_value_moves_to_another_column(spark, small_dir, tmp_path):
    lines = spark.read.parquet(small_dir + "/po_lines.parquet")
    row = {**lines.where("po is not null").first().asDict(), "source_file": "a.xlsx"}
    rows = [row | {"pos": 1, "source_row": 1, "date_grd": "x", "center": None}, row | {"pos": 1, "source_row": 2, "date_grd": None, "center": "x"},
            row | {"pos": 2, "source_row": 3}, row | {"pos": 2, "source_row": 4}]
    spark.createDataFrame(rows, lines.schema).write.parquet(f"{tmp_path}/po_lines.parquet")
    found = audits.snapshot_key_conflicts(spark, str(tmp_path)).collect()
    assert {(r.pos, r.row_count, r.differing) for r in found} == {(1, 2, True), (2, 2, False)}
