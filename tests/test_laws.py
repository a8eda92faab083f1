"""Laws the reports promise, checked on clean and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelens.plans import analytics, audits, catalog, weekly


@pytest.fixture(params=["small_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_quarantine_and_attributed_cover_every_notification(spark, root):
    week = weekly.quality_notifications_weekly(spark, root).groupBy("batch_date").count()
    kept = weekly.qn_final_attributed(spark, root).groupBy("batch_date").count()
    held = audits.unmatched_notifications(spark, root).groupBy("batch_date").count()
    both = kept.unionByName(held).groupBy("batch_date").agg(F.sum("count").alias("count"))
    assert sorted(week.collect()) == sorted(both.select("batch_date", F.col("count").cast("bigint")).collect())


def test_duplicate_key_counts_are_ordered(spark, root):
    df = catalog.catalog_duplicate_keys(spark, root)
    assert df.where((F.col("row_count") < F.col("distinct_rows")) | (F.col("distinct_rows") < 1)).count() == 0


def test_brand_counts_are_bounded(spark, root):
    df = catalog.brand_catalog_counts(spark, root)
    assert df.where(F.col("priced_variants") > F.col("variants")).count() == 0
    products = df.agg(F.sum("products")).first()[0]
    distinct_ids = spark.read.parquet(root + "/clothes.parquet").select("id").distinct().count()
    assert products == distinct_ids


def test_price_changes_are_never_zero(spark, root):
    assert catalog.price_change_events(spark, root).where(F.col("change") == 0).count() == 0


def test_latest_prices_cover_every_dated_variant(spark, root):
    dated = spark.read.parquet(root + "/price_listing.parquet").where(
        "clothes_attributes_id IS NOT NULL AND listed IS NOT NULL"
    ).select("clothes_attributes_id").distinct().count()
    got = catalog.latest_variant_prices(spark, root).select("clothes_attributes_id").distinct().count()
    assert got == dated


def test_all_programs_variant_agrees_on_mapped_programs(spark, root):
    plain = weekly.kpi_late_parts(spark, root)
    others = weekly.kpi_late_parts_all_programs(spark, root).where(F.col("program") != "Others")
    mapped = plain.where(F.col("program") != "Others")
    assert sorted(mapped.collect()) == sorted(others.collect())


def test_comment_mix_sums_to_week_comment_rows(spark, root):
    mix = audits.comment_rule_mix(spark, root).groupBy("batch_date").agg(F.sum("comments").alias("n"))
    rows = (
        spark.read.parquet(root + "/buyer_comments.parquet")
        .where(F.col("source_file").contains(".xlsx"))
        .select("batch_date", "source_file", "source_row").distinct()
        .groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"))
    )
    assert sorted(mix.select("batch_date", F.col("n").cast("bigint")).collect()) == sorted(rows.collect())


def test_rolling_rate_and_scorecard_bounds(spark, root):
    r = analytics.supplier_otd_rolling(spark, root)
    assert r.where((F.col("otd_4w") < 0) | (F.col("otd_4w") > 1)).count() == 0
    s = analytics.supplier_scorecard(spark, root)
    assert s.where(F.col("otd").isNull() != F.col("otd_rank").isNull()).count() == 0
