"""Catalog reports against reference SQL, and checks of the approximate and load jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from procurelens.plans import catalog, catalog_sql
from procurelens.sources.sinks import VersionedTable
from tests.oracle import assert_same_rows, duckdb_for

CASES = [
    ("catalog_variants", catalog_sql.CATALOG_VARIANTS_SQL),
    ("latest_variant_prices", catalog_sql.LATEST_VARIANT_PRICES_SQL),
    ("brands_for_title", catalog_sql.BRANDS_FOR_TITLE_SQL),
    ("max_latest_price", catalog_sql.MAX_LATEST_PRICE_SQL),
    ("catalog_orphans", catalog_sql.CATALOG_ORPHANS_SQL),
    ("catalog_duplicate_keys", catalog_sql.CATALOG_DUPLICATE_KEYS_SQL),
    ("price_as_of", catalog_sql.PRICE_AS_OF_SQL),
    ("price_change_events", catalog_sql.PRICE_CHANGE_EVENTS_SQL),
    ("title_brand_price_range", catalog_sql.TITLE_BRAND_PRICE_RANGE_SQL),
    ("brand_catalog_counts", catalog_sql.BRAND_CATALOG_COUNTS_SQL),
    ("catalog_name_merge", catalog_sql.CATALOG_NAME_MERGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(catalog, name)(spark, root), root, sql)


def test_brands_for_title_ignores_case_of_parameter(spark, small_dir):
    a = sorted(r[0] or "" for r in catalog.brands_for_title(spark, small_dir, "pleated SKIRT").collect())
    b = sorted(r[0] or "" for r in catalog.brands_for_title(spark, small_dir).collect())
    assert a == b and a


def test_price_quantiles_rank_error(spark, medium_dir):
    got = {r["brand_id"]: r for r in catalog.approx_price_quantiles_by_brand(spark, medium_dir).collect()}
    con = duckdb_for(medium_dir)
    exact = con.sql("WITH " + catalog_sql.CURRENT_CTE + """
        SELECT c.brand_id, list(cp.price ORDER BY cp.price) AS prices
        FROM current_price cp JOIN (SELECT DISTINCT id, clothes_id FROM clothes_attributes) v
          ON cp.clothes_attributes_id = v.id JOIN clothes c ON v.clothes_id = c.id
        GROUP BY c.brand_id""").fetchall()
    assert len(exact) == len(got)
    for brand_id, prices in exact:
        row = got[brand_id]
        n = len(prices)
        assert row["n"] == n
        tol = max(1, 0.01 * n)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_number_missing_ids_is_dense_and_keeps_existing(spark):
    # made-up catalog rows, some without ids
    rows = [(5, "a"), (None, "b"), (2, "c"), (None, "d"), (None, "e")]
    df = spark.createDataFrame(rows, "id bigint, title string").repartition(3)
    out = catalog.number_missing_ids(df).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == [2, 5, 6, 7, 8]
    assert {r["title"] for r in out} == {"a", "b", "c", "d", "e"}


def test_catalog_load_reports_every_table(spark, odd_dir, tmp_path):
    report_df = catalog.catalog_load(spark, odd_dir, str(tmp_path / "catalog"))
    assert_same_rows(report_df, odd_dir, catalog_sql.CATALOG_LOAD_SQL)
    report = report_df.collect()
    assert len(report) == 7
    con = duckdb_for(odd_dir)
    for r in report:
        assert r["rows"] == con.sql(f"SELECT count(*) FROM {r['table_name']}").fetchall()[0][0]
        stored = VersionedTable(spark, str(tmp_path / "catalog" / r["table_name"])).read()
        assert stored.where(F.col("id").isNull()).count() == 0
