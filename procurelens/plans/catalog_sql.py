"""Reference SQL (DuckDB dialect) for the catalog reports in ``catalog``."""

from __future__ import annotations

LATEST_CTE = """
latest AS (
  SELECT DISTINCT clothes_attributes_id, listed AS latest_date, price FROM (
    SELECT *, max(listed) OVER (PARTITION BY clothes_attributes_id) AS m
    FROM price_listing WHERE clothes_attributes_id IS NOT NULL AND listed IS NOT NULL)
  WHERE listed = m
)"""

CURRENT_CTE = LATEST_CTE + """,
current_price AS (
  SELECT clothes_attributes_id, max(price) AS price FROM latest GROUP BY 1 HAVING max(price) IS NOT NULL
)"""

PRODUCTS_CTE = """
products AS (
  SELECT c.id AS product_id, t.title, b.brand
  FROM clothes c JOIN title t ON c.title_id = t.id JOIN brand b ON c.brand_id = b.id
)"""

VARIANTS_CTE = """
variants AS (SELECT DISTINCT id, clothes_id, color_id FROM clothes_attributes)"""

LATEST_VARIANT_PRICES_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest"

CATALOG_VARIANTS_SQL = "WITH " + PRODUCTS_CTE + "," + VARIANTS_CTE + """
SELECT v.id AS variant_id, p.product_id, p.title, p.brand, col.color
FROM variants v JOIN products p ON v.clothes_id = p.product_id JOIN color col ON v.color_id = col.id"""

BRANDS_FOR_TITLE_SQL = "WITH " + PRODUCTS_CTE + """
SELECT min(brand) AS brand FROM products WHERE lower(title) = lower('Pleated Skirt')
GROUP BY lower(brand)"""

MAX_LATEST_PRICE_SQL = "WITH " + LATEST_CTE + "," + PRODUCTS_CTE + "," + VARIANTS_CTE + """,
top_brand AS (
  SELECT b.brand FROM (
    SELECT brand_id, count(*) AS n FROM clothes WHERE brand_id IS NOT NULL GROUP BY 1
    ORDER BY n DESC, brand_id ASC LIMIT 1) x JOIN brand b ON b.id = x.brand_id
)
SELECT max(l.price) AS max_price
FROM variants v
JOIN color col ON v.color_id = col.id
JOIN products p ON v.clothes_id = p.product_id
JOIN top_brand tb ON lower(p.brand) = lower(tb.brand)
JOIN latest l ON l.clothes_attributes_id = v.id
WHERE lower(p.title) = lower('Pleated Skirt')"""

CATALOG_ORPHANS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'clothes' AS child_table, 'title_id' AS fk_column, id AS child_id, title_id AS fk_value
  FROM clothes WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT id FROM title)
  UNION ALL
  SELECT 'clothes', 'brand_id', id, brand_id
  FROM clothes WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT id FROM brand)
  UNION ALL
  SELECT 'clothes', 'material_id', id, material_id
  FROM clothes WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT id FROM material)
  UNION ALL
  SELECT 'clothes_attributes', 'clothes_id', id, clothes_id
  FROM clothes_attributes WHERE clothes_id IS NOT NULL AND clothes_id NOT IN (SELECT id FROM clothes)
  UNION ALL
  SELECT 'clothes_attributes', 'color_id', id, color_id
  FROM clothes_attributes WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT id FROM color)
  UNION ALL
  SELECT 'price_listing', 'clothes_attributes_id', id, clothes_attributes_id
  FROM price_listing WHERE clothes_attributes_id IS NOT NULL
    AND clothes_attributes_id NOT IN (SELECT id FROM clothes_attributes WHERE id IS NOT NULL)
)"""


def _dup(table: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, id, count(*) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x WHERE x.id IS NOT DISTINCT FROM g.id)) AS distinct_rows
  FROM {table} g GROUP BY id HAVING id IS NULL OR count(*) > 1"""


CATALOG_DUPLICATE_KEYS_SQL = "\nUNION ALL".join(
    _dup(t) for t in ("title", "brand", "material", "color", "clothes", "clothes_attributes", "price_listing")
)

PRICE_AS_OF_SQL = """
WITH d AS (
  SELECT clothes_attributes_id, listed, max(price) AS price, count(DISTINCT price) AS prices_on_date
  FROM price_listing
  WHERE clothes_attributes_id IS NOT NULL AND listed IS NOT NULL AND listed <= DATE '2025-01-01'
    AND price IS NOT NULL
  GROUP BY 1, 2
)
SELECT clothes_attributes_id, listed AS as_of_date, price, prices_on_date FROM (
  SELECT *, row_number() OVER (PARTITION BY clothes_attributes_id ORDER BY listed DESC) AS rn FROM d)
WHERE rn = 1"""

PRICE_CHANGE_EVENTS_SQL = """
WITH d AS (
  SELECT clothes_attributes_id, listed, max(price) AS price FROM price_listing
  WHERE clothes_attributes_id IS NOT NULL AND listed IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT *, lag(listed) OVER w AS previous_listed, lag(price) OVER w AS previous_price
  FROM d WINDOW w AS (PARTITION BY clothes_attributes_id ORDER BY listed)
)
SELECT clothes_attributes_id, listed, previous_listed, previous_price, price,
       CAST(price - previous_price AS DECIMAL(11, 0)) AS change
FROM l WHERE previous_listed IS NOT NULL AND price <> previous_price"""

TITLE_BRAND_PRICE_RANGE_SQL = "WITH " + CURRENT_CTE + "," + PRODUCTS_CTE + "," + VARIANTS_CTE + """
SELECT min(p.title) AS title, min(p.brand) AS brand, count(DISTINCT v.id) AS variants,
       min(cp.price) AS min_price, max(cp.price) AS max_price, avg(CAST(cp.price AS DOUBLE)) AS avg_price
FROM current_price cp JOIN variants v ON cp.clothes_attributes_id = v.id
JOIN products p ON v.clothes_id = p.product_id
GROUP BY lower(p.title), lower(p.brand)"""

BRAND_CATALOG_COUNTS_SQL = """
WITH pr AS (SELECT brand_id, count(DISTINCT id) AS products FROM clothes GROUP BY brand_id),
va AS (
  SELECT c.brand_id, count(DISTINCT a.id) AS variants,
         count(DISTINCT CASE WHEN a.id IN (SELECT clothes_attributes_id FROM price_listing
                                            WHERE price IS NOT NULL AND clothes_attributes_id IS NOT NULL)
                             THEN a.id END) AS priced_variants
  FROM clothes_attributes a JOIN clothes c ON a.clothes_id = c.id GROUP BY c.brand_id
)
SELECT pr.brand_id, pr.products, coalesce(va.variants, 0) AS variants,
       coalesce(va.priced_variants, 0) AS priced_variants
FROM pr LEFT JOIN va ON pr.brand_id IS NOT DISTINCT FROM va.brand_id"""


def _load_report(table: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, count(*) AS rows, count(*) - count(id) AS numbered,
         CASE WHEN count(id) > 0 THEN min(id) WHEN count(*) > 0 THEN 1 END AS min_id,
         CASE WHEN count(*) > 0 THEN coalesce(max(id), 0) + count(*) - count(id) END AS max_id
  FROM {table}"""


CATALOG_LOAD_SQL = "\nUNION ALL".join(
    _load_report(t) for t in ("title", "brand", "material", "color", "clothes", "clothes_attributes", "price_listing")
)

CATALOG_NAME_MERGE_SQL = """
WITH title_kept AS (
  SELECT id, min(kept) AS kept FROM (
    SELECT id, min(id) OVER (PARTITION BY lower(trim(title, ' '))) AS kept FROM title WHERE title IS NOT NULL)
  GROUP BY id
), brand_kept AS (
  SELECT id, min(kept) AS kept FROM (
    SELECT id, min(id) OVER (PARTITION BY lower(trim(brand, ' '))) AS kept FROM brand WHERE brand IS NOT NULL)
  GROUP BY id
), material_kept AS (
  SELECT id, min(kept) AS kept FROM (
    SELECT id, min(id) OVER (PARTITION BY lower(trim(material, ' '))) AS kept FROM material WHERE material IS NOT NULL)
  GROUP BY id
)
SELECT c.id, coalesce(t.kept, title_id) AS title_id, coalesce(b.kept, brand_id) AS brand_id,
       coalesce(m.kept, material_id) AS material_id
FROM clothes c LEFT JOIN title_kept t ON title_id = t.id LEFT JOIN brand_kept b ON brand_id = b.id
LEFT JOIN material_kept m ON material_id = m.id"""
