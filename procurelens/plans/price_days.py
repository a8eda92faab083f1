"""Price levels for every day of a period, without a row for every price and day.

A price holds until the next listing. Instead of joining days with these
periods, each listing says by how much it changes its brand's totals; running
sums of the changes are the totals of each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.sources.tables import Tables

DEFAULT_START, DEFAULT_END = dt.date(2019, 1, 1), dt.date(2026, 6, 30)
COMPARED_DAYS = 30
TOTALS = ("variants", "prices", "reduced")


def _changes(price_listing: DataFrame, days: int) -> DataFrame:
    """By variant and day: changes of 1 if it is priced, of its price, and of 1 if that is below the price ``days`` ago."""
    known = price_listing.where("clothes_attributes_id is not null and listed is not null and price is not null")
    # A variant has at most one row for each day from here on, however often it is listed.
    listed = known.groupBy(F.col("clothes_attributes_id").alias("variant"), F.col("listed").alias("day")).agg(F.max("price").alias("price"))
    before = listed.select("variant", F.date_add("day", days).alias("day"), F.col("price").alias("before"))
    by_day = listed.unionByName(before, allowMissingColumns=True).groupBy("variant", "day").agg(F.max("price").alias("price"), F.max("before").alias("before"))
    in_order = Window.partitionBy("variant").orderBy("day")
    price, before = (F.last(name, ignorenulls=True).over(in_order) for name in ("price", "before"))
    state = by_day.select("variant", "day", F.lit(1).alias("variants"), price.alias("prices"), F.coalesce(price < before, F.lit(False)).cast("int").alias("reduced"))
    return state.select("variant", "day", *[(F.col(name) - F.coalesce(F.lag(name).over(in_order), F.lit(0))).alias(name) for name in TOTALS])


def daily_prices(
    price_listing: DataFrame, variants: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, days: int = COMPARED_DAYS
) -> DataFrame:
    """``(brand_id, day, variants, avg_price, reduced)`` for each day of a period on which a brand has a priced variant.

    ``variants(variant, brand_id)`` says whose variants they are; a null brand is
    one of its own. ``reduced`` variants cost less than ``days`` days before.
    Days of listings before ``start`` count as ``start``.
    """
    changes = _changes(price_listing, days).where(F.col("day") <= end).withColumn("day", F.greatest("day", F.lit(start)))
    by_brand = changes.join(variants, "variant").groupBy("brand_id", "day").agg(*[F.sum(name).alias(name) for name in TOTALS])
    in_order = Window.partitionBy("brand_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(end))
    totals = by_brand.select("brand_id", "day", until.alias("until"), *[F.sum(name).over(in_order).alias(name) for name in TOTALS])
    return totals.withColumn("day", F.explode(F.sequence("day", "until"))).select(
        "brand_id", "day", "variants", (F.col("prices").cast("double") / F.col("variants")).alias("avg_price"), "reduced")


def brand_daily_prices(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Each brand's average price, and how many of its variants are reduced, day by day."""
    tables = Tables(spark, root)
    variants = tables.clothes_attributes.select(F.col("id").alias("variant"), "clothes_id").distinct()
    products = tables.clothes.select(F.col("id").alias("clothes_id"), "brand_id").distinct()
    return daily_prices(tables.price_listing, variants.join(products, "clothes_id").select("variant", "brand_id"), start, end)


BRAND_DAILY_PRICES_SQL = """
WITH listed AS (
  SELECT *, lead(first, 1, DATE '9999-12-31') OVER (PARTITION BY variant ORDER BY first) AS next
  FROM (SELECT clothes_attributes_id AS variant, listed AS first, max(price) AS price FROM price_listing
        WHERE clothes_attributes_id IS NOT NULL AND listed IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 DAY)),
variants AS (SELECT DISTINCT a.id AS variant, c.brand_id FROM clothes_attributes a JOIN (SELECT DISTINCT id, brand_id FROM clothes) c ON a.clothes_id = c.id)
SELECT v.brand_id, d.day, count(*) AS variants, CAST(avg(p.price) AS DOUBLE) AS avg_price, count(*) FILTER (p.price < b.price) AS reduced
FROM days d JOIN listed p ON d.day >= p.first AND d.day < p.next
JOIN variants v ON v.variant = p.variant
LEFT JOIN listed b ON b.variant = p.variant AND d.day - 30 >= b.first AND d.day - 30 < b.next
GROUP BY v.brand_id, d.day
"""
