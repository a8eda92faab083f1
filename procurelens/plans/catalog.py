"""Clothing catalog: products, colour variants and dated price listings.

Dimensions (``title``, ``brand``, ``material``, ``color``) have a fixed size and
are broadcast behind a row-count check; products, variants and listings grow
with the data and are joined by shuffles that Spark plans (with adaptive skew
handling for the brand that owns a large share of the products).
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.session import work_folder
from procurelens.sources.sinks import VersionedTable
from procurelens.sources.tables import CATALOG_TABLES, Tables

DEFAULT_TITLE = "Pleated Skirt"
DEFAULT_PRICE_DATE = dt.date(2025, 1, 1)

# Declared schema of each catalog table; ``id`` is the primary key.
CATALOG_SCHEMAS = {
    "title": (("id", "bigint"), ("title", "string")),
    "brand": (("id", "bigint"), ("brand", "string")),
    "material": (("id", "bigint"), ("material", "string")),
    "color": (("id", "bigint"), ("color", "string")),
    "clothes": (("id", "bigint"), ("title_id", "bigint"), ("brand_id", "bigint"), ("material_id", "bigint")),
    "clothes_attributes": (("id", "bigint"), ("clothes_id", "bigint"), ("color_id", "bigint")),
    "price_listing": (("id", "bigint"), ("clothes_attributes_id", "bigint"), ("price", "decimal(10,0)"), ("listed", "date")),
}

# The six declared references: child table, foreign-key column, parent table.
CATALOG_REFERENCES = (
    ("clothes", "title_id", "title"),
    ("clothes", "brand_id", "brand"),
    ("clothes", "material_id", "material"),
    ("clothes_attributes", "clothes_id", "clothes"),
    ("clothes_attributes", "color_id", "color"),
    ("price_listing", "clothes_attributes_id", "clothes_attributes"),
)


def variants_once(clothes_attributes: DataFrame) -> DataFrame:
    """Each variant id once (rows repeated exactly collapse)."""
    return clothes_attributes.select("id", "clothes_id", "color_id").dropDuplicates(["id"])


def products_with_names(clothes: DataFrame, title: DataFrame, brand: DataFrame) -> DataFrame:
    """Products whose title and brand rows exist, with their texts."""
    t = title.select(F.col("id").alias("title_id"), "title")
    b = brand.select(F.col("id").alias("brand_id"), "brand")
    return (
        clothes.select(F.col("id").alias("product_id"), "title_id", "brand_id")
        .join(t, "title_id")
        .join(b, "brand_id")
    )


def catalog_variants_frame(
    clothes: DataFrame, title: DataFrame, brand: DataFrame,
    clothes_attributes: DataFrame, color: DataFrame,
) -> DataFrame:
    """Every colour variant with its product's title and brand and colour name."""
    c = color.select(F.col("id").alias("color_id"), "color")
    variants = variants_once(clothes_attributes).select(
        F.col("id").alias("variant_id"), F.col("clothes_id").alias("product_id"), "color_id"
    )
    return (
        variants.join(products_with_names(clothes, title, brand), "product_id")
        .join(c, "color_id")
        .select("variant_id", "product_id", "title", "brand", "color")
    )


def latest_prices(price_listing: DataFrame) -> DataFrame:
    """Each variant's latest listing date and every distinct price listed that
    day (a null price is a row).

    Exact repeats collapse map-side; the latest date per variant is an
    aggregate (map-side combined, so a variant with very many listings is not
    gathered in one task) joined back on ``(variant, date)``."""
    dated = (
        price_listing.where(F.col("clothes_attributes_id").isNotNull() & F.col("listed").isNotNull())
        .select("clothes_attributes_id", "listed", "price")
        .distinct()
    )
    latest = dated.groupBy("clothes_attributes_id").agg(F.max("listed").alias("latest_date"))
    return dated.join(
        latest.withColumnRenamed("latest_date", "listed"), ["clothes_attributes_id", "listed"]
    ).select("clothes_attributes_id", F.col("listed").alias("latest_date"), "price")


def current_prices(price_listing: DataFrame) -> DataFrame:
    """Each variant's current price: the largest non-null price on its latest
    listing date. Variants whose latest day has only null prices are absent."""
    known = price_listing.where(F.col("clothes_attributes_id").isNotNull() & F.col("listed").isNotNull())
    latest = known.groupBy("clothes_attributes_id").agg(F.max(F.struct("listed", "price")).alias("latest"))
    return latest.select(
        "clothes_attributes_id", F.col("latest.listed").alias("latest_date"), F.col("latest.price").alias("price")
    ).where(F.col("price").isNotNull())


def brands_for_title_frame(
    clothes: DataFrame, title: DataFrame, brand: DataFrame, title_text: str = DEFAULT_TITLE
) -> DataFrame:
    """Distinct brands (ignoring case; the smallest spelling shown) of products
    whose title equals ``title_text`` ignoring case only."""
    products = products_with_names(clothes, title, brand).where(
        F.lower("title") == F.lower(F.lit(title_text))
    )
    return products.groupBy(F.lower("brand").alias("_b")).agg(F.min("brand").alias("brand")).select("brand")


def most_common_brand(clothes: DataFrame, brand: DataFrame) -> DataFrame:
    """One-row frame ``brand``: text of the brand id most frequent in clothes
    (ties: smallest id)."""
    top = (
        clothes.where(F.col("brand_id").isNotNull())
        .groupBy("brand_id").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("brand_id").asc())
        .limit(1)
    )
    return top.join(brand.select(F.col("id").alias("brand_id"), "brand"), "brand_id").select("brand")


def max_latest_price_frame(
    clothes: DataFrame, title: DataFrame, brand: DataFrame, clothes_attributes: DataFrame,
    color: DataFrame, price_listing: DataFrame, title_text: str = DEFAULT_TITLE,
    brand_text: str | DataFrame | None = None,
) -> DataFrame:
    """Highest latest price among colour variants of products with a title and
    brand (both compared ignoring case). One row; null when nothing matches."""
    if brand_text is None:
        chosen = most_common_brand(clothes, brand)
    elif isinstance(brand_text, str):
        chosen = clothes.sparkSession.createDataFrame([(brand_text,)], "brand string")
    else:
        chosen = brand_text
    chosen = chosen.select(F.lower("brand").alias("_brand_key"))
    products = (
        products_with_names(clothes, title, brand)
        .where(F.lower("title") == F.lower(F.lit(title_text)))
        .withColumn("_brand_key", F.lower("brand"))
        .join(F.broadcast(chosen), "_brand_key")
    )
    c = color.select(F.col("id").alias("color_id"))
    variants = (
        variants_once(clothes_attributes)
        .join(c, "color_id")
        .join(products.select(F.col("product_id").alias("clothes_id")), "clothes_id")
        .select(F.col("id").alias("clothes_attributes_id"))
    )
    prices = current_prices(price_listing.join(variants, "clothes_attributes_id", "left_semi"))
    return prices.agg(F.max("price").alias("max_price"))


def catalog_orphans_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key names no parent, for the six references."""
    parts = []
    for child, fk, parent in CATALOG_REFERENCES:
        keys = tables[parent].select(F.col("id").alias(fk)).distinct()
        orphans = (
            tables[child].where(F.col(fk).isNotNull())
            .join(keys, fk, "left_anti")
            .select(
                F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
                F.col("id").alias("child_id"), F.col(fk).cast("bigint").alias("fk_value"),
            )
        )
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def duplicate_keys(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Groups of ``key`` that are null or hold several rows: ``row_count`` and
    ``distinct_rows``. Exact copies collapse map-side first, so a key repeated
    many times costs little in the shuffle."""
    others = [c for c in df.columns if c != key]
    per_row = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("id"),
                "row_count", "distinct_rows")
    )


def catalog_duplicate_keys_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated ids of every catalog table, one union."""
    parts = [duplicate_keys(tables[name], name) for name in CATALOG_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_as_of_frame(price_listing: DataFrame, as_of: dt.date | str = DEFAULT_PRICE_DATE) -> DataFrame:
    """Each variant's price as of a date: its latest listing day on or before
    the date, the largest price that day and the number of distinct prices."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    per_day = (
        price_listing.where(
            F.col("clothes_attributes_id").isNotNull() & F.col("listed").isNotNull()
            & (F.col("listed") <= F.lit(day)) & F.col("price").isNotNull()
        )
        .groupBy("clothes_attributes_id", "listed")
        .agg(F.max("price").alias("price"), F.count_distinct("price").alias("prices_on_date"))
    )
    latest = per_day.groupBy("clothes_attributes_id").agg(
        F.max_by(F.struct("listed", "price", "prices_on_date"), "listed").alias("_d")
    )
    return latest.select(
        "clothes_attributes_id",
        F.col("_d.listed").alias("as_of_date"),
        F.col("_d.price").alias("price"),
        F.col("_d.prices_on_date").alias("prices_on_date"),
    )


def price_change_events_frame(price_listing: DataFrame) -> DataFrame:
    """Changes of a variant's day price (largest price of the day) between
    consecutive listing dates, cuts included; unchanged days are not listed."""
    per_day = (
        price_listing.where(
            F.col("clothes_attributes_id").isNotNull() & F.col("listed").isNotNull()
            & F.col("price").isNotNull()
        )
        .groupBy("clothes_attributes_id", "listed")
        .agg(F.max("price").alias("price"))
    )
    w = Window.partitionBy("clothes_attributes_id").orderBy("listed")
    with_prev = per_day.select(
        "clothes_attributes_id", "listed", "price",
        F.lag("listed").over(w).alias("previous_listed"),
        F.lag("price").over(w).alias("previous_price"),
    )
    return with_prev.where(
        F.col("previous_listed").isNotNull() & (F.col("price") != F.col("previous_price"))
    ).select(
        "clothes_attributes_id", "listed", "previous_listed", "previous_price", "price",
        (F.col("price") - F.col("previous_price")).cast("decimal(11,0)").alias("change"),
    )


def title_brand_price_range_frame(
    clothes: DataFrame, title: DataFrame, brand: DataFrame,
    clothes_attributes: DataFrame, price_listing: DataFrame,
) -> DataFrame:
    """Current price range per title and brand (texts compared ignoring case)."""
    priced = current_prices(price_listing).select(
        F.col("clothes_attributes_id").alias("variant_id"), "price"
    )
    variants = variants_once(clothes_attributes).select(
        F.col("id").alias("variant_id"), F.col("clothes_id").alias("product_id")
    )
    linked = priced.join(variants, "variant_id").join(products_with_names(clothes, title, brand), "product_id")
    return (
        linked.groupBy(F.lower("title").alias("_t"), F.lower("brand").alias("_b"))
        .agg(
            F.min("title").alias("title"), F.min("brand").alias("brand"),
            F.count_distinct("variant_id").alias("variants"),
            F.min("price").alias("min_price"), F.max("price").alias("max_price"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
        )
        .select("title", "brand", "variants", "min_price", "max_price", "avg_price")
    )


def brand_catalog_counts_frame(
    clothes: DataFrame, clothes_attributes: DataFrame, price_listing: DataFrame
) -> DataFrame:
    """Products, colour variants and priced variants per brand id (null included)."""
    products = clothes.select("id", "brand_id").distinct()
    priced = (
        price_listing.where(F.col("price").isNotNull())
        .select(F.col("clothes_attributes_id").alias("variant_id")).distinct()
        .withColumn("_priced", F.lit(True))
    )
    variants = (
        clothes_attributes.select(F.col("id").alias("variant_id"), F.col("clothes_id").alias("id"))
        .distinct()
        .join(products, "id")
        .join(priced, "variant_id", "left")
    )
    variant_counts = variants.groupBy("brand_id").agg(
        F.count_distinct("variant_id").alias("variants"),
        F.count_distinct(F.when(F.col("_priced"), F.col("variant_id"))).alias("priced_variants"),
    )
    product_counts = products.groupBy("brand_id").agg(F.count_distinct("id").alias("products"))
    joined = product_counts.join(
        variant_counts, product_counts["brand_id"].eqNullSafe(variant_counts["brand_id"]), "left"
    )
    return joined.select(
        product_counts["brand_id"], "products",
        F.coalesce(F.col("variants"), F.lit(0).cast("bigint")).alias("variants"),
        F.coalesce(F.col("priced_variants"), F.lit(0).cast("bigint")).alias("priced_variants"),
    )


def price_quantiles_by_brand_frame(
    clothes: DataFrame, clothes_attributes: DataFrame, price_listing: DataFrame,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quartiles of current variant prices per brand id (null
    included). ``percentile_approx`` keeps a bounded sketch per group, so a
    brand with a large share of the variants costs no more memory than others;
    rank error is about n / accuracy."""
    priced = current_prices(price_listing).select(F.col("clothes_attributes_id").alias("variant_id"), "price")
    variants = variants_once(clothes_attributes).select(
        F.col("id").alias("variant_id"), F.col("clothes_id").alias("id")
    )
    linked = priced.join(variants, "variant_id").join(clothes.select("id", "brand_id"), "id")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        linked.groupBy("brand_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "brand_id", "n",
            F.col("_q")[0].cast("decimal(10,0)").alias("q25"),
            F.col("_q")[1].cast("decimal(10,0)").alias("q50"),
            F.col("_q")[2].cast("decimal(10,0)").alias("q75"),
        )
    )


def number_missing_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Give rows without an id new ids after the largest existing one.

    Rows are numbered in file order without moving them to one task: each
    input partition counts its id-less rows, a running sum over those counts
    (one row per partition) gives every partition its offset, and rows are
    numbered within their partition."""
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id()
    )
    missing = tagged.where(F.col(key).isNull())
    counts = missing.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # The largest existing id is one number; it becomes a literal of the plan.
    top = df.agg(F.max(key)).first()[0] or 0
    numbered = (
        missing.join(F.broadcast(offsets), "_part")
        .withColumn(
            key,
            (F.lit(top) + F.col("_offset")
             + F.row_number().over(Window.partitionBy("_part").orderBy("_seq"))).cast("bigint"),
        )
    )
    cols = df.columns
    return tagged.where(F.col(key).isNotNull()).select(*cols).unionByName(numbered.select(*cols))


def typed(df: DataFrame, name: str) -> DataFrame:
    """A catalog table cast to its declared column types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in CATALOG_SCHEMAS[name]])


def load_catalog(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the seven catalog tables with declared types, number rows without
    ids, store each as a new version under ``out/<table>`` (read it back with
    ``VersionedTable(spark, path).read()``) and return a load report: per table
    the rows stored, the rows numbered, and the id range."""
    t = Tables(spark, root)
    report = []
    for name in CATALOG_TABLES:
        raw = typed(t.read(name), name)
        table = VersionedTable(spark, f"{out}/{name}")
        table.write(number_missing_ids(raw))
        stored = table.read().agg(F.count(F.lit(1)), F.min("id"), F.max("id")).first()
        numbered = raw.where(F.col("id").isNull()).count()
        report.append((name, stored[0], numbered, stored[1], stored[2]))
    # Seven summary rows, one per table.
    return spark.createDataFrame(
        report, "table_name string, rows bigint, numbered bigint, min_id bigint, max_id bigint"
    )


# ---------------------------------------------------------------------------
# Reports over a data folder: (spark, root) -> DataFrame.


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: t.read(name) for name in CATALOG_TABLES}


def catalog_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every colour variant with its product's title, brand and colour name."""
    t = Tables(spark, root)
    return catalog_variants_frame(t.clothes, t.title, t.brand, t.clothes_attributes, t.color)


def latest_variant_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each variant's latest listing date and every price listed that day."""
    return latest_prices(Tables(spark, root).price_listing)


def brands_for_title(spark: SparkSession, root: str, title_text: str = DEFAULT_TITLE) -> DataFrame:
    """Brands that offer products with a title (compared ignoring case)."""
    t = Tables(spark, root)
    return brands_for_title_frame(t.clothes, t.title, t.brand, title_text)


def max_latest_price(
    spark: SparkSession, root: str, title_text: str = DEFAULT_TITLE, brand_text: str | None = None
) -> DataFrame:
    """Highest latest price among colour variants of a title and brand
    (default brand: the one with the most products)."""
    t = Tables(spark, root)
    return max_latest_price_frame(
        t.clothes, t.title, t.brand, t.clothes_attributes, t.color, t.price_listing,
        title_text, brand_text,
    )


def catalog_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose foreign key names no parent row."""
    return catalog_orphans_frame(_tables(spark, root))


def catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids that are null or repeated in the seven catalog tables."""
    return catalog_duplicate_keys_frame(_tables(spark, root))


def price_as_of(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_PRICE_DATE) -> DataFrame:
    """Each variant's price as of a date."""
    return price_as_of_frame(Tables(spark, root).price_listing, as_of)


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Day-price changes of each variant, cuts included."""
    return price_change_events_frame(Tables(spark, root).price_listing)


def title_brand_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Current price range per title and brand."""
    t = Tables(spark, root)
    return title_brand_price_range_frame(t.clothes, t.title, t.brand, t.clothes_attributes, t.price_listing)


def brand_catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products, colour variants and priced variants per brand."""
    t = Tables(spark, root)
    return brand_catalog_counts_frame(t.clothes, t.clothes_attributes, t.price_listing)


def approx_price_quantiles_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of current variant prices per brand."""
    t = Tables(spark, root)
    return price_quantiles_by_brand_frame(t.clothes, t.clothes_attributes, t.price_listing)


def catalog_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed catalog load with id numbering; returns the load report."""
    return load_catalog(spark, root, out or work_folder(spark, "catalog"))


def merged_names(names: DataFrame, text: str) -> DataFrame:
    """``(id, kept_id)`` of every named row: the smallest id whose text differs only in case or outer spaces."""
    same = F.lower(F.trim(text)).alias("name")
    kept = names.where(F.col(text).isNotNull()).groupBy(same).agg(F.min("id").alias("kept_id"))
    return names.select("id", same).join(kept, "name").groupBy("id").agg(F.min("kept_id").alias("kept_id"))


def catalog_name_merge(spark: SparkSession, root: str) -> DataFrame:
    """Products with their title, brand and material pointed to the entry that remains when equal names are merged.
    Ids that are null or name no row stay as they are."""
    tables = Tables(spark, root)
    products = tables.clothes.select("id", "title_id", "brand_id", "material_id")
    for text in ("title", "brand", "material"):
        own = f"{text}_id"
        merged = merged_names(tables.read(text), text).toDF(own, "kept_id")
        products = products.join(merged, own, "left").withColumn(own, F.coalesce("kept_id", own)).drop("kept_id")
    return products.select("id", "title_id", "brand_id", "material_id")
