"""Names that are probably misspellings of each other.

Two texts that are at most two edits apart become equal when up to two
characters are deleted from each. So every name is listed under the hashes of
all such remainders, and only names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.sources.tables import Tables

MOST_EDITS = 2


def _without_one(text: Column, first: Column) -> Column:
    """``text`` without one character each, from position ``first`` on, as pairs of position and rest."""
    places = F.when(first <= F.length(text), F.sequence(first, F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.struct(
        at.alias("at"), F.concat(F.substring(text, 1, at - 1), F.substr(text, at + 1)).alias("rest")))


def _remainders(name: Column) -> Column:
    """Hashes of ``name`` without none, one and two of its characters."""
    one = _without_one(name, F.lit(1))
    two = F.flatten(F.transform(one, lambda cut: _without_one(cut.getField("rest"), cut.getField("at"))))
    texts = F.concat(F.array(name), F.transform(F.concat(one, two), lambda cut: cut.getField("rest")))
    return F.array_distinct(F.transform(texts, lambda text: F.xxhash64(text)))


def near_names(names: DataFrame) -> DataFrame:
    """``(kind, name, other, distance)``: pairs of the same kind that are one or two edits apart, each once.

    ``names(kind, name)`` may repeat; nulls have no neighbours. Characters are
    code points; case, accents and spaces count. A name of n characters is
    listed about n * n / 2 times.
    """
    listed = names.where("name is not null").select("kind", "name").distinct().withColumn("remainder", F.explode(_remainders(F.col("name"))))
    others = listed.withColumnRenamed("name", "other")
    pairs = listed.join(others, ["kind", "remainder"]).where("name < other").select("kind", "name", "other").distinct()
    distance = F.levenshtein("name", "other", MOST_EDITS)
    return pairs.withColumn("distance", distance).where("distance > 0")


def _catalog_uses(names: DataFrame, clothes: DataFrame, kind: str) -> DataFrame:
    """How many products carry each name of a catalog dimension; 0 for unused ones."""
    products = clothes.distinct().groupBy(F.col(f"{kind}_id").alias("id")).count()
    return names.select("id", F.col(kind).alias("name")).distinct().join(products, "id", "left").groupBy(
        F.lit(kind).alias("kind"), "name").agg(F.sum(F.coalesce("count", F.lit(0))).alias("uses"))


def name_uses(tables: Tables) -> DataFrame:
    """``(kind, name, uses)`` of titles, brands, project elements, suppliers and part numbers."""
    exported = {"pep": "pep", "supplier": "supplier", "part": "pn"}
    rows = tables.po_lines.select("source_file", "source_row", *exported.values()).distinct()
    found = rows.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name"))
                                           for kind, column in exported.items()])).alias("found"))
    lines = found.groupBy("found.kind", "found.name").agg(F.count("*").alias("uses"))
    known = tables.pep_programs.select(F.lit("pep").alias("kind"), F.col("pep").alias("name"), F.lit(0).cast("long").alias("uses"))
    lines = lines.unionByName(known).groupBy("kind", "name").agg(F.sum("uses").alias("uses"))
    return lines.unionByName(_catalog_uses(tables.title, tables.clothes, "title")).unionByName(
        _catalog_uses(tables.brand, tables.clothes, "brand")).where("name is not null")


def misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of near names with how often each is used, so that the rarer one can be corrected."""
    uses = name_uses(Tables(spark, root))
    pairs = near_names(uses)
    return (pairs.join(uses.withColumnRenamed("uses", "name_uses"), ["kind", "name"])
            .join(uses.select("kind", F.col("name").alias("other"), F.col("uses").alias("other_uses")), ["kind", "other"])
            .select("kind", "name", "other", "distance", "name_uses", "other_uses"))
