"""Global ranks computed without moving a table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, col: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = dense rank of ``col`` in descending order (null values get
    a null rank).

    The distinct values are range-partitioned in descending order and sorted
    within each partition; each partition's count (one row per partition) gives
    its offset, and the rank is the offset plus the position inside the
    partition. Only the per-partition counts are ordered globally."""
    values = (
        df.where(F.col(col).isNotNull()).select(col).distinct()
        .repartitionByRange(F.col(col).desc())
        .sortWithinPartitions(F.col(col).desc())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    counts = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = values.join(F.broadcast(offsets), "_part").select(
        col,
        (F.col("_offset") + F.row_number().over(Window.partitionBy("_part").orderBy("_seq")))
        .cast("int").alias(out),
    )
    return df.join(ranked, col, "left")
