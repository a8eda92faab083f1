"""Writers for stage, history and state tables.

Every writer here only adds files: a new version of a table (or of some of its
weeks or buckets) is written next to the old ones and recorded as complete
after its files are in place; readers take the latest recorded version.
Nothing is overwritten or removed, so a failed or stopped run leaves the
previous version readable and a rerun is safe.
"""

from __future__ import annotations

import time
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV output keeps text exactly: no trimming, quotes doubled inside quoted
# fields (as ``read_csv_table`` reads them), a header row.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format(writer: DataFrameWriter, fmt: str) -> DataFrameWriter:
    writer = writer.format(fmt)
    return writer.options(**CSV_OPTIONS) if fmt == "csv" else writer


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_version() -> int:
    """A version number that grows with time."""
    return time.time_ns()


def append_partitioned(df: DataFrame, path: str, columns: list[str], fmt: str = "parquet", gathered: bool = False) -> None:
    """Append rows to a table partitioned by ``columns``.

    Rows of a partition are gathered first, large ones in several tasks, so that
    each gets a few files instead of one from every task. ``gathered`` says that
    they lie in a few tasks already and need not be moved."""
    _format((df if gathered else df.hint("rebalance", *columns)).write.mode("append").partitionBy(*columns), fmt).save(path)


class VersionedTable:
    """A table written whole, each write a new version folder.

    ``write`` stores ``<path>/data/version=<n>`` and then records ``n`` in
    ``<path>/versions``; ``read`` returns the latest recorded version."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt

    def latest_path(self) -> str | None:
        versions = _read_or_none(self.spark, f"{self.path}/versions")
        if versions is None:
            return None
        latest = versions.agg(F.max("version")).first()[0]
        return f"{self.path}/data/version={latest}"

    def write(self, df: DataFrame) -> str:
        version = new_version()
        target = f"{self.path}/data/version={version}"
        _format(df.write.mode("errorifexists"), self.fmt).save(target)
        self.spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(
            f"{self.path}/versions"
        )
        return target

    def read(self) -> DataFrame:
        target = self.latest_path()
        if target is None:
            raise FileNotFoundError(f"no version of {self.path} has been written")
        return self.spark.read.format(self.fmt).load(target)


class WeeklyTable:
    """A table kept per batch week in versions.

    Rows are appended under ``(batch_date, run_id)`` and each week's version
    is recorded in ``completed`` only after its rows are written; ``current``
    reads every week's latest recorded version. A week whose new version has
    no rows reads as empty, and other weeks are untouched. With ``append``, a
    run adds its rows to those of earlier ones instead."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", append: bool = False):
        self.spark = spark
        self.append = append
        self.path = path.rstrip("/")
        self.rows = f"{self.path}/rows"
        self.completed = f"{self.path}/completed"
        self.fmt = fmt

    def replace_weeks(self, df: DataFrame, weeks: Sequence | None = None, gathered: bool = False) -> int:
        """Write ``df`` as the new version of ``weeks`` (default: the weeks in
        ``df``, a bounded list of dates). Returns the run id. ``gathered``: see ``append_partitioned``."""
        if weeks is None:
            weeks = [r[0] for r in df.select("batch_date").distinct().collect() if r[0] is not None]
        run_id = new_version()
        if weeks:
            append_partitioned(df.withColumn("run_id", F.lit(run_id)), self.rows, ["batch_date", "run_id"], self.fmt, gathered)
            done = self.spark.range(1, numPartitions=1).select(F.explode(F.lit(list(weeks))).alias("batch_date"), F.lit(run_id).alias("run_id"))
            done.write.mode("append").parquet(self.completed)
        return run_id

    def rows_of_run(self, run_id: int, schema: StructType) -> DataFrame:
        """What one run has written, read without looking at the records of other runs."""
        reader = self.spark.read.schema(StructType(schema.fields).add("run_id", "long")).format(self.fmt)
        if self.fmt == "csv":
            reader = reader.options(**CSV_OPTIONS).option("multiLine", True)
        return reader.load(self.rows).where(F.col("run_id") == run_id).select(*schema.names)

    def latest_runs(self) -> DataFrame | None:
        done = _read_or_none(self.spark, self.completed)
        if done is None or self.append:
            return done
        w = Window.partitionBy("batch_date").orderBy(F.col("run_id").desc())
        return done.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")

    def current(self, schema: str | None = None) -> DataFrame | None:
        """Rows of each week's latest version (without ``run_id``), or None
        when nothing was written. ``schema`` (DDL) is needed to read CSV."""
        latest = self.latest_runs()
        if latest is None:
            return None
        reader = self.spark.read.format(self.fmt)
        if self.fmt == "csv":
            reader = reader.options(**CSV_OPTIONS).option("multiLine", True)
            if schema:
                reader = reader.schema(schema + ", batch_date date, run_id bigint")
        try:
            rows = reader.load(self.rows)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None  # All weeks so far were stored without a row.
        return rows.join(F.broadcast(latest), ["batch_date", "run_id"], "left_semi").drop("run_id")
