"""procurelens: weekly procurement KPIs and catalog price analytics on Spark.

The library is a set of DataFrame -> DataFrame functions:

* ``functions``  Column expressions (dates, delivered flag, comment rules).
* ``operators``  table operators (weekly snapshots, enrichment joins, KPIs,
  catalog joins, integrity checks, history analytics).
* ``plans``      end-to-end jobs that read the landed tables from a folder and
  return (or write) a result table.
* ``sources``    readers and writers: Parquet tables, workbook and CSV ingest,
  partitioned weekly outputs.
* ``streaming``  Structured Streaming jobs that keep landed and derived tables
  current as files arrive.

The week is a column (``batch_date``): every job handles any number of weekly
batches in one Spark plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
