"""Readers and writers: landed Parquet tables, weekly partitioned outputs,
export workbooks and lookup CSV files."""
