"""Data sources and sinks: table definitions, the Parquet data lake and raw JSON folders."""
