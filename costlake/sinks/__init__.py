"""Cost data sinks: date-partitioned Parquet tables and directories of CSV reports."""
