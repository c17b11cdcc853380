"""Cost data sources: the paginated cost API, CSV exports and landed Parquet tables."""
