"""Table sources and sinks: Parquet directories, CSV exports and databases."""
