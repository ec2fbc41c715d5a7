"""Sources and sinks: CSV deliveries, escaped TSV, Parquet tables and SQL databases."""
