"""Data sources and sinks: Parquet tables, CSV deliveries and relational databases."""
