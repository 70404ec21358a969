"""Data sources: Parquet tables, CSV deliveries and user-supplied tables."""
