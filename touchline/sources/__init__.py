"""I/O for Parquet tables, the JSON document store, keyed tables and web sources."""
