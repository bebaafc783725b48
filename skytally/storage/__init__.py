"""Storage for results: Parquet tables and relational databases."""
