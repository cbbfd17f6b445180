"""Readers and writers for databases, Parquet folders, CSV files and the change feed."""
