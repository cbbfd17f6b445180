"""Storage layer: shared scratch space and Parquet tables that tolerate interrupted jobs."""
