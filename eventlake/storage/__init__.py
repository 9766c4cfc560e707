"""Output storage: the shared scratch folder and Parquet tables with atomic commits."""
