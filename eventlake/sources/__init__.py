"""Data sources: archive tables, directory listings, file servers and gzip CSV files."""
