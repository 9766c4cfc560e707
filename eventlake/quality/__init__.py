"""Data quality tests, profiling and audits for landed files and loaded records."""
