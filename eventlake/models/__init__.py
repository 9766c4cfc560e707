"""Warehouse models: raw string base tables, typed staging views and current records."""
