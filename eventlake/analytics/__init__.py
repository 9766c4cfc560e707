"""Analytics tables for dashboards and maps."""
