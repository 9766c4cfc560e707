"""Machine learning models trained on the current event records."""
