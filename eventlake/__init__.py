"""Discover, download, load, stage, test and analyse published storm reports with Spark."""

__version__ = "0.1.0"
