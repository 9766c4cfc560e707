"""Parsing and validation of published file names."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

DATA_SUFFIX = ".csv.gz"
PARTIAL_SUFFIX = ".partial"


def series_of(file_name: Column) -> Column:
    """Strip the release date (``_c20240110``) to get the name shared by all releases of a batch.

    Return null if the file name has no release date.
    """
    without_date = regexp_replace(file_name, r"(?s)_c\d{8}(.*)", "$1")
    return when(file_name.rlike(r"_c\d{8}"), without_date)


def is_safe_file_name(name: Column) -> Column:
    """Return true if the name can be joined to a directory without path traversal; never null."""
    return name.isNotNull() & ~name.isin("", ".", "..") & ~name.contains("/")
