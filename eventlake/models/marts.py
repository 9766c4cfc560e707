"""The marts layer: tables that dashboards read."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Store


def mart_properties(grain: str, built_from: Iterable[str] = ()) -> dict:
    """Return a mart's table properties: its layer, grain and upstream base tables."""
    return {"layer": "marts", "grain": grain, "built_from": sorted(set(built_from))}


def write_mart(
    name: str, df: DataFrame, grain: str, location: str | None = None
) -> DataFrame:
    """Overwrite a mart in the store at ``location`` (default: a new one in the work folder) and read it back."""
    store = Store(df.sparkSession, location or work_folder(df.sparkSession, "marts"))
    return store.replace(name, df, mart_properties(grain))
