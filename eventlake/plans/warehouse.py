"""The warehouse: a build store that jobs write to, and a published store that readers query.

Data files are immutable, so publishing copies only a build's table metadata. Its cost is independent
of data size, and later builds cannot affect a snapshot that readers are using.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlake.datasets import DATASETS
from eventlake.models.staging import stage
from eventlake.operators.totals import literal_rows
from eventlake.storage.store import Snapshot, Store

# Commit metadata key for the mapping from staging view to dataset name.
VIEWS = "views"


class Models:
    """The tables and views in a warehouse snapshot, organized by layer."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot
        self.views: dict[str, str] = snapshot.notes.get(VIEWS, {})

    @property
    def names(self) -> list[str]:
        return sorted([*self.snapshot.tables, *self.views])

    def describe(self, name: str) -> dict[str, str | None]:
        if name in self.views:
            metadata = {
                "layer": "staging",
                "kind": "view",
                "raw_dataset": self.views[name],
                "grain": "row",
            }
        else:
            metadata = {"kind": "table", **self.snapshot.properties(name)}
        return {"model": name} | {
            key: metadata.get(key) for key in ("layer", "kind", "raw_dataset", "grain")
        }

    def listing(self) -> DataFrame:
        """Return the metadata of all models, ordered by layer and name."""
        schema = (
            "model string, layer string, kind string, raw_dataset string, grain string"
        )
        models_df = literal_rows(
            self.snapshot.store.spark, map(self.describe, self.names), schema
        )
        return models_df.orderBy("layer", "model")

    def read(self, name: str) -> DataFrame:
        if name not in self.views:
            return self.snapshot.read(name)
        dataset = DATASETS[self.views[name]]
        return stage(self.snapshot.read(dataset.base_table), dataset)

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """Return the models in one layer: ``base``, ``staging``, ``intermediate`` or ``marts``."""
        return {
            name: self.read(name)
            for name in self.names
            if self.describe(name)["layer"] == layer
        }

    def register(self) -> None:
        """Register each model as an unqualified temp view. See ``schemas`` for names qualified by layer."""
        for name in self.names:
            self.read(name).createOrReplaceTempView(name)


class Warehouse:
    def __init__(self, spark: SparkSession, location: str):
        self.build_store = Store(spark, f"{location}/build")
        self.published_store = Store(spark, f"{location}/published")

    def built(self) -> Models:
        """Return the models of the latest build, whether or not it succeeded."""
        return Models(self.build_store.snapshot())

    def published(self) -> Models:
        """Return the currently published models. Later publishes do not affect the returned snapshot."""
        return Models(self.published_store.snapshot())

    def publish(self, snapshot: Snapshot) -> None:
        """Atomically publish all tables and views of a committed build."""
        draft = self.published_store.begin()
        draft.tables = dict(snapshot.tables)
        draft.commit(**{VIEWS: snapshot.notes.get(VIEWS, {})}, build=snapshot.version)
