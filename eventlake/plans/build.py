"""Build job: load, stage and test the landing folder's data, and publish only if every step succeeds."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from eventlake.datasets import DATASETS, DETAILS, FATALITIES, Dataset
from eventlake.models.base import LoadStats, write_base
from eventlake.models.staging import create_staging_view, stage
from eventlake.operators.totals import literal_rows
from eventlake.plans.marts import write_marts
from eventlake.plans.warehouse import VIEWS, Models, Warehouse
from eventlake.quality.expectations import not_null
from eventlake.sources import landing
from eventlake.sources.archive import AS_OF, read_table
from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Draft, Snapshot
from eventlake.tasks import run_concurrently

STAGED_DATASETS = (DETAILS, FATALITIES)


@dataclass(frozen=True)
class Step:
    """The result of one table, view or test in a build. ``status`` is ok, fail, error or skipped."""

    node: str
    kind: str
    row_count: int | None
    status: str


@dataclass(frozen=True)
class Build:
    snapshot: Snapshot
    loads: Mapping[Dataset, LoadStats]
    steps: list[Step]
    published: bool

    @property
    def report(self) -> DataFrame:
        return literal_rows(
            self.snapshot.store.spark,
            (asdict(step) | {"published": self.published} for step in self.steps),
            "node string, kind string, row_count bigint, status string, published boolean",
        )


def build(
    spark: SparkSession,
    landing_folder: str,
    warehouse_location: str,
    with_tests: bool = True,
    with_marts: bool = False,
    patterns: Mapping[str, str | DataFrame] | None = None,
    run_at: datetime | None = None,
) -> Build:
    """Rebuild all models. ``patterns`` overrides input files by dataset name, with a path pattern or file listing.

    A dataset with no readable files is reported as an error and its downstream steps are skipped; other
    datasets are still built. The published store is updated only if every step succeeds.
    """
    warehouse = Warehouse(spark, warehouse_location)
    draft = warehouse.build_store.begin()
    draft.tables.clear()
    default_patterns = {
        name: landing.default_data_pattern(landing_folder, name) for name in DATASETS
    }
    load_stats = _load_all(
        draft, {**default_patterns, **(patterns or {})}, run_at or datetime.now()
    )
    row_counts = {
        dataset: stats.records
        for dataset, stats in load_stats.items()
        if stats.readable_files
    }
    views = {
        dataset.staging_view: dataset.name
        for dataset in STAGED_DATASETS
        if dataset in row_counts
    }
    snapshot = draft.commit(**{VIEWS: views})

    steps = [
        Step(
            dataset.base_table,
            "table",
            row_counts.get(dataset),
            "ok" if dataset in row_counts else "error",
        )
        for dataset in load_stats
    ]
    for dataset in STAGED_DATASETS:
        if dataset in row_counts:
            create_staging_view(snapshot.read(dataset.base_table), dataset)
        status = "ok" if dataset in row_counts else "skipped"
        steps.append(
            Step(dataset.staging_view, "view", row_counts.get(dataset), status)
        )
    if with_tests:
        steps += run_tests(Models(snapshot))

    succeeded = all(step.status == "ok" for step in steps)
    if succeeded and with_marts:
        draft = snapshot.begin()
        mart_names = write_marts(draft)
        snapshot = draft.commit()
        steps += [
            Step(name, "table", snapshot.read(name).count(), "ok")
            for name in mart_names
        ]
    if succeeded:
        warehouse.publish(snapshot)
    return Build(snapshot, load_stats, steps, succeeded)


def run_tests(models: Models) -> list[Step]:
    """Run the not-null tests on the staging views. Each step's ``row_count`` is the number of failing rows."""
    steps = []
    for dataset in STAGED_DATASETS:
        null_counts = {}
        if dataset.not_null and dataset.staging_view in models.views:
            staged_df = stage(
                models.read(dataset.base_table), dataset, dataset.not_null
            )
            null_counts = dict(
                not_null(staged_df, dataset.not_null)
                .select("column_name", "failures")
                .collect()
            )
        for column in dataset.not_null:
            status = (
                "skipped"
                if column not in null_counts
                else "fail" if null_counts[column] else "ok"
            )
            steps.append(
                Step(f"not_null_{column}", "test", null_counts.get(column), status)
            )
    return steps


def model_sizes(models: Models) -> DataFrame:
    """Count the rows and distinct event IDs in each base table and staging view."""
    schema = "model string, layer string, raw_dataset string, row_count bigint, event_ids bigint"
    count_dfs = [
        models.read(metadata["model"]).agg(
            *(
                lit(metadata[key]).alias(key)
                for key in ("model", "layer", "raw_dataset")
            ),
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_ids"),
        )
        for metadata in map(models.describe, models.names)
        if metadata["raw_dataset"]
    ]
    return reduce(
        DataFrame.unionByName,
        count_dfs,
        literal_rows(models.snapshot.store.spark, [], schema),
    )


def unpack_archive(spark: SparkSession, data_dir: str) -> str:
    """Extract the archive's landed files to a landing folder under the work folder."""
    return landing.write_landing_folder(
        read_table(spark, data_dir, "landed_files"), work_folder(spark, "landing")
    )


def build_test_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test a warehouse from the archive's landed files, and return one report row per step."""
    location = work_folder(spark, "warehouse")
    return build(spark, unpack_archive(spark, data_dir), location, run_at=AS_OF).report


def run_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a warehouse without running tests, and return the published model sizes."""
    location = work_folder(spark, "warehouse")
    build(
        spark, unpack_archive(spark, data_dir), location, with_tests=False, run_at=AS_OF
    )
    return model_sizes(Warehouse(spark, location).published())


def _load_all(
    draft: Draft, patterns: Mapping[str, str | DataFrame], run_at: datetime
) -> dict[Dataset, LoadStats]:
    def load_dataset(dataset: Dataset) -> LoadStats:
        try:
            return write_base(draft, dataset, patterns[dataset.name], run_at)
        except FileNotFoundError:
            return LoadStats()

    load_stats = run_concurrently(
        draft.store.spark,
        *(partial(load_dataset, dataset) for dataset in DATASETS.values()),
    )
    return dict(zip(DATASETS.values(), load_stats))
