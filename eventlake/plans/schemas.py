"""SQL schemas for the warehouse layers, and a data catalog that documents their models.

Tables are registered as external tables in the session catalog, so no data is copied. With a shared
metastore they are visible to all readers; otherwise each session must register them again.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlake.datasets import DATASETS, DETAILS, FATALITIES, Dataset
from eventlake.models.base import base_properties
from eventlake.models.events import get_current_events
from eventlake.models.fatalities import (
    EVENT_COLUMNS,
    get_current_fatalities,
    fatality_facts,
)
from eventlake.models.marts import mart_properties
from eventlake.plans.build import STAGED_DATASETS
from eventlake.plans.warehouse import VIEWS, Models, Warehouse
from eventlake.sources.archive import read_raw
from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Store
from eventlake.tasks import run_concurrently

SCHEMA_OF_LAYER = {
    "base": "raw",
    "staging": "staging",
    "intermediate": "intermediate",
    "marts": "marts",
}
CATALOG = "catalog"

_CATALOG_SCHEMA = (
    "schema_name string, model string, column_name string, kind string, position int, data_type string, "
    "row_count bigint, built_from array<string>, tested boolean"
)


def define_schemas(models: Models) -> dict[str, str]:
    """Create or replace each model as ``schema.model`` in SQL, and return the schema name for each model."""
    spark = models.snapshot.store.spark
    root = models.snapshot.store.root
    schemas = {
        name: SCHEMA_OF_LAYER[models.describe(name)["layer"]] for name in models.names
    }
    for schema in set(schemas.values()):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{folder}}",
            folder=f"{root}/schemas/{schema}",
        )

    for name, table in models.snapshot.tables.items():
        full_name, (part,) = f"{schemas[name]}.{name}", table["parts"]
        # Dropping a managed table would delete its data files.
        if (
            spark.catalog.tableExists(full_name)
            and spark.catalog.getTable(full_name).tableType != "EXTERNAL"
        ):
            raise FileExistsError(
                f"{full_name} exists and does not belong to a warehouse"
            )
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        spark.catalog.createTable(
            full_name, part["path"], "parquet", models.snapshot.schema(name)
        )

    for name, dataset_name in models.views.items():
        base_table = DATASETS[dataset_name].base_table
        columns = _select_list(models.read(name))
        spark.sql(
            f"CREATE OR REPLACE VIEW {schemas[name]}.{name} AS SELECT {columns} FROM {schemas[base_table]}.{base_table}"
        )
    return schemas


def write_catalog(spark: SparkSession, warehouse_location: str) -> DataFrame:
    """Register the published warehouse's schemas, and store their column metadata alongside the warehouse."""
    models = Warehouse(spark, warehouse_location).published()

    def describe_columns(name: str, schema: str) -> list[tuple]:
        df = spark.table(f"{schema}.{name}")
        dataset = DATASETS.get(models.views.get(name))
        built_from = (
            [dataset.base_table]
            if dataset
            else models.snapshot.properties(name).get("built_from", [])
        )
        kind = (
            "view"
            if spark.catalog.getTable(f"{schema}.{name}").tableType == "VIEW"
            else "table"
        )
        row_count = df.count()
        tested_columns = dataset.not_null if dataset else ()
        return [
            (
                schema,
                name,
                column,
                kind,
                position,
                data_type,
                row_count,
                built_from,
                column in tested_columns,
            )
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]

    catalog_rows = [
        row
        for model in define_schemas(models).items()
        for row in describe_columns(*model)
    ]
    catalog_df = spark.createDataFrame(catalog_rows, _CATALOG_SCHEMA).coalesce(1)
    return Store(spark, f"{warehouse_location}/documentation").replace(
        CATALOG, catalog_df
    )


def publish_bases(
    spark: SparkSession, base_dfs: Mapping[Dataset, DataFrame], warehouse_location: str
) -> None:
    """Publish base tables, staging views and the fatalities mart from already loaded records."""
    warehouse = Warehouse(spark, warehouse_location)
    draft = warehouse.build_store.begin()
    draft.tables.clear()
    facts_df = fatality_facts(
        get_current_fatalities(base_dfs[FATALITIES]),
        get_current_events(base_dfs[DETAILS], EVENT_COLUMNS),
    )
    fact_properties = mart_properties(
        "fatality", [DETAILS.base_table, FATALITIES.base_table]
    )
    run_concurrently(
        spark,
        partial(draft.write, "fct_fatalities", facts_df, fact_properties),
        *(
            partial(draft.write, dataset.base_table, df, base_properties(dataset))
            for dataset, df in base_dfs.items()
        ),
    )
    warehouse.publish(
        draft.commit(
            **{
                VIEWS: {
                    dataset.staging_view: dataset.name for dataset in STAGED_DATASETS
                }
            }
        )
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build a warehouse from the archive's records, and list each model's columns, row count, lineage and tests."""
    location = location or work_folder(spark, "warehouse")
    publish_bases(
        spark,
        {dataset: read_raw(spark, data_dir, dataset) for dataset in DATASETS.values()},
        location,
    )
    return write_catalog(spark, location)


def _select_list(projection_df: DataFrame) -> str:
    """Generate a SQL select list from a projection's analyzed plan, so staging logic is defined only once."""
    expressions = projection_df._jdf.queryExecution().analyzed().projectList()
    return ", ".join(expressions.apply(i).sql() for i in range(expressions.size()))
