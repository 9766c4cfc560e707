"""Reference implementations of each query in plain DuckDB SQL over the archive tables.

The statements are in the ``sql`` folder next to each query's code. They favour obvious correctness
over scalability, and the tests compare the Spark results against them.
"""

import re
from pathlib import Path

from eventlake.datasets import DATASETS, LOAD_COLUMNS, Dataset
from eventlake.functions.cleaning import (
    clean_text,
    to_bigint,
    to_double,
    to_hhmm,
    to_int,
)
from eventlake.functions.timestamps import parse_event_time, parse_fatality_time

# DuckDB equivalent of each staging function.
STAGING_SQL = {
    clean_text: "nullif(trim({}), '')",
    to_hhmm: "lpad(nullif(trim({}), ''), 4, '0')",
    to_int: "try_cast({} AS INTEGER)",
    to_bigint: "try_cast({} AS BIGINT)",
    to_double: "try_cast({} AS DOUBLE)",
    parse_event_time: "try_strptime(trim({}), '%d-%b-%y %H:%M:%S')",
    parse_fatality_time: "try_strptime(trim({}), '%m/%d/%Y %H:%M:%S')",
}

# CTEs that any query can reference by name. Each may depend on those listed before it.
SHARED_CTES = (
    "event_records",
    "latest_events",
    "latest_fatalities",
    "page_rows",
    "listing_extract",
)


def build_query(name: str) -> str:
    """Return the complete SQL for the named query."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(query: str) -> str:
    """Prepend the staging and shared CTEs that the query depends on."""
    ctes = {
        f"staged_{name}": _build_staging_sql(dataset)
        for name, dataset in DATASETS.items()
    }
    ctes |= {name: _read_sql_file(name) for name in SHARED_CTES}
    required_ctes = []
    for name, sql in reversed(ctes.items()):
        if re.search(rf"\b{name}\b", "\n".join([query, *required_ctes])):
            required_ctes.insert(0, f"{name} AS (\n{sql}\n)")
    return (
        "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query}\n)"
        if required_ctes
        else query
    )


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8").strip()


def _build_staging_sql(dataset: Dataset) -> str:
    columns = [
        f"{STAGING_SQL[dataset.columns[source]].format(f'raw.{source}')} AS {name}"
        for name, source in dataset.staged_columns.items()
    ]
    return (
        f"SELECT {', '.join([*columns, *LOAD_COLUMNS])} FROM raw_{dataset.name} AS raw"
    )
