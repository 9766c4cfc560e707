"""Helpers for building small test archives and comparing results as multisets of rows."""

import gzip
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.sources.archive import SCHEMAS

LOADED_AT = datetime(2024, 1, 12, 2)


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null; ``schema`` is DDL or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert not {name for row in records for name in row} - set(arrow_schema.names)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or an archive table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_raw_records(
    rows: Iterable[dict], source_file: str = "f_c20240110_b1.csv.gz"
) -> list[dict]:
    """Build raw table records by casting data values to strings and filling in missing load metadata."""
    defaults = {"source_file": source_file, "etl_inserted_at": LOADED_AT}
    typed_columns = ("line_no", "etl_inserted_at")
    return [
        defaults
        | {"line_no": line_no}
        | {
            name: value if value is None or name in typed_columns else str(value)
            for name, value in row.items()
        }
        for line_no, row in enumerate(rows, 1)
    ]


def format_event_time(timestamp: datetime) -> str:
    return timestamp.strftime("%d-%b-%y %H:%M:%S").upper()


def gzip_text(text: str) -> bytes:
    return gzip.compress(text.encode(), mtime=0)


def write_archive(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, []), schema), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, **replaced: pa.Table) -> pa.Table:
    """Run DuckDB SQL against an archive, overriding any tables given in ``replaced``."""
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.register(
                name,
                (
                    replaced[name]
                    if name in replaced
                    else pq.read_table(f"{data_dir}/{name}.parquet")
                ),
            )
        return pa.table(db.sql(sql))


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def assert_rows(actual: DataFrame | Iterable, expected: pa.Table | Iterable) -> None:
    """Assert that rows are equal as multisets, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"{one} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[len(expected_rows):][:3]} != {expected_rows[len(actual_rows):][:3]}"


def assert_equals_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(_times_as_numbers(actual), _times_as_numbers(expected))


def _times_as_numbers(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to int64, because Python's datetime cannot represent year 0."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
