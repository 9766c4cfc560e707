"""Compare queries that parse files or replay crawls against brute-force Python implementations."""

from collections import Counter

import pytest

from eventlake.datasets import DATASETS, DETAILS, FATALITIES, LOCATIONS
from eventlake.ingest.merge import manifest_replay
from eventlake.models import base, updates
from eventlake.plain_sql import build_query, prepend_ctes
from eventlake.plans.build import build_test_publish, run_and_publish
from eventlake.plans.refresh import refresh_end_to_end
from eventlake.quality.expectations import expect_required_columns
from eventlake.quality.landed import csv_reject_split, csv_union_by_name
from tests.brute_force import base_table, parse_data_files, read_landed_bodies, replay
from tests.helpers import assert_rows, run_sql, read_table_rows, to_tuples


def run_sql_over_files(archive: str, bodies: dict, sql: str) -> list[tuple]:
    """Run SQL against raw tables built from the given file contents."""
    tables = {
        f"raw_{name}": base_table(bodies, dataset) for name, dataset in DATASETS.items()
    }
    return to_tuples(run_sql(archive, prepend_ctes(sql), **tables))


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (base.base_load_details, DETAILS),
        (base.base_load_fatalities, FATALITIES),
        (base.base_load_locations, LOCATIONS),
    ],
)
def test_base_load(spark, archive, query, dataset):
    expected = base_table(read_landed_bodies(archive), dataset).drop_columns("line_no")
    loaded_df = query(spark, archive)
    assert loaded_df.columns == expected.column_names
    assert_rows(loaded_df, expected)


def test_csv_reject_split(spark, archive):
    expected = [
        (
            file.source_name,
            file.file_name,
            bool(file.header),
            len(file.header) or None,
            len(file.records),
            sum(len(line) < len(file.header) for line in file.lines),
            sum(len(line) > len(file.header) for line in file.lines),
        )
        for file in parse_data_files(read_landed_bodies(archive))
    ]
    assert_rows(csv_reject_split(spark, archive), expected)


def test_csv_union_by_name(spark, archive):
    bodies, expected = read_landed_bodies(archive), []
    for source in {source for source, _ in bodies}:
        files = parse_data_files(bodies, source)
        records = [record for file in files for record in file.records]
        for column, header_count in Counter(
            column for file in files for column in file.header
        ).items():
            non_null_count = sum(record.get(column) is not None for record in records)
            missing_count = sum(column not in record for record in records)
            expected.append(
                (
                    source,
                    column,
                    header_count,
                    non_null_count,
                    len(records) - non_null_count - missing_count,
                    missing_count,
                )
            )
    assert_rows(csv_union_by_name(spark, archive), expected)


def test_required_columns(spark, archive):
    files = parse_data_files(read_landed_bodies(archive), "fatalities")
    expected = [
        (
            file.file_name,
            column,
            column.lower() in file.header,
            any(column.lower() in other.header for other in files),
        )
        for file in files
        for column in ("EVENT_ID", "FATALITY_ID")
    ]
    assert_rows(expect_required_columns(spark, archive), expected)


def test_manifest_replay(spark, archive):
    rows = replay(
        read_table_rows(archive, "file_tracker"),
        read_table_rows(archive, "discovered_files"),
    )
    assert_rows(manifest_replay(spark, archive), [row[:-1] for row in to_tuples(rows)])


def test_upsert_landed_events(spark, archive):
    latest_events_sql = "SELECT event_id, source_file, state, year, event_type, begin_at, injuries, damage FROM latest_events"
    expected = {
        event_id: ("kept", *row)
        for event_id, *row in to_tuples(
            run_sql(archive, prepend_ctes(latest_events_sql))
        )
    }
    for event_id, *row in run_sql_over_files(
        archive, read_landed_bodies(archive), latest_events_sql
    ):
        if event_id not in expected:
            expected[event_id] = ("inserted", *row)
        elif row[0] >= expected[event_id][1]:
            expected[event_id] = ("updated", *row)
    assert_rows(
        updates.upsert_landed_events(spark, archive),
        [(event_id, *row) for event_id, row in expected.items()],
    )


def test_reload_changed_files(spark, archive):
    file_counts_sql = "SELECT source_file, count(*), count(DISTINCT event_id) FROM staged_details GROUP BY ALL"
    bodies = read_landed_bodies(archive)
    existing_counts = {
        name: counts
        for name, *counts in to_tuples(run_sql(archive, prepend_ctes(file_counts_sql)))
    }
    landed_counts = {
        name: counts
        for name, *counts in run_sql_over_files(archive, bodies, file_counts_sql)
    }
    expected = {
        name: ("kept", counts[0], *counts) for name, counts in existing_counts.items()
    }
    for name in (
        file.file_name for file in parse_data_files(bodies, "details") if file.header
    ):
        action, rows_before = (
            ("replaced", existing_counts[name][0])
            if name in existing_counts
            else ("added", 0)
        )
        expected[name] = (action, rows_before, *landed_counts.get(name, (0, 0)))
    assert_rows(
        updates.reload_changed_files(spark, archive),
        [(name, *row) for name, row in expected.items()],
    )


def test_build_with_failing_tests(spark, archive):
    bodies = read_landed_bodies(archive)
    row_counts = {
        name: base_table(bodies, dataset).num_rows for name, dataset in DATASETS.items()
    }
    check_results = run_sql(
        archive, build_query("check_not_null"), raw_details=base_table(bodies, DETAILS)
    )
    expected = [
        *((f"base_{name}", "table", count, "ok") for name, count in row_counts.items()),
        *(
            (f"stg_{name}", "view", row_counts[name], "ok")
            for name in ("details", "fatalities")
        ),
        *(
            (f"not_null_{name}", "test", null_count, "fail" if null_count else "ok")
            for name, _, null_count, _ in to_tuples(check_results)
        ),
    ]
    assert_rows(build_test_publish(spark, archive), [(*row, False) for row in expected])


def test_run_and_publish(spark, archive):
    models = [("base", "base", "raw", name) for name in DATASETS]
    models += [("stg", "staging", "staged", name) for name in ("details", "fatalities")]
    row_counts_sql = " UNION ALL ".join(
        f"SELECT '{prefix}_{name}', '{layer}', '{name}', count(*), count(DISTINCT event_id) FROM {table}_{name}"
        for prefix, layer, table, name in models
    )
    assert_rows(
        run_and_publish(spark, archive),
        run_sql_over_files(archive, read_landed_bodies(archive), row_counts_sql),
    )


def test_refresh_end_to_end(spark, archive):
    discovered = run_sql(archive, build_query("discover_files"))
    manifest = run_sql(
        archive, build_query("pull_pending_files"), file_tracker=discovered
    ).to_pylist()
    bodies_by_url = {
        row["url"]: row["body"] for row in read_table_rows(archive, "remote_files")
    }
    landed_rows = sorted(
        (row for row in manifest if row["outcome"] == "landed"),
        key=lambda row: row["url"],
    )
    bodies = read_landed_bodies(archive) | {
        (row["source_name"], row["file_name"]): bodies_by_url[row["url"]]
        for row in landed_rows
    }

    expected = []
    for name in DATASETS:
        rows = [row for row in manifest if row["source_name"] == name]
        outcomes = Counter(row["outcome"] for row in rows)
        pending_after = sum(row["downloaded"] is False for row in rows)
        (staged_counts,) = run_sql_over_files(
            archive,
            bodies,
            f"SELECT count(*), count(DISTINCT event_id) FROM staged_{name}",
        )
        file_count = len(parse_data_files(bodies, name))
        pending_before = len(rows) - outcomes[None]
        expected.append(
            (
                name,
                len(rows),
                pending_before,
                outcomes["landed"],
                pending_after,
                file_count,
                *staged_counts,
            )
        )
    assert_rows(refresh_end_to_end(spark, archive), expected)
