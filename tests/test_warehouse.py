"""Tests for building, publishing and updating a warehouse from small synthetic files."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from eventlake.cli import main
from eventlake.datasets import DATASETS, DETAILS, FATALITIES
from eventlake.models.events import EVENTS
from eventlake.models.fatalities import fct_fatalities
from eventlake.models.staging import stage
from eventlake.models.updates import reload_files, upsert_events
from eventlake.plans.build import build
from eventlake.plans.marts import MARTS
from eventlake.plans.schemas import warehouse_catalog
from eventlake.plans.snapshot import publish_staged, count_rows_per_year, write_staged
from eventlake.plans.warehouse import Warehouse
from eventlake.quality.expectations import ExpectationsFailed, check_not_null
from eventlake.sources.archive import read_raw
from eventlake.storage.store import Draft, Store
from tests.helpers import (
    LOADED_AT,
    assert_rows,
    make_df,
    make_raw_records,
    gzip_text,
    to_tuples,
    write_archive,
)

CSV_HEADER = "EVENT_ID,BEGIN_DATE_TIME,EVENT_TYPE,STATE\n"
CSV_BY_SOURCE = {
    "details": CSV_HEADER
    + "1,07-JUN-57 16:20:00,Hail,AVIA\n 2.0,08-JUN-57 10:00:00,Tornado,AVIA\n",
    "fatalities": "FATALITY_ID,EVENT_ID\n5,2\n",
    "locations": "EVENT_ID,LOCATION_INDEX,LATITUDE,LONGITUDE\n2,1,35,-97\n",
}
FILES_SCHEMA = "source_name string, file_name string, body binary"


@pytest.fixture
def folder(tmp_path) -> Path:
    for source, csv_text in CSV_BY_SOURCE.items():
        (tmp_path / "landing" / source).mkdir(parents=True)
        (tmp_path / "landing" / source / "a.csv.gz").write_bytes(gzip_text(csv_text))
    return tmp_path / "landing"


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def test_failed_quality_check_keeps_last_successful_build_published(
    spark, folder, location
):
    assert build(spark, str(folder), location).published
    assert_rows(spark.sql("SELECT event_id FROM stg_details"), [[1], [2]])
    assert list(Warehouse(spark, location).published().layer("staging")) == [
        "stg_details",
        "stg_fatalities",
    ]

    (folder / "details" / "b.csv.gz").write_bytes(
        gzip_text(CSV_HEADER + "3,never,Hail,AVIA\n")
    )
    failed_build = build(spark, str(folder), location)
    assert_rows(
        failed_build.report.filter("status != 'ok'"),
        [("not_null_begin_date_time", "test", 1, "fail", False)],
    )
    warehouse = Warehouse(spark, location)
    assert [
        snapshot.read("stg_details").count()
        for snapshot in (warehouse.built(), warehouse.published())
    ] == [3, 2]


def test_build_skips_downstream_nodes_when_dataset_has_no_readable_files(
    spark, folder, location
):
    (folder / "details" / "a.csv.gz").write_bytes(b"not gzip")
    build_result = build(
        spark, str(folder), location, patterns={"locations": f"{folder}/nowhere/*"}
    )
    statuses = {step.node: (step.row_count, step.status) for step in build_result.steps}
    assert statuses == {
        **dict.fromkeys(["base_details", "base_locations"], (None, "error")),
        **dict.fromkeys(["base_fatalities", "stg_fatalities"], (1, "ok")),
        **dict.fromkeys(
            ["stg_details", *(f"not_null_{name}" for name in DETAILS.not_null)],
            (None, "skipped"),
        ),
    }
    assert Warehouse(spark, location).published().names == []


def test_cli_runs_end_to_end_from_directory_listing_to_marts(
    spark, tmp_path, location, capsys
):
    listing_html = ""
    for source, csv_text in CSV_BY_SOURCE.items():
        (tmp_path / f"index-{source}.csv.gz").write_bytes(gzip_text(csv_text))
        listing_html += f'<tr><td><a href="{source}.csv.gz">x</a></td><td>2024-01-02 03:04</td><td>9</td><td></td></tr>'
    # Simulate the directory listing with a local file whose URL is the prefix of every listed file's URL.
    (tmp_path / "index-").write_text(listing_html)
    url = f"file://{tmp_path}/index-"
    sources = [
        {"name": f"own {name}", "url": url, "prefix": name, "suffixes": [".gz"]}
        for name in CSV_BY_SOURCE
    ]
    (tmp_path / "catalog.json").write_text(json.dumps({"sources": sources}))
    catalog_arg = f"--catalog={tmp_path}/catalog.json"
    manifest_arg, landing_arg, warehouse_arg = (
        f"--{name}={tmp_path}/{name}" for name in ("manifest", "landing", "warehouse")
    )

    assert main(["test", warehouse_arg]) == 1
    file_args = [
        f"--files={name}={tmp_path}/landing/own {name}/*" for name in CSV_BY_SOURCE
    ]
    assert (
        main(
            [
                "refresh",
                catalog_arg,
                manifest_arg,
                landing_arg,
                warehouse_arg,
                *file_args,
                "--waves=2",
                "--marts",
            ]
        )
        == 0
    )
    assert Store(spark, f"{tmp_path}/manifest").snapshot().notes["waves_done"] == 2
    assert {*MARTS, EVENTS, "stg_details"} < set(
        Warehouse(spark, location).published().names
    )
    for args, expected_output in (
        (
            [
                "sql",
                warehouse_arg,
                "SELECT fatality_id || event_type || year(begin_at) FROM fct_fatalities",
            ],
            "5Tornado1957",
        ),
        (
            [
                "sql",
                warehouse_arg,
                "SELECT max(event_id) || 'nd' FROM staging.stg_details",
            ],
            "2nd",
        ),
        (["models", warehouse_arg], "staging"),
        (["test", warehouse_arg], "not_null_event_id: ok"),
        (["status", manifest_arg], "downloaded"),
        (["pull", manifest_arg, landing_arg], "Landed 0 files"),
        (["reset", manifest_arg], "Deleted 3 rows"),
    ):
        capsys.readouterr()
        assert main(args) == 0
        assert expected_output in capsys.readouterr().out


def test_strict_not_null_check_raises_on_failure(spark, awkward, empty):
    assert_rows(
        check_not_null(spark, empty, strict=True),
        [(name, 0, 0, True) for name in DETAILS.not_null],
    )
    with pytest.raises(ExpectationsFailed) as exc_info:
        check_not_null(spark, awkward, strict=True)
    assert [failure["column_name"] for failure in exc_info.value.failed] == list(
        DETAILS.not_null
    )


def test_uncommitted_build_does_not_affect_snapshot(spark, location):
    details_df = make_df(
        spark, make_raw_records([{"event_id": 1, "year": 1999}] * 2), "raw_details"
    )
    fatalities_df = make_df(
        spark,
        make_raw_records([{"event_id": 1, "fat_yearmonth": 199905}]),
        "raw_fatalities",
    )
    store = Store(spark, location)
    publish_staged(store, {DETAILS: details_df, FATALITIES: fatalities_df})
    write_staged(store.begin(), FATALITIES, fatalities_df.limit(0))
    assert_rows(
        count_rows_per_year(store.snapshot()),
        [("details", 1999, 2, 1), ("fatalities", 1999, 1, 1)],
    )


def test_upsert_is_idempotent_and_ignores_stale_files(spark, location):
    def make_release(file_name: str, *lines: str):
        return make_df(
            spark,
            [("details", file_name, gzip_text("EVENT_ID,STATE\n" + "\n".join(lines)))],
            FILES_SCHEMA,
        )

    store = Store(spark, location)
    latest_release_df = make_release("b.csv.gz", "1,FIRST", "1,LAST", ",NO ID")
    assert_rows(
        upsert_events(store, latest_release_df, datetime(2024, 1, 1)), [(1, "inserted")]
    )
    stored_rows = to_tuples(store.read(EVENTS))
    assert_rows(
        upsert_events(store, make_release("a.csv.gz", "1,OLD"), datetime(2024, 2, 1)),
        [],
    )
    assert_rows(
        upsert_events(store, latest_release_df, datetime(2024, 3, 1)), [(1, "updated")]
    )
    assert_rows(store.read(EVENTS), stored_rows)
    assert "LAST" in stored_rows[0]
    upsert_events(
        store, make_release("b.csv.gz", "1,CHANGED IN PLACE"), datetime(2024, 4, 1)
    )
    assert_rows(
        store.read(EVENTS).select("state", "etl_inserted_at"),
        [("CHANGED IN PLACE", datetime(2024, 4, 1))],
    )


def test_large_upsert_does_not_shuffle_stored_narrative_columns(
    spark, location, monkeypatch, capsys
):
    def make_release(*lines: str):
        csv_text = "EVENT_ID,EPISODE_NARRATIVE,EVENT_NARRATIVE\n" + "\n".join(lines)
        return make_df(
            spark, [("details", "a.csv.gz", gzip_text(csv_text))], FILES_SCHEMA
        )

    def explain_and_upsert(draft, name, df, key):
        df.explain("formatted")
        return original_upsert(draft, name, df, key)

    store = Store(spark, location)
    original_upsert = Draft.upsert
    first_run_at = datetime(2024, 1, 1)
    second_run_at = datetime(2024, 2, 1)
    upsert_events(store, make_release("1,same,", "2,moved,", "3,kept,"), first_run_at)
    monkeypatch.setattr("eventlake.operators.lookup.BROADCAST_ROWS", 0)
    monkeypatch.setattr(Draft, "upsert", explain_and_upsert)
    actions_df = upsert_events(
        store, make_release("1,same,", "2,,moved", "4,new,"), second_run_at
    )
    assert_rows(actions_df, [(1, "updated"), (2, "updated"), (4, "inserted")])
    load_times_df = store.read(EVENTS).select("event_id", "etl_inserted_at")
    assert_rows(
        load_times_df,
        [(1, first_run_at), (2, second_run_at), (3, first_run_at), (4, second_run_at)],
    )

    actions_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "narrative" in columns for columns in shuffle_inputs
    )


def test_reload_replaces_only_rows_from_readable_files(spark, location):
    old_rows = [
        row
        for name in ("again", "emptied", "broken")
        for row in make_raw_records([{"event_id": "old"}], name)
    ]
    contents = {
        "again": gzip_text("EVENT_ID\nnew\n"),
        "emptied": gzip_text("EVENT_ID\n"),
        "broken": b"x",
    }
    files_df = make_df(
        spark, [("fatalities", *file) for file in contents.items()], FILES_SCHEMA
    )
    store = Store(spark, location)
    run_at = datetime(2024, 2, 1)
    store.replace("base_fatalities", make_df(spark, old_rows, "raw_fatalities"))
    for _ in range(2):
        reload_files(store, FATALITIES, files_df, run_at)
        result_df = store.read("base_fatalities").select(
            "source_file", "event_id", "etl_inserted_at"
        )
        assert_rows(result_df, [("again", "new", run_at), ("broken", "old", LOADED_AT)])


def test_rebuilding_mart_in_same_location_overwrites_it(spark, tmp_path, location):
    for ids in ([1, 2], [3]):
        fatalities = make_raw_records(
            {"fatality_id": fatality_id} for fatality_id in ids
        )
        fct_fatalities(
            spark,
            write_archive(tmp_path / str(len(ids)), raw_fatalities=fatalities),
            location,
        )
    assert_rows(
        Store(spark, location).read("fct_fatalities").select("fatality_id"), [[3]]
    )


def test_layers_are_registered_as_sql_schemas_and_described_in_catalog(
    spark, empty, awkward, location
):
    assert {
        row.row_count for row in warehouse_catalog(spark, empty, location).collect()
    } == {0}
    catalog_df = warehouse_catalog(spark, awkward, location)

    base_dfs = {
        dataset: read_raw(spark, awkward, dataset) for dataset in DATASETS.values()
    }
    models = [
        ("raw", dataset.base_table, "table", df, []) for dataset, df in base_dfs.items()
    ]
    models += [
        ("staging", d.staging_view, "view", stage(base_dfs[d], d), [d.base_table])
        for d in (DETAILS, FATALITIES)
    ]
    fact_df = fct_fatalities(spark, awkward)
    models += [
        (
            "marts",
            "fct_fatalities",
            "table",
            fact_df,
            ["base_details", "base_fatalities"],
        )
    ]
    tested_columns = {
        ("stg_details", column)
        for column in ("event_id", "begin_date_time", "event_type")
    }
    expected = []
    for schema, model, materialization, df, dependencies in models:
        json_rows = df.selectExpr("to_json(struct(*))").toArrow()
        assert_rows(
            spark.sql(f"SELECT to_json(struct(*)) FROM {schema}.{model}"), json_rows
        )
        expected += [
            (
                schema,
                model,
                column,
                materialization,
                position,
                data_type,
                len(json_rows),
                dependencies,
                (model, column) in tested_columns,
            )
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]
    assert_rows(catalog_df, expected)
