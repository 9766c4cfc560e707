from datetime import date, datetime, timedelta
from random import Random

import pytest

from eventlake.ingest.discover import discover
from eventlake.ingest.manifest import COLUMNS, FILE_KEY, Manifest, mark_downloaded
from eventlake.ingest.merge import merge, replay_crawls
from eventlake.sources.archive import read_table
from eventlake.sources.catalog import Source, source_catalog
from tests import brute_force
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    make_df,
    read_table_rows,
    to_tuples,
)

FILE_DATE = date(2024, 5, 1)
MIDNIGHT = datetime(2024, 5, 1)
NOON = datetime(2024, 5, 1, 12)
CRAWLED_AT = datetime(2024, 6, 1, 6)


def make_tracked_file_row(
    name: str,
    size: int | None = 10,
    day: date | None = FILE_DATE,
    source: str | None = "s",
) -> tuple:
    return name, "old-url", day, source, size, MIDNIGHT, True, NOON


def make_discovered_file_row(
    name: str, size: int, modified: datetime = NOON, source: str | None = "s"
) -> tuple:
    return name, source, "new-url", modified, size, CRAWLED_AT


def test_merge_updates_row_only_if_both_time_and_size_differ(spark):
    unchanged = [
        make_tracked_file_row("same size"),
        make_tracked_file_row("same time"),
        make_tracked_file_row("no size", None),
        make_tracked_file_row("no day", day=None),
    ]
    manifest_rows = [
        *unchanged,
        make_tracked_file_row("both"),
        make_tracked_file_row("both"),
        make_tracked_file_row("no source", source=None),
    ]
    discovered_rows = [
        make_discovered_file_row(name, 11)
        for name in ("no size", "no day", "both", "new", "new")
    ]
    discovered_rows += [
        make_discovered_file_row("same size", 10),
        make_discovered_file_row("same time", 11, MIDNIGHT),
        make_discovered_file_row("no source", 11, source=None),
    ]

    merged_df = merge(
        make_df(spark, manifest_rows, "file_tracker"),
        make_df(spark, discovered_rows, "discovered_files"),
    )
    updated = ("both", "old-url", FILE_DATE, "s", 11, MIDNIGHT, False, NOON)
    inserted = ("new", "new-url", FILE_DATE, "s", 11, CRAWLED_AT, False, None)
    unmatched = ("no source", "new-url", FILE_DATE, None, 11, CRAWLED_AT, False, None)
    assert_rows(
        merged_df.select(*COLUMNS),
        [
            *unchanged,
            manifest_rows[-1],
            updated,
            updated,
            inserted,
            inserted,
            unmatched,
        ],
    )


def test_merge_with_multiple_matches_agrees_with_brute_force(spark):
    rng = Random(1)
    names = [str(number) for number in range(30)]
    manifest_rows = [
        make_tracked_file_row(name, size, FILE_DATE + timedelta(days))
        for name in names
        for size in range(6)
        for days in range(6)
    ]
    discovered_rows = [
        make_discovered_file_row(
            name,
            max(rng.choices(range(6), k=2)),
            MIDNIGHT + timedelta(rng.choice([5, rng.randrange(6)])),
        )
        for name in names
        for _ in range(rng.choice([1, 2, 3, 12, 40]))
    ]
    # For this file, all but two discovered rows are built to match the manifest row's size or time.
    manifest_rows.append(make_tracked_file_row("cross", 9, FILE_DATE + timedelta(9)))
    discovered_rows += [
        make_discovered_file_row("cross", 9, MIDNIGHT + timedelta(days))
        for days in range(10)
    ]
    discovered_rows += [
        make_discovered_file_row("cross", size, MIDNIGHT + timedelta(9))
        for size in range(10)
    ]
    discovered_rows += [
        make_discovered_file_row("cross", 0, MIDNIGHT),
        make_discovered_file_row("cross", 1, MIDNIGHT),
    ]

    reference_inputs = [
        make_arrow_table(*table).to_pylist()
        for table in (
            (manifest_rows, "file_tracker"),
            (discovered_rows, "discovered_files"),
        )
    ]
    merged_df = merge(
        make_df(spark, manifest_rows, "file_tracker"),
        make_df(spark, discovered_rows, "discovered_files"),
    )
    assert_rows(merged_df.drop("inserted"), brute_force.replay(*reference_inputs))


def test_batched_replay_matches_sequential_replay(spark, awkward):
    tables = ("file_tracker", "discovered_files")
    expected = brute_force.replay(*(read_table_rows(awkward, name) for name in tables))
    replayed_df = replay_crawls(
        *(read_table(spark, awkward, name) for name in tables), crawls_per_step=2
    )
    assert_rows(replayed_df, [row[:-1] for row in to_tuples(expected)])


@pytest.mark.parametrize(
    ("match_on", "marked"), [(("file_name",), ["mirror", "s"]), (FILE_KEY, ["s"])]
)
def test_mark_downloaded_by_file_name_matches_across_sources(spark, match_on, marked):
    manifest_df = make_df(
        spark,
        [{"file_name": "a", "source_name": source} for source in ("s", "mirror")],
        "file_tracker",
    )
    log_df = make_df(spark, [(1, "a", "s", NOON, True, 1, None)], "download_log")
    marked_df = mark_downloaded(manifest_df, log_df, match_on)
    assert_rows(
        marked_df.filter("newly_marked").select("source_name"),
        [[source] for source in marked],
    )
    assert_rows(
        mark_downloaded(marked_df.select(*COLUMNS), log_df, match_on),
        [(*row[:-1], False) for row in to_tuples(marked_df)],
    )


def test_reset_empties_manifest_and_preserves_schema(spark, tmp_path):
    manifest_df = make_df(
        spark,
        [make_tracked_file_row("a"), make_tracked_file_row("a"), {}],
        "file_tracker",
    )
    manifest = Manifest(spark, str(tmp_path))
    manifest.replace(manifest_df)
    assert manifest.reset() == 3
    assert (manifest.read().dtypes, manifest.read().count()) == (manifest_df.dtypes, 0)


def test_discover_reports_file_counts_failures_and_conflicts(spark, tmp_path):
    cells = [
        ("a.gz", "2024-05-02 10:00", 11),
        ("a.gz", "2024-05-03 10:00", 12),
        ("b.gz", "soon", 1),
    ]
    html = "".join(
        f"<tr><td><a href={name}>x</a></td><td>{modified}</td><td>{size}</td><td></td></tr>"
        for name, modified, size in cells
    )
    page_rows = [
        (1, "u/", NOON, 200, html),
        (2, "u/", NOON, 503, html),
        (3, "u/", NOON, None, None),
    ]
    pages_df = make_df(spark, page_rows, "listing_pages")
    Manifest(spark, str(tmp_path)).replace(
        make_df(spark, [make_tracked_file_row("a.gz")], "file_tracker")
    )

    catalog_df = source_catalog(
        spark, [Source("s", "u/", "", [".gz"]), Source("quiet", "v/", "", [".gz"])]
    )
    result = discover(catalog_df, pages_df, str(tmp_path), CRAWLED_AT)
    assert_rows(result.per_source, [("s", 2), ("quiet", 0)])
    assert_rows(result.failed_pages, [(2, "u/", 503), (3, "u/", None)])
    assert_rows(result.unreadable_rows, [(1, "u/", "bad_time", 1)])
    assert_rows(result.conflicts.select("file_name", "size_bytes"), [("a.gz", 12)])
    assert_rows(Manifest(spark, str(tmp_path)).read(), result.conflicts)
