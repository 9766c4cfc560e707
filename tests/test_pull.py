"""Tests for downloads, using ``file:`` URLs and fake servers that simulate failures."""

import hashlib
import io
import os
from datetime import datetime
from http.client import HTTPResponse, IncompleteRead
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from eventlake.ingest.manifest import FILE_KEY, Manifest, filter_pending
from eventlake.ingest.pull import build_landing_inventory, pull, pull_in_batches
from eventlake.sources.servers import WebServer, LengthCheckedResponse, fetch_pages
from eventlake.sources.task_io import CHUNK_BYTES, partial_name, write_atomically
from tests.helpers import assert_rows, make_df

RUN_AT = datetime(2024, 6, 1)


@pytest.fixture
def remote(tmp_path) -> Path:
    (tmp_path / "remote").mkdir()
    return tmp_path / "remote"


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def manifest(spark, tmp_path) -> Manifest:
    return Manifest(spark, str(tmp_path / "manifest"))


def seed_manifest(manifest: Manifest, *files: tuple) -> None:
    rows = [
        dict(zip(("source_name", "file_name", "url"), file), downloaded=False)
        for file in files
    ]
    manifest.replace(make_df(manifest.store.spark, rows, "file_tracker"))


def write_remote_file(remote: Path, name: str, body: bytes) -> str:
    (remote / name).write_bytes(body)
    return f"file://{remote}/{name}"


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_files_are_downloaded_unchanged_and_failures_stay_pending(
    spark, manifest, remote, folder
):
    large_body = bytes(range(256)) * (CHUNK_BYTES // 100)
    valid_files = [
        ("s", "a b.gz", write_remote_file(remote, "a b.gz", large_body)),
        ("t", "_empty", write_remote_file(remote, "empty", b"")),
    ]
    invalid_files = [
        ("s", "gone", f"file://{remote}/gone"),
        ("s", "../up", valid_files[0][2]),
        (None, "x", valid_files[0][2]),
    ]
    invalid_files += [("s", "no url", None), ("s", "odd url", "nothing")]
    seed_manifest(manifest, *valid_files, *valid_files, *invalid_files)

    result = pull(spark, manifest.location, str(folder), run_at=RUN_AT)
    assert read_folder_contents(folder) == {"s/a b.gz": large_body, "t/_empty": b""}
    assert_rows(
        result.failures.filter("error IS NOT NULL").drop("error"), invalid_files
    )
    assert_rows(filter_pending(manifest.read()).select(*FILE_KEY, "url"), invalid_files)
    expected_inventory = [
        (*path.split("/"), len(body), hashlib.sha256(body).hexdigest(), True)
        for path, body in read_folder_contents(folder).items()
    ]
    assert_rows(
        build_landing_inventory(manifest.read(), str(folder)), expected_inventory
    )


def test_file_comes_from_last_successful_url_in_sort_order(
    spark, manifest, remote, folder
):
    urls = [
        write_remote_file(remote, "1", b"first"),
        write_remote_file(remote, "2", b"second"),
        f"file://{remote}/3",
    ]
    seed_manifest(manifest, *(("s", "a", url) for url in urls))
    result = pull(spark, manifest.location, str(folder), run_at=RUN_AT)
    assert read_folder_contents(folder) == {"s/a": b"second"}
    expected_outcomes = zip(urls, ["landed", "landed", "failed"], [5, 6, None])
    assert_rows(
        result.outcomes.select("url", "outcome", "landed_bytes"), expected_outcomes
    )


def test_interrupted_run_resumes_without_refetching_downloaded_files(
    spark, manifest, remote, folder
):
    names = [f"file{number}" for number in range(10)]
    seed_manifest(
        manifest,
        *(("s", name, write_remote_file(remote, name, b"before")) for name in names),
    )
    next(pull_in_batches(manifest, str(folder), WebServer(), RUN_AT, FILE_KEY, waves=2))
    pending_names = [row.file_name for row in filter_pending(manifest.read()).collect()]
    assert 0 < len(pending_names) < len(names)

    (folder / "s" / partial_name(pending_names[0])).write_bytes(b"half")
    for name in names:
        write_remote_file(remote, name, b"after")
    pull(spark, manifest.location, str(folder), run_at=RUN_AT, waves=2)
    assert read_folder_contents(folder) == {
        f"s/{name}": b"after" if name in pending_names else b"before" for name in names
    }
    assert filter_pending(manifest.read()).isEmpty()


def test_partial_file_is_removed_when_all_urls_fail(spark, manifest, remote, folder):
    seed_manifest(
        manifest,
        *(("s", name, f"file://{remote}/{url}") for name, url in ("a1", "b2", "b3")),
    )
    (folder / "s").mkdir(parents=True)
    for name in "ab":
        (folder / "s" / partial_name(name)).write_bytes(b"half")
    assert (
        pull(spark, manifest.location, str(folder), run_at=RUN_AT).failures.count() == 3
    )
    assert read_folder_contents(folder) == {}


def test_page_is_decoded_with_declared_charset(spark, remote):
    pages = {
        "latin": ('<meta charset="ISO-8859-1">é', "latin-1"),
        "plain": ("é", "utf-8"),
    }
    pages |= {"odd": ("<meta charset=x>é", "utf-8")}
    urls = [
        write_remote_file(remote, name, str.encode(*page))
        for name, page in pages.items()
    ]
    sources = [(url, url, "", [], None, "directory") for url in urls]
    fetched_df = fetch_pages(make_df(spark, sources, "source_catalog"), WebServer())
    assert_rows(fetched_df.select("html"), [[html] for html, _ in pages.values()])


def test_worker_crash_during_write_leaves_no_partial_files(spark, manifest, folder):
    class CrashingStream(io.BytesIO):
        def read(self, size=-1):
            if self.tell() and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().read(2)

    server = SimpleNamespace(
        deal=WebServer().deal, open=lambda request: CrashingStream(b"content")
    )
    seed_manifest(manifest, ("s", "a", "any"), ("s", "b", "any"))
    pull(spark, manifest.location, str(folder), server, RUN_AT)
    assert read_folder_contents(folder) == {"s/a": b"content", "s/b": b"content"}
    assert filter_pending(manifest.read()).isEmpty()


def test_truncated_download_keeps_existing_file_and_leaves_no_partial_file(folder):
    raw_response = io.BytesIO(
        b"HTTP/1.1 200 OK\r\nContent-Length: 100\r\n\r\nonly this"
    )
    response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_response))
    response.begin()
    write_atomically(io.BytesIO(b"old"), f"file:{folder}/s/a")
    with pytest.raises(IncompleteRead):
        write_atomically(LengthCheckedResponse(response), f"file:{folder}/s/a")
    assert read_folder_contents(folder) == {"s/a": b"old"}
