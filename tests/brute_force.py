"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import csv
import gzip
import io
import math
import zlib
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa

from eventlake.datasets import Dataset
from eventlake.sources.archive import AS_OF, SCHEMAS
from tests.helpers import make_arrow_table, read_table_rows


@dataclass
class ParsedFile:
    source_name: str
    file_name: str
    header: list[str]
    lines: list[list[str]]

    @property
    def records(self) -> list[dict]:
        valid_lines = (line for line in self.lines if len(line) == len(self.header))
        return [
            {name: text or None for name, text in zip(self.header, line)}
            for line in valid_lines
        ]


def parse_file(source_name: str, file_name: str, body: bytes) -> ParsedFile:
    try:
        text = gzip.decompress(body).decode("utf-8-sig")
    except (OSError, EOFError, zlib.error):
        text = ""
    raw_header, *lines = [
        line for line in csv.reader(io.StringIO(text, newline="")) if line
    ] or [[]]
    name_counts, header = Counter(), []
    for name in map(str.lower, raw_header):
        header.append(f"{name}_{name_counts[name]}" if name_counts[name] else name)
        name_counts[name] += 1
    return ParsedFile(source_name, file_name, header, lines)


def read_landed_bodies(data_dir: str) -> dict[tuple[str, str], bytes]:
    return {
        (row["source_name"], row["file_name"]): row["body"]
        for row in read_table_rows(data_dir, "landed_files")
    }


def parse_data_files(
    bodies: dict[tuple[str, str], bytes], source_name: str | None = None
) -> list[ParsedFile]:
    return [
        parse_file(source, name, body)
        for (source, name), body in bodies.items()
        if name.endswith(".csv.gz") and source_name in (None, source)
    ]


def base_table(bodies: dict[tuple[str, str], bytes], dataset: Dataset) -> pa.Table:
    """Return the expected result of loading the dataset's files, using its raw table schema."""
    rows = [
        (*map(record.get, dataset.columns), file.file_name, line_no, AS_OF)
        for file in parse_data_files(bodies, dataset.name)
        for line_no, record in enumerate(file.records, 1)
    ]
    return make_arrow_table(rows, SCHEMAS[f"raw_{dataset.name}"])


def replay(manifest: list[dict], discovered: list[dict]) -> list[dict]:
    """Upsert crawls into the manifest chronologically, comparing every row with every discovered file."""
    manifest = [row | {"updates": 0, "contested": False} for row in manifest]
    for crawled_at in sorted({entry["crawled_at"] for entry in discovered}):
        crawl = [entry for entry in discovered if entry["crawled_at"] == crawled_at]
        new_entries = [
            entry
            for entry in crawl
            if not any(_same_file(row, entry) for row in manifest)
        ]
        for row in manifest:
            changes = [
                (entry["modified"], entry["size_bytes"])
                for entry in crawl
                if _has_changed(row, entry)
            ]
            if changes:
                modified, size = max(changes)
                row.update(
                    last_modified=modified.date(), size_bytes=size, downloaded=False
                )
                row.update(
                    updates=row["updates"] + 1,
                    contested=row["contested"] or len(changes) > 1,
                )
        manifest += [
            {
                "file_name": entry["file_name"],
                "url": entry["url"],
                "last_modified": entry["modified"].date(),
                "source_name": entry["source"],
                "size_bytes": entry["size_bytes"],
                "date_discovered": crawled_at,
                "downloaded": False,
                "date_downloaded": None,
                "updates": 0,
                "contested": False,
            }
            for entry in new_entries
        ]
    return manifest


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1, math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2
            )
        )
    )


def _same_file(row: dict, entry: dict) -> bool:
    return (
        row["file_name"] == entry["file_name"]
        and row["source_name"] == entry["source"] is not None
    )


def _has_changed(row: dict, entry: dict) -> bool:
    if (
        not _same_file(row, entry)
        or row["last_modified"] is None
        or row["size_bytes"] is None
    ):
        return False
    same_time = entry["modified"].isoformat() == f"{row['last_modified']}T00:00:00"
    return not same_time and entry["size_bytes"] != row["size_bytes"]
