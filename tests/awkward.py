"""Synthetic archive tables for testing edge cases.

Values are sampled from small pools, so ties, duplicate keys and boundary values occur frequently.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from eventlake.datasets import DATASETS
from tests.helpers import format_event_time, gzip_text

ROOT_URL = "https://files.example/pub/"
MIDNIGHT = datetime(2024, 3, 10)

# Covers a year boundary, an ambiguous two-digit year, and a daylight saving time gap.
STORM_STARTS = (
    datetime(1959, 12, 31, 18),
    datetime(2024, 3, 10, 1, 30),
    datetime(1999, 5, 3, 12),
)
MINUTE_OFFSETS = (0, 0, 30, 30, 31, 60, 61, 360, 720, 1081, 1440, 2880, 5760)

FILE_NAMES = [
    f"W_details_c2024010{day}_b{batch}.csv.gz"
    for day in (1, 2, 3)
    for batch in (1, 2, 3)
]
EDGE_CASE_FILE_NAMES = [
    "W_details.csv.gz",
    "W_details é&#.csv.gz",
    "w_details_c20240104_b1.csv.gz",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    pick = Random(seed)
    landed = _make_landed_files(pick)
    return {
        "source_catalog": [
            ("details", ROOT_URL, "W_details", ["csv.gz", ".gz"], None, "directory"),
            ("fatalities", ROOT_URL, "W_", ["1.csv.gz"], None, "directory"),
            ("off", ROOT_URL, "", [], None, "directory"),
            ("single", ROOT_URL, "", [".gz"], None, "file"),
        ],
        "listing_pages": [_make_page(pick, page_id) for page_id in range(12)],
        "discovered_files": _add_duplicates(
            pick, [_make_discovered_file(pick) for _ in range(260)]
        ),
        "file_tracker": _add_duplicates(
            pick, [_make_manifest_row(pick) for _ in range(70)]
        ),
        "download_log": _add_duplicates(
            pick,
            [_make_download_attempt(pick, attempt_id) for attempt_id in range(120)],
        ),
        "remote_files": [
            (ROOT_URL + name, pick.choice([None, b"", landed[0][3], landed[1][3]]))
            for name in FILE_NAMES
        ],
        "landed_files": landed,
        "raw_details": _add_load_metadata(
            pick, [_make_event(pick) for _ in range(900)]
        ),
        "raw_fatalities": _add_load_metadata(
            pick, [_make_fatality(pick) for _ in range(150)]
        ),
        "raw_locations": _add_load_metadata(
            pick, [_make_location(pick) for _ in range(400)], FILE_NAMES[:3]
        ),
    }


def _add_duplicates(pick: Random, rows: list) -> list:
    rows = rows + pick.choices(rows, k=len(rows) // 5)
    pick.shuffle(rows)
    return rows


def _random_modified_time(pick: Random) -> datetime:
    return MIDNIGHT + timedelta(
        days=pick.randrange(3), minutes=pick.choice([0, 0, 150])
    )


def _make_page(pick: Random, page_id: int) -> tuple:
    def make_html_row() -> str:
        name = pick.choice(FILE_NAMES + EDGE_CASE_FILE_NAMES).replace("&", "&amp;")
        link = pick.choice(
            [f'<a href="{name}">x</a>'] * 3 + [f"<A id=1 HREF='{name}'>x</A>", name]
        )
        modified = pick.choice(
            [f"{_random_modified_time(pick):%Y-%m-%d %H:%M}&nbsp;"] * 5
            + ["2024-02-30 10:00"]
        )
        size = pick.choice(["1", "2", " <b>3</b>", "1.2K", "9" * 20])
        return f"<tr><td>{link}</td><td>{modified}</td><TD>{size}</TD>{pick.choice(['<td></td>'] * 7 + [''])}</tr>"

    html = (
        "<table><tr><th>Name</th></tr>"
        + "\n".join(make_html_row() for _ in range(15))
        + "</table>"
    )
    url = ROOT_URL if page_id % 6 else ROOT_URL + "attic/"
    return (
        page_id,
        url,
        MIDNIGHT,
        {1: 503, 2: None}.get(page_id, 200),
        None if page_id in (2, 3) else html,
    )


def _make_discovered_file(pick: Random) -> tuple:
    name = pick.choice(FILE_NAMES + EDGE_CASE_FILE_NAMES)
    source = pick.choice(["details", "details", "fatalities", "Details", None])
    crawled_at = MIDNIGHT + timedelta(days=pick.choice([0, 4, 5, 6, 6]), minutes=150)
    return (
        name,
        source,
        ROOT_URL + pick.choice(["", "b/"]) + name,
        _random_modified_time(pick),
        pick.randrange(4),
        crawled_at,
    )


def _make_manifest_row(pick: Random) -> tuple:
    return (
        pick.choice(
            FILE_NAMES[:7] * 2
            + [None, "", "..", "old/W_details.csv.gz", "W_details.csv.gz"]
        ),
        pick.choice(
            [None, ROOT_URL + "gone", *(ROOT_URL + name for name in FILE_NAMES)]
        ),
        pick.choice([None, *[_random_modified_time(pick).date()] * 5]),
        pick.choice(["details"] * 4 + ["fatalities", "mirror", "a/b", None]),
        pick.choice([None, 0, 1, 2, 3]),
        pick.choice([None, _random_modified_time(pick)]),
        pick.choice([True, False, False, None]),
        pick.choice([None, _random_modified_time(pick)]),
    )


def _make_download_attempt(pick: Random, attempt_id: int) -> tuple:
    attempted_at = _random_modified_time(pick) + timedelta(
        microseconds=pick.choice([0, 0, 700_000])
    )
    source = pick.choice(["details", None])
    ok = pick.random() < 0.2
    return (
        attempt_id,
        pick.choice(FILE_NAMES),
        source,
        attempted_at,
        ok,
        pick.choice([None, 5]),
        pick.choice([None, "reset", "slow"]),
    )


def _random_id(pick: Random, upper_bound: int) -> str | None:
    number = pick.randrange(upper_bound)
    return pick.choice(
        [str(number)] * 9
        + [f" {number}", f"{number}.0", f"{number - 1}.5", "n/a", None]
    )


def _make_event(pick: Random) -> dict:
    begin = pick.choice(STORM_STARTS) + timedelta(minutes=pick.choice(MINUTE_OFFSETS))
    end = begin + timedelta(minutes=pick.choice([0, 30, 30, 60, 2000, -5]))
    record = {
        "event_id": _random_id(pick, 520),
        "episode_id": _random_id(pick, 8),
        "state": pick.choice(
            ["AVIA"] * 5 + [" AVIA ", "avia", "ÉRIA", "ÉRIA", "", None]
        ),
        "state_fips": _random_id(pick, 2),
        "year": pick.choice([str(begin.year)] * 5 + ["?", "2e3"]),
        "event_type": pick.choice(
            ["Tornado"] * 5 + ["Hail"] * 3 + [" Hail", "tornado", "\tHeat", " ", None]
        ),
        "cz_type": pick.choice(["C", "C", "Z", "c", None]),
        "cz_fips": _random_id(pick, 4),
        "cz_name": pick.choice(["ELM", "ASH", "elm", "\U0001f32a", "Ａ", None]),
        "cz_timezone": pick.choice(
            ["CST", "est", "CST-6", "GST10", "X+05", "CDT", "-6", "PST-100", None]
        ),
        "deaths_direct": pick.choice(["0", "0", "1", "2.5", "2147483647", None]),
        "deaths_indirect": pick.choice(["0", "0", "1", "-1", ""]),
        "injuries_direct": pick.choice(["0", "3", "2147483648", None]),
        "damage_property": pick.choice(
            ["0.00K", "1K", "1k", ".25M", "2.", "0.5", "4B", "K", "-5K", " ", None]
        ),
        "damage_crops": pick.choice(["0", "1K", "5T", None]),
        "magnitude": pick.choice(["1.75", "2", "NaN", "inf", "1f", None]),
        "tor_f_scale": pick.choice(["F0", "EF0", "EF5", "F6", "EFU", "ef1", None]),
        "tor_length": pick.choice(
            ["0", "0.5", "0.5", "3", "12.25", "-1", "NaN", "Infinity", None]
        ),
        "begin_location": pick.choice(["MILL", "Mill", None]),
        "episode_narrative": pick.choice(
            ["Power\nwas out", "roads unroofed", "ro", None]
        ),
        "event_narrative": pick.choice(
            ["ad", "x" * 30_000 + " ROOF", "road2", "éroadé", "\t", None]
        ),
    }
    for prefix, timestamp in (("begin", begin), ("end", end)):
        record |= {
            f"{prefix}_date_time": pick.choice(
                [format_event_time(timestamp)] * 12 + ["31-FEB-99 00:00:00", None]
            ),
            f"{prefix}_yearmonth": pick.choice(
                [f"{timestamp:%Y%m}"] * 12 + ["205912", None]
            ),
            f"{prefix}_day": pick.choice([str(timestamp.day)] * 6 + ["32", None]),
            f"{prefix}_time": pick.choice(
                [str(timestamp.hour * 100 + timestamp.minute)] * 6 + ["12:30", None]
            ),
            f"{prefix}_lat": pick.choice(
                [
                    "35",
                    "35.0",
                    "35.17",
                    "35.34",
                    "35.6",
                    "0",
                    "-0.25",
                    "91",
                    "NaN",
                    None,
                ]
            ),
            f"{prefix}_lon": pick.choice(
                ["-97", "-97", "-97", "-97.2", "97", "0", "179.95", "-179.95"]
            ),
        }
    return record


def _make_fatality(pick: Random) -> dict:
    return {
        "fatality_id": _random_id(pick, 110),
        "event_id": pick.choice(["7", _random_id(pick, 600), _random_id(pick, 600)]),
        "fat_yearmonth": pick.choice(["195912", "202403", "-150", None]),
        "fat_day": pick.choice(["10", "31", "32", None]),
        "fat_time": pick.choice(["5", " 930", "12345", ""]),
        "fatality_type": pick.choice(["D", "D", "I", "d", None]),
        "fatality_age": pick.choice(["0", "9", "10", "120", "121", "-1", None]),
        "fatality_sex": pick.choice(["F", "M", None]),
        "fatality_location": pick.choice(["Boat", "Car", None]),
        "fatality_date": pick.choice(
            ["01/01/1960 00:00:00", "3/10/2024 2:30:00", "05/03/00 12:00:00", "x"]
        ),
    }


def _make_location(pick: Random) -> dict:
    return {
        "event_id": pick.choice(["7", _random_id(pick, 40), _random_id(pick, 700)]),
        "location_index": pick.choice(
            ["1", "2", "3", "-4", "65535", "65536", "2000000000", "x"]
        ),
        "location_name": pick.choice(["MILL", "GAP", None]),
        "latitude": pick.choice(["35", "35.5", "-12", "0", "95", None]),
        "longitude": pick.choice(["-97", "179", "0"]),
    }


def _add_load_metadata(
    pick: Random,
    records: list[dict],
    file_names: list[str] = FILE_NAMES + EDGE_CASE_FILE_NAMES,
) -> list[dict]:
    load_offset_hours = {
        name: pick.choice([0, 168, 169, 336, 1000]) for name in file_names
    }
    rows = []
    for line_no, record in enumerate(records):
        # Some records are duplicated unchanged across releases.
        for name in pick.sample(file_names, pick.choice([1, 1, 2])):
            loaded_at = MIDNIGHT + timedelta(hours=load_offset_hours[name])
            rows.append(
                record
                | {
                    "source_file": name,
                    "line_no": line_no,
                    "etl_inserted_at": loaded_at,
                }
            )
    return _add_duplicates(pick, rows)


def _make_landed_files(pick: Random) -> list[tuple]:
    files = []
    for source, make_record in (
        ("details", _make_event),
        ("fatalities", _make_fatality),
        ("locations", _make_location),
    ):
        columns = list(DATASETS[source].columns)
        file_contents = {
            name: _make_csv_file(pick, columns, make_record)
            for name in (FILE_NAMES[0], FILE_NAMES[7], "_é: [1]%20.csv.gz")
        }
        # These files are intentionally invalid.
        file_contents |= {
            FILE_NAMES[1]: file_contents[FILE_NAMES[0]][:-5],
            FILE_NAMES[2]: b"",
            FILE_NAMES[3]: b"<html>busy</html>",
            FILE_NAMES[4]: gzip_text("\n\n"),
            FILE_NAMES[5]: gzip_text("EVENT_ID,ONLY.HERE\n"),
            FILE_NAMES[0] + ".partial": file_contents[FILE_NAMES[0]],
        }
        files += [
            (name, source, MIDNIGHT, content) for name, content in file_contents.items()
        ]
    return files


def _make_csv_file(pick: Random, columns: list[str], make_record) -> bytes:
    header = [
        *pick.sample(columns, len(columns) - 1),
        "note",
        "event_id",
        "source_file",
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=pick.choice(["\n", "\r\n"]))
    writer.writerow(pick.choice([name, name.upper()]) for name in header)
    for _ in range(40):
        record = make_record(pick) | {
            "note": pick.choice(['a, "b"', "two\r\nlines", " ", None])
        }
        fields = [record.get(name) for name in header]
        writer.writerow(pick.choice([fields] * 7 + [fields[:3], [*fields, ""], []]))
    return gzip_text(pick.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue())
