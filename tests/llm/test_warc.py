import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.sql.functions import lit

from eventlake.llm.warc import read_warc, write_warc
from eventlake.llm.warc_format import format_record, read_header_fields, read_records
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import SCHEMAS, generate_text

PAGES_SCHEMA = SCHEMAS["pages"]


def read_records_by_offset(index_df) -> dict[int, tuple[bytes, bytes]]:
    """Map each page ID to its zstd frame and decompressed record, relying only on the format specification."""
    records = {}
    for page_id, path, offset, length in index_df.collect():
        content = Path(path.removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[offset : offset + length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        records[page_id] = frame, zstandard.ZstdDecompressor(dictionary).decompress(
            frame
        )
    return records


def test_records_decompress_independently_and_dictionary_reduces_size(spark, tmp_path):
    pages = [
        (
            n,
            f"http://example.com/{n}",
            f"<nav>{generate_text(0, 150)}</nav><p>{generate_text(n, 30)}</p>",
        )
        for n in range(300)
    ]
    records = read_records_by_offset(
        write_warc(make_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "warc"))
    )
    assert all(
        records[page_id][1].startswith(b"WARC/1.1\r\n")
        and html.encode() in records[page_id][1]
        for page_id, _, html in pages
    )
    size_with_dictionary = sum(len(frame) for frame, _ in records.values())
    assert size_with_dictionary < 0.5 * sum(
        len(zstandard.compress(record)) for _, record in records.values()
    )


def test_revisit_record_references_response_and_omits_payload(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(1, "http://a.example/", "x" * 1000), (2, "http://b.example/", "x" * 1000)],
        PAGES_SCHEMA,
    )
    records = read_records_by_offset(
        write_warc(
            pages_df,
            str(tmp_path / "warc"),
            fetched_at=datetime(2024, 5, 6, tzinfo=UTC),
        )
    )
    revisit, response = (
        read_header_fields(io.BytesIO(records[page_id][1])) for page_id in (1, 2)
    )
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert revisit["warc-refers-to-target-uri"] == "http://b.example/"
    assert (
        revisit["warc-refers-to-date"]
        == response["warc-date"]
        == "2024-05-06T00:00:00Z"
    )
    assert (
        revisit["warc-payload-digest"] == response["warc-payload-digest"]
        and b"xxx" not in records[1][1]
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The first page's URL and HTML simulate injecting a header and the start of another record.
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0é"
    large_html = generate_text(1, 2_000_000)
    pages = [(-1, "http://a/\r\nWARC-Type: é", injected_html), (None, None, None)]
    pages += [(3, "", large_html), (3, "", large_html), (None, "u", large_html)]
    extra_columns_df = make_df(spark, pages, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("content", "payload", "original")}
    )
    write_warc(extra_columns_df, str(tmp_path / "odd folder"))
    expected = [
        (
            -1,
            "http://a/%0D%0AWARC-Type:%20%C3%A9",
            "response",
            None,
            injected_html.encode(),
            len(injected_html.encode()),
        ),
        (None, "about:blank", "response", None, b"", 0),
        *[(3, "", "response", None, large_html.encode(), len(large_html))] * 2,
        (None, "u", "revisit", 3, None, len(large_html)),
    ]
    assert_rows(
        read_warc(spark, str(tmp_path / "odd folder")).drop("stated_digest"), expected
    )


def test_writes_dictionary_for_single_empty_page(spark, tmp_path):
    assert list(
        read_records_by_offset(
            write_warc(
                make_df(spark, [(1, "", "")], PAGES_SCHEMA), str(tmp_path / "warc")
            )
        )
    ) == [1]


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_reader_allows_missing_dictionary_but_rejects_truncated_records():
    record = format_record({"WARC-Type": "resource"}, b"block")
    assert [
        block for _, block in read_records(io.BytesIO(zstandard.compress(record) * 2))
    ] == [b"block"] * 2
    # Deliberately truncate the record.
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(zstandard.compress(record[:-6]))))
