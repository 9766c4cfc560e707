"""Read gzip CSV files with schema drift into one all-string table, matching columns by name.

Spark's CSV source maps fields by position, keeps partial data from a truncated gzip stream, and
does not number records. Each task therefore streams its files through Arrow's CSV parser in
blocks. Gzip is not splittable, so either approach is limited to one task per file.

A file is *readable* if it is a complete gzip stream with a header line. Its *records* are the
lines with as many fields as that header. Empty fields are null and nothing is trimmed.

A gzip stream can only be validated by reading it to the end, and no record may be emitted before
then. Each task therefore decompresses a file into memory before parsing it. Files too large to
buffer are decompressed twice: once to validate, once to parse.

``files`` has ``source_name``, ``file_name`` and either ``path`` or ``body``, and may be a streaming DataFrame.
"""

import codecs
import csv
import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.sources.task_io import CHUNK_BYTES, iter_rows, open_file
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Values of the ``kind`` column in the scan output.
HEADER = "header"
RECORD = "record"
SHORT = "short"
LONG = "long"
UNREADABLE = "unreadable"

# Initial parser block size. It is increased for files whose records do not fit in a block.
BLOCK_BYTES = 4 << 20
# Maximum decompressed file size that a task buffers in memory.
MAX_BUFFER_BYTES = 128 << 20

# Map field that holds the columns that were not requested by name.
OTHER_COLUMNS = "other_columns"

# Errors that indicate a corrupt file. Any other error fails the task so that Spark retries it.
_CORRUPTION_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

# Opens a file's decompressed content from the beginning.
Opener = Callable[[], AbstractContextManager[BinaryIO]]


def scan_files(
    files: DataFrame, columns: Sequence[str], held_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Parse the files into rows tagged by ``kind``.

    Each file produces one ``header`` row with its column names, or one ``unreadable`` row. A
    ``record`` has its number in ``line_no`` and a ``fields`` struct with the requested lowercase
    ``columns`` plus a map of any extra columns (null if there are none). A ``short`` or ``long``
    row has the malformed line in ``text``. The output schema is independent of the file headers.
    """
    fields = dict.fromkeys(columns, pa.string()) | {
        OTHER_COLUMNS: pa.map_(pa.string(), pa.string())
    }
    schema = pa.schema(
        {
            "source_name": pa.string(),
            "file_name": pa.string(),
            "kind": pa.string(),
            "header": pa.list_(pa.string()),
            "text": pa.string(),
            "line_no": pa.int64(),
            "fields": pa.struct(fields),
        }
    )
    return _select_content_columns(files).mapInArrow(
        partial(_scan_partition, schema, held_bytes), from_arrow_schema(schema)
    )


def records(scanned: DataFrame) -> DataFrame:
    """Select the records from a scan, with their fields followed by ``source_file`` and ``line_no``."""
    return scanned.where(col("kind") == RECORD).select(
        "fields.*", col("file_name").alias("source_file"), "line_no"
    )


def headers(files: DataFrame) -> DataFrame:
    """Read each file's column names into ``header``, which is empty for an unreadable file."""
    return _select_content_columns(files).mapInArrow(
        _read_headers, "source_name string, file_name string, header array<string>"
    )


def count_populated_values(files: DataFrame) -> DataFrame:
    """Return each readable file's ``header``, ``records`` count and per-column non-null counts (``filled``)."""
    schema = (
        "source_name string, header array<string>, records bigint, filled array<bigint>"
    )
    return _select_content_columns(files).mapInArrow(_count_values, schema)


def deduplicate_column_names(header: Iterable[str]) -> list[str]:
    """Lowercase the column names and suffix duplicates with ``_1``, ``_2`` and so on."""
    names: dict[str, None] = {}
    for name in map(str.lower, header):
        candidate, suffix = name, 0
        while candidate in names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        names[candidate] = None
    return list(names)


def _select_content_columns(files: DataFrame) -> DataFrame:
    return files.select(
        "source_name", "file_name", "body" if "body" in files.columns else "path"
    )


@contextmanager
def _open_decompressed(file: dict) -> Iterator[BinaryIO]:
    with open_file(file) as compressed, gzip.open(compressed) as content:
        yield content


def _open_checked(file: dict, held_bytes: int) -> tuple[list[str], Opener | None]:
    """Validate a gzip file and return its header (empty if unreadable) and an opener for its content."""
    buffer = io.BytesIO()
    try:
        with _open_decompressed(file) as content:
            while chunk := content.read(CHUNK_BYTES):
                if buffer.tell() <= held_bytes:
                    buffer.write(chunk)
    except _CORRUPTION_ERRORS:
        return [], None
    opener = (
        partial(io.BytesIO, buffer.getvalue())
        if buffer.tell() <= held_bytes
        else partial(_open_decompressed, file)
    )

    csv.field_size_limit(2**31 - 1)
    with opener() as content:
        text = io.TextIOWrapper(content, "utf-8-sig", errors="replace", newline="")
        return (
            deduplicate_column_names(next(filter(None, csv.reader(text)), [])),
            opener,
        )


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_headers = pa.array(
            [_open_checked(file, CHUNK_BYTES)[0] for file in iter_rows([batch])],
            pa.list_(pa.string()),
        )
        yield batch.select(["source_name", "file_name"]).append_column(
            "header", file_headers
        )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        header, opener = _open_checked(file, MAX_BUFFER_BYTES)
        if header:
            count, nulls = 0, np.zeros(len(header), np.int64)
            for lines in (
                lines
                for kind, lines in _read_lines(file, opener, header)
                if kind == RECORD
            ):
                count = count + len(lines)
                nulls = nulls + [column.null_count for column in lines.columns]
            stats = {
                "source_name": file["source_name"],
                "header": header,
                "records": count,
                "filled": count - nulls,
            }
            yield pa.RecordBatch.from_pylist([stats])


def _scan_partition(
    schema: pa.Schema, held_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Combine batches from small files, since every batch has a fixed overhead per column.
    pending, pending_bytes = [], 0
    for file in iter_rows(batches):
        for batch in _scan_file(file, schema, held_bytes):
            pending.append(batch)
            pending_bytes += batch.get_total_buffer_size()
            if pending_bytes >= BLOCK_BYTES or len(pending) >= 256:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _scan_file(
    file: dict, schema: pa.Schema, held_bytes: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(kind: str, count: int, **values: pa.Array) -> pa.RecordBatch:
        constants = {
            "source_name": file["source_name"],
            "file_name": file["file_name"],
            "kind": kind,
        }
        values |= {
            name: pa.repeat(pa.scalar(text, pa.string()), count)
            for name, text in constants.items()
        }
        arrays = [
            values[f.name] if f.name in values else pa.nulls(count, f.type)
            for f in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    header, opener = _open_checked(file, held_bytes)
    if not header:
        yield build_batch(UNREADABLE, 1)
        return
    yield build_batch(HEADER, 1, header=pa.array([header]))

    records_read = 0
    for kind, lines in _read_lines(file, opener, header):
        if kind == RECORD:
            line_numbers = pa.array(
                np.arange(records_read + 1, records_read + 1 + len(lines))
            )
            yield build_batch(
                kind,
                len(lines),
                line_no=line_numbers,
                fields=_align_to_schema(lines, schema.field("fields").type),
            )
            records_read += len(lines)
        else:
            yield build_batch(kind, len(lines), text=lines)


def _align_to_schema(batch: pa.RecordBatch, fields: pa.StructType) -> pa.StructArray:
    count = len(batch)
    remaining = dict(zip(batch.column_names, batch.columns))
    null_column = pa.nulls(count, pa.string())
    requested = [remaining.pop(name, null_column) for name in fields.names[:-1]]
    extras = pa.nulls(count, fields.field(OTHER_COLUMNS).type)
    if remaining:
        row_index, column_index = np.divmod(
            np.arange(count * len(remaining)), len(remaining)
        )
        values = pa.concat_arrays(list(remaining.values())).take(
            column_index * count + row_index
        )
        extras = pa.MapArray.from_arrays(
            np.arange(count + 1) * len(remaining),
            pa.array(list(remaining)).take(column_index),
            values,
        )
    return pa.StructArray.from_arrays([*requested, extras], fields=list(fields))


def _read_lines(
    file: dict, opener: Opener, header: list[str]
) -> Iterator[tuple[str, pa.RecordBatch | pa.Array]]:
    """Yield the lines after the header by kind, retrying with a larger block size if a line does not fit."""
    block_bytes = BLOCK_BYTES
    consumed_counts = {RECORD: 1, SHORT: 0, LONG: 0}
    while True:
        parsed_counts = dict.fromkeys(consumed_counts, 0)
        try:
            for kind, lines in _parse(opener, header, block_bytes):
                parsed_counts[kind] += len(lines)
                if (new_count := parsed_counts[kind] - consumed_counts[kind]) > 0:
                    consumed_counts[kind] = parsed_counts[kind]
                    yield kind, lines[-new_count:]
            return
        except pa.ArrowInvalid as error:
            block_bytes *= 4
            if "straddl" not in str(error) or block_bytes >= 2**31:
                raise ValueError(
                    f"Cannot parse {file['source_name']}/{file['file_name']}"
                ) from error


def _parse(
    opener: Opener, header: list[str], block_bytes: int
) -> Iterator[tuple[str, pa.RecordBatch | pa.Array]]:
    rejected = {SHORT: [], LONG: []}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        rejected[SHORT if row.actual_columns < len(header) else LONG].append(row.text)
        return "skip"

    def flush_rejected() -> Iterator[tuple[str, pa.Array]]:
        for kind in rejected:
            lines, rejected[kind] = rejected[kind], []
            yield kind, pa.array(lines, pa.string())

    with opener() as content:
        reader = arrow_csv.open_csv(
            _TextBlocks(content),
            arrow_csv.ReadOptions(
                column_names=header, block_size=block_bytes, use_threads=False
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=handle_invalid_row
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(header, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        for batch in reader:
            yield RECORD, batch
            yield from flush_rejected()
        yield from flush_rejected()


class _TextBlocks(io.BufferedIOBase):
    """A stream that returns blocks of valid UTF-8, of which only the last may end in a carriage return.

    Arrow drops the line feed of a CRLF that spans a block boundary, even inside a quoted field.
    """

    def __init__(self, content: BinaryIO):
        self.content = content
        self.decoder = codecs.getincrementaldecoder("utf-8-sig")(errors="replace")
        self.held_back = ""

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        while True:
            chunk = self.content.read(size)
            text = self.held_back + self.decoder.decode(chunk, final=not chunk)
            block = text.rstrip("\r") if chunk else text
            self.held_back = text[len(block) :]
            if block or not chunk:
                return block.encode()
