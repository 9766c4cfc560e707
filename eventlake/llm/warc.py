"""Read and write web pages as WARC archives with Zstandard dictionary compression.

Each task writes one archive. It trains a dictionary on its first records, stores it in a leading
skippable frame, and compresses each record independently. This allows random access by offset, while
small records still compress nearly as well as in a single stream.
"""

import base64
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha1,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.llm.corpus import read_corpus
from eventlake.llm.warc_format import (
    SUFFIX,
    write_dictionary_frame,
    format_header,
    format_record,
    read_header_fields,
    read_records,
)
from eventlake.operators.lookup import lookup
from eventlake.sources.task_io import locate, whole_file
from eventlake.storage import files
from eventlake.storage.scratch import interim_tables, materialize, work_folder
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Training data budget, as a multiple of the dictionary size.
TRAINING_FACTOR = 32
BATCH_ROWS = 1000
BATCH_BYTES = 8 << 20

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    dictionary_bytes: int = 1 << 16,
    level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the offset index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response, and the others as revisit records referring to it. Smaller pages are always
    responses.

    Null html becomes an empty payload, and html is never truncated. A null url becomes "about:blank", and
    invalid url characters are percent-encoded. Null ids rank lowest. Rows tied for the highest id are all
    responses, and duplicate rows produce identical records. Empty input produces an empty folder. Other
    columns are ignored. Each archive is written atomically, and task retries are idempotent.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)

    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"), coalesce("url", lit("about:blank")), payload
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "content", sha2("payload", 256)
    )
    originals = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where(col("pages") > 1)
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index = (
        lookup(pages, originals.drop("pages"), ["content"])
        .withColumn("original", when(is_revisit, col("original")))
        .sortWithinPartitions("page_id", "url", "content")
        .mapInArrow(
            partial(_write_archive, folder, date, dictionary_bytes, level),
            from_arrow_schema(INDEX_SCHEMA),
        )
    )
    with interim_tables(spark):
        return materialize(index)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of archives, streaming each archive in one task.

    Revisit records have a null ``payload`` and the original response's id in ``refers_to``. ``stated_bytes``
    and ``stated_digest`` (hex SHA-1) are the full payload's length and digest as declared in the headers.
    """
    archives = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    return archives.select("path").mapInArrow(
        _read_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return a summary of each record."""
    folder = folder or work_folder(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id",
        coalesce(length("payload"), "stated_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "stated_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _write_archive(
    folder: str,
    date: str,
    dictionary_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), BATCH_ROWS)
    )
    records = (
        (page["page_id"], _format_page_record(page, date))
        for chunk in chunks
        for page in chunk.to_pylist()
    )

    training_records = []
    remaining_bytes = TRAINING_FACTOR * dictionary_bytes
    for page_id, record in records:
        training_records.append((page_id, record))
        remaining_bytes -= len(record)
        if remaining_bytes <= 0:
            break
    if not training_records:
        return

    task = TaskContext.get()
    path = f"{folder}/part-{task.partitionId():06d}{SUFFIX}"
    with whole_file(path, f"-{task.taskAttemptId()}") as output:
        samples = [record[:dictionary_bytes] for _, record in training_records]
        compressor = write_dictionary_frame(output, samples, dictionary_bytes, level)
        index_entries = (
            dict(
                page_id=page_id,
                path=path,
                offset=output.tell(),
                length=output.write(compressor.compress(record)),
            )
            for page_id, record in chain(training_records, records)
        )
        while index_batch := list(islice(index_entries, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(index_batch, INDEX_SCHEMA)


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content"], date),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return format_record(
        fields,
        format_header("HTTP/1.1 200 OK", http_headers) + (b"" if original else payload),
    )


def _record_id(page: dict, content_hash: str, date: str) -> str:
    name = f"{date} {content_hash} {page['page_id']} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = locate(path)
        with file_system.open_input_file(fs_path) as file:
            for fields, block in read_records(file):
                if fields["warc-type"] in ("response", "revisit"):
                    pages.append(_parse_page_record(fields, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= BATCH_BYTES or len(pages) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(pages, RECORD_SCHEMA)
                    pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, RECORD_SCHEMA)


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    http_headers = read_header_fields(message)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return {
        "page_id": _parse_int(fields.get("warc-page-id", "")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id", "")),
        "payload": message.read() if fields["warc-type"] == "response" else None,
        "stated_bytes": _parse_int(http_headers.get("content-length", "")),
        "stated_digest": (
            base64.b32decode(digest).hex()
            if algorithm == "sha1" and len(digest) == 32
            else None
        ),
    }


def _parse_int(text: str) -> int | None:
    return int(text) if text.removeprefix("-").isdecimal() else None
