"""Backends for fetching pages and files.

A server partitions requests (rows with a ``url``) across tasks and opens each request in its task.
"""

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from http.client import HTTPException, IncompleteRead
from typing import BinaryIO, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import OpenerDirector, build_opener

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.operators.lookup import lookup, anti_join
from eventlake.sources.catalog import directory_sources
from eventlake.sources.connections import KeepAliveHandler
from eventlake.sources.listing import HTTP_OK
from eventlake.sources.task_io import iter_rows
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Errors that fail a single request. Any other error fails the task.
TRANSFER_ERRORS = (OSError, HTTPException, ValueError)


class Server(Protocol):
    def deal(self, requests: DataFrame) -> DataFrame:
        """Partition the requests for fetching and add any columns that ``open`` needs."""

    def open(self, request: dict) -> BinaryIO:
        """Open the response body for a request, or raise one of ``TRANSFER_ERRORS``. Runs in a task."""


@dataclass(frozen=True)
class WebServer:
    """Fetches ``http``, ``https``, ``ftp`` and ``file`` URLs, with concurrency limited to ``connections``.

    Each task gets its own copy, which reuses its connection across files.
    """

    connections: int | None = None
    timeout_seconds: float = 60

    def deal(self, requests: DataFrame) -> DataFrame:
        cores = requests.sparkSession.sparkContext.defaultParallelism
        return requests.repartition(
            self.connections or cores, *requests.columns
        ).sortWithinPartitions("url")

    def open(self, request: dict) -> BinaryIO:
        url = quote(request["url"], safe="%/:?#[]@!$&'()*+,;=")
        return LengthCheckedResponse(
            self._opener.open(url, timeout=self.timeout_seconds)
        )

    @cached_property
    def _opener(self) -> OpenerDirector:
        return build_opener(KeepAliveHandler)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_opener"}


@dataclass(frozen=True)
class RecordedServer:
    """Replays responses from a ``url, body`` table, where a null body represents a failed transfer."""

    responses: DataFrame

    def deal(self, requests: DataFrame) -> DataFrame:
        # Broadcast the requests when there are few, to avoid shuffling the response bodies.
        requests, metrics = checkpoint_and_measure(requests, rows=count("*"))
        matched = lookup(
            self.responses, requests, ["url"], "inner", table_rows=metrics["rows"]
        )
        unmatched = anti_join(requests, self.responses, ["url"])
        return matched.withColumn("found", lit(True)).unionByName(
            unmatched, allowMissingColumns=True
        )

    @staticmethod
    def open(request: dict) -> BinaryIO:
        if not request["found"]:
            raise FileNotFoundError("not found")
        if request["body"] is None:
            raise ConnectionError("the transfer failed")
        return io.BytesIO(request["body"])


class LengthCheckedResponse(io.BufferedIOBase):
    """A response that raises if the connection closes before ``Content-Length`` bytes are received."""

    def __init__(self, response):
        self.response = response
        self.charset = response.headers.get_content_charset()

    def read(self, size: int | None = None) -> bytes:
        chunk = self.response.read(size)
        if not chunk and getattr(self.response, "length", None):
            raise IncompleteRead(b"", self.response.length)
        return chunk

    def close(self) -> None:
        self.response.close()


def fetch_pages(
    catalog: DataFrame, server: Server, run_at: datetime | None = None
) -> DataFrame:
    """Fetch each monitored directory's listing page once. ``status`` is null if no response was received."""
    requests = server.deal(directory_sources(catalog).select("url").distinct())
    pages = requests.mapInArrow(
        partial(_fetch_pages, server.open), "url string, status int, html string"
    )
    return checkpoint(
        pages.select(
            xxhash64("url").alias("fetch_id"),
            "url",
            timestamp_ntz_literal(run_at or datetime.now()).alias("fetched_at"),
            "status",
            "html",
        )
    )


def _fetch_pages(
    open_request, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"url": pa.string(), "status": pa.int32(), "html": pa.string()})
    for request in iter_rows(batches):
        page = {"url": request["url"]}
        try:
            with open_request(request) as response:
                page |= {
                    "html": _decode(
                        response.read(), getattr(response, "charset", None)
                    ),
                    "status": HTTP_OK,
                }
        except TRANSFER_ERRORS as error:
            page["status"] = error.code if isinstance(error, HTTPError) else None
        yield pa.RecordBatch.from_pylist([page], schema)


def _decode(page: bytes, header_charset: str | None) -> str:
    """Decode a page using the HTTP header charset, falling back to its ``<meta>`` charset and then UTF-8."""
    meta_match = re.search(rb"""(?i)<meta[^>]+charset=["']?([\w-]+)""", page[:1024])
    try:
        return page.decode(
            header_charset or (meta_match[1].decode() if meta_match else "utf-8"),
            errors="replace",
        )
    except LookupError:
        return page.decode(errors="replace")
