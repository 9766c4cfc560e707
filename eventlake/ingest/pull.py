"""The download job: fetch every pending file into the landing folder and mark it in the manifest.

Downloads run in Spark tasks. File writes are idempotent, so tasks are safe to retry. An interrupted
run can simply be restarted, as any file it had not marked as downloaded is still pending.
"""

import shutil
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from eventlake.functions.file_names import is_safe_file_name
from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.ingest.manifest import (
    COLUMNS,
    FILE_KEY,
    FILE_NAME_KEY,
    TABLE,
    Manifest,
    mark_downloaded,
    filter_pending,
)
from eventlake.operators.lookup import lookup, anti_join
from eventlake.sources.archive import AS_OF, read_table
from eventlake.sources.landing import (
    list_landing,
    allows_concurrent_attempts,
    with_checksums,
    writer_tag,
)
from eventlake.sources.servers import TRANSFER_ERRORS, RecordedServer, Server, WebServer
from eventlake.sources.task_io import CHUNK_BYTES, iter_rows, whole_file
from eventlake.storage.files import qualify_path
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure, work_folder
from eventlake.storage.store import Snapshot
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

ATTEMPTS = "download_attempts"

_REQUEST_KEY = (*FILE_KEY, "url")


@dataclass(frozen=True)
class PullState:
    """State of a run: the initial manifest, its pending requests, and the attempts so far (one per file and URL)."""

    before: DataFrame
    requests: DataFrame
    attempts: DataFrame
    mark_on: Sequence[str]

    @property
    def failures(self) -> DataFrame:
        return self.attempts.filter(~col("ok")).select(*_REQUEST_KEY, "error")

    @property
    def outcomes(self) -> DataFrame:
        """The updated manifest, with ``outcome`` and ``landed_bytes`` set on rows that were pending."""
        marked = mark_downloaded(
            self._with_outcome(self.before), self.attempts, self.mark_on
        )
        return marked.select(*COLUMNS, "outcome", "landed_bytes")

    @property
    def pending_outcomes(self) -> DataFrame:
        """File key, URL, ``outcome`` and ``landed_bytes`` of rows that were pending; avoids joining the full manifest."""
        pending = self.requests.withColumn("downloaded", lit(False))
        return self._with_outcome(pending).select(
            *_REQUEST_KEY, "outcome", "landed_bytes"
        )

    def _with_outcome(self, df: DataFrame) -> DataFrame:
        attempts = self.attempts.select(
            *_REQUEST_KEY, "ok", "bytes", lit(False).alias("downloaded")
        )
        return lookup(
            df, attempts, [*_REQUEST_KEY, "downloaded"], nulls_match=True
        ).select(
            *df.columns,
            when(col("ok"), "landed").when(~col("ok"), "failed").alias("outcome"),
            col("bytes").alias("landed_bytes"),
        )


def pull(
    spark: SparkSession,
    manifest_location: str,
    landing_folder: str,
    server: Server | None = None,
    run_at: datetime | None = None,
    mark_on: Sequence[str] = FILE_NAME_KEY,
    waves: int = 1,
) -> PullState:
    """Download all pending files. Failed downloads are reported and stay pending without aborting the run.

    By default a successful download marks every row with that file name, in any source; pass
    ``mark_on=FILE_KEY`` to mark only its own source. ``waves`` is the number of batches. The manifest
    is committed after each, so an interrupted run loses at most one batch of status updates.
    """
    manifest = Manifest(spark, manifest_location)
    server = server or WebServer()
    run_at = run_at or datetime.now()
    *_, final_state = pull_in_batches(
        manifest, landing_folder, server, run_at, mark_on, waves
    )
    return final_state


def pull_in_batches(
    manifest: Manifest,
    landing_folder: str,
    server: Server,
    run_at: datetime,
    mark_on: Sequence[str],
    waves: int,
    start_snapshot: Snapshot | None = None,
) -> Iterator[PullState]:
    """Run the downloads for ``pull``, yielding the state after each committed batch.

    To resume an interrupted run, pass the manifest snapshot it began from as ``start_snapshot``.
    Batches it already committed are skipped but still included in the results.
    """
    draft = manifest.begin()
    run_key = {"since": (start_snapshot or draft).version, "waves": waves}
    initial_manifest = (start_snapshot or draft).read(TABLE)
    requests = checkpoint(filter_pending(initial_manifest))
    completed_batches = (
        draft.notes["waves_done"] if draft.notes.get("pull") == run_key else 0
    )
    success_count = (
        draft.read(ATTEMPTS).filter("ok").count() if completed_batches else 0
    )
    file_batch_id = pmod(xxhash64("file_name"), lit(waves))
    for batch_id in range(waves):
        if batch_id >= completed_batches:
            metrics = Observation()
            attempts = download(
                requests.filter(file_batch_id == batch_id), landing_folder, server
            )
            attempts = attempts.withColumn(
                "attempted_at", timestamp_ntz_literal(run_at)
            ).observe(metrics, count_if("ok").alias("ok"))
            write_fn = draft.append if batch_id else draft.write
            write_fn(ATTEMPTS, attempts)
            success_count += metrics.get["ok"]
            marked = mark_downloaded(
                initial_manifest, draft.read(ATTEMPTS), mark_on, success_count
            )
            draft.write(TABLE, marked.select(*COLUMNS))
            draft = draft.commit(pull=run_key, waves_done=batch_id + 1).begin()
        yield PullState(initial_manifest, requests, draft.read(ATTEMPTS), mark_on)


def download(requests: DataFrame, landing_folder: str, server: Server) -> DataFrame:
    """Fetch each distinct ``source_name, file_name, url``; add ``ok``, ``bytes`` and ``error``.

    If a file has multiple URLs, all are first fetched as a dry run, and the file is written from the
    successful URL that sorts last. This ensures that no two tasks write the same file.
    """
    requests = requests.select(*_REQUEST_KEY).distinct()
    has_file_key = col("source_name").isNotNull() & col("file_name").isNotNull()
    write_flags = requests.groupBy(*FILE_KEY).agg(
        when(has_file_key, count("url") == 1).alias("write")
    )
    # With a null-safe join Spark adds no null filters, so both sides share one scan and shuffle of the requests.
    requests = lookup(requests, write_flags, FILE_KEY, nulls_match=True)
    is_dry_run = ~col("write") & col("url").isNotNull()
    attempts, metrics = checkpoint_and_measure(
        _fetch(requests, landing_folder, server), unwritten=count_if(is_dry_run)
    )
    if metrics["unwritten"]:
        best_url = max_by("url", struct("ok", "url")).alias("url")
        write_requests = (
            attempts.filter(is_dry_run)
            .groupBy(*FILE_KEY)
            .agg(best_url, lit(True).alias("write"))
        )
        write_attempts = checkpoint(_fetch(write_requests, landing_folder, server))
        attempts = anti_join(attempts, write_attempts, _REQUEST_KEY).unionByName(
            write_attempts
        )
    return attempts.drop("write")


def build_landing_inventory(manifest: DataFrame, landing_folder: str) -> DataFrame:
    """List every file in the landing folder with its size, SHA-256 and whether it is ``marked`` as downloaded."""
    files = with_checksums(list_landing(manifest.sparkSession, landing_folder))
    marked = (
        manifest.filter("downloaded")
        .select(*FILE_KEY, lit(True).alias("marked"))
        .distinct()
    )
    return lookup(files, marked, FILE_KEY).fillna(False)


def pull_pending_files(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Download the archive's pending files from its recorded responses and return the updated manifest."""
    server = RecordedServer(read_table(spark, data_dir, "remote_files"))
    location = Manifest.from_archive(spark, data_dir).location
    return pull(spark, location, work_folder(spark, "landing"), server, run_at).outcomes


def _fetch(requests: DataFrame, landing_folder: str, server: Server) -> DataFrame:
    spark = requests.sparkSession
    validation_error = when(col("url").isNull(), "no url")
    for col_name in FILE_KEY:
        validation_error = validation_error.when(
            ~is_safe_file_name(col(col_name)), f"{col_name} is not a plain name"
        )
    fetched = server.deal(requests.withColumn("refusal", validation_error)).mapInArrow(
        partial(
            _fetch_partition,
            server.open,
            qualify_path(spark, landing_folder),
            allows_concurrent_attempts(spark),
        ),
        "source_name string, file_name string, url string, write boolean, bytes bigint, error string",
    )
    return fetched.withColumn("ok", col("error").isNull())


def _fetch_partition(
    open_request, folder: str, racing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def fetch_file(request: dict) -> tuple[int | None, str | None]:
        if request["refusal"]:
            return None, request["refusal"]
        target_path = f"{folder}/{request['source_name']}/{request['file_name']}"
        try:
            # Open the sink first, so partial output from an interrupted run is replaced even if the request fails.
            sink = (
                whole_file(target_path, writer_tag(racing))
                if request["write"]
                else pa.MockOutputStream()
            )
            with sink as output, open_request(request) as content:
                shutil.copyfileobj(content, output, CHUNK_BYTES)
                return output.tell(), None
        except TRANSFER_ERRORS as error:
            return None, f"{type(error).__name__}: {error}"

    for batch in batches:
        results = [fetch_file(request) for request in iter_rows([batch])]
        yield (
            batch.select([*_REQUEST_KEY, "write"])
            .append_column(
                "bytes", pa.array([num_bytes for num_bytes, _ in results], pa.int64())
            )
            .append_column(
                "error", pa.array([error for _, error in results], pa.string())
            )
        )
