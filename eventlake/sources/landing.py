"""The landing folder: ``<folder>/<source_name>/<file_name>``, on storage shared by the executors.

Listing, reading and writing all run in tasks. Spark's built-in file listing is unsuitable because it
skips empty files and names that start with a dot or an underscore, which audits must include.
"""

import glob
import hashlib
import math
import posixpath
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, lit, raise_error, when

from eventlake.functions.file_names import DATA_SUFFIX, is_safe_file_name
from eventlake.operators.totals import literal_rows, sum_or_zero
from eventlake.sources.task_io import (
    CHUNK_BYTES,
    iter_rows,
    list_folder,
    locate,
    open_file,
    write_atomically,
)
from eventlake.storage.files import qualify_path
from eventlake.storage.scratch import checkpoint_and_measure
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Gzip is not splittable and expands about 8x, so tasks get less input than they would with Parquet.
GZIP_BYTES_PER_TASK = 32 << 20

# Opening a file on remote storage takes about as long as reading this many bytes.
OPEN_COST_BYTES = 256 << 10

_LISTING = (
    "source_name string, file_name string, path string, bytes bigint, is_file boolean"
)


def default_data_pattern(folder: str, source_name: str) -> str:
    """Return the default glob pattern for a source's data files."""
    return f"{glob.escape(folder)}/{source_name}/*{DATA_SUFFIX}"


def filter_data_files(files: DataFrame, source_name: str | None = None) -> DataFrame:
    """Return the files eligible for loading, optionally restricted to one source."""
    if source_name is not None:
        files = files.filter(col("source_name") == source_name)
    return files.filter(col("file_name").endswith(DATA_SUFFIX))


def find_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``source_name, file_name, path, bytes`` for the files that match a glob pattern.

    ``source_name`` is the name of the file's parent folder. Folders at each level are listed in parallel.
    """
    folder, segment = posixpath.split(pattern)
    segments = [segment]
    while glob.escape(folder) != folder:
        folder, segment = posixpath.split(folder)
        segments.insert(0, segment)

    parents = literal_rows(
        spark, [{"path": qualify_path(spark, folder or ".")}], "path string"
    )
    for segment in segments[:-1]:
        folders = parents.mapInArrow(partial(_list_folders, segment), _LISTING).filter(
            ~col("is_file")
        )
        parents = folders.repartition(spark.sparkContext.defaultParallelism, "path")
    return (
        parents.mapInArrow(partial(_list_folders, segments[-1]), _LISTING)
        .filter("is_file")
        .drop("is_file")
    )


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in the landing folder, with the same schema as ``find_files``."""
    return find_files(spark, f"{glob.escape(folder)}/*/*")


def locate_files(names: DataFrame, folder: str) -> DataFrame:
    """Look up files by ``source_name, file_name`` (e.g. from the manifest), returning the ``find_files`` schema.

    Tasks stat the files in parallel without listing any folders. Missing files are omitted.
    """
    safe_names = names.filter(
        is_safe_file_name(col("source_name")) & is_safe_file_name(col("file_name"))
    )
    path = concat_ws(
        "/", lit(qualify_path(names.sparkSession, folder)), "source_name", "file_name"
    )
    # Lookups have a uniform cost, far below that of starting a task, so use one partition per core.
    cores = names.sparkSession.sparkContext.defaultParallelism
    distinct_names = (
        safe_names.select("source_name", "file_name")
        .distinct()
        .repartition(cores, "file_name")
    )
    return (
        distinct_names.withColumn("path", path)
        .mapInArrow(_stat_files, _LISTING)
        .filter("is_file")
        .drop("is_file")
    )


def repartition_by_size(files: DataFrame) -> tuple[DataFrame, int]:
    """Repartition file records based on their total ``bytes``, and return them with the file count."""
    files, totals = checkpoint_and_measure(
        files, files=count("*"), bytes=sum_or_zero(col("bytes").cast("double"))
    )
    partitions_by_size = math.ceil(
        (totals["bytes"] + totals["files"] * OPEN_COST_BYTES) / GZIP_BYTES_PER_TASK
    )
    num_partitions = min(
        totals["files"],
        max(partitions_by_size, files.sparkSession.sparkContext.defaultParallelism),
    )
    # Use round-robin partitioning: hashing would give some tasks several large files and others none.
    return files.repartition(max(num_partitions, 1)), totals["files"]


def write_landing_folder(files: DataFrame, folder: str) -> str:
    """Write ``source_name, file_name, body`` rows as files in a landing folder and return its path."""
    spark = files.sparkSession
    is_safe = is_safe_file_name(col("source_name")) & is_safe_file_name(
        col("file_name")
    )
    target = concat_ws(
        "/", lit(qualify_path(spark, folder)), "source_name", "file_name"
    )
    validated_target = when(is_safe, target).otherwise(
        raise_error(concat(lit("Not a file path: "), target))
    )
    write_results = files.select(validated_target.alias("target"), "body").mapInArrow(
        partial(_write_bodies, allows_concurrent_attempts(spark)), "bytes bigint"
    )
    write_results.write.format("noop").mode("append").save()
    return folder


def with_checksums(files: DataFrame) -> DataFrame:
    """Hash each file in chunks and return ``source_name, file_name, bytes, sha256``."""
    partitioned_files, _ = repartition_by_size(files)
    return partitioned_files.mapInArrow(
        _compute_checksums,
        "source_name string, file_name string, bytes bigint, sha256 string",
    )


def allows_concurrent_attempts(spark: SparkSession) -> bool:
    """Return whether speculative execution is enabled, in which case task attempts need separate partial files."""
    return (
        spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true"
    )


def writer_tag(racing: bool) -> str:
    """Return the suffix that distinguishes this attempt's partial files from those of concurrent attempts."""
    attempt = TaskContext.get().attemptNumber()
    return f"-{attempt}" if racing and attempt else ""


def _list_folders(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        {
            "source_name": posixpath.basename(folder["path"]),
            "file_name": entry.base_name,
            "path": posixpath.join(folder["path"], entry.base_name),
            "bytes": entry.size or 0,
            "is_file": entry.is_file,
        }
        for folder in iter_rows(batches)
        for entry in list_folder(folder["path"])
        if fnmatchcase(entry.base_name, pattern)
    )
    while chunk := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)


def _stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = [
            file_system.get_file_info(path)
            for file_system, path in map(locate, batch["path"].to_pylist())
        ]
        with_sizes = batch.append_column(
            "bytes", pa.array([entry.size for entry in entries], pa.int64())
        )
        yield with_sizes.append_column(
            "is_file", pa.array([entry.is_file for entry in entries], pa.bool_())
        )


def _write_bodies(
    racing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    attempt_tag = writer_tag(racing)
    bytes_written = sum(
        write_atomically(open_file(file), file["target"], attempt_tag)
        for file in iter_rows(batches)
    )
    yield pa.record_batch({"bytes": [bytes_written]})


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for file in batch.to_pylist():
            digest = hashlib.sha256()
            with open_file(file) as content:
                while chunk := content.read(CHUNK_BYTES):
                    digest.update(chunk)
            digests.append(digest.hexdigest())
        metadata = batch.select(["source_name", "file_name", "bytes"])
        yield metadata.append_column("sha256", pa.array(digests, pa.string()))
