"""The shared work folder, which the cluster names in ``spark.checkpoint.dir``.

Intermediate results go there and not to executors' disks, so losing an executor loses none.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from eventlake.storage.files import resolve

WORK_FOLDER_SETTING = "spark.checkpoint.dir"
FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def runs_locally(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_shared_folder(spark)}/eventlake-{label}-{uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage. Use for results that are read repeatedly."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics over it without running a second job."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics for
    join planning. That matters for rows extracted from files, whose size Spark underestimates.
    """
    return _write_and_read(rows, work_folder(rows.sparkSession, "rows"))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for multi-step jobs, and delete the tables it wrote on exit.

    Inside the block, shuffle files are cleaned up after each step, so the job only needs disk space
    for its largest step. Use the module-level ``materialize`` for the final result.
    """
    temp_dir = work_folder(spark, "interim")
    previous_setting = spark.conf.get(FREE_SHUFFLES_SETTING)
    spark.conf.set(FREE_SHUFFLES_SETTING, "true")
    try:
        yield lambda rows: _write_and_read(rows, f"{temp_dir}/{uuid4().hex[:12]}")
    finally:
        spark.conf.set(FREE_SHUFFLES_SETTING, previous_setting)
        file_system, temp_path = resolve(spark, temp_dir)
        file_system.delete(temp_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(WORK_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not runs_locally(spark):
            raise RuntimeError(
                f"Set {WORK_FOLDER_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="eventlake-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")
