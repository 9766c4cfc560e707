"""Helpers for task serialization, repartitioning and concurrent job submission."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def repartition_without_coalescing(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
