"""Access small files on cluster storage using the session's Hadoop configuration."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_exclusive(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a file in its own folder. Raise ``FileExistsError`` if the folder already exists.

    The folder is renamed into place because renaming the file could overwrite a concurrent writer's.
    If another writer commits first, the temporary folder stays in place or moves inside the existing one.
    """
    folder, name = posixpath.split(path)
    temp_folder = f"{folder}.{uuid4().hex}.tmp"
    file_system, temp_path = resolve(spark, f"{temp_folder}/{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    renamed = file_system.rename(temp_path.getParent(), resolve(spark, folder)[1])
    if not renamed or exists(spark, f"{folder}/{posixpath.basename(temp_folder)}"):
        raise FileExistsError(path)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
