"""File system operations that the DataFrame API doesn't provide.

They use the Hadoop FileSystem API, so any path Spark can read works: HDFS, object storage or disk.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df``, fetched from the JVM as a single string."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\r\n", df._jdf.inputFiles()).splitlines()


def get_path_and_mtime(spark: SparkSession, uri: str) -> tuple[str, datetime]:
    """Return the path that Spark reports for the file at ``uri``, and its modification time."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    status = file_system.getFileStatus(hadoop_path)
    mtime_seconds = status.getModificationTime() / 1000
    return status.getPath().toString(), datetime.fromtimestamp(
        mtime_seconds, timezone.utc
    )


def create_temp_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit. Fail if the path already exists.

    Returns a cleanup callback that deletes the folder early.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return cleanup
