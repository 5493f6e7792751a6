"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import json
from itertools import takewhile
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from clickwise.errors import InputError


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments from the root to the base directory of a file, directory or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    segments = [
        segment
        for segment in fs.makeQualified(hadoop_path).toUri().getPath().split("/")
        if segment
    ]
    return len(list(takewhile(set("*?[{").isdisjoint, segments))) - fs.isFile(
        hadoop_path
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_parquet_source(spark: SparkSession, path: str) -> bool:
    """Return whether a file, directory or glob is Parquet, based on its extension or that of its first data file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise InputError(f"There is no input at {path}")
    if path.rstrip("/").endswith(".parquet"):
        return True
    files = fs.listFiles(matches[0].getPath(), True)
    while files.hasNext():
        file_path = files.next().getPath()
        if (
            not file_path.getName().startswith(("_", "."))
            and file_path.getParent().getName() != "_spark_metadata"
        ):
            return file_path.getName().endswith(".parquet")
    raise InputError(f"There is no input at {path}: the folder holds no data file")


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON metadata file, such as a step's completion marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.writeBytes(json.dumps(content))
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> Any:
    """Read JSON written by ``write_note``. Return None if it is missing or was truncated by an interrupted write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise
    finally:
        stream.close()
