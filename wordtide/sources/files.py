"""Hadoop file system helpers for small control files, such as manifests and field descriptions."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from itertools import islice
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CHUNKS_PER_WRITE = 1000


def is_parquet(path: str) -> bool:
    """Return whether an input path refers to a Parquet table, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file, a directory or any match of a glob pattern exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file containing a single JSON value."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a single JSON value to a new file using :func:`create_text`."""
    create_text(spark, path, [json.dumps(content, indent=1, ensure_ascii=False) + "\n"])


def create_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Atomically create a text file; raise FileExistsError if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    chunks = iter(chunks)
    with closing(fs.create(temp_path, False)) as stream:
        while batch := list(islice(chunks, _CHUNKS_PER_WRITE)):
            stream.write("".join(batch).encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
