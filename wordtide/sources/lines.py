"""Readers for line-based input files that record the original line order."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from wordtide.sources.files import is_parquet


@dataclass(frozen=True)
class ReadResult:
    """Reader output: usable ``rows``, and malformed records in ``faults`` with a ``status``."""

    rows: DataFrame
    faults: DataFrame | None = None


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(line_no, source_file, line)``.

    Lines are split on LF only, and invalid UTF-8 bytes are preserved. ``line_no`` sorts by file
    name, then by position in the file. It is a (file, split, row) struct because sequential
    numbering would need a second pass over the input. A Parquet table of lines is returned as is.
    """
    if is_parquet(path):
        return spark.read.parquet(path)
    return _read_numbered_lines(spark, path)


def read_line_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read a possibly empty list of files like :func:`read_lines`, without glob expansion."""
    return _read_numbered_lines(
        spark, [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )


def _read_numbered_lines(spark: SparkSession, patterns: str | list[str]) -> DataFrame:
    lines = spark.read.text(patterns, lineSep="\n").select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    line_no = struct("source_file", "split", "row").alias("line_no")
    return lines.select(line_no, "source_file", "line")
