"""Read texts from ``filename TAB text`` lines or from a directory tree with one file per text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    left,
    length,
    lit,
    octet_length,
    substr,
    substring_index,
    when,
)

from wordtide.functions.tokens import clean_text
from wordtide.sources import files
from wordtide.sources.lines import ReadResult, read_lines
from wordtide.sources.trees import read_directory_tree

TEXT_EXTENSION = ".txt"


def parse_text_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` at its first tab, adding ``status``, ``filename`` and ``text``.

    ``no_tab`` and ``bad_key`` lines are rejected and get a null filename and text. A ``bad_text``
    line keeps its filename, and ``BADDATA`` replaces its text. Lines are sliced as bytes because
    Spark's string functions would silently repair invalid UTF-8.
    """
    line_bytes = col("line").cast("binary")
    key = substring_index(line_bytes.cast("string"), "\t", 1)
    body = substr(line_bytes, octet_length(key) + 2).cast("string")
    status = (
        when(octet_length(key) == octet_length(line_bytes), "no_tab")
        .when(~is_valid_utf8(key), "bad_key")
        .when(~is_valid_utf8(body), "bad_text")
        .otherwise("ok")
    )
    has_valid_key = (octet_length(key) < octet_length(line_bytes)) & is_valid_utf8(key)
    return lines.withColumns(
        {
            "status": status,
            "filename": when(has_valid_key, key),
            "text": when(has_valid_key, clean_text(body)),
        }
    )


def read_text_lines(spark: SparkSession, path: str) -> ReadResult:
    """Read texts as ``(line_no, status, filename, text)`` without deduplicating filenames.

    ``path`` points to line-delimited files, a Parquet table of raw lines, or a Parquet table that
    already has the columns ``line_no``, ``filename`` and ``text``.
    """
    lines = read_lines(spark, path)
    return ReadResult(lines) if "text" in lines.columns else validate_text_lines(lines)


def validate_text_lines(lines: DataFrame) -> ReadResult:
    """Parse raw ``(line_no, line)`` rows into texts and report the malformed lines."""
    parsed = parse_text_lines(lines)
    has_valid_key = col("filename").isNotNull()
    return ReadResult(
        rows=parsed.where(has_valid_key).select(
            "line_no", "status", "filename", "text"
        ),
        faults=parsed.where(col("status") != "ok").select(
            "line_no", "status", col("line").cast("binary").alias("line")
        ),
    )


def read_text_directory(spark: SparkSession, path: str) -> ReadResult:
    """Recursively read each ``.txt`` file as one text, keyed by its path without the extension.

    ``path`` may also point to a Parquet table of ``(file_path, file_bytes)`` rows.
    """
    is_parquet = files.is_parquet(path)
    files_df = (
        spark.read.parquet(path)
        if is_parquet
        else read_directory_tree(spark, path, TEXT_EXTENSION)
    )
    file_path = col("file_path")
    texts = files_df.where(file_path.endswith(TEXT_EXTENSION))
    return ReadResult(
        rows=texts.select(
            file_path.alias("line_no"),
            left(file_path, length(file_path) - len(TEXT_EXTENSION)).alias("filename"),
            clean_text(col("file_bytes")).alias("text"),
        ),
        faults=texts.where(~is_valid_utf8(col("file_bytes").cast("string"))).select(
            file_path, lit("bad_text").alias("status")
        ),
    )
