"""TSV I/O for user-supplied files with headers and headerless files exchanged between jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from wordtide.functions import json_values
from wordtide.functions.expressions import map_from_arrays_keep_last
from wordtide.operators.lookup import lookup
from wordtide.runtime import materialize
from wordtide.sources.lines import read_lines

# Escape sequences for field and line delimiters in headerless files. Backslashes are doubled.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def parse_headed_tsv(lines: DataFrame) -> DataFrame:
    """Parse TSV lines into records, using each file's own header row.

    ``line`` is replaced by ``header``, the file's column names, and ``record``, a map of column
    name to type-tagged string in the JSON reader's format. There is no quoting or trimming. Short
    lines omit the trailing fields, and cells beyond the header are dropped.
    """
    headers = materialize(
        lines.groupBy("source_file").agg(
            F.min("line_no").alias("header_no"),
            min_by("line", "line_no").alias("header"),
        )
    )
    split_df = (
        lookup(lines, headers, "source_file")
        .where(col("line_no") != col("header_no"))
        .withColumns({"names": split("header", "\t"), "cells": split("line", "\t")})
    )
    num_fields = least(size("names"), size("cells"))
    values = transform(F.slice("cells", 1, num_fields), json_values.mark_string)
    return split_df.select(
        *[name for name in lines.columns if name != "line"],
        col("names").alias("header"),
        map_from_arrays_keep_last(F.slice("names", 1, num_fields), values).alias(
            "record"
        ),
    )


def read_tsv(
    spark: SparkSession, path: str, ending: str = "", crlf: bool = False
) -> DataFrame:
    """Read TSV files with the suffix ``ending`` and parse them with :func:`parse_headed_tsv`.

    Carriage returns are treated as data, unless ``crlf`` is set to strip them from line endings.
    """
    lines = read_lines(spark, path).where(col("source_file").endswith(ending))
    if crlf:
        lines = lines.withColumn("line", regexp_replace("line", r"\r\z", ""))
    return parse_headed_tsv(lines)


def write_headerless_tsv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a null-free DataFrame to a new directory, escaping strings so that they round-trip.

    With ``gzip`` the files are several times smaller but not splittable, so each gets one task.
    """
    cells = [
        _escape(col(name)) if data_type == "string" else col(name).cast("string")
        for name, data_type in df.dtypes
    ]
    options = _FAST_GZIP_OPTIONS if gzip else {}
    df.select(concat_ws("\t", *cells)).write.options(**options).text(path)


def read_headerless_tsv(
    spark: SparkSession, path: str | list[str], schema: str, escaped: bool = True
) -> DataFrame:
    """Read word lists, ID registries or count shards. A malformed line fails the job.

    The format uses escaping instead of quoting so that each line is one row and files are
    splittable. Use ``escaped=False`` for files from programs that write their single text column
    unescaped, even if it contains tabs.
    """
    columns = StructType.fromDDL(schema).fields
    is_text = [isinstance(column.dataType, StringType) for column in columns]
    cells = split("value", "\t")
    if not escaped and any(is_text):
        pattern = "\t".join("(.*)" if text else "([^\t]*)" for text in is_text)
        groups = range(1, len(columns) + 1)
        cells = array(
            *(regexp_extract("value", rf"(?s)\A{pattern}\z", group) for group in groups)
        )

    parse_error = raise_error(
        concat(lit(f"Not a TSV line of ({schema}): "), col("value"))
    )
    typed_cols = []
    for index, column in enumerate(columns):
        cell = when(size("cells") == len(columns), get("cells", index))
        value = (
            _unescape(cell)
            if escaped and is_text[index]
            else cell.try_cast(column.dataType)
        )
        typed_cols.append(coalesce(value, parse_error).alias(column.name))
    return (
        spark.read.text(path, lineSep="\n")
        .withColumn("cells", cells)
        .select(*typed_cols)
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )


def _escape(text: Column) -> Column:
    return _replace_all(text, {"\\": "\\\\", **ESCAPES})


def _unescape(cell: Column) -> Column:
    unescape_map = {escape: character for character, escape in ESCAPES.items()}
    parts = transform(
        split(cell, r"\\\\"), lambda part: _replace_all(part, unescape_map)
    )
    return when(cell.contains("\\"), array_join(parts, "\\")).otherwise(cell)
