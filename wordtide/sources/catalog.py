"""Read and write JSON Lines catalogs and their field descriptions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, struct, transform, when

from wordtide.fields import Field
from wordtide.functions import json_values
from wordtide.runtime import materialize
from wordtide.sources import files
from wordtide.sources.lines import ReadResult, read_lines


def parse_json_lines(lines: DataFrame, key: str = "filename") -> ReadResult:
    """Parse lines into ``(line_no, <key>, record)``; ``record`` maps keys to type-tagged values.

    Raw tabs are removed first. A line is rejected as ``bad_json`` if it is not exactly one JSON
    object, or as ``no_<key>`` if its key is missing. A filename must be a string; other keys may
    also be integers. The result is checkpointed to avoid reparsing on each use.
    """
    line = replace(col("line").cast("string"), lit("\t"), lit(""))
    record = col("record")
    value = col("record")[key]
    key_value = (
        json_values.extract_string(value)
        if key == "filename"
        else json_values.convert(value, "string")
    )
    status = when(record.isNull(), "bad_json").when(key_value.isNull(), f"no_{key}")
    parsed = materialize(
        lines.withColumn("record", json_values.parse_object(line)).select(
            "line_no",
            record,
            status.alias("status"),
            when(status.isNotNull(), col("line")).alias("line"),
        )
    )
    is_valid = col("status").isNull()
    return ReadResult(
        rows=parsed.where(is_valid).select("line_no", key_value.alias(key), record),
        faults=parsed.where(~is_valid).select("line_no", "status", "line"),
    )


def read_catalog(spark: SparkSession, path: str) -> ReadResult:
    """Read a catalog without deduplicating filenames.

    ``path`` points to JSON Lines files, a Parquet table of raw JSON lines, or a Parquet table with
    ``line_no``, ``filename`` and one column per field.
    """
    lines = read_lines(spark, path)
    return ReadResult(lines) if "filename" in lines.columns else parse_json_lines(lines)


def to_json_lines(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each parsed ``record`` to a JSON string in the ``line`` column, for text output."""
    return records.select(
        *passthrough_cols, json_values.format_object(col("record")).alias("line")
    )


def write_catalog_json(
    records: DataFrame, path: str, folder_by: str | None = None
) -> None:
    """Write parsed records as JSON Lines to a new directory, partitioned by ``folder_by``."""
    partition_cols = [folder_by] if folder_by else []
    to_json_lines(records, *partition_cols).write.partitionBy(*partition_cols).text(
        path
    )


def read_field_descriptions(spark: SparkSession, path: str) -> list[Field]:
    """Read field descriptions from a JSON array or a Parquet table with one row per field."""
    if not files.is_parquet(path):
        return [Field.from_description(entry) for entry in files.read_json(spark, path)]
    derived = transform(
        "derived",
        lambda entry: struct(
            entry.resolution.alias("resolution"), entry.aggregate_by.alias("aggregate")
        ),
    )
    fields_df = spark.read.parquet(path).select(
        col("field_name").alias("field"),
        "datatype",
        col("value_type").alias("type"),
        col("is_unique").alias("unique"),
        derived.alias("derived"),
    )
    return [
        Field.from_description(row.asDict(recursive=True))
        for row in fields_df.collect()
    ]


def write_field_descriptions(
    spark: SparkSession, path: str, fields: Iterable[Field]
) -> None:
    """Stream field descriptions to a new JSON file; raise FileExistsError if it already exists."""
    entries = (
        json.dumps(field.to_description(), ensure_ascii=False) for field in fields
    )
    lines = (f"{',' if index else ''}\n {entry}" for index, entry in enumerate(entries))
    files.create_text(spark, path, chain(["["], lines, ["\n]\n"]))
