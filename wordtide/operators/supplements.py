"""Supplements: records that enrich other rows with extra fields, joined on an *anchor* field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, get, transform_values, when

from wordtide.fields import HIDDEN, Field
from wordtide.functions import json_values
from wordtide.operators.catalog import project_catalog
from wordtide.operators.ranking import dedupe_by_key

DOC_ID = Field("doc_id", HIDDEN, "integer")


def parse_anchored_records(records: DataFrame, anchor: str) -> DataFrame:
    """Parse TSV records into ``(line_no, <anchor>, record)``, treating empty cells as null."""
    cells = transform_values(
        "record", lambda _, value: when(json_values.extract_string(value) != "", value)
    )
    return records.select("line_no", cells.alias("record")).select(
        "line_no",
        json_values.extract_string(col("record")[anchor]).alias(anchor),
        "record",
    )


def infer_column_name(records: DataFrame, index: int) -> str:
    """Return the most common header name across TSV records for the 0-based column ``index``."""
    name_counts = records.groupBy(get("header", index).alias("name")).count().dropna()
    most_common = name_counts.orderBy(desc("count"), "name").first()
    if most_common is None:
        raise ValueError(f"The files have no records with {index + 1} or more columns")
    return most_common.name


def cast_anchor(anchor: Field) -> Column:
    """Cast the anchor string to its field's type. Integers not in canonical form become null."""
    value = anchor.column.try_cast(anchor.spark_type)
    if anchor.spark_type == "bigint":
        return when(value.cast("string") == anchor.column, value)
    return value


def build_supplement_rows(
    records: DataFrame, anchor: Field, fields: Sequence[Field]
) -> DataFrame:
    """Return the typed anchor and fields of the first record for each anchor value."""
    deduped_df = dedupe_by_key(records, anchor.name, keep="first")
    typed_df = deduped_df.withColumn(anchor.name, cast_anchor(anchor)).where(
        anchor.column.isNotNull()
    )
    return project_catalog(typed_df, fields, anchor.name)
