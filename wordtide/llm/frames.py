"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from wordtide.fields import named
from wordtide.runtime import new_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def as_valid_text(column: str) -> Column:
    """Cast a column to valid UTF-8 text. Nulls become empty and invalid bytes become U+FFFD."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def as_utf8_bytes(column: str) -> Column:
    """Cast a text column to its UTF-8 bytes. Nulls become empty."""
    return coalesce(named(column).cast("binary"), lit(b""))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = "_held"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing same-named ones."""
    temp_column = unused_column_name(df)
    struct_df = df.withColumn(temp_column, struct_expr)
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    The result survives executor loss, so upstream shuffle files are released immediately. A join of
    materialized tables also has a plain exchange on each side, which is the plan shape that adaptive
    query execution needs to split a skewed key across tasks.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the context that enabled the setting disables it, so contexts may overlap across threads.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
