"""Catalog record transformations: cast fields, derive time buckets and explode arrays."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    map_concat,
    map_filter,
    posexplode,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DateType, TimestampNTZType, TimestampType

from wordtide.fields import SPARSE, Field, named
from wordtide.functions import json_values
from wordtide.functions.dates import parse_partial_date, time_bucket
from wordtide.operators.ranking import dedupe_by_key


def deduplicate_records(records: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate catalog records by filename, keeping the first row."""
    return dedupe_by_key(records, "filename", keep="first", count_as=count_as)


def extract_typed_value(field: Field) -> Column:
    """Extract a field from the parsed JSON ``record`` as its declared type, or null on failure."""
    convert = json_values.convert if field.unique else json_values.convert_list
    value = col("record")[field.catalog_key]
    return convert(value, field.spark_type, field.any_number).alias(field.name)


def project_catalog(
    df: DataFrame, fields: Sequence[Field], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and one typed column per stored field.

    Bucketed time fields are replaced by their buckets, multi-valued fields become arrays, and
    undeclared keys are dropped unless a sparse field collects them into a map. The input has either
    a parsed JSON ``record`` column or one column per field.
    """
    date_aliases = {
        field.name: f"_date{i}" for i, field in enumerate(fields) if field.is_bucketed
    }
    with_dates = df.withColumns(
        {alias: _parse_date_parts(df, name) for name, alias in date_aliases.items()}
    )
    columns = []
    for field in fields:
        if field.is_bucketed:
            columns += [
                time_bucket(col(date_aliases[field.name]), bucket).alias(name)
                for name, bucket in field.buckets.items()
            ]
        elif field.role == SPARSE:
            columns.append(_extract_undeclared_keys(df, fields).alias(field.name))
        else:
            columns.append(
                extract_typed_value(field)
                if _is_parsed(df)
                else _cast_column(df, field)
            )
    return with_dates.select(*map(named, passthrough_cols), *columns)


def bucket_time_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Replace the time fields in each parsed ``record`` with their buckets, preserving other keys.

    Each record's non-null buckets are also returned in the ``buckets`` map column.
    """
    bucketed_fields = [field for field in fields if field.is_bucketed]
    bucket_names = [name for field in bucketed_fields for name in field.buckets]
    map_args = [column for name in bucket_names for column in (lit(name), named(name))]
    all_buckets = create_map(*map_args).cast("map<string,bigint>")
    buckets = map_filter(all_buckets, lambda _, value: value.isNotNull())

    replaced_keys = bucket_names + [field.name for field in bucketed_fields]
    record = map_concat(
        map_filter("record", lambda key, _: ~key.isin(replaced_keys)),
        transform_values("buckets", lambda _, value: json_values.mark_number(value)),
    )
    projected = project_catalog(df, bucketed_fields, *df.columns)
    return projected.select(*df.columns, buckets.alias("buckets")).withColumn(
        "record", record
    )


def explode_field(
    records: DataFrame, field: Field, id_col: str = "doc_id"
) -> DataFrame:
    """Explode a multi-valued field into a bridge table of ``(id_col, pos, value)``.

    ``pos`` is the 1-based position in the original array. Duplicates are kept and null elements are
    dropped. A sparse field has a ``key`` column instead of ``pos``.
    """
    if field.role == SPARSE:
        return records.select(
            named(id_col), explode(field.column).alias("key", field.name)
        )
    elements = records.select(
        named(id_col), posexplode(field.column).alias("pos", field.name)
    )
    return elements.where(field.column.isNotNull()).withColumn("pos", col("pos") + 1)


def time_ranges(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the minimum, maximum and count of each time field's positive values."""
    ranges = []
    for name in field_names:
        value = named(name).try_cast("long")
        positive_value = when(value > 0, value)
        ranges.append(
            struct(
                lit(name).alias("field_name"),
                F.min(positive_value).alias("min_value"),
                F.max(positive_value).alias("max_value"),
                count(positive_value).alias("texts"),
            )
        )
    return records.agg(array(*ranges).alias("ranges")).select(inline("ranges"))


def _is_parsed(df: DataFrame) -> bool:
    return ("record", "map<string,string>") in df.dtypes


def _extract_undeclared_keys(df: DataFrame, fields: Sequence[Field]) -> Column:
    if not _is_parsed(df):
        raise ValueError("A sparse field needs a catalog of JSON lines")
    declared_keys = [
        "filename",
        *(field.catalog_key for field in fields if field.role != SPARSE),
    ]
    undeclared_entries = map_filter("record", lambda key, _: ~key.isin(declared_keys))
    return transform_values(
        undeclared_entries, lambda _, value: json_values.to_variant(value)
    )


def _parse_date_parts(df: DataFrame, name: str) -> Column:
    if _is_parsed(df):
        value = col("record")[name]
        year = when(
            json_values.is_integer(value), array(json_values.convert(value, "bigint"))
        )
        return coalesce(year, parse_partial_date(json_values.extract_string(value)))
    if name not in df.columns:
        return lit(None).cast("array<bigint>")
    is_temporal = isinstance(
        df.schema[name].dataType, (DateType, TimestampType, TimestampNTZType)
    )
    value = named(name).cast("date") if is_temporal else named(name)
    return parse_partial_date(value.cast("string"))


def _cast_column(df: DataFrame, field: Field) -> Column:
    data_type = field.spark_type if field.unique else f"array<{field.spark_type}>"
    value = field.column
    if field.name not in df.columns:
        value = lit(None)
    elif not field.unique and not isinstance(df.schema[field.name].dataType, ArrayType):
        value = array(value)
    return value.try_cast(data_type).alias(field.name)
