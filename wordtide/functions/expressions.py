"""General-purpose expression helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    expr,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

# Maximum number of ids to push down to the Parquet reader so it can skip non-matching rows.
MAX_PUSHDOWN_IDS = 10_000


def per_million(hits: Column | str, nwords: Column | str) -> Column:
    """Return the frequency per million words, or null if the word count is zero."""
    return try_divide(try_multiply(hits, lit(1e6)), nwords)


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow or rounding, to compare ratios exactly."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def isin_bulk(column: str, values: Iterable[int | str]) -> Column:
    """Like ``isin``, but with one call to the JVM for the whole list rather than one per value."""
    literals = ", ".join(
        (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"{value:d}L"
        )
        for value in values
    )
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so chained expressions grow linearly."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes.

    Appending to an accumulator instead would copy the array once for every element.
    """

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def scan(terms: Column) -> Column:
        num_passes = length(F.bin(greatest(size(terms) - 1, lit(0))))
        return aggregate(sequence(lit(0), num_passes - 1), terms, add_shifted)

    return let(values, scan)


def map_from_arrays_keep_last(keys: Column, values: Column) -> Column:
    """Build a map from two equal-length arrays, keeping the last value for duplicate keys."""
    entries = zip_with(keys, values, lambda key, value: struct(key.alias("key"), value))
    deduped_entries = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return map_from_entries(when(has_unique_keys, entries).otherwise(deduped_entries))


def collection_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a list or dict to a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(row_type)), row_type
    )
