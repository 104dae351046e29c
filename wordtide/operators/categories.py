"""Dictionary encoding for categorical fields, with ids assigned by frequency.

The dictionaries of all fields share a single table of
``(field_name, value_id, field_value, uses)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collate,
    count,
    desc,
    explode,
    greatest,
    isnull,
    length,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from wordtide.fields import Field, named
from wordtide.functions.expressions import collection_literal, create_local_df, total
from wordtide.operators.lookup import lookup
from wordtide.operators.ranking import add_row_numbers, top_n_per_group
from wordtide.runtime import materialize

DICTIONARY_COLUMNS = ("field_name", "value_id", "field_value", "uses")

# A value becomes a search facet if its count exceeds the threshold, up to MAX_FACETS per field.
FACET_USES_THRESHOLD = 20
MAX_FACETS = 500


def empty_dictionaries(spark: SparkSession) -> DataFrame:
    """Return an empty dictionary table, for a catalog with no categorical fields."""
    schema = "field_name string, value_id bigint, field_value string, uses bigint"
    return create_local_df(spark, [], schema)


def category_counts(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count the values of the given fields in one pass, as ``(field_name, field_value, uses)``.

    Null counts as a value in a scalar column, so that joining on that column drops no records. For
    an array column, non-null elements are counted, including duplicates.
    """
    arrays_by_field = {field.name: _values_as_array(rows, field) for field in fields}
    return _count_values(rows, arrays_by_field)


def build_category_dictionary(counts: DataFrame) -> DataFrame:
    """Assign 1-based ids per field, ordered by descending count, then by value with nulls last."""
    order = [desc("uses"), asc_nulls_last("field_value")]
    return add_row_numbers(counts, order, "value_id", within="field_name").select(
        *DICTIONARY_COLUMNS
    )


def update_category_dictionary(existing: DataFrame, counts: DataFrame) -> DataFrame:
    """Upsert counts into a dictionary, preserving existing ids and appending new values."""
    max_id_by_field = dict(
        existing.groupBy("field_name").agg(F.max("value_id")).collect()
    )
    merged = materialize(
        existing.drop("uses")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("field_name", "field_value")
        .agg(F.max("value_id").alias("value_id"), total("uses").alias("uses"))
    )
    id_offset = try_element_at(
        collection_literal(max_id_by_field, "map<string,bigint>"), "field_name"
    )
    new_values = build_category_dictionary(
        merged.where(col("value_id").isNull()).drop("value_id")
    )
    new_entries = new_values.withColumn(
        "value_id", col("value_id") + coalesce(id_offset, lit(0))
    )
    return new_entries.unionByName(merged.where(col("value_id").isNotNull()))


def merge_spellings(
    existing: DataFrame, counts: DataFrame, collation: str
) -> tuple[DataFrame, DataFrame]:
    """Update a dictionary, merging values that are equal under ``collation`` into one category.

    A new category is labelled with its most frequent spelling, with ties broken by sort order. An
    existing category keeps its id and label regardless of the new counts. Returns the dictionary,
    and a table with the same columns that holds each spelling, its count and its category id.
    """
    spellings = counts.groupBy("field_name", "field_value").agg(
        total("uses").alias("uses")
    )
    spellings = materialize(spellings)
    collated_value = collate("field_value", collation)
    label_priority = struct(isnull("value_id"), -col("uses"), "field_value")
    labelled_counts = (
        spellings.unionByName(existing.drop("uses"), allowMissingColumns=True)
        .groupBy("field_name", collated_value.alias("category"))
        .agg(
            min_by("field_value", label_priority).alias("field_value"),
            total("uses").alias("uses"),
        )
    )
    dictionary = update_category_dictionary(existing, labelled_counts.drop("category"))
    category_ids = dictionary.select(
        col("field_name").alias("of"), collated_value.alias("category"), "value_id"
    )
    join_condition = (col("field_name") == col("of")) & collated_value.eqNullSafe(
        col("category")
    )
    return dictionary, spellings.join(category_ids, join_condition).select(
        *DICTIONARY_COLUMNS
    )


def canonicalize_spellings(
    rows: DataFrame, labels: DataFrame, name: str, collation: str
) -> DataFrame:
    """Replace each value in a column with the label that matches it under ``collation``, if any."""
    collated_value = collate(named(name), collation)
    label_lookup = labels.select(
        collated_value.alias("_category"), named(name).alias("_label")
    )
    joined = lookup(
        rows.withColumn("_category", collated_value), label_lookup, "_category", "left"
    )
    return joined.withColumn(name, coalesce("_label", named(name))).drop(
        "_category", "_label"
    )


def decode_category(
    rows: DataFrame, field: Field, dictionaries: DataFrame
) -> DataFrame:
    """Add a field's label column by joining on ``<field>__id``."""
    return lookup(rows, get_category_labels(dictionaries, field), field.id_name, "left")


def encode_catalog(
    rows: DataFrame,
    fields: Sequence[Field],
    dictionaries: DataFrame,
    small: bool | None = None,
) -> DataFrame:
    """Dictionary-encode a catalog or bridge table for search, dropping non-public fields.

    ``small`` is passed through to :func:`lookup`.
    """
    rows = rows.drop(*[field.column for field in fields if not field.is_public])
    for field in fields:
        if field.is_categorical:
            dictionary = get_category_labels(dictionaries, field)
            rows = lookup(
                rows, dictionary, field.name, "left", null_matches=True, small=small
            )
            rows = rows.drop(field.column)
    return rows


def select_facet_values(
    dictionaries: DataFrame,
    uses_threshold: int = FACET_USES_THRESHOLD,
    limit: int = MAX_FACETS,
) -> DataFrame:
    """Select the values that are frequent enough to be search facets, lowest ids first."""
    frequent_values = dictionaries.where(col("uses") > uses_threshold)
    return top_n_per_group(frequent_values, ["field_name"], ["value_id"], limit).select(
        *DICTIONARY_COLUMNS
    )


def field_stats(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each field's distinct value count, maximum value length and missing record count."""
    null_placeholder = array(lit(None).cast("string"))
    arrays_by_field = {}
    for field in fields:
        values = _values_as_array(records, field)
        arrays_by_field[field.name] = when(array_size(values) > 0, values).otherwise(
            null_placeholder
        )
    zero_counts = create_local_df(
        records.sparkSession,
        [(field.name, None, 0) for field in fields],
        "field_name string, field_value string, uses bigint",
    )
    counts = _count_values(records, arrays_by_field).unionByName(zero_counts)
    return counts.groupBy("field_name").agg(
        count("field_value").alias("distinct_values"),
        greatest(F.max(length("field_value")), lit(1)).cast("long").alias("max_length"),
        total(when(col("field_value").isNull(), col("uses"))).alias("missing_records"),
    )


def _values_as_array(rows: DataFrame, field: Field) -> Column:
    is_array = isinstance(rows.schema[field.name].dataType, ArrayType)
    return array_compact(field.column) if is_array else array(field.column)


def _count_values(rows: DataFrame, arrays_by_field: dict[str, Column]) -> DataFrame:
    field_map = map_from_arrays(
        lit(list(arrays_by_field)), array(*arrays_by_field.values())
    )
    return (
        rows.select(explode(field_map).alias("field_name", "values"))
        .select("field_name", explode("values").alias("field_value"))
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("uses"))
    )


def get_category_labels(dictionaries: DataFrame, field: Field) -> DataFrame:
    """Return one field's dictionary with the columns ``<field>__id`` and ``<field>``."""
    return dictionaries.where(col("field_name") == field.name).select(
        col("value_id").alias(field.id_name), col("field_value").alias(field.name)
    )
