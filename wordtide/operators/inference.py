"""Schema inference: derive field definitions by profiling the records."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    when,
)

from wordtide.fields import (
    CATEGORICAL,
    HIDDEN,
    SEARCHSTRING,
    TIME,
    Field,
    resolve_name_collisions,
)
from wordtide.functions import json_values

# A key averaging at least this many occurrences per value is categorical, regardless of its name.
CATEGORY_REPEATS = 3


def infer_fields(
    records: DataFrame, anchor: str = "filename", cautious: bool = False
) -> DataFrame:
    """Profile every key of the parsed ``record`` column except ``anchor``, over all rows.

    Returns ``(field_name, datatype, value_type, is_unique, occurrences, distinct_values)``. A key
    is multi-valued if any value is a list, and an integer if all values are integers. It is a time
    field if its name contains ``date`` or ``time`` and it has high cardinality. Other keys are
    categorical; with ``cautious``, only low-cardinality keys are, and the rest are hidden text.
    """
    default_role, default_type = (
        (HIDDEN, "text") if cautious else (CATEGORICAL, "character")
    )
    name = col("field_name")
    value = col("value")
    element = col("element")
    entries = records.select(explode("record").alias("field_name", "value")).where(
        name != anchor
    )
    values = coalesce(json_values.extract_elements(value), array(value))
    elements = entries.select(
        name,
        coalesce(json_values.is_list(value), lit(False)).alias("in_list"),
        explode_outer(values).alias("element"),
    )
    value_stats = elements.groupBy(
        name, json_values.canonicalize(element).alias("value")
    ).agg(
        count(element).alias("uses"),
        bool_or("in_list").alias("in_list"),
        bool_and(json_values.is_integer(element)).alias("integers"),
    )
    field_stats = value_stats.groupBy(name).agg(
        F.sum("uses").alias("occurrences"),
        count(value).alias("distinct_values"),
        bool_or("in_list").alias("in_list"),
        bool_and("integers").alias("integers"),
    )

    is_searchstring = name == SEARCHSTRING
    is_low_cardinality = col("occurrences") >= CATEGORY_REPEATS * greatest(
        "distinct_values", lit(1)
    )
    role = (
        when(is_searchstring, SEARCHSTRING)
        .when(is_low_cardinality, CATEGORICAL)
        .when(name.contains("date") | name.contains("time"), TIME)
        .otherwise(default_role)
    )
    value_type = (
        when(is_searchstring, "text")
        .when(col("integers"), "integer")
        .otherwise(default_type)
    )
    return field_stats.select(
        name,
        role.alias("datatype"),
        value_type.alias("value_type"),
        (is_searchstring | ~col("in_list")).alias("is_unique"),
        "occurrences",
        "distinct_values",
    )


def iter_inferred_fields(
    profiles: DataFrame, any_number: bool = False
) -> Iterator[Field]:
    """Stream the rows of :func:`infer_fields` as field definitions, most frequent key first."""
    for row in profiles.orderBy(desc("occurrences"), "field_name").toLocalIterator():
        yield Field(*row[:4], any_number=any_number)


def infer_storable_fields(
    records: DataFrame, anchor: str = "filename", cautious: bool = False
) -> list[Field]:
    """Infer the fields of parsed records, renaming the less frequent key when names collide."""
    profiles = infer_fields(records, anchor, cautious)
    return resolve_name_collisions(
        iter_inferred_fields(profiles, any_number=cautious), anchor
    )


def infer_common_fields(
    records: DataFrame, min_share: float = 0.01, max_fields: int = 100
) -> list[Field]:
    """Infer which keys to expose as public columns: the most frequent time and categorical keys.

    Only these are collected to the driver, however many keys exist. The rest are left for a
    sparse field.
    """
    is_common = col("occurrences") >= min_share * records.count()
    is_public = col("datatype").isin(TIME, CATEGORICAL)
    profiles = infer_fields(records, cautious=True).where(is_common & is_public)
    top_fields = profiles.orderBy(desc("occurrences"), "field_name").limit(max_fields)
    return resolve_name_collisions(iter_inferred_fields(top_fields, any_number=True))
