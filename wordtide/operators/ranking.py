"""Deduplication, top-N and row numbering without sending a whole table or hot key to one task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from wordtide.fields import named
from wordtide.functions.expressions import collection_literal
from wordtide.runtime import materialize


def dedupe_by_key(
    df: DataFrame,
    key: str,
    keep: str,
    order: str = "line_no",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the ``first`` or ``last`` row per non-null key, by the unique column ``order``.

    This is an aggregation, so each task shuffles one row per key regardless of duplicates.
    ``count_as`` names an extra column holding each key's row count before deduplication.
    """
    agg_func = {"first": min_by, "last": max_by}[keep]
    agg_exprs = [
        agg_func(named(name), order).alias(name) for name in df.columns if name != key
    ]
    if count_as:
        agg_exprs.append(count("*").alias(count_as))
    return df.where(named(key).isNotNull()).groupBy(named(key)).agg(*agg_exprs)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, adding their 1-based rank as ``place``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, which bounds skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    within: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers in parallel. ``order`` must define a total order.

    The rows are range-sorted and checkpointed, which fixes the sampled range bounds. Each partition
    is then offset by the row count of the preceding partitions. ``within`` names a low-cardinality
    string column, such as field names; numbering restarts for each of its values.
    """
    group_columns = [within] if within else []
    sorted_df = materialize(
        df.orderBy(*group_columns, *order).withColumns(
            {"_partition": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    segments = (
        sorted_df.groupBy("_partition", *group_columns)
        .agg(F.min("_row").alias("first_row"), count("*").alias("size"))
        .collect()
    )
    segments.sort(key=lambda segment: segment.first_row)

    partition_offsets, group_offsets = Counter(), {}
    segment_offsets = accumulate((segment.size for segment in segments), initial=0)
    for segment, offset in zip(segments, segment_offsets):
        partition_offsets[segment["_partition"]] = offset + 1 - segment.first_row
        if within:
            group_offsets.setdefault(segment[within], offset)

    offset_list = [
        partition_offsets[partition]
        for partition in range(max(partition_offsets, default=0) + 1)
    ]
    row_number = col("_row") + get(
        collection_literal(offset_list, "array<bigint>"), "_partition"
    )
    if within:
        row_number -= collection_literal(group_offsets, "map<string,bigint>")[
            col(within)
        ]
    return sorted_df.withColumn(output_column, row_number).drop("_partition", "_row")
