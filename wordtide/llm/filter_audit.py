"""Measure how many documents each filter removes under every possible filter order.

Filters overlap, so the first in a pipeline is credited with documents that later ones would also
have removed. All filters are evaluated once per document to produce a bitmask of failures. The
documents are then aggregated into counts per mask, from which every order's metrics are derived.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    inline,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from wordtide.fields import named
from wordtide.functions.expressions import collection_literal, total
from wordtide.llm.frames import as_utf8_bytes, unused_column_name, stored, as_valid_text
from wordtide.llm.text_trie import RANGE_BYTES, flag_duplicates
from wordtide.operators.lookup import lookup

# Seven filters have 5,040 permutations, which produce 35,280 rows per part.
MAX_FILTERS = 7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STEPS_TYPE = "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>"


class ExactDuplicateFilter:
    """Filter that rejects a document if one with a smaller id has identical text."""


Filters = Mapping[str, Column | ExactDuplicateFilter]


def compute_failure_masks(
    docs: DataFrame,
    filters: Filters,
    part_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Evaluate all filters on each document and return ``(doc_id, part, mask, n_rows)``.

    Bit ``i`` of ``mask`` is set if a document fails filter ``i``. A null text or part is treated as
    empty, null ids sort last, and a condition that evaluates to null is not a failure. Rows tied
    for a text's minimum id are not flagged as duplicates, and identical rows may be merged, with
    their count in ``n_rows``. Texts are never truncated, and an empty input returns no rows.

    Args:
        filters: Mapping of filter name to failure condition or ``ExactDuplicateFilter()``.
            Conditions can reference ``text``, its ``words`` (split on ASCII whitespace) and any
            other column of ``docs``. Duplicates are detected across all documents, including those
            that fail other filters.
        range_bytes: See :func:`wordtide.llm.text_trie.flag_duplicates`.
    """
    filter_bits = dict(zip(filters, _bits(list(filters))))
    duplicate_bits = sum(
        bit
        for name, bit in filter_bits.items()
        if isinstance(filters[name], ExactDuplicateFilter)
    )
    failures = [
        when(filters[name], bit).otherwise(0)
        for name, bit in filter_bits.items()
        if not bit & duplicate_bits
    ]
    part = as_valid_text(part_column).alias("part")
    temp_column = unused_column_name(docs)
    input_struct = struct(
        named(id_column).alias("id"), part, as_utf8_bytes(text_column).alias("text")
    )
    masks = (
        docs.withColumns(
            {temp_column: input_struct, "text": as_valid_text(text_column)}
        )
        .withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
        .select(f"{temp_column}.*", sum(failures, lit(0)).alias("mask"))
    )
    if duplicate_bits:
        combined_mask = col("mask") + when(col("is_copy"), duplicate_bits).otherwise(0)
        masks = flag_duplicates(masks, range_bytes).withColumn("mask", combined_mask)
    else:
        masks = masks.withColumn("n_rows", lit(1).cast("long"))
    return masks.select(col("id").alias("doc_id"), "part", "mask", "n_rows")


def audit_filters(
    masks: DataFrame,
    names: Sequence[str],
    labels: DataFrame | None = None,
    separator: str = "",
) -> DataFrame:
    """Aggregate the output of :func:`compute_failure_masks` by part, filter order and step.

    Returns ``part``, ``filter_order`` (the ``names`` joined by ``separator``), the 1-based
    ``step``, the step's ``filter`` and these document counts, including zeros:

    * ``kept``: remaining after this step;
    * ``removed``: removed by this step;
    * ``redundant``: failing this filter, but already removed by an earlier step;
    * ``unique_fails``: failing only this filter;
    * ``<label>_lost``: removed by this step and carrying that label;
    * ``shapley``: removed by this filter, summed over all orders. Dividing by the number of
      orders gives the filter's Shapley value.

    Args:
        labels: ``doc_id`` plus a boolean column for each document category to track. A document
            has a label if it is true in any of its rows; one with no row or a null id has none.
    """
    label_columns = (
        [name for name in labels.columns if name != "doc_id"]
        if labels is not None
        else []
    )
    flag_columns = [f"mark{i}" for i in range(len(label_columns))]
    if label_columns:
        label_aggs = [
            bool_or(named(label)).alias(flag)
            for label, flag in zip(label_columns, flag_columns)
        ]
        masks = lookup(
            masks, stored(labels.groupBy("doc_id").agg(*label_aggs)), "doc_id", "left"
        )
    histogram = masks.groupBy("part", "mask", *flag_columns).agg(
        F.sum("n_rows").alias("n_rows")
    )

    mask = col("mask")
    filter_bit = col("own")
    n_rows = col("n_rows")
    fails = mask.bitwiseAND(filter_bit) != 0
    already_removed = mask.bitwiseAND(col("earlier")) != 0
    metrics = {
        "kept": ~fails & ~already_removed,
        "removed": fails & ~already_removed,
        "redundant": fails & already_removed,
        "unique_fails": mask == filter_bit,
    } | {
        f"{label}_lost": fails & ~already_removed & col(flag)
        for label, flag in zip(label_columns, flag_columns)
    }
    # Each filter that a document fails is its first failure in an equal share of the orders.
    shapley_weight = (math.factorial(len(names)) / bit_count(mask)).cast("long")
    return (
        histogram.select(
            "*", inline(collection_literal(_steps(names, separator), _STEPS_TYPE))
        )
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            *(
                total(when(condition, n_rows)).alias(name)
                for name, condition in metrics.items()
            ),
            total(when(fails, n_rows * shapley_weight)).alias("shapley"),
        )
        .select(
            "part", "filter_order", "step", *map(named, metrics), "shapley", "filter"
        )
    )


def _bits(names: Sequence[str]) -> list[int]:
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"Audit between 1 and {MAX_FILTERS} filters at a time")
    return [1 << i for i in range(len(names))]


def _steps(names: Sequence[str], separator: str) -> list[dict[str, str | int]]:
    """List every step of every filter order, with its filter's bit and a mask of earlier ones."""
    filter_bits = dict(zip(names, _bits(names)))
    return [
        {
            "filter_order": separator.join(order),
            "step": i + 1,
            "filter": name,
            "own": filter_bits[name],
            "earlier": sum(filter_bits[previous] for previous in order[:i]),
        }
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
