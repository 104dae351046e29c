"""Compute the number of stored n-gram count rows per document.

The count tables are sorted by word, so every task that reads them sees most of the documents.
A ``groupBy`` would hold all of those keys in each task, and eventually spill and shuffle nearly one
row per input row. Instead, each task pre-aggregates a bounded number of ids at a time and shuffles
the partial results as packed blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.operators.blocks import (
    BLOCK_SCHEMA,
    ROWS_PER_OUTPUT_BATCH,
    iter_blocks,
    pack_partitions,
    coalesce_batches,
    downcast_integers,
    choose_partition_count,
    argsort_with_ties,
    unpack,
)
from wordtide.runtime import materialize, session_settings, register_pickle_by_value

register_pickle_by_value(__name__)

_DOCUMENTS_PER_PART = 500_000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_COLUMNS = ["doc_id", "distinct_words", "ngram_rows"]

# Id-only rows are so narrow that per-batch overhead would dominate at the usual batch size.
_LARGE_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "250000"}


def compute_document_sizes(
    counts: Mapping[int, DataFrame], num_documents: int
) -> DataFrame:
    """Return ``(doc_id, distinct_words, ngram_rows)``: row counts at level 1 and across all levels.

    ``num_documents`` is an estimate, used only to choose the number of partitions. The result is
    materialized.
    """

    def pre_aggregate(n: int) -> DataFrame:
        doc_ids = counts[n].select("doc_id").dropna()
        return doc_ids.mapInArrow(
            partial(_compute_partial_sizes, num_partitions, n == 1), BLOCK_SCHEMA
        )

    num_partitions = choose_partition_count(
        counts[min(counts)], num_documents, _DOCUMENTS_PER_PART
    )
    partitioned_df = reduce(
        DataFrame.union, map(pre_aggregate, counts)
    ).repartitionById(num_partitions, "part")
    with session_settings(partitioned_df.sparkSession, _LARGE_ARROW_BATCH_CONF):
        return materialize(
            partitioned_df.mapInArrow(
                _merge_partial_sizes, ", ".join(f"{c} bigint" for c in _COLUMNS)
            )
        )


def _compute_partial_sizes(
    parts: int, are_words: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_batches(batches):
        doc_ids, sizes = np.unique(chunk["doc_id"].to_numpy(), return_counts=True)
        hashes = ((doc_ids.astype(np.uint64) * _HASH_MULTIPLIER) >> 32).astype(np.int64)
        yield pack_partitions(
            downcast_integers(pa.table([doc_ids, sizes * are_words, sizes], _COLUMNS)),
            hashes % parts,
        )


def _merge_partial_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = [np.empty(0, np.int64)] * len(_COLUMNS)
    for chunk in coalesce_batches(map(unpack, iter_blocks(batches))):
        doc_ids, *sizes = (
            np.append(acc, column.to_numpy())
            for acc, column in zip(totals, chunk.columns)
        )
        order, is_duplicate = argsort_with_ties(doc_ids)
        starts = np.flatnonzero(~is_duplicate)
        totals = [
            doc_ids[order[starts]],
            *(np.add.reduceat(values[order], starts) for values in sizes),
        ]
    yield from pa.table(totals, _COLUMNS).to_batches(ROWS_PER_OUTPUT_BATCH)
