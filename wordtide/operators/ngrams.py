"""N-gram extraction and per-document n-gram counts.

The operators take rows with a ``tokens`` array of words or word ids and pass all other columns
through. An n-gram is represented by the columns ``w1`` to ``wn``. A null token marks an
out-of-vocabulary word and is never part of an n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bit_count,
    bit_or,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftright,
)
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from wordtide.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NGRAM_LEVELS = (1, 2, 3, 4, 5, 6)

_ROWS_PER_OUTPUT_BATCH = 65_536


def word_columns(n: int) -> list[str]:
    """Return the column names ``w1`` to ``wn``."""
    return [f"w{position}" for position in range(1, n + 1)]


def gram(n: int) -> Column:
    """Concatenate ``w1`` to ``wn`` with spaces, skipping the nulls that pad a shorter n-gram."""
    return concat_ws(" ", *word_columns(n))


def ngrams(documents: DataFrame, n: int) -> DataFrame:
    """Return one row per n-gram occurrence, including overlapping ones."""
    return token_windows(documents, n).dropna(subset=word_columns(n))


def token_windows(documents: DataFrame, width: int) -> DataFrame:
    """Return the sliding window starting at each token, null-padded past the document's end."""
    shifted = [
        F.slice("tokens", position, array_size("tokens")).alias(name)
        for position, name in enumerate(word_columns(width), 1)
    ]
    windows = (
        explode("tokens").alias("w1") if width == 1 else inline(arrays_zip(*shifted))
    )
    return documents.select("*", windows).drop("tokens")


def ngram_counts(
    documents: DataFrame, levels: Sequence[int] = NGRAM_LEVELS, as_gram: bool = False
) -> DataFrame:
    """Count n-grams per document, returning passthrough columns, ``n``, word columns and ``uses``.

    Each document is a single row, so no shuffle is needed. Counting is done per Arrow batch because
    nearly all long n-grams occur once: a ``groupBy`` would gain nothing from partial aggregation
    and would spill a hash table many times the size of its input.

    ``as_gram`` joins string tokens into one ``gram`` column, which is much cheaper to transfer.
    """
    schema = _counts_schema(documents, levels, as_gram)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_batch = _TokenBatch(batch["tokens"])
            passthrough = batch.drop_columns("tokens")
            for n in levels:
                starts, counts = token_batch.count_within_documents(n)
                for offset in range(0, len(starts), _ROWS_PER_OUTPUT_BATCH):
                    chunk = slice(offset, offset + _ROWS_PER_OUTPUT_BATCH)
                    doc_columns = passthrough.take(
                        token_batch.document[starts[chunk]]
                    ).columns
                    ngram_columns = token_batch.columns(
                        starts[chunk], counts[chunk], n, max(levels), as_gram
                    )
                    yield pa.record_batch(
                        doc_columns + ngram_columns, names=schema.names
                    )

    return documents.mapInArrow(count_partition, schema)


def union_levels(counts_by_level: Mapping[int, DataFrame]) -> DataFrame:
    """Union per-level counts as ``(doc_id, n, w1, ..., uses)``, with nulls beyond word ``n``."""
    level_dfs = [df.withColumn("n", lit(n)) for n, df in counts_by_level.items()]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs
    )
    return unioned.select("doc_id", "n", *word_columns(max(counts_by_level)), "uses")


def aggregate_by_first_word(counts: DataFrame) -> DataFrame:
    """Aggregate unioned counts to ``(n, w1, ngram_rows, uses, texts)``.

    ``texts`` is the distinct document count, computed with one bitmap per 64 consecutive ids, so a
    common word shuffles one row where a distinct count would shuffle up to 64.
    """
    doc_bit = expr("shiftleft(1L, int(doc_id & 63))")
    bucket_counts = counts.groupBy("n", "w1", shiftright("doc_id", 6)).agg(
        count("*").alias("ngram_rows"),
        F.sum("uses").alias("uses"),
        bit_count(bit_or(doc_bit)).alias("texts"),
    )
    sums = (F.sum(name).alias(name) for name in ("ngram_rows", "uses", "texts"))
    return bucket_counts.groupBy("n", "w1").agg(*sums)


def locally_frequent_ngrams(
    documents: DataFrame, levels: Sequence[int], min_support: float
) -> DataFrame:
    """Count n-grams per batch, keeping those whose relative frequency exceeds ``min_support``.

    Summed over batches, an n-gram is undercounted by at most ``min_support`` times the total for
    its level, and each batch yields at most ``1 / min_support`` rows per level. An extra row with
    all-null words holds the total count of the pruned n-grams.
    """
    documents = documents.select("tokens")
    schema = _counts_schema(documents, levels)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_batch = _TokenBatch(batch["tokens"])
            for n in levels:
                starts, counts = token_batch.count_across_documents(n, min_support)
                frequent = pa.record_batch(
                    token_batch.columns(starts, counts, n, max(levels)), schema.names
                )
                remainder = {
                    "n": n,
                    "uses": np.sum(token_batch.longest_run >= n) - np.sum(counts),
                }
                yield from (
                    frequent,
                    pa.RecordBatch.from_pylist([remainder], frequent.schema),
                )

    return documents.mapInArrow(count_partition, schema)


def _counts_schema(
    documents: DataFrame, levels: Sequence[int], as_gram: bool = False
) -> StructType:
    token_type = documents.schema["tokens"].dataType.elementType
    column_names = ["gram"] if as_gram else word_columns(max(levels))
    return StructType(
        [
            *(field for field in documents.schema if field.name != "tokens"),
            StructField("n", IntegerType()),
            *(StructField(name, token_type) for name in column_names),
            StructField("uses", LongType()),
        ]
    )


class _TokenBatch:
    """The flattened tokens of a batch of documents. N-grams are identified by start offset."""

    def __init__(self, token_lists: pa.ListArray):
        self.tokens = token_lists.flatten()
        encoded = self.tokens.dictionary_encode()
        self.alphabet_size = len(encoded.dictionary)
        self.codes = encoded.indices.fill_null(-1).to_numpy()
        lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        self.document = np.repeat(np.arange(len(lengths)), lengths)

        positions = np.arange(len(self.codes))
        boundaries = np.where(
            self.codes < 0, positions, np.cumsum(lengths)[self.document]
        )
        self.longest_run = np.minimum.accumulate(boundaries[::-1])[::-1] - positions
        self._repeats = [(positions, self.document)]

    def count_within_documents(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a start offset and a count for each distinct n-gram in each document."""
        counts = (self.longest_run >= n).astype(np.int64)
        repeated_starts, group_ids = self._repeated_within_documents(n)
        group_offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
        counts[repeated_starts] = 0
        counts[np.minimum.reduceat(repeated_starts, group_offsets)] = np.diff(
            group_offsets, append=len(group_ids)
        )
        starts = np.flatnonzero(counts)
        return starts, counts[starts]

    def count_across_documents(
        self, n: int, min_support: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a start offset and count per n-gram above a ``min_support`` share of the batch."""
        starts = np.flatnonzero(self.longest_run >= n)
        starts, group_ids = self._group_equal_runs(
            starts, np.zeros_like(starts), n, more_than=min_support * len(starts)
        )
        _, first_indices, counts = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        return starts[first_indices], counts

    def columns(
        self,
        starts: np.ndarray,
        counts: np.ndarray,
        n: int,
        width: int,
        as_gram: bool = False,
    ) -> list[pa.Array]:
        """Build the output columns ``n``, ``w1`` to ``w<width>`` (or ``gram``), and ``uses``."""
        words = [self.tokens.take(starts + offset) for offset in range(n)]
        if as_gram:
            words = [
                pc.binary_join_element_wise(*words, pa.scalar(" ", self.tokens.type))
            ]
        else:
            words += [pa.nulls(len(starts), self.tokens.type)] * (width - n)
        return [pa.array(np.full(len(starts), n, np.int32)), *words, pa.array(counts)]

    def _repeated_within_documents(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and ascending group ids of n-grams repeated within a document.

        Each level is computed by splitting the groups of the previous level.
        """
        for level in range(len(self._repeats) - 1, n):
            starts, group_ids = self._repeats[level]
            can_extend = self.longest_run[starts] > level
            starts = starts[can_extend]
            group_ids = group_ids[can_extend]
            order = np.argsort(
                keys := group_ids * self.alphabet_size + self.codes[starts + level]
            )
            is_first = np.diff(keys[order], prepend=-1) != 0
            is_repeated = ~(is_first & np.roll(is_first, -1))
            self._repeats.append(
                (starts[order[is_repeated]], np.cumsum(is_first[is_repeated]))
            )
        return self._repeats[n]

    def _group_equal_runs(
        self, starts: np.ndarray, group_ids: np.ndarray, n: int, more_than: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group equal n-grams token by token, pruning groups of size ``more_than`` or less."""
        for offset in range(n):
            keys = group_ids * self.alphabet_size + self.codes[starts + offset]
            _, group_ids, group_sizes = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            is_frequent = group_sizes[group_ids] > more_than
            starts = starts[is_frequent]
            group_ids = group_ids[is_frequent]
        return starts, group_ids
