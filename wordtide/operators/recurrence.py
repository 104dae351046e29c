"""Find frequent n-grams of all lengths in a corpus with a single shuffle of its tokens.

Each token window gets a partition key (``route``): a few bits of each word's hash, concatenated in
order and followed by a salt. Windows are range-partitioned on this key and a task processes one
range at a time, so all occurrences of an n-gram are co-located unless a range boundary shares their
key prefix. Only those n-grams, flagged as ``split``, need a second, much smaller aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    lit,
    rand,
    row_number,
    sequence,
    transform,
    zeroifnull,
)

from wordtide.operators.blocks import (
    BLOCK_SCHEMA,
    ROWS_PER_OUTPUT_BATCH,
    iter_blocks,
    pack_partitions,
    iter_partition_tables,
    assign_partitions_to_tasks,
    downcast_integers,
    pack,
    choose_partition_count,
    argsort_with_ties,
    unpack,
)
from wordtide.operators.clustering import (
    ROWS_PER_RANGE,
    argsort_windows,
    compute_sample_fraction,
    extract_windows,
)
from wordtide.operators.ngrams import word_columns
from wordtide.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BITS = 54
_SALT_BITS = 9
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_AGG_COLUMNS = ("group", "uses", "texts", "first", "last")


def find_frequent_ngrams(
    documents: DataFrame,
    levels: Sequence[int],
    min_uses: int,
    leading: int | None = None,
) -> dict[int, DataFrame]:
    """Return ``(w1, ..., wn, group, uses, texts, first, last)`` of the frequent n-grams per level.

    ``documents`` is a materialized table with a nullable integer ``group`` and ``tokens`` encoded
    as word ids. An n-gram must occur at least ``min_uses`` times across all groups. ``first`` and
    ``last`` are the minimum and maximum group it occurs in.

    If ``leading`` is set, a row may be pruned when its own count is below ``min_uses``, or when at
    least ``leading`` n-grams of the same level and group have a higher count.
    """
    blocks = _aggregate_by_range(
        documents, levels, partial(_count_ngrams_in_range, min_uses, leading)
    )

    def merge_level(n: int) -> DataFrame:
        word_cols, (complete_df, partial_df) = word_columns(
            n
        ), _unpack_complete_and_partial(blocks, n, _AGG_COLUMNS)
        merged_df = partial_df.groupBy(*word_cols, "group").agg(
            *(F.sum(c).alias(c) for c in ("uses", "texts"))
        )
        ngram_aggs = {
            "first": F.min("group"),
            "last": F.max("group"),
            "all_uses": F.sum("uses"),
        }
        ngram_window = Window.partitionBy(word_cols)
        merged_df = merged_df.withColumns(
            {name: agg.over(ngram_window) for name, agg in ngram_aggs.items()}
        )
        return complete_df.union(
            merged_df.where(col("all_uses") >= min_uses).drop("all_uses")
        )

    return {n: merge_level(n) for n in levels}


def top_next_words(
    documents: DataFrame, levels: Sequence[int], min_uses: int, limit: int
) -> dict[int, DataFrame]:
    """Return ``(w1, ..., wn, uses, context_uses, place)`` of the top next words per level (n >= 2).

    ``documents`` is a materialized table of ``tokens`` encoded as word ids. A context (the words
    before ``wn``) must be followed by a word at least ``min_uses`` times. The ``limit`` most
    frequent next words are kept for each context, with ties broken by the lower word id.
    """
    blocks = _aggregate_by_range(
        documents, levels, partial(_count_next_words_in_range, min_uses, limit)
    )

    def merge_level(n: int) -> DataFrame:
        complete_df, partial_df = _unpack_complete_and_partial(
            blocks, n, ("uses", "context_uses", "place")
        )
        aggs = (F.sum(name).alias(name) for name in ("uses", "context_uses"))
        context_window = Window.partitionBy(word_columns(n - 1))
        ranked_df = (
            partial_df.groupBy(word_columns(n))
            .agg(*aggs)
            .withColumns(
                {
                    "context_uses": F.sum("context_uses").over(context_window),
                    "place": row_number().over(
                        context_window.orderBy(desc("uses"), f"w{n}")
                    ),
                }
            )
        )
        keep_condition = (col("context_uses") >= min_uses) & (col("place") <= limit)
        return complete_df.union(ranked_df.where(keep_condition))

    return {n: merge_level(n) for n in levels}


def _aggregate_by_range(
    documents: DataFrame, levels: Sequence[int], aggregate_fn: Callable
) -> DataFrame:
    """Apply ``aggregate_fn(bounds, levels, windows)`` to each range and materialize the blocks."""
    bounds = _compute_range_bounds(documents, max(levels))
    window_blocks = documents.mapInArrow(
        partial(_partition_windows, bounds, max(levels)), BLOCK_SCHEMA
    )
    aggregate_range = partial(aggregate_fn, bounds, sorted(set(levels)))

    def aggregate_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(aggregate_range, iter_partition_tables(batches)))

    partitioned_df = assign_partitions_to_tasks(window_blocks, len(bounds) + 1)
    return materialize(
        partitioned_df.mapInArrow(
            aggregate_partitions, "n bigint, split boolean, block binary"
        )
    )


def _unpack_complete_and_partial(
    blocks: DataFrame, n: int, agg_cols: Sequence[str]
) -> list[DataFrame]:
    level_blocks = blocks.where(col("n") == n)
    schema = ", ".join(f"`{name}` bigint" for name in (*word_columns(n), *agg_cols))
    return [
        level_blocks.where(col("split") == split).mapInArrow(_rows, schema)
        for split in (False, True)
    ]


def _compute_range_bounds(documents: DataFrame, width: int) -> np.ndarray:
    """Return the lower bound of each key range but the first. Bounds only affect load balancing."""
    [(num_tokens,)] = documents.agg(zeroifnull(F.sum(array_size("tokens")))).collect()
    num_ranges = choose_partition_count(documents, num_tokens, ROWS_PER_RANGE)
    if num_ranges == 1:
        return np.empty(0, np.int64)
    sampled_windows = _sample_windows(
        documents, width, int(1 / compute_sample_fraction(num_ranges, num_tokens))
    )
    sampled_keys = sampled_windows.mapInArrow(
        partial(_first_window_keys, width), "route bigint"
    )
    keys = np.sort(sampled_keys.toArrow()["route"].to_numpy())
    return np.unique(
        [chunk[0] for chunk in np.array_split(keys, num_ranges)[1:] if len(chunk)]
        or [0]
    )


def _sample_windows(documents: DataFrame, width: int, stride: int) -> DataFrame:
    """Sample ``width`` tokens every ``stride`` positions of each document, from a random offset."""
    num_tokens = array_size("tokens")
    offset_df = documents.select("tokens", (floor(rand(0) * stride) + 1).alias("first"))
    positions = sequence("first", num_tokens, lit(stride))
    windows = transform(
        positions, lambda pos: F.slice("tokens", pos.cast("int"), width)
    )
    return offset_df.where(col("first") <= num_tokens).select(
        explode(windows).alias("tokens")
    )


def _windows(batch: pa.RecordBatch, width: int, places: bool = False) -> pa.Table:
    doc_columns = {
        "doc_id": np.arange(len(batch)),
        "after": pa.nulls(len(batch), pa.int64()),
    }
    return extract_windows(
        pa.record_batch(doc_columns | {"tokens": batch["tokens"]}), width, places
    )


def _compute_partition_keys(windows: pa.Table, width: int) -> np.ndarray:
    bits_per_word = _WORD_BITS // width
    keys = np.zeros(len(windows), np.uint64)
    for word_col in word_columns(width):
        hashes = windows[word_col].to_numpy().astype(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes >>= 64 - bits_per_word
        keys <<= bits_per_word
        keys |= hashes
    return (keys.view(np.int64) << _SALT_BITS) | (
        np.arange(len(keys)) & (2**_SALT_BITS - 1)
    )


def _first_window_keys(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows = _windows(batch, width, places=True)
        first_windows = windows.filter(windows["pos"].to_numpy() == 1)
        yield pa.record_batch({"route": _compute_partition_keys(first_windows, width)})


def _partition_windows(
    bounds: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract token windows and pack them into blocks by range partition.

    Grouped input also gets a ``repeated`` column, used to count distinct documents: within a
    document, all but one occurrence of an n-gram have ``repeated >= n``.
    """
    for batch in batches:
        if not (windows := _windows(batch, width)):
            continue
        if "group" in batch.column_names:
            order, prefix_lengths = argsort_windows(windows, width)
            repeated = np.empty_like(prefix_lengths)
            repeated[order] = prefix_lengths
            groups = downcast_integers(pa.table({"group": batch["group"]}))["group"]
            windows = windows.append_column("group", groups.take(windows["doc_id"]))
            windows = windows.append_column("repeated", [repeated])
        partition_ids = np.searchsorted(
            bounds, _compute_partition_keys(windows, width), "right"
        )
        yield pack_partitions(
            windows.drop_columns(["doc_id", "shortest"]), partition_ids
        )


def _sort_windows(windows: pa.Table, width: int) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted windows and each one's common prefix length with the previous window."""
    constant_doc_id = [np.zeros(len(windows), np.int8)]
    order, prefix_lengths = argsort_windows(
        windows.append_column("doc_id", constant_doc_id), width
    )
    return windows.take(order), prefix_lengths


def _spans_ranges(
    keys: np.ndarray, bounds: np.ndarray, n: int, width: int
) -> np.ndarray:
    """Return a mask of the keys whose first ``n`` words may also start windows in other ranges."""
    suffix_bits = _SALT_BITS + _WORD_BITS // width * (width - n)
    prefixes = keys >> suffix_bits
    bound_prefixes = bounds >> suffix_bits
    return np.isin(
        prefixes,
        np.unique(
            bound_prefixes[
                (prefixes.min() <= bound_prefixes) & (bound_prefixes <= prefixes.max())
            ]
        ),
    )


def _places(group_ids: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Return each row's 1-based rank in its group, by descending ``uses`` and then input order."""
    order = np.argsort((group_ids.astype(np.int64) << 32) - uses, kind="stable")
    group_sizes = np.bincount(group_ids)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order)) - np.repeat(
        np.cumsum(group_sizes) - group_sizes - 1, group_sizes
    )
    return ranks


def _count_next_words_in_range(
    min_uses: int, limit: int, bounds: np.ndarray, levels: list[int], windows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Count and rank the next words of each context in one range.

    A context that spans ranges reports its count only on its top-ranked row, so the merge does not
    double count it. N-grams that span ranges are kept regardless of their local rank.
    """
    windows, prefix_lengths = _sort_windows(windows, width := levels[-1])
    keys = _compute_partition_keys(windows, width)
    longest = windows["longest"].to_numpy()
    for n in levels:
        context_starts = np.flatnonzero(prefix_lengths < n - 1)
        context_uses = np.add.reduceat(longest >= n, context_starts, dtype=np.int64)
        is_split = _spans_ranges(keys[context_starts], bounds, n - 1, width)
        starts = np.flatnonzero(prefix_lengths < n)
        uses = np.diff(starts, append=len(windows))
        context_ids = np.cumsum(prefix_lengths[starts] < n - 1) - 1
        is_candidate = (longest[starts] >= n) & (is_split | (context_uses >= min_uses))[
            context_ids
        ]
        if not is_candidate.any():
            continue
        starts, uses, context_ids = (
            starts[is_candidate],
            uses[is_candidate],
            context_ids[is_candidate],
        )
        ranks, is_split = _places(context_ids, uses), is_split[context_ids]
        counts = {
            "uses": uses,
            "context_uses": context_uses[context_ids] * (~is_split | (ranks == 1)),
        }
        keep_mask = (ranks <= limit) | _spans_ranges(keys[starts], bounds, n, width)
        for split in (True, False):
            if (mask := keep_mask & (is_split == split)).any():
                words = {
                    word_col: windows[word_col].take(starts[mask])
                    for word_col in word_columns(n)
                }
                metrics = {
                    name: values[mask]
                    for name, values in (counts | {"place": ranks}).items()
                }
                block = pack(pa.table(words | metrics))
                yield pa.record_batch({"n": [n], "split": [split], "block": [block]})


def _count_ngrams_in_range(
    min_uses: int,
    leading: int | None,
    bounds: np.ndarray,
    levels: list[int],
    windows: pa.Table,
) -> Iterator[pa.RecordBatch]:
    windows, prefix_lengths = _sort_windows(windows, width := levels[-1])
    keys = _compute_partition_keys(windows, width)
    longest = windows["longest"].to_numpy()
    for n in levels:
        starts = np.flatnonzero(prefix_lengths < n)
        uses = np.diff(starts, append=len(windows))
        is_split = _spans_ranges(keys[starts], bounds, n, width)
        for split, mask in ((True, is_split), (False, ~is_split & (uses >= min_uses))):
            if (mask := mask & (longest[starts] >= n)).any():
                counts = _aggregate_by_group(windows, starts[mask], uses[mask], n)
                if leading and not split:
                    counts = _top_ngrams_with_ties(
                        counts.filter(counts["uses"].to_numpy() >= min_uses), leading
                    )
                yield pa.record_batch(
                    {"n": [n], "split": [split], "block": [pack(counts)]}
                )


def _top_ngrams_with_ties(counts: pa.Table, limit: int) -> pa.Table:
    """Keep the ``limit`` most frequent n-grams of each group, including ties at the cutoff."""
    encoded = counts["group"].combine_chunks().dictionary_encode("encode")
    group_ids = encoded.indices.to_numpy()
    uses = counts["uses"].to_numpy()
    thresholds = np.zeros(len(encoded.dictionary), np.int64)
    is_cutoff = _places(group_ids, uses) == limit
    thresholds[group_ids[is_cutoff]] = uses[is_cutoff]
    return counts.filter(uses >= thresholds[group_ids])


def _aggregate_by_group(
    windows: pa.Table, starts: np.ndarray, run_lengths: np.ndarray, n: int
) -> pa.Table:
    """Aggregate runs of windows, one run per n-gram, by group. The null group sorts last."""
    ngram_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    row_indices = (
        np.arange(len(ngram_ids))
        + (starts - np.cumsum(run_lengths) + run_lengths)[ngram_ids]
    )
    groups = windows["group"].take(row_indices)
    is_null = groups.is_null().to_numpy()
    order, is_duplicate = argsort_with_ties(
        ngram_ids, is_null, groups.fill_null(0).to_numpy()
    )
    group_starts = np.flatnonzero(~is_duplicate)
    uses = np.diff(group_starts, append=len(order))
    doc_counts = np.add.reduceat(
        windows["repeated"].to_numpy()[row_indices[order]] < n,
        group_starts,
        dtype=np.int64,
    )

    ngram_ids = ngram_ids[group_starts]
    groups = groups.take(order[group_starts])
    is_null = is_null[order[group_starts]]
    first_idx = np.flatnonzero(np.diff(ngram_ids, prepend=-1))
    last_idx = np.append(first_idx[1:], len(group_starts)) - 1
    last_idx -= is_null[last_idx] & (last_idx > first_idx)
    words = windows.select(word_columns(n)).take(starts[ngram_ids])
    aggregates = [
        groups,
        uses,
        doc_counts,
        groups.take(first_idx[ngram_ids]),
        groups.take(last_idx[ngram_ids]),
    ]
    return pa.table(words.columns + aggregates, [*words.column_names, *_AGG_COLUMNS])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in map(unpack, iter_blocks(batches)):
        schema = pa.schema([(name, pa.int64()) for name in table.column_names])
        for batch in table.to_batches(ROWS_PER_OUTPUT_BATCH):
            yield batch.cast(schema)
