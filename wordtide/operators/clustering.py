"""Count n-grams of every length with a single shuffle, clustered by their first word.

Each token is shuffled once, in a window with the tokens that follow it, to the task that owns its
word range (Berberich and Bedathur, 2013). After sorting, equal n-grams of any length are adjacent.
The document id is part of the range key, so a very frequent word is spread over as many tasks as it
needs, and a larger corpus gets more range partitions rather than larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, lit, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema

from wordtide.operators.blocks import (
    BLOCK_SCHEMA,
    ROWS_PER_OUTPUT_BATCH,
    iter_blocks,
    pack_partitions,
    pack_partitions_at_offsets,
    unpack_blocks,
    iter_partition_tables,
    coalesce_batches,
    assign_partitions_to_tasks,
    downcast_integers,
    pack,
    choose_partition_count,
    argsort_with_ties,
    unpack,
)
from wordtide.operators.ngrams import word_columns
from wordtide.runtime import materialize, register_pickle_by_value
from wordtide.sources.buckets import repartition_by_bucket

register_pickle_by_value(__name__)

ROWS_PER_RANGE = 1_500_000

_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 2_000_000
_WORD_SORT_KEYS = ("w1", "doc_id")
_POSTINGS_SCHEMA = "doc_id bigint, w1 bigint, gaps array<int>"


class TokenWindows:
    """Sliding windows over the word ids of a materialized ``(doc_id, tokens)`` table.

    Args:
        documents: The input table. It is scanned three times, plus once for per-document outputs.
        width: The maximum n-gram length to count.
        places: Whether to keep token positions, which :meth:`postings` requires.
        after: The name of a word id column. Where it is not null, only n-grams that contain a
            higher id are shuffled and counted.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        places: bool = False,
        after: str | None = None,
    ):
        documents = documents.select(
            col("doc_id").cast("long"),
            col("tokens").cast("array<bigint>"),
            (col(after) if after else lit(None)).cast("long").alias("after"),
        )
        [(size,)] = documents.agg(zeroifnull(F.sum(array_size("tokens")))).collect()
        bounds = _sample_range_bounds(
            documents.select("doc_id", explode("tokens").alias("w1")), size
        )
        blocks = documents.mapInArrow(
            partial(_range_partition_windows, bounds, width, places), BLOCK_SCHEMA
        )
        shuffled = assign_partitions_to_tasks(blocks, len(bounds) + 1)
        self._blocks = materialize(
            shuffled.mapInArrow(partial(_sort_windows, width), "block binary")
        )
        self._documents = documents
        self._size = size
        self._places = places

    def counts(self, levels: Sequence[int]) -> dict[int, DataFrame]:
        """Return ``(doc_id, w1, ..., wn, uses)`` per level, range-partitioned and sorted by word.

        The columns are declared non-nullable, so Parquet does not store definition levels.
        """

        def count_level(n: int) -> DataFrame:
            names = ["doc_id", *word_columns(n), "uses"]
            schema = ", ".join(f"{name} bigint not null" for name in names)
            return self._blocks.mapInArrow(
                partial(_count_phrases, word_columns(n)), schema
            )

        return {n: count_level(n) for n in levels}

    def postings(self) -> DataFrame:
        """Return ``(doc_id, w1, gaps)`` in the same order as the counts."""
        return self._blocks.mapInArrow(_build_postings, _POSTINGS_SCHEMA)

    def counts_by_document(self) -> DataFrame:
        """Return unigram counts bucketed by document. Only the documents are shuffled."""
        schema = "doc_id bigint, w1 bigint, uses bigint"
        return self._bucketed.mapInArrow(partial(_aggregate_by_document, False), schema)

    def postings_by_document(self) -> DataFrame:
        """Return the postings, bucketed like :meth:`counts_by_document`."""
        return self._bucketed.mapInArrow(
            partial(_aggregate_by_document, True), _POSTINGS_SCHEMA
        )

    @cached_property
    def _bucketed(self) -> DataFrame:
        bucketed = repartition_by_bucket(self._documents, "doc_id", self._size)
        return materialize(bucketed) if self._places else bucketed


def build_clustered_counts(
    documents: DataFrame, levels: Sequence[int]
) -> dict[int, DataFrame]:
    """Aggregate encoded ``(doc_id, tokens)`` into ``(doc_id, w1, ..., wn, uses)`` per level."""
    return TokenWindows(documents, max(levels)).counts(levels)


def in_word_order(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by ``w1`` and ``doc_id``. The input is scanned three times."""
    bounds = _sample_range_bounds(rows, rows.count())
    schema = rows.schema.toNullable()
    blocks = rows.mapInArrow(partial(_range_partition_rows, bounds), BLOCK_SCHEMA)
    shuffled = blocks.repartitionById(len(bounds) + 1, "part")
    return shuffled.mapInArrow(partial(_sort_rows, to_arrow_schema(schema)), schema)


def sum_by_sorted_ranges(
    rows: DataFrame, order: tuple[str, str], amounts: Sequence[str]
) -> DataFrame:
    """Sum integer ``amounts`` by all other columns, range-partitioned and sorted by ``order``.

    ``order`` names two integer columns. Use this when there are so many groups that a ``groupBy``
    would spill. The input is scanned once, and the result is materialized.
    """
    aliases = {name: f"c{i}" for i, name in enumerate(rows.columns)}
    order = tuple(map(aliases.get, order))
    amounts = list(map(aliases.get, amounts))
    rows = rows.toDF(*aliases.values())
    blocks = materialize(
        rows.mapInArrow(
            partial(_pre_aggregate_batches, amounts), "size long, block binary"
        )
    )
    [(size,)] = blocks.agg(zeroifnull(F.sum("size"))).collect()

    def unpack_columns(packed: DataFrame, *columns: str) -> DataFrame:
        schema = rows.select(*columns).schema.toNullable()
        return packed.mapInArrow(partial(_unpack_rows, to_arrow_schema(schema)), schema)

    if len(bounds := _sample_range_bounds(unpack_columns(blocks, *order), size, order)):
        range_blocks = blocks.mapInArrow(
            partial(_range_partition_blocks, bounds, order), BLOCK_SCHEMA
        )
        partitioned = range_blocks.repartitionById(len(bounds) + 1, "part")
    else:
        partitioned = blocks.coalesce(1)
    sums = materialize(
        partitioned.mapInArrow(partial(_sum_blocks, amounts, order), "block binary")
    )
    return unpack_columns(sums, *rows.columns).toDF(*aliases)


def compute_sample_fraction(num_ranges: int, size: int) -> float:
    """Return the fraction of ``size`` rows to sample to choose bounds for ``num_ranges`` ranges."""
    return min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, size) / size


def _sample_range_bounds(
    rows: DataFrame, size: int, order: tuple[str, str] = _WORD_SORT_KEYS
) -> np.ndarray:
    """Sample the lower bound of each range but the first. The bounds only affect load balancing."""
    num_ranges = choose_partition_count(rows, size, ROWS_PER_RANGE)
    if num_ranges == 1:
        return np.empty((0, 2), np.int64)
    fraction = compute_sample_fraction(num_ranges, size)
    sample = rows.select(*order).sample(fraction, seed=0).fillna(0).toArrow()
    keys = np.column_stack([column.to_numpy() for column in sample.columns])
    keys = keys[np.lexsort(keys.T[::-1])]
    return (
        np.unique(keys[np.arange(1, num_ranges) * len(keys) // num_ranges], axis=0)
        if sample
        else keys
    )


def _assign_ranges(
    bounds: np.ndarray, words: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return each key pair's range index, encoding pairs as scalars by rank among the bounds."""

    def rank(words: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        word_rank = sum(
            np.searchsorted(bounds[:, 0], words, side) for side in ("left", "right")
        )
        doc_rank = np.searchsorted(np.sort(bounds[:, 1]), doc_ids, "right")
        return word_rank * (len(bounds) + 1) + doc_rank

    return np.searchsorted(rank(*bounds.T), rank(words, doc_ids), "right")


def _range_partition_rows(
    bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in coalesce_batches(batches):
        keys = (rows[name].fill_null(0).to_numpy() for name in ("w1", "doc_id"))
        yield pack_partitions(rows, _assign_ranges(bounds, *keys))


def _sort_rows(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if rows := unpack_blocks(iter_blocks(batches)):
        for batch in rows.take(_argsort_by_keys(rows)[0]).to_batches(
            ROWS_PER_OUTPUT_BATCH
        ):
            yield batch.cast(schema)


def _sum_by_key(rows: pa.Table, amounts: Sequence[str]) -> pa.Table:
    groups = rows.group_by(rows.drop_columns(amounts).column_names, use_threads=False)
    sums = groups.aggregate([(name, "sum") for name in amounts])
    return downcast_integers(
        sums.rename_columns({f"{name}_sum": name for name in amounts})
    )


def _pre_aggregate_batches(
    amounts: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in coalesce_batches(batches):
        sums = _sum_by_key(rows, amounts).combine_chunks()
        yield pa.record_batch({"size": [len(sums)], "block": [pack(sums)]})


def _range_partition_blocks(
    bounds: np.ndarray, order: tuple[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in coalesce_batches(map(unpack, iter_blocks(batches))):
        yield pack_partitions(
            rows,
            _assign_ranges(
                bounds, *(rows[name].fill_null(0).to_numpy() for name in order)
            ),
        )


def _sum_blocks(
    amounts: list[str], order: tuple[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if rows := unpack_blocks(iter_blocks(batches)):
        sums = _sum_by_key(rows, amounts)
        yield pa.record_batch(
            {"block": [pack(sums.take(_argsort_by_keys(sums, order)[0]))]}
        )


def _unpack_rows(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in map(unpack, iter_blocks(batches)):
        for batch in rows.select(schema.names).to_batches(ROWS_PER_OUTPUT_BATCH):
            yield batch.cast(schema)


def _range_partition_windows(
    bounds: np.ndarray, width: int, places: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch's windows into range partitions.

    Sorting first improves compression, and means only the bounds need a binary search.
    """
    for batch in batches:
        windows = extract_windows(batch, width, places)
        windows = windows.take(_argsort_by_keys(windows)[0])
        words, doc_ids = (
            windows[name].to_numpy().astype(np.int64) for name in _WORD_SORT_KEYS
        )
        starts, ends = (
            words.searchsorted(bounds[:, 0], side) for side in ("left", "right")
        )
        spans = zip(starts, ends, bounds[:, 1])
        yield pack_partitions_at_offsets(
            windows,
            [lo + doc_ids[lo:hi].searchsorted(doc_id) for lo, hi, doc_id in spans],
        )


def extract_windows(
    batch: pa.RecordBatch, width: int, places: bool = False
) -> pa.Table:
    """Expand ``(doc_id, tokens, after)`` into ``(shortest, longest, doc_id, w1, ...)`` windows.

    Each window counts toward its prefixes of length ``shortest`` through ``longest``. A ``pos``
    column is added if ``places`` is set.
    """
    tokens = downcast_integers(pa.table({"id": batch["tokens"].flatten()}))["id"]
    word_ids = tokens.fill_null(0).to_numpy()
    indices = np.arange(len(tokens), dtype=np.int32)
    lengths = pc.list_value_length(batch["tokens"]).fill_null(0).to_numpy()
    ends = np.cumsum(lengths, dtype=np.int32)
    stops = np.where(tokens.is_null().to_numpy(), indices, np.repeat(ends, lengths))
    longest = np.minimum(_reverse_cumulative_min(stops) - indices, width)
    is_new = word_ids > np.repeat(batch["after"].fill_null(0).to_numpy(), lengths)
    is_new |= np.repeat(
        batch["after"].is_null().to_numpy(zero_copy_only=False), lengths
    )
    shortest = (
        _reverse_cumulative_min(np.where(is_new, indices, len(indices))) - indices + 1
    )

    starts = np.flatnonzero(shortest <= longest)
    doc_ids = downcast_integers(pa.table({"id": batch["doc_id"]}))["id"].to_numpy()
    windows = {
        "shortest": shortest[starts].astype(np.min_scalar_type(width)),
        "longest": longest[starts].astype(np.min_scalar_type(width)),
        "doc_id": np.repeat(doc_ids, lengths)[starts],
    }
    for offset, word_col in enumerate(word_columns(width)):
        windows[word_col] = word_ids.take(starts + offset, mode="clip") * (
            windows["longest"] > offset
        )
    if places:
        windows["pos"] = (indices - np.repeat(ends - lengths - 1, lengths))[starts]
    return pa.table(windows)


def _sort_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort each range and pack it into blocks, never splitting a ``(w1, doc_id)`` group."""
    for windows in iter_partition_tables(batches):
        for block in _iter_sorted_blocks(windows, *argsort_windows(windows, width)):
            yield pa.record_batch({"block": [pack(block)]})


def _iter_sorted_blocks(
    windows: pa.Table, order: np.ndarray, prefix_lengths: np.ndarray
) -> Iterator[pa.Table]:
    starts = np.flatnonzero(prefix_lengths == 0)
    block_starts = starts[
        np.flatnonzero(np.diff(starts // ROWS_PER_OUTPUT_BATCH, prepend=-1))
    ]
    for start, end in pairwise([*block_starts, len(order)]):
        yield windows.take(order[start:end]).add_column(
            0, "shared", [prefix_lengths[start:end]]
        )


def _aggregate_by_document(
    places: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (
        tables := [
            table for batch in batches if (table := extract_windows(batch, 1, places))
        ]
    ):
        return
    windows = pa.concat_tables(tables, promote_options="permissive").combine_chunks()
    order, ties = _argsort_by_keys(windows, ("doc_id", "w1"))
    for block in _iter_sorted_blocks(windows, order, ties.astype(np.uint8)):
        yield (
            _windows_to_postings(block) if places else _windows_to_counts(block, ["w1"])
        )


def argsort_windows(windows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each window's common prefix length with the previous window.

    The prefix length is 0 across documents. Each pass sorts only the windows that are still tied
    by their next word, and that set shrinks quickly.
    """
    longest = windows["longest"].to_numpy()
    order, ties = _argsort_by_keys(windows)
    tied_indices = np.arange(len(order))
    prefix_lengths = ties.astype(longest.dtype)
    for n in range(2, width + 1):
        still_tied = np.flatnonzero(ties | np.roll(ties, -1))
        group_ids = np.cumsum(~ties[still_tied])
        tied_indices = tied_indices[still_tied]
        rows = order[tied_indices]
        has_nth_word = longest[rows] >= n
        word_order, ties = argsort_with_ties(
            group_ids, has_nth_word, windows[f"w{n}"].to_numpy()[rows]
        )
        order[tied_indices] = rows[word_order]
        ties &= has_nth_word[word_order]
        prefix_lengths[tied_indices] += ties
    return order, prefix_lengths


def _count_phrases(
    words: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    required_cols = ["shared", "shortest", "longest", "doc_id", *words]
    return (
        _windows_to_counts(unpack(block, len(required_cols)), words)
        for block in iter_blocks(batches)
    )


def _windows_to_counts(windows: pa.Table, words: list[str]) -> pa.RecordBatch:
    names, (starts, run_lengths, is_valid) = ["doc_id", *words], _find_phrase_runs(
        windows, len(words)
    )
    starts = starts[is_valid]
    keys = [windows[name].to_numpy()[starts].astype(np.int64) for name in names]
    return pa.record_batch([*keys, run_lengths[is_valid]], [*names, "uses"])


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_windows_to_postings(unpack(block)) for block in iter_blocks(batches))


def _windows_to_postings(windows: pa.Table) -> pa.RecordBatch:
    starts, run_lengths, is_valid = _find_phrase_runs(windows, 1)
    positions = np.sort(
        np.repeat(starts << 32, run_lengths) + windows["pos"].to_numpy()
    ).astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[starts] = positions[starts]
    keys = [
        windows[name].to_numpy()[starts].astype(np.int64) for name in ("doc_id", "w1")
    ]
    gap_lists = pa.ListArray.from_arrays(
        np.append(starts, len(gaps)).astype(np.int32), gaps
    )
    return pa.record_batch([*keys, gap_lists], ["doc_id", "w1", "gaps"]).filter(
        is_valid
    )


def _find_phrase_runs(
    windows: pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal n-grams, and a mask of the runs to count."""
    starts = np.flatnonzero(windows["shared"].to_numpy() < n)
    shortest, longest = (
        windows[name].to_numpy()[starts] for name in ("shortest", "longest")
    )
    return (
        starts,
        np.diff(starts, append=len(windows)),
        (shortest <= n) & (n <= longest),
    )


def _reverse_cumulative_min(values: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(values[::-1])[::-1]


def _argsort_by_keys(
    rows: pa.Table, keys: tuple[str, str] = _WORD_SORT_KEYS
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`argsort_with_ties` to two key columns, treating null as 0."""
    return argsort_with_ties(*(rows[name].fill_null(0).to_numpy() for name in keys))
