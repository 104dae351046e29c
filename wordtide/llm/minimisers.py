"""Minimiser bucketing to co-locate equal windows of a corpus without shuffling every window.

A window's minimiser is the minimum hash of its k-grams, so equal windows have equal minimisers.
Consecutive windows usually share a minimiser and are shuffled to its bucket as a single passage
(a super-k-mer). Three optimisations keep the buckets small without missing any repeated window:

* A minimiser that occurs once in the corpus cannot be in a repeat, so its passage is not shuffled.
* Identical passages are deduplicated and shuffled once, with a copy count.
* A bucket with too many distinct passages is skewed. Its passages are repartitioned by longer
  minimisers and finally by the whole window, where only identical passages share a bucket.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from wordtide.functions.expressions import let
from wordtide.llm import arrays
from wordtide.llm.frames import as_utf8_bytes, unused_column_name, stored
from wordtide.operators.lookup import lookup

SPANS_COLUMN = "removed_spans"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
MAX_BUCKET_PASSAGES = 1000

_DIGEST_BYTES = 16
_CHUNK_BYTES = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15
_OCCURRENCES_SCHEMA = (
    "key binary, copies bigint, minimiser bigint, recurs boolean, digest binary, "
    "first int, offset int, size int"
)


class TextUnits(NamedTuple):
    """Units (bytes or words) of a batch of texts: a ragged array of hashes and byte bounds."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Finds windows of ``window`` units that occur at two or more positions in a corpus.

    Subclasses define the unit and how the passages in a bucket are searched.
    """

    window: int
    max_bucket_passages: int = MAX_BUCKET_PASSAGES

    block_passages: ClassVar[int]

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window must hold at least one unit")

    @abstractmethod
    def units(self, data: np.ndarray, offsets: np.ndarray) -> TextUnits:
        """Split a ragged array of bytes into units."""

    @abstractmethod
    def repeats(
        self, passages: pa.Array, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted passage and start indices of repeated windows in a block of buckets."""

    def pack(self, passage: Column) -> Column:
        """Encode a passage for the shuffle."""
        return passage

    def with_spans(self, docs: DataFrame, text_column: str) -> DataFrame:
        """Add ``removed_spans``: sorted ranges of units that cover the repeats and may overlap."""
        text = as_utf8_bytes(text_column)
        key = substring(unhex(sha2(text, 256)), 1, _DIGEST_BYTES)
        copies = lit(1).cast("long")
        texts = docs.select(
            key.alias("key"), text.alias("text"), copies.alias("copies")
        )
        lengths = {-(-self.window // 5), self.window - self.window // 12, self.window}
        matches = self._covered(texts, sorted(lengths))
        spans = matches.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end")))
        )
        join_key = unused_column_name(docs)
        spans = stored(spans.toDF(join_key, SPANS_COLUMN))
        keyed = docs.withColumn(join_key, key).drop(SPANS_COLUMN)
        joined = lookup(keyed, spans, join_key, "left").drop(join_key)
        return joined.withColumn(
            SPANS_COLUMN, coalesce(SPANS_COLUMN, array().cast(SPANS_TYPE))
        )

    def _covered(self, texts: DataFrame, minimiser_lengths: Sequence[int]) -> DataFrame:
        """Return ``(key, start, end)`` spans of the repeated windows in ``(key, text, copies)``."""
        length, *remaining_lengths = minimiser_lengths
        occurrences = self._shared_places(texts, length)
        passages = stored(self._distinct_passages(texts, occurrences))
        bucket_sizes = passages.groupBy("minimiser").count()
        skewed = (
            stored(bucket_sizes.where(col("count") > self.max_bucket_passages))
            if remaining_lengths
            else None
        )
        if skewed is None or skewed.isEmpty():
            matches = self._search_buckets(passages)
        else:
            skewed_passages = lookup(passages, skewed, "minimiser", "left_semi").drop(
                "minimiser"
            )
            matches = self._search_buckets(
                lookup(passages, skewed, "minimiser", "left_anti")
            )
            matches = matches.union(
                self._covered(stored(skewed_passages), remaining_lengths)
            )
        matches = stored(matches.withColumnRenamed("key", "digest"))
        return lookup(
            occurrences.select("key", "digest", "first"), matches, "digest", small=False
        ).select(
            "key",
            *((col("first") + col(bound)).alias(bound) for bound in ("start", "end")),
        )

    def _shared_places(self, texts: DataFrame, length: int) -> DataFrame:
        """Return the occurrences of passages whose minimiser appears more than once."""

        def find_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_slice in arrays.iter_chunk_slices(
                    batch["text"], _CHUNK_BYTES
                ):
                    yield from self._places(batch[chunk_slice], length)

        occurrences = stored(texts.mapInArrow(find_occurrences, _OCCURRENCES_SCHEMA))
        frequency = F.sum(col("copies") + col("recurs").cast("int")).alias("uses")
        repeated = (
            occurrences.groupBy("minimiser")
            .agg(frequency)
            .where(col("uses") > 1)
            .drop("uses")
        )
        occurrences = occurrences.drop("recurs")
        return stored(
            lookup(occurrences, stored(repeated), "minimiser", "left_semi", small=False)
        )

    def _places(self, texts: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
        data, offsets = arrays.flatten_bytes(texts["text"])
        chunks = (
            [(0, self.units(data, offsets))] if len(texts) > 1 else self._pieces(data)
        )
        for unit_offset, units in chunks:
            if len(units.hashes) >= self.window:
                yield self._passages(texts, units, unit_offset, length)

    def _pieces(self, text: np.ndarray) -> Iterator[tuple[int, TextUnits]]:
        """Split one text's units into overlapping chunks, with each window in exactly one chunk.

        Yields each chunk's unit offset within the text, and its units.
        """
        start, unit_offset, size = 0, 0, _CHUNK_BYTES
        while True:
            chunk = text[start : start + size]
            is_last = start + size >= len(text)
            hashes, _, starts, ends = self.units(chunk, np.array([0, len(chunk)]))
            num_complete = len(hashes) if is_last else len(hashes) - 1
            if num_complete < self.window and not is_last:
                size *= 2
                continue
            yield unit_offset, TextUnits(
                hashes[:num_complete],
                np.array([0, num_complete]),
                starts + start,
                ends + start,
            )
            if is_last:
                return
            num_windows = num_complete - self.window + 1
            start = start + starts[num_windows]
            unit_offset = unit_offset + num_windows
            size = _CHUNK_BYTES

    def _passages(
        self, texts: pa.RecordBatch, units: TextUnits, unit_offset: int, length: int
    ) -> pa.RecordBatch:
        data, offsets = arrays.flatten_bytes(texts["text"])
        text_idx, first, num_windows, minimiser, recurs = compute_super_kmers(
            units, self.window, length
        )
        starts = units.starts[first]
        ends = units.ends[first + num_windows + self.window - 2]
        content = memoryview(data)
        digests = [
            blake2b(content[start:end], digest_size=_DIGEST_BYTES).digest()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.record_batch(
            {
                "key": texts["key"].take(text_idx),
                "copies": texts["copies"].take(text_idx),
                "minimiser": minimiser.view(np.int64),
                "recurs": recurs,
                "digest": pa.array(digests, texts["key"].type),
                "first": (first - units.offsets[text_idx] + unit_offset).astype(
                    np.int32
                ),
                "offset": (starts - offsets[text_idx]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
            }
        )

    def _distinct_passages(self, texts: DataFrame, places: DataFrame) -> DataFrame:
        """Deduplicate passages and extract each one from a single text that contains it."""
        distinct = places.groupBy("minimiser", "digest").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "offset", "size")).alias("at"),
        )
        slices = collect_list(
            struct("minimiser", "digest", "copies", "at.offset", "at.size")
        )
        slices_by_text = distinct.groupBy(col("at.key").alias("key")).agg(
            slices.alias("cuts")
        )

        def extract_passage(text: Column, span: Column) -> Column:
            content = self.pack(substring(text, span["offset"] + 1, span["size"]))
            return struct(span["minimiser"], span["digest"], content, span["copies"])

        # Each read of a binary column copies the whole value, so read the text once for all slices.
        extracted = let(
            col("text"),
            lambda text: transform("cuts", lambda span: extract_passage(text, span)),
        )
        source_texts = (
            texts.select("key", "text")
            .dropDuplicates(["key"])
            .join(slices_by_text, "key")
        )
        passages = source_texts.select(inline(extracted))
        return passages.toDF("minimiser", "key", "text", "copies")

    def _search_buckets(self, passages: DataFrame) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in arrays.rebatch_by_key(
                batches, "minimiser", self.block_passages
            ):
                passage_idx, starts = self.repeats(
                    block["text"], block["copies"].to_numpy()
                )
                runs = arrays.run_starts(
                    (passage_idx << 32) + starts - np.arange(len(starts))
                )
                ends = (
                    starts[runs] + np.diff(runs, append=len(starts)) + self.window - 1
                )
                keys = block["key"].take(passage_idx[runs])
                yield pa.record_batch({"key": keys, "start": starts[runs], "end": ends})

        buckets = passages.repartition("minimiser").sortWithinPartitions("minimiser")
        return buckets.mapInArrow(
            search_partition, "key binary, start bigint, end bigint"
        )


def compute_super_kmers(
    units: TextUnits, window: int, length: int
) -> tuple[np.ndarray, ...]:
    """Group the consecutive windows of each text that share a minimiser of ``length`` units.

    Returns each group's text index, first unit, window count and minimiser, and whether the
    minimiser recurs within the group, which it must if two of the group's windows are equal.
    """
    kgrams_per_window = window - length + 1
    kgram_hashes = units.hashes
    for step in _doubling_steps(length):
        kgram_hashes = (
            kgram_hashes[:-step] * pow(_HASH_BASE, step, 1 << 64) + kgram_hashes[step:]
        )
    minimisers = kgram_hashes
    for step in _doubling_steps(kgrams_per_window):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])

    is_boundary = np.ones(len(minimisers) + 1, bool)
    is_boundary[1:-1] = minimisers[1:] != minimisers[:-1]
    has_window = np.diff(units.offsets) >= window
    is_boundary[units.offsets[:-1][has_window]] = True
    is_boundary[units.offsets[1:][has_window] - window + 1] = True
    bounds = np.flatnonzero(is_boundary)

    # The minimiser of periodic text never changes, so cap groups at `kgrams_per_window` windows.
    num_groups = -(-np.diff(bounds) // kgrams_per_window)
    starts = (
        np.repeat(bounds[:-1], num_groups)
        + arrays.ranges(0, num_groups) * kgrams_per_window
    )
    stops = np.minimum(starts + kgrams_per_window, np.repeat(bounds[1:], num_groups))
    text_idx = np.searchsorted(units.offsets, starts, "right") - 1
    in_bounds = starts + window <= units.offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    stops = stops[in_bounds]

    recurrences = np.flatnonzero(
        (kgram_hashes[: len(minimisers)] == minimisers) & ~is_boundary[1:]
    )
    recurs = np.searchsorted(recurrences, stops) > np.searchsorted(recurrences, starts)
    return text_idx, starts, stops - starts, minimisers[starts], recurs


def merge_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each row's sorted list."""
    row_idx = arrays.parent_indices(spans.value_lengths().to_numpy())
    starts, ends = (
        bound.to_numpy() + (row_idx << 32) for bound in spans.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > max_ends[:-1]
    is_first, is_last = has_gap[:-1], has_gap[1:]
    merged = arrays.struct_array(
        start=starts[is_first] % (1 << 32), end=max_ends[is_last] % (1 << 32)
    )
    return arrays.list_array(
        merged, np.searchsorted(row_idx[is_first], np.arange(len(spans) + 1))
    )


def iter_gap_slices(spans: list[dict[str, int]]) -> Iterator[slice]:
    """Yield the slices before, between and after one row's merged spans."""
    prev_end = 0
    for span in spans:
        yield slice(prev_end, span["start"])
        prev_end = span["end"]
    yield slice(prev_end, None)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that compute a sliding aggregate over ``width`` units by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
