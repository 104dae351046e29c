"""Removing long repeated byte strings, found by the matching statistics of run-length indexes.

One index of a whole corpus would fit no task. The corpus is therefore dealt into blocks by
minimisers, so that all occurrences of a long string meet in one block, and each block is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordtide.llm import arrays
from wordtide.llm.frames import as_utf8_bytes, with_struct_fields
from wordtide.llm.minimisers import (
    MAX_BUCKET_PASSAGES,
    SPANS_COLUMN,
    SPANS_TYPE,
    RepeatFinder,
    TextUnits,
    iter_gap_slices,
    merge_spans,
)
from wordtide.llm.run_length_index import RunLengthIndex

_BYTE_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    text_column: str = "text",
    min_bytes: int = 400,
    max_bucket_passages: int = MAX_BUCKET_PASSAGES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries. A null text is treated as empty, and duplicate rows count as
    separate occurrences.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges, end exclusive) and
    ``kept``, which is binary because a span boundary may split a multi-byte character.
    ``max_bucket_passages`` limits memory per task and does not affect the result.
    See :mod:`wordtide.llm` for handling of long texts, duplicate rows, empty tables and name collisions.
    """
    spans_df = _SuffixRepeatFinder(min_bytes, max_bucket_passages).with_spans(
        docs, text_column
    )
    result = arrays.apply_in_chunks(
        _remove_spans, _RESULT_SCHEMA, as_utf8_bytes(text_column), col(SPANS_COLUMN)
    )
    return with_struct_fields(spans_df, result)


class _SuffixRepeatFinder(RepeatFinder):
    block_passages = 400

    def units(self, data: np.ndarray, offsets: np.ndarray) -> TextUnits:
        bounds = np.arange(len(data) + 1)
        hashes = (data + np.uint64(1)) * _BYTE_HASH_MULTIPLIER
        return TextUnits(hashes, offsets, bounds[:-1], bounds[1:])

    def repeats(
        self, passages: pa.Array, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find repeated windows by indexing the passages, plus one extra copy of each duplicated one."""
        entries = pa.concat_arrays([passages, passages.filter(copies > 1)])
        data, offsets = arrays.flatten_bytes(entries)
        match_lengths = RunLengthIndex.build(data, offsets).matching_statistics()
        match_starts = np.flatnonzero(
            match_lengths[: offsets[len(passages)]] >= self.window
        )
        passage_idx = np.searchsorted(offsets, match_starts, "right") - 1
        return passage_idx, match_starts - offsets[passage_idx]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    spans = merge_spans(spans)
    cleaned_texts = [
        b"".join(text[gap] for gap in iter_gap_slices(removed_spans))
        for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist())
    ]
    byte_counts = np.diff(arrays.flatten_bytes(texts)[1])
    return arrays.struct_array(
        n_bytes=byte_counts,
        n_removed=byte_counts - list(map(len, cleaned_texts)),
        removed_spans=spans,
        kept=pa.array(cleaned_texts, pa.binary()),
    )
