"""Remove repeated word sequences using exact window counts in buckets of super-k-mers.

Consecutive windows that share a minimiser are shuffled to its bucket as one space-separated string.
Each bucket then unpacks and sorts its windows, as in k-mer counting (Deorowicz et al., 2015).
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, decode, encode, regexp_replace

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

_PIECE_BYTES = 1 << 20
_WORD_END = re.compile(rb"\s|\Z")
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept string"
)


def remove_repeated_words(
    docs: DataFrame,
    text_column: str = "text",
    window_words: int = 35,
    max_bucket_passages: int = MAX_BUCKET_PASSAGES,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    overlapping ones and those within a single text. A null text has no words, and duplicate rows
    count as separate occurrences.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal word ranges, end exclusive) and
    ``kept``, the remaining words joined by single spaces. ``max_bucket_passages`` limits memory per
    task and does not affect the result.
    See :mod:`wordtide.llm` for handling of long texts, duplicate rows, empty tables and name collisions.
    """
    spans_df = _WindowRepeatFinder(window_words, max_bucket_passages).with_spans(
        docs, text_column
    )
    result = arrays.apply_in_chunks(
        _remove_spans, _RESULT_SCHEMA, as_utf8_bytes(text_column), col(SPANS_COLUMN)
    )
    return with_struct_fields(spans_df, result)


class _WindowRepeatFinder(RepeatFinder):
    block_passages = 1000

    def units(self, data: np.ndarray, offsets: np.ndarray) -> TextUnits:
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        hashes = arrays.RollingHash(data)(starts, ends)
        return TextUnits(hashes, np.searchsorted(starts, offsets), starts, ends)

    def pack(self, passage: Column) -> Column:
        """Collapse whitespace to single spaces. Decoding as Latin-1 preserves all other bytes."""
        normalized = regexp_replace(
            decode(passage, "ISO-8859-1"), r"\s{2,}|[\t-\r]", " "
        )
        return encode(normalized, "ISO-8859-1")

    def repeats(
        self, passages: pa.Array, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find repeated windows: dictionary-encode the words, sort the windows and sum their counts."""
        words = pc.split_pattern(passages, " ")
        word_counts = words.value_lengths().to_numpy()
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        window_counts = word_counts - self.window + 1
        passage_idx = arrays.parent_indices(window_counts)
        starts = arrays.ranges(0, window_counts)
        windows = sliding_window_view(word_ids, self.window)[
            arrays.lengths_to_offsets(word_counts)[passage_idx] + starts
        ]
        sort_keys = windows.view(f"V{self.window * word_ids.itemsize}").ravel()
        _, ranks = np.unique(sort_keys, return_inverse=True)
        is_repeated = np.bincount(ranks, copies[passage_idx])[ranks] > 1
        return passage_idx[is_repeated], starts[is_repeated]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    spans = merge_spans(spans)
    n_words, n_removed, cleaned_texts = [], [], []
    for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        word_count, cleaned_text = _remove_word_ranges(text, removed_spans)
        n_words.append(word_count)
        n_removed.append(sum(span["end"] - span["start"] for span in removed_spans))
        cleaned_texts.append(cleaned_text)
    return arrays.struct_array(
        n_words=pa.array(n_words),
        n_removed=pa.array(n_removed),
        removed_spans=spans,
        kept=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
    )


def _remove_word_ranges(text: bytes, spans: list[dict[str, int]]) -> tuple[int, bytes]:
    """Return the word count and the text with ``spans`` removed, splitting one chunk at a time."""
    start, word_count, cleaned_chunks = 0, 0, []
    while start < len(text):
        end = _WORD_END.search(text, start + _PIECE_BYTES).end()
        words = text[start:end].split()
        lo = bisect_right(spans, word_count, key=itemgetter("end"))
        hi = bisect_right(spans, word_count + len(words), key=itemgetter("start"))
        chunk_spans = [
            {bound: max(span[bound] - word_count, 0) for bound in span}
            for span in spans[lo:hi]
        ]
        cleaned_chunks.append(
            b" ".join(
                chain.from_iterable(words[gap] for gap in iter_gap_slices(chunk_spans))
            )
        )
        start, word_count = end, word_count + len(words)
    return word_count, b" ".join(filter(None, cleaned_chunks))
