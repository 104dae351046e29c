"""Count byte-pair encoding (BPE) tokens with vectorised merges over ragged arrays of pre-tokens.

Text is split by the tokenizer file's own normaliser and pre-tokenizer, which handle all Unicode rules.
Merges are applied in this module, and counts are cached so a task merges a repeated word only once.
"""

from __future__ import annotations

import json
import re
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wordtide.llm import arrays
from wordtide.llm.frames import as_valid_text

_CHUNK_BYTES = 1 << 22
_MAX_CACHE_BYTES = 1 << 22

# UTF-8 lead bytes of whitespace and control characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a byte-level BPE ``tokenizer.json``.

    No special tokens are added, and there is no padding or truncation. A special token that appears
    in a text counts as one token, and a null text has zero tokens. The file is read on the driver.
    See :mod:`wordtide.llm` for handling of long texts, duplicate rows, empty tables and name collisions.
    """
    counter = TokenCounter(tokenizer_file)
    token_count = arrays.apply_in_chunks(
        counter.count, "bigint", as_valid_text(text_column), size=_CHUNK_BYTES
    )
    return docs.withColumn("n_tokens", token_count)


class MergeTable:
    """The merge rules of a BPE vocabulary in rank order, as ``(left, right, merged)`` symbol ids."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2]
        self._no_pair = len(merges)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all possible merges to non-empty sequences and return their final lengths.

        Each pass merges all occurrences of the lowest-ranked pair in each sequence. Ranks are
        recomputed only for pairs adjacent to a merge, and finished sequences are dropped.
        """
        symbols = symbols.copy()
        final_lengths = lengths.copy()
        active = np.arange(len(lengths))
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = self._ranks(symbols, is_last, np.arange(len(symbols)))
        while len(active):
            starts = arrays.lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks < self._no_pair
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_last[merge_idx] = is_last[merge_idx + 1]
            keep_mask[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True

            still_active = min_ranks < self._no_pair
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[still_active]
            active = active[still_active]
            final_lengths[active] = lengths
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            is_last = is_last[keep_idx]
            ranks = ranks[keep_idx]
            stale_idx = np.flatnonzero(is_stale[keep_idx])
            ranks[stale_idx] = self._ranks(symbols, is_last, stale_idx)
        return final_lengths

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = (
            symbols[positions] << 32
            | symbols[np.minimum(positions + 1, len(symbols) - 1)]
        )
        ranks = self._pairs.get_indexer(pairs)
        return np.where((ranks < 0) | is_last[positions], self._no_pair, ranks)


class TokenCounter:
    """Token counter for tokenizers whose pre-tokenizer always splits before a word's leading space."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _check_supported(spec)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        alphabet = ByteLevel.alphabet()
        self._inner, self._last = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner[ord(char)], self._last[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )
        self._remembered: dict[bytes, int] = {}
        self._remembered_bytes = 0

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text, splitting before each word's leading space and deduplicating segments."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = arrays.binary_array(data, bounds).dictionary_encode()
        counts = self._recall_or_count(
            segments.dictionary.to_numpy(zero_copy_only=False)
        )
        segment_counts = counts[segments.indices.to_numpy()]
        return pa.array(
            arrays.segment_sums(segment_counts, np.searchsorted(bounds, offsets))
        )

    def _recall_or_count(self, segments: np.ndarray) -> np.ndarray:
        counts = np.fromiter(map(self._remembered.get, segments, repeat(-1)), np.int64)
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = self._count_segments(segments[cache_misses])
        if self._remembered_bytes < _MAX_CACHE_BYTES:
            self._remembered.update(
                zip(segments[cache_misses], counts[cache_misses].tolist())
            )
            self._remembered_bytes += sum(map(len, segments[cache_misses]))
        return counts

    def _count_segments(self, segments: np.ndarray) -> np.ndarray:
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        pre_tokens, offsets, special_counts = [], [0], []
        for segment in segments:
            parts = self._special.split(segment.decode())
            for part in parts:
                pre_tokens += [token for token, _ in pre_tokenize(normalize(part))]
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        codes, unique_pre_tokens = pd.factorize(np.array(pre_tokens, object))
        lengths = np.fromiter(map(len, unique_pre_tokens), np.int64)
        code_points = np.frombuffer(
            "".join(unique_pre_tokens).encode("utf-16-le"), np.uint16
        )
        symbols = self._inner[code_points]
        last_idx = np.cumsum(lengths) - 1
        symbols[last_idx] = self._last[code_points[last_idx]]
        counts = self._merges.surviving_symbols(symbols, lengths)
        return arrays.segment_sums(counts[codes], np.array(offsets)) + np.array(
            special_counts, np.int64
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in overlapping runs such as ``aaaa``."""
    indices = np.arange(len(positions))
    run_starts = arrays.run_starts(positions - indices)
    return positions[
        (indices - np.repeat(run_starts, np.diff(run_starts, append=len(positions))))
        & 1
        == 0
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    if "merges" not in model or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("Only byte-level BPE tokenizers can be counted")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = [option for option in options if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
    if unsupported:
        raise ValueError(f"The tokenizer option {unsupported[0]} is not supported")
