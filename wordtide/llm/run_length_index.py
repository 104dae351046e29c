"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics of strings.

Based on Gagie, Navarro and Prezza (2020): the index keeps the BWT runs and the suffix array samples
at both ends of each run, so its size scales with the number of runs rather than bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wordtide.llm.arrays import lengths_to_offsets, run_starts

_COMPARE_BLOCK_SIZE = 16


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT whose rows are the sorted suffixes of a collection of strings.

    Each string ends with a unique sentinel that sorts before all bytes, so matches never cross
    string boundaries and row ``i`` is the end of string ``i``.

    Attributes:
        offsets: The string boundaries.
        runs: Five values per run. The first two are its first and last row. The third is the
            LF-mapping offset: added to a row in the run, it gives the row of the suffix one byte
            longer. The fourth is the longest common prefix (LCP) length between the LF-mapped first
            row and the row above it; the fifth, between the LF-mapped last row and the row below.
    """

    offsets: np.ndarray
    runs: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Build the index from a ragged byte array containing at least one string."""
        n_strings = len(offsets) - 1
        symbols = data.astype(np.min_scalar_type(n_strings + 256)) + n_strings
        text = np.insert(symbols, offsets[1:], np.arange(n_strings))
        bwt_positions = build_suffix_array(text) - 1
        bwt_positions[bwt_positions < 0] = len(text) - 1
        bwt = text[bwt_positions]

        first_rows = run_starts(bwt)
        run_lengths = np.diff(first_rows, append=len(text))
        last_rows = first_rows + run_lengths - 1
        first_samples = bwt_positions[first_rows]
        last_samples = bwt_positions[last_rows]

        # Sorted by symbol, the runs LF-map to consecutive rows, so their samples become adjacent.
        order = np.argsort(bwt[first_rows], kind="stable")
        lf_offsets, lcp_above, lcp_below = np.zeros((3, len(order)), np.int32)
        lf_offsets[order] = (
            lengths_to_offsets(run_lengths[order])[:-1] - first_rows[order]
        )
        lcp = _common_prefix_lengths(
            text, last_samples[order[:-1]], first_samples[order[1:]]
        )
        lcp_above[order[1:]] = lcp_below[order[:-1]] = lcp
        runs = np.stack(
            [first_rows, last_rows, lf_offsets, lcp_above, lcp_below],
            axis=1,
            dtype=np.int32,
        )
        return cls(offsets, runs)

    def matching_statistics(self) -> np.ndarray:
        """For each byte, return the length of the longest repeated substring that starts there.

        All strings are scanned backward in lockstep. The longest match is always in the row above
        or below. Its length grows by one while that row is in the same run, and resets to the
        stored LCP at a run boundary.
        """
        lengths = np.diff(self.offsets)
        rows = np.argsort(-lengths, kind="stable")
        ends = self.offsets[1:][rows]
        active_counts = np.searchsorted(-lengths[rows], -np.arange(lengths.max()))
        row_to_run = np.repeat(
            np.arange(len(self.runs), dtype=np.int32),
            self.runs[:, 1] - self.runs[:, 0] + 1,
        )
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        statistics = np.zeros(self.offsets[-1], np.int32)
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            first_row, last_row, lf_offset, first_lcp, last_lcp = self.runs.take(
                row_to_run[rows], axis=0
            ).T
            lcp_above = np.where(rows == first_row, first_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(rows == last_row, last_lcp, lcp_below[:n_active] + 1)
            statistics[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + lf_offset
        return statistics


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling. The last symbol must be unique."""
    size = len(text)
    positions = np.arange(size, dtype=np.uint64)
    position_bits = size.bit_length()
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = max(2, (64 - position_bits) // rank_bits)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        if ranks_per_key * rank_bits + position_bits <= 64:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        ranks[order] = lengths_to_offsets(is_new_key).view(np.uint64)
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of distinct suffixes."""
    blocks = sliding_window_view(
        np.pad(text, (0, _COMPARE_BLOCK_SIZE)), _COMPARE_BLOCK_SIZE
    )
    lengths = np.zeros(len(left), np.int64)
    pending, offset = np.arange(len(left)), 0
    while len(pending):
        mismatches = blocks[left[pending] + offset] != blocks[right[pending] + offset]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pending] = offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset += _COMPARE_BLOCK_SIZE
    return lengths
