"""Approximate matching of many short patterns against long sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit derived from the step and symbol decides whether to
advance. Two walks misaligned by an edit soon realign, so a small edit distance maps to a small
Hamming distance. Sampling a few steps of a walk is thus a locality-sensitive hash for edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wordtide.llm import arrays

MAX_PATTERN_LENGTH = 64

_SAMPLED_STEPS = 3
_CALIBRATION_TRIALS = 400
_WALKS_PER_TRIAL = 16
_MAX_WALKS = 4096
_WINDOW_BATCH_SIZE = 512
_SLOTS_PER_PAIR = 8


class PatternIndex:
    """LSH index of patterns of up to ``MAX_PATTERN_LENGTH`` symbols, each a nonzero 64-bit hash.

    A match may have an edit distance of up to ``max_edit_share`` of the pattern's length. Exact
    matches are always found, and those at the limit with probability at least ``target_recall``.
    """

    def __init__(
        self,
        patterns: Sequence[np.ndarray],
        max_edit_share: float,
        target_recall: float,
    ) -> None:
        if not (0 <= max_edit_share < 0.5 and 0 < target_recall < 1):
            raise ValueError(
                "The share of edits must be below 0.5, and the recall below 1"
            )
        ids_by_length = defaultdict(list)
        for pattern_id, pattern in enumerate(patterns):
            ids_by_length[len(pattern)].append(pattern_id)
        self._tables = []
        for length, pattern_ids in ids_by_length.items():
            max_edits = allowed_edits(length, max_edit_share)
            table = _SignatureTable(
                np.array([patterns[i] for i in pattern_ids]), max_edits, target_recall
            )
            self._tables.append((np.array(pattern_ids), table))

        num_slots = 1 << (_SLOTS_PER_PAIR * sum(map(len, patterns))).bit_length()
        self._lengths_with_pair = np.zeros(num_slots, np.uint64)
        for pattern in patterns:
            length_bit = np.uint64(1 << len(pattern) - 1)
            self._lengths_with_pair[self._slots(_pairs(pattern))] |= length_bit

    def search(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a ``(sequence, pattern, edits)`` row for each match in a ragged array."""
        results = [np.zeros((0, 3), np.int64)]
        for pattern_ids, table, starts in self._windows(symbols):
            sequence_idx = np.searchsorted(offsets, starts, "right") - 1
            positions = starts[:, None] + np.arange(
                -table.margin, table.length + table.margin
            )
            in_bounds = (positions >= offsets[sequence_idx, None]) & (
                positions < offsets[sequence_idx + 1, None]
            )
            window_idx, pattern_idx, edits = table.matches(
                symbols.take(positions, mode="clip") * in_bounds
            )
            results.append(
                np.column_stack(
                    [sequence_idx[window_idx], pattern_ids[pattern_idx], edits]
                )
            )
        return np.concatenate(results)

    def _windows(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _SignatureTable, np.ndarray]]:
        """Yield batches of start offsets of the windows that pass each table's bigram filter.

        An edit breaks at most two of a pattern's bigrams. A window that shares too few bigrams with
        the patterns of its length therefore cannot match, and skipping it does not reduce recall.
        """
        bigrams = _pairs(np.pad(symbols, (0, MAX_PATTERN_LENGTH)))
        length_masks = self._lengths_with_pair[self._slots(bigrams)]
        cumulative_hits = arrays.lengths_to_offsets(length_masks != 0).astype(np.uint8)
        for pattern_ids, table in self._tables:
            span = table.length - 1
            is_candidate = (
                cumulative_hits[span : span + len(symbols)]
                - cumulative_hits[: len(symbols)]
                >= table.min_pairs
            )
            filtered_starts = [np.zeros(0, np.int64)]
            for starts in _iter_batches(
                np.flatnonzero(is_candidate), 16 * _WINDOW_BATCH_SIZE
            ):
                hit_mask = sliding_window_view(length_masks, span)[starts] >> span & 1
                has_min_hits = hit_mask.sum(axis=1) >= table.min_pairs
                starts = starts[has_min_hits]
                shared_bigrams = (
                    sliding_window_view(bigrams, span)[starts] * hit_mask[has_min_hits]
                )
                filtered_starts.append(
                    starts[_count_distinct(shared_bigrams) >= table.min_pairs]
                )
            for starts in _iter_batches(
                np.concatenate(filtered_starts), _WINDOW_BATCH_SIZE
            ):
                yield pattern_ids, table, starts

    def _slots(self, bigrams: np.ndarray) -> np.ndarray:
        return (bigrams & (len(self._lengths_with_pair) - 1)).view(np.int64)


class _SignatureTable:
    """LSH signatures of equal-length patterns, using enough walks to reach the target recall."""

    def __init__(
        self, patterns: np.ndarray, max_edits: int, target_recall: float
    ) -> None:
        self.length = patterns.shape[1]
        self.margin = 2 * max_edits
        self.min_pairs = max(
            0, int(_count_distinct(_pairs(patterns)).min()) - 2 * max_edits
        )
        self._patterns = patterns
        self._max_edits = max_edits
        self._walks = np.arange(
            estimate_required_walks(self.length, max_edits, target_recall)
        )
        batches = _iter_batches(patterns, _WINDOW_BATCH_SIZE)
        keys = np.concatenate(
            [compute_signatures(batch, self._walks) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], (order // len(self._walks)).astype(
            np.int32
        )

    def matches(self, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up windows (with a margin on both sides) and verify collisions by edit distance."""
        keys = compute_signatures(
            regions[:, self.margin : self.margin + self.length], self._walks
        ).ravel()
        bucket_starts = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(bucket_starts, mode="clip") == keys)
        bucket_sizes = (
            np.searchsorted(self._keys, keys[hits], "right") - bucket_starts[hits]
        )
        collisions = np.zeros((len(regions), len(self._patterns)), bool)
        hit_patterns = self._owners[arrays.ranges(bucket_starts[hits], bucket_sizes)]
        collisions[np.repeat(hits // len(self._walks), bucket_sizes), hit_patterns] = (
            True
        )
        window_idx, pattern_idx = np.nonzero(collisions)
        edits = np.zeros(len(window_idx), np.int64)
        for batch in _iter_batches(np.arange(len(window_idx)), 16 * _WINDOW_BATCH_SIZE):
            edits[batch] = fewest_edits(
                self._patterns[pattern_idx[batch]], regions[window_idx[batch]]
            )
        is_match = edits <= self._max_edits
        return window_idx[is_match], pattern_idx[is_match], edits[is_match]


def compute_signatures(windows: np.ndarray, walk_ids: np.ndarray) -> np.ndarray:
    """Embed each row with each random walk in ``walk_ids`` and hash the sampled steps.

    A walk takes two steps per symbol on average and reads 0 past the end of the row. Sampling is
    stratified: one step is drawn from each equal segment of the walk.
    """
    num_windows, length = windows.shape
    num_steps = 2 * length
    seeds = arrays.mix64(walk_ids.astype(np.uint64) + np.uint64(1))
    random_values = arrays.mix64(
        seeds + np.arange(num_steps + _SAMPLED_STEPS, dtype=np.uint64)[:, None]
    )
    multipliers = random_values[:num_steps] | 1
    weights = np.zeros((num_steps, len(walk_ids)), np.uint64)
    for segment, draws in enumerate(random_values[num_steps:]):
        sampled_steps = (segment * num_steps + draws % num_steps) // _SAMPLED_STEPS
        weights[sampled_steps, np.arange(len(walk_ids))] = draws | 1

    padded = np.pad(windows, ((0, 0), (0, length))).ravel()
    positions = np.repeat(np.arange(num_windows) * num_steps, len(walk_ids)).reshape(
        num_windows, len(walk_ids)
    )
    hashes = np.tile(seeds, (num_windows, 1))
    for multiplier, weight in zip(multipliers, weights):
        symbols = padded.take(positions)
        sampled_walks = np.flatnonzero(weight)
        hashes[:, sampled_walks] += symbols[:, sampled_walks] * weight[sampled_walks]
        symbols *= multiplier
        positions += symbols.view(np.int64) < 0
    return hashes


def estimate_required_walks(length: int, edits: int, target_recall: float) -> int:
    """Estimate the number of walks needed for ``target_recall`` by simulating random edits.

    Targets half the allowed miss rate as a safety margin.
    """
    if edits == 0:
        return 1
    rng = np.random.default_rng([length, edits])
    patterns, noise = rng.integers(
        1, 2**64, (2, _CALIBRATION_TRIALS, length), np.uint64
    )
    windows = np.empty_like(patterns)
    for trial, (pattern, noise_symbols) in enumerate(
        zip(patterns.tolist(), noise.tolist())
    ):
        positions = np.sort(rng.permutation(length)[:edits])[::-1]
        for pos, edit_type in zip(
            positions.tolist(), rng.integers(3, size=edits).tolist()
        ):
            new_symbol = noise_symbols.pop()
            pattern[pos : pos + 1] = ([], [new_symbol], [new_symbol, pattern[pos]])[
                edit_type
            ]
        windows[trial] = (pattern + noise_symbols)[:length]

    missed = np.arange(_CALIBRATION_TRIALS)
    for walk_ids in _iter_batches(np.arange(_MAX_WALKS), _WALKS_PER_TRIAL):
        collisions = compute_signatures(
            patterns[missed], walk_ids
        ) == compute_signatures(windows[missed], walk_ids)
        missed = missed[~collisions.any(axis=1)]
        if len(missed) <= _CALIBRATION_TRIALS * (1 - target_recall) / 2:
            return int(walk_ids[-1]) + 1
    raise ValueError(
        f"A recall of {target_recall} is out of reach at {edits} edits in {length}"
    )


def fewest_edits(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return, per row, the minimum edit distance from the pattern to a substring of the region."""
    positions = np.arange(regions.shape[1] + 1, dtype=np.int32)[:, None]
    costs = np.zeros((len(positions), len(regions)), np.int32)
    columns = np.ascontiguousarray(regions.T)
    for prefix_length, symbols in enumerate(patterns.T, 1):
        costs[1:] = np.minimum(costs[:-1] + (columns != symbols), costs[1:] + 1)
        costs[0] = prefix_length
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min(axis=0)


def bounded_substring_distance(
    pattern: np.ndarray, symbols: np.ndarray, max_edits: int
) -> int:
    """Return the minimum edit distance from a pattern of any length to a substring of ``symbols``.

    The result is exact up to ``max_edits``; otherwise it is some value above ``max_edits``. A match
    contains most of the pattern's symbols, so only regions dense in those symbols are aligned.
    """
    radius = len(pattern) + max_edits
    positions = np.arange(len(symbols))
    cumulative_hits = arrays.lengths_to_offsets(np.isin(symbols, pattern))
    window_hits = cumulative_hits.take(
        positions + radius, mode="clip"
    ) - cumulative_hits.take(positions - radius, mode="clip")
    bounds = np.flatnonzero(
        np.diff(window_hits >= len(pattern) - max_edits, prepend=0, append=0)
    )
    regions = (symbols[None, start:end] for start, end in bounds.reshape(-1, 2))
    return min(
        (fewest_edits(pattern[None], region)[0] for region in regions),
        default=max_edits + 1,
    )


def allowed_edits(length: int, max_edit_share: float) -> int:
    return int(max_edit_share * length + 1e-9)


def _pairs(symbols: np.ndarray) -> np.ndarray:
    return symbols[..., :-1] * 0x9E3779B97F4A7C15 + symbols[..., 1:]


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    """Count the distinct nonzero values in each row."""
    return np.count_nonzero(np.diff(np.sort(rows), prepend=np.uint64(0)), axis=1)


def _iter_batches(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (items[start : start + size] for start in range(0, len(items), size))
