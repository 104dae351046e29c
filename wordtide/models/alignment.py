"""Word-to-phone alignment for a block of short recording segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Alignment penalties, in log space.
UNSEEN_PAIRING_PENALTY = -3.0
PRIMARY_STRESS_PENALTY = -3.0
SILENT_WORD_PENALTY = -6.0
UNUSED_PHONE_PENALTY = -20.0


def align_word_ends(
    segments: pa.Table,
    affinities: pa.Table,
    phones_per_letter: float,
    cost_limit: float = 30,
) -> pa.Table:
    """Align each segment and add ``ends``, the end offset in ``tokens`` of each of its ``words``.

    Scoring favours words with about ``phones_per_letter`` phones per letter, exactly one primary
    stress, and first and last phones that match their letters. Pauses and noises may only occur
    between words. Unused trailing phones are penalized only if the segment is ``anchored``. Row
    order is not preserved.

    Args:
        affinities: The ``affinity`` of a ``sound`` to a word's first (``end`` 1) or last
            ``letter``.
        cost_limit: Maximum length penalty per word in the first pass. Segments that score further
            than this below their upper bound are realigned with a sufficient limit, so this only
            affects run time.
    """
    segments = segments.take(
        np.argsort(-pc.list_value_length(segments["words"]).to_numpy())
    )
    ends, score_gaps = _find_best_alignments(
        segments, affinities, phones_per_letter, np.full(len(segments), cost_limit)
    )
    optimal = segments.append_column("ends", ends).filter(score_gaps <= cost_limit)
    if to_realign := segments.filter(score_gaps > cost_limit):
        ends, _ = _find_best_alignments(
            to_realign,
            affinities,
            phones_per_letter,
            score_gaps[score_gaps > cost_limit],
        )
        return pa.concat_tables([optimal, to_realign.append_column("ends", ends)])
    return optimal


def _find_best_alignments(
    segments: pa.Table,
    affinities: pa.Table,
    phones_per_letter: float,
    cost_limits: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Return each segment's word end offsets and the gap between its score and the upper bound.

    Uses vectorized dynamic programming that advances all segments by one word per step, so they
    must be sorted by descending word count. A state is the start of a segment or the position
    after one of its phones.
    """
    words, tokens = (segments[name].combine_chunks() for name in ("words", "tokens"))
    flat_words = words.flatten()
    word_counts = words.value_lengths().to_numpy()
    vocabulary, segment_ids, positions, phone_ids, run_lengths, stress_counts = (
        _build_states(tokens)
    )
    first_letter_ids, start_affinity = _build_affinity_lookup(
        affinities, 1, flat_words, vocabulary
    )
    last_letter_ids, end_affinity = _build_affinity_lookup(
        affinities, -1, flat_words, vocabulary
    )
    expected_sizes = phones_per_letter * pc.utf8_length(flat_words).to_numpy()
    next_phone_ids = np.roll(phone_ids, -1)
    word_offsets = np.append(0, word_counts.cumsum()).astype(np.int32)
    state_offsets = np.searchsorted(segment_ids, np.arange(len(segments) + 1))

    scores = np.where(positions == 0, 0.0, -np.inf)
    backpointers = []
    for step, num_active in enumerate(
        np.searchsorted(-word_counts, -np.arange(word_counts[0]))
    ):
        n = state_offsets[num_active]
        word_ids = word_offsets[segment_ids[:n]] + step
        expected = expected_sizes[word_ids]
        end_scores = end_affinity[last_letter_ids[word_ids], phone_ids[:n]]
        start_scores = (
            scores[:n] + start_affinity[first_letter_ids[word_ids], next_phone_ids[:n]]
        )
        max_size = int(
            np.minimum(
                run_lengths[:n],
                expected + np.sqrt(cost_limits[segment_ids[:n]] * expected / 2),
            ).max()
        )
        best_sizes = np.zeros(n, np.min_scalar_type(max_size))
        scores[:n] += SILENT_WORD_PENALTY
        for size in range(1, max_size + 1):
            new_scores = (
                start_scores[:-size]
                + end_scores[size:]
                - 2 * (size - expected[size:]) ** 2 / expected[size:]
            )
            new_scores += PRIMARY_STRESS_PENALTY * (
                stress_counts[size:n] - stress_counts[: n - size] != 1
            )
            improved = np.flatnonzero(
                (new_scores > scores[size:n]) & (run_lengths[size:n] >= size)
            )
            scores[improved + size], best_sizes[improved + size] = (
                new_scores[improved],
                size,
            )
        backpointers.append((step, num_active, best_sizes))

    unused_phones = state_offsets[segment_ids + 1] - 1 - np.arange(len(segment_ids))
    scores += (
        UNUSED_PHONE_PENALTY
        * unused_phones
        * segments["anchored"].to_numpy()[segment_ids]
    )
    states = np.lexsort((-scores, segment_ids))[state_offsets[:-1]]
    upper_bounds = np.maximum(
        start_affinity.max(axis=1)[first_letter_ids]
        + end_affinity.max(axis=1)[last_letter_ids],
        SILENT_WORD_PENALTY,
    )
    score_gaps = (
        np.diff(np.append(0, upper_bounds.cumsum())[word_offsets]) - scores[states]
    )
    ends = np.zeros(len(flat_words), np.int32)
    for step, num_active, best_sizes in reversed(backpointers):
        ends[word_offsets[:num_active] + step] = positions[states[:num_active]]
        states[:num_active] -= best_sizes[states[:num_active]]
    return pa.ListArray.from_arrays(word_offsets, ends), score_gaps


def _build_states(tokens: pa.ListArray) -> tuple[pa.Array | np.ndarray, ...]:
    """Return the token vocabulary, followed by five arrays with one element per state.

    The arrays hold the segment index, token position, phone ID, number of consecutive phones since
    the last pause, noise or segment start, and cumulative count of primary stresses.
    """
    encoded = tokens.flatten().dictionary_encode()
    sizes = tokens.value_lengths().to_numpy()
    token_ids = np.insert(
        encoded.indices.to_numpy(), sizes.cumsum() - sizes, len(encoded.dictionary)
    )
    segment_ids = np.repeat(np.arange(len(sizes)), sizes + 1)
    indices = np.arange(len(token_ids))
    positions = indices - np.searchsorted(segment_ids, segment_ids)
    is_marker, is_stressed = (
        np.array([*pc.ends_with(encoded.dictionary, suffix).tolist(), False])[token_ids]
        for suffix in "}1"
    )
    run_lengths = indices - np.maximum.accumulate(
        np.where(is_marker | (positions == 0), indices, 0)
    )
    return encoded.dictionary, *(
        values[~is_marker]
        for values in (
            segment_ids,
            positions,
            token_ids,
            run_lengths,
            is_stressed.cumsum(),
        )
    )


def _build_affinity_lookup(
    affinities: pa.Table, end: int, words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID of each word's letter at ``end``, and a letter-by-phone affinity matrix."""
    letters = pc.utf8_slice_codeunits(
        words, *((0, 1) if end == 1 else (-1,))
    ).dictionary_encode()
    end_affinities = affinities.filter(pc.field("end") == end)
    rows = pc.index_in(end_affinities["letter"], letters.dictionary)
    columns = pc.index_in(end_affinities["sound"], vocabulary)
    entries = pa.table(
        {"row": rows, "column": columns, "fit": end_affinities["affinity"]}
    ).drop_null()
    matrix = np.full(
        (len(letters.dictionary), len(vocabulary) + 1), UNSEEN_PAIRING_PENALTY
    )
    matrix[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "fit"
    ].to_numpy()
    return letters.indices.to_numpy(), matrix
