"""SentencePiece segmentation sampling (Kudo, 2018) and lossless decoding.

Each segmentation of a text into vocabulary pieces is a path through a lattice. Forward filtering
sums the weights of the paths up to each position, and backward sampling then draws one path with
probability proportional to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from wordtide.fields import named
from wordtide.llm import arrays
from wordtide.llm.frames import as_valid_text, with_struct_fields

_SPACE_MARKER = "▁"
# Log-weight penalty relative to the rarest piece, so that byte fallback is a last resort.
_BYTE_FALLBACK_PENALTY = 50.0
_ENCODED_SCHEMA = "piece_ids array<int>, n_pieces bigint, round_trip boolean"


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    key_column: str = "doc_id",
    text_column: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add a sampled segmentation of each text: ``piece_ids``, ``n_pieces`` and ``round_trip``.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to ``alpha``: 0 samples uniformly, and a large value picks the most likely one. Sampling depends
    only on the text, the row key (which may be null) and ``seed``, so task retries and duplicate
    rows give the same result. Null and empty texts have no pieces. ``round_trip`` is true if
    decoding reproduces the text.
    See :mod:`wordtide.llm` for long texts, duplicate rows, empty tables and column name conflicts.
    """
    model = PieceModel(model_file, alpha)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids, offsets = model.sample(texts, seeds.to_numpy())
        return arrays.struct_array(
            piece_ids=arrays.list_array(ids, offsets),
            n_pieces=np.diff(offsets),
            round_trip=pc.equal(model.decode(ids, offsets), texts.cast(pa.binary())),
        )

    row_seed = xxhash64(lit(seed).cast("long"), named(key_column).cast("string"))
    return with_struct_fields(
        docs,
        arrays.apply_in_chunks(
            encode, _ENCODED_SCHEMA, as_valid_text(text_column), row_seed
        ),
    )


def decode_pieces(
    df: DataFrame,
    model_file: str,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each list of piece ids into ``text_column``.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 bytes become U+FFFD.
    """
    model = PieceModel(model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return model.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)

    ids = coalesce(named(ids_column), array()).cast("array<bigint>")
    decoded = arrays.apply_in_chunks(decode, "binary", ids)
    return df.withColumn(text_column, make_valid_utf8(decoded.cast("string")))


class _SegmentationLattice(NamedTuple):
    """Forward-filtered segment lattices. Incoming edges of node ``n`` start at ``edges[n]``."""

    last_nodes: np.ndarray
    edges: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, as a trie over UTF-8 bytes.

    Encoding is lossless: texts are not normalised, and a literal U+2581 is encoded as raw bytes.
    """

    def __init__(self, model_file: str, alpha: float = 1.0) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        ids = range(processor.get_piece_size())
        is_byte = np.array([processor.is_byte(piece_id) for piece_id in ids])
        if is_byte.sum() != 256:
            raise ValueError("Lossless encoding needs a model with byte fallback")
        if alpha < 0:
            raise ValueError("alpha must not be negative")
        piece_bytes = [_spelling(processor, piece_id) for piece_id in ids]
        self._leading_space = processor.encode("a", out_type=str)[0].startswith(
            _SPACE_MARKER
        )
        self._bytes = np.frombuffer(b"".join(piece_bytes), np.uint8)
        # The extra entry is a zero-length sentinel for out-of-vocabulary ids.
        self._sizes = np.array([*map(len, piece_bytes), 0])
        self._starts = arrays.lengths_to_offsets(self._sizes)

        normal_ids = np.flatnonzero((self._sizes[:-1] > 0) & ~is_byte)
        scores = np.array(
            [processor.get_score(int(piece_id)) for piece_id in normal_ids]
        )
        weights = alpha * _scores_to_log_probs(scores)
        self.log_weights = np.full(len(ids), weights.min() - _BYTE_FALLBACK_PENALTY)
        self.log_weights[normal_ids] = weights
        self._build_trie(
            {
                piece_bytes[piece_id]: piece_id
                for piece_id in [*np.flatnonzero(is_byte), *normal_ids]
            }
        )

    def _build_trie(self, vocab: dict[bytes, int]) -> None:
        """Index all piece prefixes, single bytes first, and record the byte bigrams in pieces."""
        prefixes = {
            piece[:size] for piece in vocab for size in range(1, len(piece) + 1)
        }
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(nodes)}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes[256:]]
        )
        self._piece_at = np.array([vocab.get(prefix, -1) for prefix in nodes], np.int32)
        self._can_touch = np.zeros(1 << 16, bool)
        self._can_touch[[prefix[-2] << 8 | prefix[-1] for prefix in nodes[256:]]] = True

    def sample(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text; return the piece ids as a ragged array.

        Every path has a boundary between two bytes that are not adjacent in any piece, so texts
        are split there into segments, mostly words. Forward filtering runs once per distinct
        segment, and each occurrence is sampled independently.
        """
        data, offsets = arrays.flatten_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), offsets
        if self._leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_touch.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = arrays.binary_array(data, bounds).dictionary_encode()
        lattice = self._filter_forward(*arrays.flatten_bytes(segments.dictionary))

        nodes = lattice.last_nodes[segments.indices.to_numpy()]
        positions = bounds[1:]
        base_seeds = np.repeat(
            seeds - offsets[:-1], np.diff(np.searchsorted(bounds, offsets))
        )
        piece_by_start = np.full(len(data), -1, np.int32)
        while len(nodes):
            uniforms = (
                arrays.mix64((base_seeds + positions).view(np.uint64)) >> 11
            ) * 2.0**-53
            edges = _sample_edges(lattice, nodes, uniforms)
            nodes = lattice.sources[edges]
            pieces = lattice.pieces[edges]
            positions = positions - self._sizes[pieces]
            piece_by_start[positions] = pieces
            active = np.flatnonzero(nodes >= len(lattice.last_nodes))
            nodes = nodes[active]
            positions = positions[active]
            base_seeds = base_seeds[active]
        starts = np.flatnonzero(piece_by_start >= 0)
        return piece_by_start[starts], np.searchsorted(starts, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a ragged array of piece ids to bytes."""
        unknown_id = len(self._sizes) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, np.int64(unknown_id))
        sizes = self._sizes[ids]
        data = self._bytes[arrays.ranges(self._starts[ids], sizes)]
        bounds = arrays.lengths_to_offsets(sizes)[offsets]
        if self._leading_space:
            has_space = np.diff(bounds) > 0
            has_space[has_space] = data[bounds[:-1][has_space]] == ord(" ")
            data = np.delete(data, bounds[:-1][has_space])
            bounds = bounds - arrays.lengths_to_offsets(has_space)
        return arrays.binary_array(data, bounds)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> _SegmentationLattice:
        """Build the lattices of all segments and run the forward pass, one byte depth at a time.

        Nodes are ordered by depth, then by descending segment length. The nodes at each depth are
        therefore contiguous, as are their incoming edges, and the start nodes come first.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        ranks = np.empty_like(longest_first)
        ranks[longest_first] = np.arange(len(lengths))
        level_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        level_offsets = arrays.lengths_to_offsets(level_sizes)
        depth = arrays.ranges(0, lengths)
        rank = np.repeat(ranks, lengths)
        node_before = level_offsets[depth] + rank
        node_after = level_offsets[depth + 1] + rank

        edge_groups = [
            (node_before[starts], node_after[starts + size - 1], pieces)
            for size, starts, pieces in self._occurrences(
                data, np.repeat(lengths, lengths) - depth
            )
        ]
        in_degree = np.zeros(level_offsets[-1], np.int64)
        for _, targets, _ in edge_groups:
            in_degree[targets] += 1
        edges = arrays.lengths_to_offsets(in_degree)
        sources, pieces = np.empty((2, edges[-1]), np.int64)
        next_slot = edges[1:] - 1
        for source_nodes, targets, piece_ids in edge_groups:
            slots = next_slot[targets]
            sources[slots], pieces[slots], next_slot[targets] = (
                source_nodes,
                piece_ids,
                slots - 1,
            )

        node_scores = np.zeros(level_offsets[-1])
        edge_scores = self.log_weights[pieces]
        for low, high in zip(level_offsets[1:-1].tolist(), level_offsets[2:].tolist()):
            level = slice(edges[low], edges[high])
            edge_scores[level] += node_scores[sources[level]]
            node_scores[low:high] = np.logaddexp.reduceat(
                edge_scores[level], edges[low:high] - level.start
            )
        edge_probs = np.exp(edge_scores - np.repeat(node_scores, in_degree))
        return _SegmentationLattice(
            level_offsets[lengths] + ranks, edges, sources, pieces, edge_probs
        )

    def _occurrences(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each piece size in bytes with the start positions and ids of matching pieces."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        size = 1
        while len(starts):
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield size, starts[matched], pieces[matched]
            in_bounds = np.flatnonzero(remaining_bytes[starts] > size)
            starts = starts[in_bounds]
            transitions = self._steps.get_indexer(
                nodes[in_bounds] << 8 | data[starts + size]
            )
            valid = np.flatnonzero(transitions >= 0)
            starts = starts[valid]
            nodes = transitions[valid] + 256
            size = size + 1


def _sample_edges(
    lattice: _SegmentationLattice, nodes: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Sample one incoming edge per node by inverse transform sampling."""
    selected = lattice.edges[nodes]
    uniforms = uniforms - lattice.chances[selected]
    pending = np.flatnonzero(uniforms >= 0)
    while len(pending):
        pending = pending[selected[pending] + 1 < lattice.edges[nodes[pending] + 1]]
        selected[pending] += 1
        uniforms[pending] -= lattice.chances[selected[pending]]
        pending = pending[uniforms[pending] >= 0]
    return selected


def _spelling(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if (
        processor.is_control(piece_id)
        or processor.is_unknown(piece_id)
        or processor.is_unused(piece_id)
    ):
        return b""
    return piece.replace(_SPACE_MARKER, " ").encode()


def _scores_to_log_probs(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores as is, or a Zipf approximation for BPE ranks."""
    if (scores != np.round(scores)).any():
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf_weights / zipf_weights.sum())
