"""Hamming distance self-join of 64-bit fingerprints using binary tries.

Fingerprints within Hamming distance ``d`` agree on at least two of any ``d + 2`` blocks of bits.
There is one trie per pair of blocks, with those bits as the prefix, so every edge lies within one
subtree below a prefix. Spark partitions the rows by subtree, and each is self-joined within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from wordtide.functions.expressions import collection_literal
from wordtide.llm.arrays import run_starts, rebatch_by_key
from wordtide.llm.frames import stored
from wordtide.operators.lookup import lookup

MAX_SUBTREE_SIZE = 20_000

_FINGERPRINTS_PER_BLOCK = 50_000
_PAIR_BATCH_SIZE = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_subtree_size: int = MAX_SUBTREE_SIZE
) -> DataFrame:
    """Find edges connecting distinct ``fingerprint`` values within ``max_distance`` bits.

    Returns ``(fingerprint, linked)``. Each task reduces its pairs to a spanning forest, which
    preserves the connected components. A subtree with more than ``max_subtree_size`` fingerprints
    is split on further blocks of its free bits, without losing any edges.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")
    # A subtree with at most max_distance free bits cannot be split, but never exceeds this limit.
    size_limit = max(max_subtree_size, 2**max_distance)
    pending_df = fingerprints.select("fingerprint", lit(0).alias("trie"))
    masks, matching_blocks, ready_df = [0], 2, None
    while True:
        pending_df, masks = _replicate_to_subtries(
            pending_df, masks, max_distance, matching_blocks
        )
        oversized_df = stored(
            pending_df.groupBy("subtree").count().where(col("count") > size_limit)
        )
        finished = oversized_df.isEmpty()
        small_df = (
            pending_df
            if finished
            else lookup(pending_df, oversized_df, "subtree", "left_anti")
        )
        ready_df = small_df if ready_df is None else ready_df.unionByName(small_df)
        if finished:
            return _join_subtrees(
                ready_df.select("subtree", "fingerprint"), max_distance
            )
        pending_df = stored(lookup(pending_df, oversized_df, "subtree", "left_semi"))
        matching_blocks = 1


def _replicate_to_subtries(
    df: DataFrame, masks: list[int], max_distance: int, matching_blocks: int
) -> tuple[DataFrame, list[int]]:
    """Replicate each row to the child tries that extend its mask by ``matching_blocks`` blocks."""
    num_blocks = max_distance + matching_blocks
    child_masks = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        block_masks = [sum(free_bits[block::num_blocks]) for block in range(num_blocks)]
        child_masks += [
            mask + sum(selected)
            for selected in combinations(block_masks, matching_blocks)
        ]
    fanout = len(child_masks) // len(masks)
    first_child = col("trie") * fanout
    replicated_df = df.select(
        "fingerprint",
        explode(sequence(first_child, first_child + fanout - 1)).alias("trie"),
    )
    signed_masks = collection_literal(
        np.array(child_masks, np.uint64).view(np.int64).tolist(), "array<bigint>"
    )
    mask = signed_masks[col("trie")]
    subtree_key = xxhash64("trie", mask, col("fingerprint").bitwiseAND(mask))
    return replicated_df.withColumn("subtree", subtree_key), child_masks


def _join_subtrees(df: DataFrame, max_distance: int) -> DataFrame:
    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "subtree", _FINGERPRINTS_PER_BLOCK):
            values = block["fingerprint"].to_numpy()
            trie = Trie.build(
                values.view(np.uint64), run_starts(block["subtree"].to_numpy())
            )
            roots = np.arange(len(values))
            for left, right in trie.close_pairs(max_distance):
                roots = _union_components(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"fingerprint": values[non_roots], "linked": values[roots[non_roots]]}
            )

    partitioned_df = df.repartition("subtree").sortWithinPartitions(
        "subtree", "fingerprint"
    )
    return partitioned_df.mapInArrow(
        join_partition, "fingerprint bigint, linked bigint"
    )


@dataclass(frozen=True)
class Trie:
    """A forest of path-compressed binary tries. Leaves are stored first, in value order.

    Attributes:
        label: The value of a representative leaf under each node.
        height: The number of low bits in which each node's leaves may differ; 0 for a leaf.
        zero, one: The children of each internal node.
    """

    label: np.ndarray
    height: np.ndarray
    zero: np.ndarray
    one: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, starts: np.ndarray) -> Trie:
        """Build one trie per sorted run of distinct ``values``, with run offsets in ``starts``.

        Internal node ``size + i`` separates leaf ``i`` from leaf ``i + 1``. The root of a range of
        leaves is the node at which adjacent leaves differ in the highest bit.
        """
        size = len(values)
        diff_mask = values ^ np.roll(values, -1)
        for shift in (1, 2, 4, 8, 16, 32):
            diff_mask |= diff_mask >> shift
        split_heights = np.bitwise_count(diff_mask)
        split_keys = split_heights.astype(np.int64) * size + np.arange(size)
        height = np.zeros(2 * size, np.uint8)
        children = np.zeros((2 * size, 2), np.int64)

        def find_roots(spans: np.ndarray) -> np.ndarray:
            highest_split = np.maximum.reduceat(split_keys, spans.ravel())[::2] % size
            return np.where(
                spans[:, 0] < spans[:, 1], size + highest_split, spans[:, 0]
            )

        spans = np.column_stack([starts, np.append(starts[1:], size) - 1])
        nodes = find_roots(spans)
        while (is_internal := nodes >= size).any():
            parents, (low, high) = nodes[is_internal], spans[is_internal].T
            split_idx = parents - size
            height[parents] = split_heights[split_idx]
            spans = np.column_stack([low, split_idx, split_idx + 1, high]).reshape(
                -1, 2
            )
            nodes = find_roots(spans)
            children[parents] = nodes.reshape(-1, 2)
        return cls(np.tile(values, 2), height, *children.T)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-trie leaf pairs within Hamming distance ``max_distance``.

        Any two paths diverge at an internal node, so traversal starts from every sibling pair. A
        pair is pruned once the prefix bits fixed by both nodes exceed the distance; otherwise its
        taller node is expanded. Traversal is depth-first to bound the number of pairs in memory.
        """
        internal_nodes = np.flatnonzero(self.height)
        stack = [(self.zero[internal_nodes], self.one[internal_nodes])]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            free_bits = np.maximum(self.height[left], self.height[right])
            prefix_distance = np.bitwise_count(
                (self.label[left] ^ self.label[right]) >> free_bits
            )
            is_candidate = prefix_distance <= max_distance
            if (is_match := is_candidate & (free_bits == 0)).any():
                yield left[is_match], right[is_match]
            if (should_expand := is_candidate & (free_bits > 0)).any():
                left = left[should_expand]
                right = right[should_expand]
                taller = np.where(self.height[left] >= self.height[right], left, right)
                children = np.concatenate([self.zero[taller], self.one[taller]])
                stack.append((children, np.tile(left + right - taller, 2)))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which every element points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
