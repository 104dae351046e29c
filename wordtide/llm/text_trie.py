"""Flag exact duplicates using one radix trie per range partition of text prefixes.

Full texts are compared byte for byte, so hash collisions cannot cause false matches. In three steps:

1. Compute range bounds from a size-weighted sample of the distinct texts. Each bound is the shortest
   prefix that separates two adjacent samples, so bounds are longer where the keys are dense.
2. Deduplicate each input batch map-side with its own trie. Duplicates found here are shuffled without
   their text, so even a text that makes up a third of the corpus is shuffled only once per batch.
3. Deduplicate the remaining texts with one trie per range partition.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    lit,
    lpad,
    pmod,
    sequence,
    substring,
    unhex,
    xxhash64,
)

from wordtide.operators.ranking import add_row_numbers
from wordtide.runtime import shuffle_partitions

RANGE_BYTES = 64 << 20
MAX_RANGES = 1 << 20

# Texts that share a prefix this long are distinguished by a hash, so no bound exceeds 64 bytes.
_PREFIX_BYTES = 56
_BYTES_PER_SAMPLE = 1 << 14
_SAMPLES_PER_RANGE = 32
_NODE_BYTES = 600


def flag_duplicates(df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Replace ``text`` with ``is_copy``, true if any row with a smaller ``id`` has the same text.

    Null ids sort last, and rows tied on the minimum id are not flagged as duplicates of each other.
    Fully identical rows may be collapsed into one, so the result includes their count as ``n_rows``.

    Args:
        df: Has ``id``, a non-null binary ``text``, and any other non-nested columns. It is scanned
            twice and must return its rows in the same order each time, as a stored table does.
        range_bytes: Approximate memory budget for each range's trie. Does not affect the result.
            It is exceeded only if there would otherwise be more than ``MAX_RANGES`` ranges.
    """
    spark = df.sparkSession
    bounds = compute_range_bounds(df, range_bytes)
    num_partitions = max(len(bounds) + 1, shuffle_partitions(spark))
    initial_df = df.withColumns({"is_copy": lit(False), "n_rows": lit(1).cast("long")})
    fallback_partition = pmod(F.hash("id"), lit(num_partitions))
    keyed_df = initial_df.withColumns({"range": fallback_partition, "key": _sort_key()})
    deduplicate = partial(_deduplicate_batches, spark.sparkContext.broadcast(bounds))
    batch_deduped_df = keyed_df.mapInArrow(
        deduplicate, keyed_df.drop("key").schema.toNullable()
    )
    partitioned_df = batch_deduped_df.repartitionById(num_partitions, "range").drop(
        "range"
    )
    return partitioned_df.mapInArrow(
        _deduplicate_range, partitioned_df.drop("text").schema
    )


def compute_range_bounds(df: DataFrame, range_bytes: int = RANGE_BYTES) -> list[bytes]:
    """Return the sorted prefixes that start each range, targeting at least one range per partition."""
    stride = max(1, min(_BYTES_PER_SAMPLE, range_bytes // _SAMPLES_PER_RANGE))
    weight = F.length("text") + _NODE_BYTES + pmod(xxhash64("text"), lit(stride))
    draws_df = df.select(
        _sort_key().alias("key"), floor(weight / stride).alias("draws")
    )
    draws_df = draws_df.where(col("draws") > 0).distinct()
    sample_df = draws_df.select("key", explode(sequence(lit(1), "draws")).alias("draw"))
    sample_df = add_row_numbers(sample_df, ["key", "draw"], "place")

    sample_size = sample_df.count()
    step = min(
        range_bytes // stride, sample_size // shuffle_partitions(df.sparkSession)
    )
    step = max(step, -(-sample_size // MAX_RANGES), 2)
    row_number = col("place")
    adjacent_samples = sample_df.where(row_number % step <= 1).groupBy(
        floor(row_number / step)
    )
    pairs_df = adjacent_samples.agg(
        F.min("key").alias("below"), F.max("key").alias("above")
    )
    return sorted(
        bytes(upper_key[: common_prefix_length(lower_key, upper_key) + 1])
        for _, lower_key, upper_key in pairs_df.where(
            col("below") < col("above")
        ).collect()
    )


def common_prefix_length(left: bytes | memoryview, right: bytes | memoryview) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    min_length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, min_length) != np.frombuffer(
        right, np.uint8, min_length
    )
    return int(mismatches.argmax()) if mismatches.any() else min_length


class _Node:
    __slots__ = ("children", "label", "least_id", "rows")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.rows: list[tuple[int, Any]] = []
        self.least_id: Any = None


class RadixTrie:
    """A compressed trie in which each terminal node tracks the minimum id of the texts ending there."""

    def __init__(self) -> None:
        self._root, self._size = _Node(b""), 0

    def insert(self, text: bytes, text_id: Any) -> None:
        node, pos = self._root, 0
        while pos < len(text):
            child = node.children.get(text[pos])
            if child is None:
                child = _Node(text[pos:])
            elif not text.startswith(child.label, pos):
                child = self._split(
                    child, common_prefix_length(child.label, memoryview(text)[pos:])
                )
            node.children[text[pos]] = child
            node, pos = child, pos + len(child.label)
        if text_id is not None and (node.least_id is None or text_id < node.least_id):
            node.least_id = text_id
        node.rows.append((self._size, text_id))
        self._size += 1

    def traverse(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's terminal node id and whether a smaller id shares it, in insertion order."""
        terminal_ids = np.zeros(self._size, np.int64)
        is_duplicate = np.zeros(self._size, bool)
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            for row_idx, text_id in node.rows:
                terminal_ids[row_idx], is_duplicate[row_idx] = (
                    node.rows[0][0],
                    text_id != node.least_id,
                )
        return terminal_ids, is_duplicate

    @staticmethod
    def _split(child: _Node, length: int) -> _Node:
        parent, child.label = _Node(child.label[:length]), child.label[length:]
        parent.children[child.label[0]] = child
        return parent


def _sort_key() -> Column:
    hash_suffix = unhex(lpad(F.hex(xxhash64("text")), 16, "0"))
    return concat(substring("text", 1, _PREFIX_BYTES), hash_suffix)


def _deduplicate_batches(
    bounds: Broadcast[list[bytes]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trie = RadixTrie()
        row_indices, flagged = _resolve_duplicates(
            trie, _insert_texts(trie, batch.drop_columns("key"))
        )
        text_indices = pc.if_else(flagged["is_copy"], None, row_indices)
        partition_ids = [
            fallback_partition if key is None else bisect_right(bounds.value, key)
            for key, fallback_partition in zip(
                batch["key"].take(text_indices).tolist(), flagged["range"].tolist()
            )
        ]
        updates = {
            "text": batch["text"].take(text_indices),
            "range": pa.array(partition_ids, pa.int32()),
        }
        columns = dict(zip(flagged.schema.names, flagged.columns)) | updates
        yield pa.record_batch(
            {name: columns[name] for name in batch.schema.names if name != "key"}
        )


def _deduplicate_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, buffered = RadixTrie(), []
    for batch in batches:
        yield batch.drop_columns("text").filter(batch["is_copy"])
        buffered.append(_insert_texts(trie, batch.filter(pc.invert(batch["is_copy"]))))
    if buffered:
        yield _resolve_duplicates(trie, pa.concat_batches(buffered))[1]


def _insert_texts(trie: RadixTrie, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Insert the batch's texts into the trie and return the batch without its ``text`` column."""
    for text, text_id in zip(batch["text"], batch["id"].tolist()):
        trie.insert(text.as_py(), text_id)
    return batch.drop_columns("text")


def _resolve_duplicates(
    trie: RadixTrie, batch: pa.RecordBatch
) -> tuple[pa.Array, pa.RecordBatch]:
    """Flag duplicates and collapse identical rows. Return the retained row indices and the rows."""
    terminal_ids, is_duplicate = trie.traverse()
    group_columns = [name for name in batch.schema.names if name != "n_rows"]
    indexed = pa.table(batch).append_column("_end", [terminal_ids])
    indexed = indexed.append_column("_row", [np.arange(len(batch))])
    grouped = indexed.group_by([*group_columns, "_end"], use_threads=False)
    aggregated = grouped.aggregate([("_row", "min"), ("n_rows", "sum")])
    row_indices = aggregated["_row_min"].combine_chunks()
    n_rows = aggregated["n_rows_sum"].combine_chunks()
    columns = dict(zip(batch.schema.names, batch.take(row_indices).columns))
    return row_indices, pa.record_batch(
        columns | {"is_copy": is_duplicate[row_indices], "n_rows": n_rows}
    )
