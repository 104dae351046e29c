"""Benchmark decontamination: find documents that contain exact or near matches of benchmark items.

The benchmark is indexed in blocks of bounded size. A single block is shipped to the tasks that scan
the corpus, which avoids a shuffle. Multiple blocks are indexed on the executors: one pass over the
corpus finds the candidate blocks for each text, and only candidate texts are shuffled and searched.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from wordtide.fields import named
from wordtide.functions.expressions import total
from wordtide.llm import arrays
from wordtide.llm.edit_search import (
    MAX_PATTERN_LENGTH,
    PatternIndex,
    allowed_edits,
    bounded_substring_distance,
)
from wordtide.llm.frames import as_utf8_bytes, unused_column_name, stored, as_valid_text
from wordtide.llm.item_routes import WordReader, route_texts_to_blocks
from wordtide.llm.words import Words, build_code_point_mask
from wordtide.operators.lookup import lookup

BLOCK_BYTES = 1 << 21

_CHUNK_BYTES = 1 << 21
_TEXT_BYTES_PER_TASK = 64 << 20
_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    result_column: str = "quoted_items",
    max_edit_share: float = 0.2,
    target_recall: float = 0.95,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a sorted array of ``(item_id, edits)`` for the ``benchmark`` items found in each text.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without
    spaces. An item matches if its word-level edit distance to some span of the text is at most
    ``max_edit_share`` of the item's length, so by default items under five words must match exactly.
    Passage hashing only generates candidates: ``edits`` is the exact distance for the whole item.
    Exact matches are always found; those at the edit limit are found with ``target_recall``.

    Every item with at least one word is searched for, so filter out items that are too short to be
    meaningful. Null texts match nothing, duplicate items count once, and an empty benchmark yields
    empty arrays. See :mod:`wordtide.llm` for the handling of long texts, duplicate rows, empty
    tables and column name collisions.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        block_bytes: Approximate bytes of benchmark text per task. Does not affect the result.
    """
    items = benchmark.select("item_id", as_valid_text("text").alias("text")).distinct()
    [(total_bytes,)] = items.agg(total(octet_length("text"))).collect()
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    id_type = items.schema["item_id"].dataType.simpleString()
    result_type = f"array<struct<item_id: {id_type}, edits: bigint>>"
    read_words = partial(
        Words,
        letters=build_code_point_mask(_WORD_CHARACTERS),
        alone=build_code_point_mask(_UNSPACED_SCRIPTS),
    )
    build_matcher = partial(
        _BenchmarkMatcher, read_words, max_edit_share, target_recall
    )
    text = as_valid_text(text_column)
    if num_blocks == 1:
        matcher = build_matcher(items.toArrow())
        matches = arrays.apply_in_chunks(
            matcher.find, result_type, text, size=_CHUNK_BYTES
        )
        return docs.withColumn(result_column, sort_array(matches))

    block_id = pmod(xxhash64("item_id"), lit(num_blocks))
    items = stored(
        items.withColumns({"block": block_id, "item": monotonically_increasing_id()})
    )
    join_key = unused_column_name(docs.withColumn(result_column, lit(None)))
    keyed_df = docs.withColumn(join_key, unhex(sha2(as_utf8_bytes(text_column), 256)))
    texts = keyed_df.select(join_key, text).toDF("key", "text")
    routes = route_texts_to_blocks(texts, items, read_words, max_edit_share)
    matches_df = _search_blocks(texts, routes, items, build_matcher, result_type).toDF(
        join_key, result_column
    )
    joined_df = lookup(
        keyed_df.drop(result_column), stored(matches_df), join_key, "left"
    ).drop(join_key)
    matches = coalesce(named(result_column), array().cast(result_type))
    return joined_df.withColumn(result_column, sort_array(matches))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that match a benchmark item. Options are passed to :func:`find_benchmark_items`."""
    temp_column = unused_column_name(docs)
    annotated_df = find_benchmark_items(
        docs, benchmark, result_column=temp_column, **options
    )
    return annotated_df.where(~is_contaminated(temp_column)).drop(temp_column)


def is_contaminated(result_column: str = "quoted_items") -> Column:
    return size(named(result_column)) > 0


def _search_blocks(
    texts: DataFrame,
    routes: DataFrame,
    items: DataFrame,
    index: Callable[[pa.Table], _BenchmarkMatcher],
    result_type: str,
) -> DataFrame:
    """Search each text's candidate blocks and return ``(key, matches)``.

    Texts are deduplicated before being sent to their blocks, and skewed blocks are salted across
    multiple tasks.
    """

    def search_group(group_texts: pa.Table, group_items: pa.Table) -> pa.Table:
        if not group_texts:
            return pa.table({})
        matcher = index(group_items)
        text_array = group_texts["text"].combine_chunks()
        matches = [
            matcher.find(text_array[chunk])
            for chunk in arrays.iter_chunk_slices(text_array, _CHUNK_BYTES)
        ]
        return pa.table(
            {"key": group_texts["key"], "matches": pa.chunked_array(matches)}
        )

    blocks_by_key = stored(
        routes.groupBy("key").agg(collect_list("block").alias("blocks"))
    )
    candidates_df = stored(lookup(texts, blocks_by_key, "key").distinct())
    routed_df = candidates_df.select("key", "text", explode("blocks").alias("block"))
    num_tasks = ceil(F.sum(octet_length("text")) / _TEXT_BYTES_PER_TASK).alias("tasks")
    task_counts = stored(routed_df.groupBy("block").agg(num_tasks))
    salted_texts = lookup(routed_df, task_counts, "block").withColumn(
        "task", pmod(xxhash64("key"), "tasks")
    )
    task_ids = explode(sequence(lit(0), col("tasks") - 1))
    replicated_items = lookup(items, task_counts, "block").withColumn("task", task_ids)
    salted_texts, replicated_items = (
        df.drop("tasks").groupBy("block", "task")
        for df in (salted_texts, replicated_items)
    )
    matches_df = salted_texts.cogroup(replicated_items).applyInArrow(
        search_group, f"key binary, matches {result_type}"
    )
    return matches_df.groupBy("key").agg(
        flatten(collect_list("matches")).alias("matches")
    )


class _BenchmarkMatcher:
    """Matcher for one benchmark block, holding its items' word hashes and a passage index.

    If an item is within ``max_edit_share`` of a text, so is at least one of its passages.
    """

    def __init__(
        self,
        read_words: WordReader,
        max_edit_share: float,
        target_recall: float,
        items: pa.Table,
    ) -> None:
        self._read_words = read_words
        self._max_edit_share = max_edit_share
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._ids = encoded_ids.dictionary
        self._id_numbers = encoded_ids.indices.to_numpy()
        words = read_words(items["text"].to_pylist())
        self._items = np.split(words.hashes, words.offsets[1:])
        passage_counts = [
            math.ceil(len(item) / MAX_PATTERN_LENGTH) for item in self._items
        ]
        passages = (
            np.array_split(item, count)
            for item, count in zip(self._items, passage_counts)
            if count
        )
        self._index = PatternIndex(
            [*chain.from_iterable(passages)], max_edit_share, target_recall
        )
        self._owners = arrays.parent_indices(passage_counts)

    def find(self, texts: pa.Array) -> pa.Array:
        words = self._read_words(texts.to_pylist())
        verified = np.array([*self._verified(words)], np.int64).reshape(-1, 3)
        text_idx, id_idx, edits = np.unique(verified, axis=0).T
        best_idx = arrays.run_starts(text_idx * len(self._ids) + id_idx)
        matches = arrays.struct_array(
            item_id=self._ids.take(id_idx[best_idx]), edits=edits[best_idx]
        )
        return arrays.list_array(
            matches, np.searchsorted(text_idx[best_idx], np.arange(len(texts) + 1))
        )

    def _verified(self, words: Words) -> Iterator[tuple[int, int, int]]:
        text_indices, passage_indices, _ = self._index.search(
            words.hashes, words.offsets
        ).T
        for text_idx, item_idx in set(
            zip(text_indices.tolist(), self._owners[passage_indices].tolist())
        ):
            item, (start, end) = (
                self._items[item_idx],
                words.offsets[text_idx : text_idx + 2],
            )
            max_edits = allowed_edits(len(item), self._max_edit_share)
            if (
                edits := bounded_substring_distance(
                    item, words.hashes[start:end], max_edits
                )
            ) <= max_edits:
                yield text_idx, self._id_numbers[item_idx], edits
