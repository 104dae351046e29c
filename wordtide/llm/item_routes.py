"""Route each text to its candidate blocks of a large benchmark in a single pass.

Each item is split into short non-overlapping word n-grams (*seeds*), so an edit breaks at most one.
A match therefore preserves at least ``n`` of any ``edits + n`` seeds. Selecting the seeds that are
rarest in the benchmark keeps common phrases out of the join without introducing false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, size, sort_array, struct

from wordtide.llm import arrays
from wordtide.llm.edit_search import allowed_edits
from wordtide.llm.frames import stored
from wordtide.llm.words import Words
from wordtide.operators.lookup import lookup
from wordtide.operators.sieve import NgramBloomFilter

_SEED_WORDS = 3
_TARGET_SEED_MATCHES = 3
_ITEM_SEEDS_TYPE = "struct<edits: bigint, width: bigint, seeds: array<bigint>>"

WordReader = Callable[[Sequence[str]], Words]


def route_texts_to_blocks(
    texts: DataFrame, items: DataFrame, read_words: WordReader, max_edit_share: float
) -> DataFrame:
    """Return distinct ``(key, block)`` pairs where the text has enough seeds of a block's item.

    Args:
        texts: ``key`` and non-null ``text``; equal keys must imply equal texts. Scanned once.
        items: Materialized table with a unique ``item``, its ``block`` and its non-null ``text``.
    """
    seeds_df = stored(_select_rarest_seeds(items, read_words, max_edit_share))
    widths = [width for (width,) in seeds_df.select("width").distinct().collect()]
    ngrams = arrays.apply_in_chunks(
        partial(_extract_text_ngrams, read_words, widths), "array<long>", col("text")
    )
    ngrams_df = texts.select("key", ngrams.alias("runs")).select(
        "key", explode("runs").alias("seed")
    )
    bloom_filter = NgramBloomFilter().refined(
        seeds_df.select(col("seed").alias("fingerprint")), _SEED_WORDS
    )
    candidates_df, _ = bloom_filter.split(ngrams_df, col("seed"))
    matched_df = lookup(
        stored(candidates_df.distinct()), seeds_df.drop("width"), "seed"
    )
    match_counts = matched_df.groupBy("key", "block", "item", "needed").count()
    return (
        match_counts.where(col("count") >= col("needed"))
        .select("key", "block")
        .distinct()
    )


def _select_rarest_seeds(
    items: DataFrame, read_words: WordReader, max_edit_share: float
) -> DataFrame:
    """Return each item's rarest seeds as ``(item, block, width, needed, seed)``.

    A match contains at least ``needed`` of the item's seeds.
    """
    seed_struct = arrays.apply_in_chunks(
        partial(_extract_item_seeds, read_words, max_edit_share),
        _ITEM_SEEDS_TYPE,
        col("text"),
    )
    item_seeds_df = items.select("item", "block", seed_struct.alias("cut")).select(
        "item", "block", "cut.*"
    )
    seeds_df = stored(item_seeds_df.withColumn("seed", explode("seeds")).drop("seeds"))
    seed_counts = lookup(seeds_df, stored(seeds_df.groupBy("seed").count()), "seed")
    seeds_by_rarity = sort_array(collect_list(struct("count", "seed")))["seed"]
    rarest_seeds = F.slice(
        seeds_by_rarity, 1, col("edits").cast("int") + _TARGET_SEED_MATCHES
    ).alias("seeds")
    min_matches = (size("seeds") - col("edits")).alias("needed")
    selected_df = seed_counts.groupBy("item", "block", "width", "edits").agg(
        rarest_seeds
    )
    return selected_df.select(
        "item", "block", "width", min_matches, explode("seeds").alias("seed")
    )


def _extract_item_seeds(
    read_words: WordReader, max_edit_share: float, texts: pa.Array
) -> pa.Array:
    words = read_words(texts.to_pylist())
    lengths = np.diff(words.offsets)
    max_edits = np.array(
        [allowed_edits(length, max_edit_share) for length in lengths], np.int64
    )
    widths = np.clip(lengths // (max_edits + 1), 1, _SEED_WORDS)
    seed_counts = lengths // widths
    item_idx = arrays.parent_indices(seed_counts)
    starts = words.offsets[item_idx] + arrays.ranges(0, seed_counts) * widths[item_idx]
    seeds = _ngram_hashes(words.hashes)[starts, widths[item_idx] - 1]
    seed_lists = arrays.list_array(seeds, arrays.lengths_to_offsets(seed_counts))
    return arrays.struct_array(edits=max_edits, width=widths, seeds=seed_lists)


def _extract_text_ngrams(
    read_words: WordReader, widths: Sequence[int], texts: pa.Array
) -> pa.Array:
    """Return each text's n-gram hashes for the given ``widths``.

    An n-gram may extend into the next text, which at worst adds a false-positive route.
    """
    words = read_words(texts.to_pylist())
    ngrams = _ngram_hashes(words.hashes)[:, np.array(widths, np.int64) - 1]
    return arrays.list_array(ngrams.ravel(), words.offsets * len(widths))


def _ngram_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of the n-grams of 1 to ``_SEED_WORDS`` words starting at each word."""
    ngrams = [word_hashes]
    for offset in range(1, _SEED_WORDS):
        ngrams.append(
            arrays.mix64(arrays.mix64(ngrams[-1]) + np.roll(word_hashes, -offset))
        )
    return np.column_stack(ngrams).view(np.int64)
