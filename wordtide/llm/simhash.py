"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from wordtide.fields import named
from wordtide.llm.arrays import apply_in_chunks
from wordtide.llm.frames import as_utf8_bytes, unused_column_name, stored
from wordtide.llm.hamming_join import find_hamming_edges
from wordtide.operators.components import connected_components
from wordtide.operators.lookup import lookup
from wordtide.operators.sieve import NgramBloomFilter

SHINGLE_SEED = 42


def fingerprint(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's shingles as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than one
    shingle is treated as a single shingle, and null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must hold at least one word")

    def simhash_batch(texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), bool)
        for row, text in enumerate(texts.to_pylist()):
            words = text.lower().split()
            shifted = (
                words[offset:] for offset in range(min(shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return apply_in_chunks(simhash_batch, "bigint", as_utf8_bytes(text_column))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Null and blank texts are matched like any other. Rows are
    grouped by text only, even if they share an id; ``component_id`` is null if all ids in the group
    are null.
    See :mod:`wordtide.llm` for long texts, duplicate rows, empty input and column name conflicts.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    groups = (
        _find_group_representatives(fingerprints, max_distance)
        .where(~col("alone"))
        .drop("alone")
    )
    return lookup(fingerprints, groups, "fingerprint", "left").select(
        col("row.id").alias("doc_id"),
        "fingerprint",
        coalesce("leader", "row")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicate_groups` group, keeping all columns.

    The row with the minimum id is kept (nulls last), and duplicate rows are kept once. A Bloom
    filter of bounded size selects the candidate duplicates, so only those rows are shuffled.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    key_column = unused_column_name(docs)
    duplicate_fingerprints = representatives.where(~col("alone")).select("fingerprint")
    duplicates = lookup(
        fingerprints, duplicate_fingerprints, "fingerprint", "left_semi"
    )
    bloom_filter = NgramBloomFilter().refined(
        stored(duplicates.select(xxhash64("row").alias("fingerprint"))), 1
    )

    # Cast so the join key types match exactly, which lets the join reuse the dropDuplicates shuffle.
    row_key = _row_key(id_column, text_column).cast(fingerprints.schema["row"].dataType)
    candidates, singletons = bloom_filter.split(
        docs.withColumn(key_column, row_key), xxhash64(key_column)
    )
    keys_to_keep, _ = bloom_filter.split(
        representatives.select(col("leader").alias(key_column)), xxhash64(key_column)
    )
    deduplicated = candidates.dropDuplicates([key_column]).join(
        keys_to_keep.distinct(), key_column
    )
    return singletons.union(deduplicated.select(*map(named, singletons.columns))).drop(
        key_column
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id (nulls last) and distinguishes rows that share an id."""
    return struct(
        named(id_column).isNull().alias("unnamed"),
        named(id_column).alias("id"),
        xxhash64(as_utf8_bytes(text_column)).alias("content"),
    )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    row_key = _row_key(id_column, text_column).alias("row")
    return stored(
        docs.select(
            row_key, fingerprint(text_column, shingle_words).alias("fingerprint")
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(fingerprint, leader, alone)``: its group's minimum row key and a singleton flag.

    Duplicates are pre-aggregated before each shuffle, and a group of any size is joined across many
    tasks to avoid skew.
    """
    is_unique = (count("*") == 1).alias("single")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("row"), is_unique)
    )
    components = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = stored(distinct.join(components, "fingerprint"))
    representatives = stored(members.groupBy("root").agg(F.min("row").alias("leader")))
    assignments = lookup(members, representatives, "root").select(
        "fingerprint", "leader"
    )
    representative = coalesce("leader", "row").alias("leader")
    is_singleton = (col("single") & col("leader").isNull()).alias("alone")
    return stored(
        distinct.join(assignments, "fingerprint", "left").select(
            "fingerprint", representative, is_singleton
        )
    )
