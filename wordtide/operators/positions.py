"""A positional inverted index, and search for phrases of any length using only that index.

A *posting* is ``(doc_id, w1, gaps)``: the delta-encoded, 1-based positions of one word in one
document. The gaps are small integers, which Parquet packs into a few bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wordtide.functions.expressions import let, prefix_sums
from wordtide.functions.tokens import tokenize
from wordtide.operators.blocks import (
    iter_blocks,
    partition_by_document,
    unpack_blocks,
    choose_partition_count,
)
from wordtide.operators.clustering import TokenWindows
from wordtide.operators.lookup import broadcast_if_small, lookup
from wordtide.operators.pushdown import covering
from wordtide.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_POSTINGS_PER_PART = 1_000_000


def postings(documents: DataFrame) -> DataFrame:
    """Build postings from ``(doc_id, tokens)``, where tokens are word ids, with one shuffle.

    A null token occupies a position but has no posting. The output is range-partitioned and sorted
    by word and document, so a very common word is spread over as many tasks as it needs.
    """
    return TokenWindows(documents, 1, places=True).postings()


def postings_to_sequences(postings_df: DataFrame) -> DataFrame:
    """Reconstruct ``(doc_id, tokens)`` from postings, with null at positions that have no word.

    Trailing nulls cannot be recovered, so each document ends at its last word. The postings are
    read twice and shuffled in blocks, into enough partitions that each fits in memory.
    """
    df = postings_df.selectExpr("bigint(doc_id) AS doc_id", "bigint(w1) AS w1", "gaps")
    num_partitions = choose_partition_count(df, df.count(), _POSTINGS_PER_PART)
    partitioned = partition_by_document(df, num_partitions).repartitionById(
        num_partitions, "part"
    )
    return partitioned.mapInArrow(
        _assemble_documents, "doc_id bigint, tokens array<bigint>"
    )


def resolve_phrases(phrases: DataFrame, words: DataFrame, mode: str) -> DataFrame:
    """Resolve each distinct non-null ``phrase`` to ``(phrase_id, phrase, n, terms, reason)``.

    ``terms`` has one ``(uses, w1, offsets)`` struct per distinct word in the phrase, rarest first.
    ``reason`` is ``no_tokens`` or ``unknown_word`` if the phrase cannot match, and otherwise null.
    """
    tokens = posexplode_outer(tokenize("phrase", mode)).alias("offset", "word")
    phrase_tokens = (
        phrases.select("phrase").dropna().distinct().select("phrase", tokens)
    )
    tokens_with_ids = lookup(
        phrase_tokens, words.select("word", "word_id", "uses"), "word", "left"
    )
    terms = tokens_with_ids.groupBy("phrase", col("word_id").alias("w1"), "uses")
    terms = terms.agg(collect_list("offset").alias("offsets"))
    n = F.sum(size("offsets")).cast("int")
    resolved = terms.groupBy("phrase").agg(
        n.alias("n"),
        sort_array(collect_list(struct("uses", "w1", "offsets"))).alias("terms"),
        when(n == 0, "no_tokens")
        .when(bool_or(isnull("w1")), "unknown_word")
        .alias("reason"),
    )
    return materialize(
        resolved.select(monotonically_increasing_id().alias("phrase_id"), "*")
    )


def occurrences(postings_df: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``(phrase, doc_id, pos, n)`` for every match of a resolved phrase, including overlaps.

    Each phrase's rarest word selects the candidate documents. Only for those documents are the word
    positions decoded, shifted back by their offset in the phrase, and intersected.
    """
    phrases = phrases.where(isnull("reason"))
    terms = phrases.select("phrase_id", size("terms").alias("n_terms"), inline("terms"))
    rarest_terms = phrases.select("phrase_id", col("terms")[0]["w1"].alias("w1"))

    def lookup_postings(words: DataFrame, how: str) -> DataFrame:
        return lookup(postings_df.where(covering(words, "w1")), words, "w1", how)

    candidates = lookup_postings(rarest_terms, "inner").select("phrase_id", "doc_id")
    candidate_terms = broadcast_if_small(
        materialize(lookup(candidates, terms.drop("uses"), "phrase_id"))
    )
    term_postings = lookup_postings(terms.select("w1"), "left_semi").join(
        candidate_terms, ["doc_id", "w1"]
    )

    def to_phrase_starts(positions: Column) -> Column:
        return _intersect_all(
            col("offsets"),
            lambda offset: transform(positions, lambda pos: pos - offset),
        )

    starts = collect_list(let(prefix_sums(col("gaps")), to_phrase_starts)).alias(
        "starts"
    )
    per_document = term_postings.groupBy("phrase_id", "doc_id", "n_terms").agg(starts)
    matches = per_document.where(size("starts") == col("n_terms")).select(
        "phrase_id",
        "doc_id",
        explode(_intersect_all(col("starts"), lambda x: x)).alias("pos"),
    )
    matches_with_phrase = lookup(
        matches, phrases.select("phrase_id", "phrase", "n"), "phrase_id"
    )
    return matches_with_phrase.select("phrase", "doc_id", "pos", "n")


def _intersect_all(items: Column, to_array: Callable[[Column], Column]) -> Column:
    """Return the intersection of ``to_array(item)`` over all items of a non-empty array."""
    tail = F.slice(items, 2, size(items))
    return aggregate(
        tail, to_array(items[0]), lambda acc, item: array_intersect(acc, to_array(item))
    )


def _assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild token arrays from a partition's postings.

    If two words have the same position, both are kept, so the array length reveals the conflict.
    """
    if not (table := unpack_blocks(iter_blocks(batches))):
        return
    table = table.sort_by("doc_id")
    gap_counts = pc.list_value_length(table["gaps"]).fill_null(0).to_numpy()
    if not gap_counts.any():
        return
    gap_sums = np.append(
        0, np.cumsum(pc.list_flatten(table["gaps"]).to_numpy(), dtype=np.int64)
    )
    positions = (
        gap_sums[1:]
        - np.repeat(gap_sums[np.cumsum(gap_counts) - gap_counts], gap_counts)
    ).astype(np.int32)
    doc_ids, word_ids = (
        np.repeat(table[name].to_numpy(), gap_counts) for name in ("doc_id", "w1")
    )

    doc_starts = np.flatnonzero(np.append(True, doc_ids[1:] != doc_ids[:-1]))
    doc_lengths = np.diff(doc_starts, append=len(doc_ids))
    order = np.argsort(np.repeat(doc_starts << 32, doc_lengths) + positions)
    deltas = np.diff(positions[order], prepend=0)
    deltas[doc_starts] = positions[order[doc_starts]]
    token_ends = np.cumsum(deltas.clip(min=1))
    offsets = np.append(0, token_ends[doc_starts + doc_lengths - 1]).astype(np.int32)
    source_indices = np.full(offsets[-1], -1)
    source_indices[token_ends - 1] = order
    flat_tokens = pa.array(
        word_ids[source_indices].astype(np.int64), mask=source_indices < 0
    )
    tokens = pa.ListArray.from_arrays(offsets, flat_tokens)
    yield pa.record_batch(
        [doc_ids[doc_starts].astype(np.int64), tokens], ["doc_id", "tokens"]
    )
