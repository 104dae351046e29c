"""Add or drop n-gram levels in an existing index without the source texts.

Each level needs roughly one row per token in the corpus. An index that stores positions can
therefore start with unigrams and add longer n-grams only when searches need them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql.functions import col

from wordtide.operators.audit import checksum
from wordtide.operators.clustering import build_clustered_counts
from wordtide.operators.documents import doc_lengths
from wordtide.operators.positions import postings_to_sequences
from wordtide.plans import shards
from wordtide.plans.layout import (
    POSITIONS,
    SHARD_TOTALS,
    IndexSettings,
    resolve_document_table,
    read_document_lengths,
    counts_table,
    read_current,
    read_or_empty,
    require_positions,
)
from wordtide.runtime import materialize
from wordtide.sources.store import Store


def change_levels(store: Store, levels: Sequence[int]) -> None:
    """Atomically update an index to contain exactly the given n-gram levels.

    Retained levels are not rewritten, and level 1 cannot be dropped. New levels are computed from
    the stored positions and match an index built with them from the start. Raises ``ValueError``
    if the positions are inconsistent with the document lengths.
    """
    previous = IndexSettings.of(store)
    added = sorted({*levels} - {*previous.levels})
    dropped = sorted({*previous.levels} - {*levels})
    if 1 in dropped:
        raise ValueError(
            "Level 1 must stay, since lookups, withdrawals and totals read it"
        )
    with store.transaction():
        replace(previous, levels=tuple(levels)).record_in(store)
        if dropped:
            _drop_levels(store, dropped)
        if added:
            _add_levels(store, added)


def _drop_levels(store: Store, levels: list[int]) -> None:
    shards.reset_sharded_tables(store, *map(counts_table, levels))
    remaining_totals_df = read_or_empty(store, SHARD_TOTALS).where(
        ~col("n").isin(levels)
    )
    store.replace({SHARD_TOTALS: remaining_totals_df})


def _add_levels(store: Store, levels: list[int]) -> None:
    require_positions(store)
    postings_df = read_current(
        store, resolve_document_table(store, POSITIONS), by_key=True
    )
    documents_df = materialize(postings_to_sequences(postings_df))
    if checksum(doc_lengths(documents_df)) != checksum(read_document_lengths(store)):
        raise ValueError(
            f"The positions in {store.folder} do not fit its documents' lengths"
        )
    if not documents_df.isEmpty():
        shards.write_shards(
            store, build_clustered_counts(documents_df, levels), in_order=True
        )
