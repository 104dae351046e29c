"""Verify and repair the derived tables that an index materializes to speed up queries.

Lookups, withdrawals and simple trend queries read these tables instead of the underlying counts, so
a missing or duplicated file would silently change their results.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from wordtide.functions.expressions import create_local_df
from wordtide.operators.audit import checksum
from wordtide.plans import lexicon, shards, totals
from wordtide.plans.layout import (
    DOCUMENT_COPIES,
    PERIOD_TOTALS,
    POSITIONS,
    WORD_TOTALS,
    WORDS,
    read_document_lengths,
    read_current,
    read_positions,
    read_totals,
)
from wordtide.plans.maintenance import verify_index
from wordtide.runtime import run_in_parallel, session_settings
from wordtide.sources.store import Store
from wordtide.tables import WORD_FORMS_TABLE, WORD_VARIANTS_TABLE

_CHECK_RESULT_SCHEMA = (
    "table_name string, found_rows bigint, expected_rows bigint, agrees boolean"
)
_IGNORE_CORRUPT_FILES_CONF = {"spark.sql.files.ignoreCorruptFiles": "true"}


def verify_copies(store: Store) -> DataFrame:
    """Return ``(table_name, found_rows, expected_rows, agrees)`` for each derived table.

    The by-document copies, totals and vocabulary lookup tables are recomputed from their sources
    and compared by checksum. Unreadable files are treated as missing. Positions have no source
    table and are reconciled against document lengths, so their row counts are document counts.
    """

    def compare_checksums(table: str, *dfs: DataFrame) -> tuple[str, int, int, bool]:
        actual, expected = map(checksum, dfs)
        return table, actual[0], expected[0], actual == expected

    with session_settings(store.spark, _IGNORE_CORRUPT_FILES_CONF):
        checks = [
            partial(compare_checksums, table, *dfs)
            for table, dfs in _actual_and_expected_tables(store).items()
        ]
        return create_local_df(
            store.spark, run_in_parallel(store.spark, checks), _CHECK_RESULT_SCHEMA
        )


def repair_copies(store: Store) -> DataFrame:
    """Atomically rebuild the tables that fail :func:`verify_copies`, and return its results.

    If the source tables are also corrupt, raise without changing anything, since a derived table
    may be the only remaining copy of the data.
    """
    results = verify_copies(store)
    corrupt_tables = {
        result.table_name for result in results.collect() if not result.agrees
    }
    if not corrupt_tables:
        return results
    if (
        POSITIONS in corrupt_tables
        or not verify_index(store).where(col("violations") > 0).isEmpty()
    ):
        raise ValueError(
            f"{store.folder} is damaged beyond its copies; rebuild or salvage it"
        )
    with store.transaction():
        for source_table, copy_table in DOCUMENT_COPIES.items():
            if copy_table in corrupt_tables:
                shards.reset_sharded_tables(store, copy_table)
                store.append({copy_table: read_current(store, source_table)})
        if corrupt_tables & {WORD_TOTALS, PERIOD_TOTALS}:
            totals.sum_totals(store)
        if corrupt_tables & {WORD_FORMS_TABLE, WORD_VARIANTS_TABLE}:
            lexicon.index_lexicon(store)
    return results


def _actual_and_expected_tables(store: Store) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map each derived table name to its ``(actual, expected)`` DataFrames."""
    comparisons = {
        copy_table: (read_current(store, copy_table), read_current(store, source_table))
        for source_table, copy_table in DOCUMENT_COPIES.items()
        if store.has(copy_table)
    }
    if (positions := read_positions(store)) is not None:
        position_counts = positions.groupBy("doc_id").agg(
            F.sum(size("gaps")).alias("nwords")
        )
        comparisons[POSITIONS] = position_counts, read_document_lengths(store)
    if stored_totals := read_totals(store):
        recomputed = totals.recompute_totals(store)
        categories = stored_totals.categories
        comparisons[WORD_TOTALS] = stored_totals.words(categories), recomputed.words(
            categories
        )
        comparisons[PERIOD_TOTALS] = stored_totals.periods(
            categories
        ), recomputed.periods(categories)
    if store.has(WORD_FORMS_TABLE):
        expected = lexicon.build_lookup_tables(store.read(WORDS))
        comparisons |= {
            table: (store.read(table), df) for table, df in expected.items()
        }
    return comparisons
