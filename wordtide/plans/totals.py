"""Maintain an index's pre-aggregated word totals per period, keeping them exact across updates.

Invariant: whenever the totals are in the manifest, they equal the aggregates of that version's
counts and records. An incremental job appends deltas for its documents in the same transaction.
A job that overwrites the catalog or the counts drops the totals and recomputes them at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from wordtide.fields import TIME
from wordtide.operators.totals import (
    Totals,
    compute_deltas,
    merge_word_totals,
    aggregate_by_period,
)
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    CATALOG_TABLE,
    PERIOD_TOTALS,
    WORD_TOTALS,
    IndexSettings,
    read_counts,
    read_totals,
    stored_fields,
)
from wordtide.sources.store import Store

# Compact the deltas into a single part once the number of parts exceeds this limit.
MAX_PARTS = 32


def keep_totals(
    store: Store, measures: Sequence[str], categories: Sequence[str] = ()
) -> None:
    """Enable totals for the given integer time fields, or disable them if none are given.

    Totals grouped by ``categories`` also serve searches that filter or group by those fields.
    They grow with the number of distinct value combinations, so use low-cardinality categories.
    """
    overrides = {"totals": tuple(measures), "totals_by": tuple(categories)}
    with store.transaction():
        replace(IndexSettings.of(store), **overrides).apply_to(store)
        sum_totals(store)


def sum_totals(store: Store) -> None:
    """Recompute and overwrite the totals from all counts, if totals are enabled for the index."""
    if store.has(CATALOG_TABLE) and _get_time_measures(store):
        store.replace(_tables(recompute_totals(store)))


def recompute_totals(store: Store) -> Totals:
    """Compute an index's totals from all of its counts and records, without storing them."""
    records = store.read(CATALOG_TABLE)
    counts = read_counts(store)[1]
    return _aggregate_totals(
        store,
        compute_deltas(
            records, counts, _get_time_measures(store), _get_categories(store)
        ),
    )


@contextmanager
def updating_totals(store: Store, documents: DataFrame) -> Iterator[None]:
    """Open a transaction that incrementally updates the totals for the given documents.

    The caller may only change the counts and records of these ``(doc_id, filename)`` keys. On exit,
    their previous contribution is subtracted from the totals and their new contribution is added.
    """
    with store.transaction():
        if not store.has(WORD_TOTALS):
            yield
            sum_totals(store)
            return
        doc_keys = LookupKeys(store, documents, "doc_id", "filename")
        fields = _get_time_measures(store), _get_categories(store)
        before = compute_deltas(
            doc_keys.rows_in(CATALOG_TABLE), doc_keys.word_counts(), *fields, sign=-1
        )
        yield
        after = compute_deltas(
            doc_keys.rows_in(CATALOG_TABLE), doc_keys.word_counts(), *fields
        )
        store.append(_tables(_aggregate_totals(store, before.union(after))))
        if len(store.paths(WORD_TOTALS)) > MAX_PARTS:
            totals = read_totals(store)
            words = totals.words(totals.categories)
            periods = totals.periods(totals.categories)
            store.replace(
                _tables(replace(totals, word_parts=words, period_parts=periods))
            )


def _get_time_measures(store: Store) -> tuple[str, ...]:
    fields = (entry.field for entry in stored_fields(store, CATALOG_TABLE))
    allowed = {
        f.name
        for f in fields
        if (f.role, f.spark_type, f.unique) == (TIME, "bigint", True)
    }
    measures = IndexSettings.of(store).totals
    if not allowed.issuperset(measures):
        raise ValueError(
            f"Totals can be kept only under these fields: {', '.join(sorted(allowed))}"
        )
    return measures


def _get_categories(store: Store) -> tuple[str, ...]:
    fields = (entry.field for entry in stored_fields(store, CATALOG_TABLE))
    allowed = {
        f.name for f in fields if f.is_categorical and f.unique and not f.collation
    }
    categories = IndexSettings.of(store).totals_by
    if not allowed.issuperset(categories):
        raise ValueError(
            f"Totals can be split only by these fields: {', '.join(sorted(allowed))}"
        )
    return categories


def _aggregate_totals(store: Store, rows: DataFrame) -> Totals:
    categories = _get_categories(store)
    deltas = merge_word_totals(rows, categories)
    word_deltas = deltas.where(isnotnull("word_id"))
    return Totals(
        _get_time_measures(store),
        word_deltas,
        aggregate_by_period(deltas, categories),
        categories,
    )


def _tables(totals: Totals) -> dict[str, DataFrame]:
    return {WORD_TOTALS: totals.word_parts, PERIOD_TOTALS: totals.period_parts}
