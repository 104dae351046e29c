"""Jobs that store a compact sketch of all phrases and estimate counts from the sketch alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordtide.plans.layout import IndexSettings
from wordtide.sources.store import Store
from wordtide.studies.estimates import (
    estimate_phrase_counts,
    phrase_sketch,
    compute_sketch_totals,
)

SKETCH = "phrase_sketch"
SKETCH_TOTALS = "phrase_sketch_totals"


def store_phrase_sketch(store: Store, documents_df: DataFrame) -> None:
    """Build and store a sketch of tokenized documents. Queries need not be known in advance."""
    levels = IndexSettings.of(store).levels
    with store.transaction():
        store.replace({SKETCH: phrase_sketch(documents_df, max(levels))})
        store.replace(
            {SKETCH_TOTALS: compute_sketch_totals(store.read(SKETCH), levels)}
        )


def sketched_phrase_counts(store: Store, searches_df: DataFrame) -> DataFrame:
    """Return estimated ``(search_id, n, runs, uses)`` for phrases whose length the sketch covers."""
    mode = IndexSettings.of(store).mode
    return estimate_phrase_counts(
        store.read(SKETCH), store.read(SKETCH_TOTALS), searches_df, mode
    )
