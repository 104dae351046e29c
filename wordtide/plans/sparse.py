"""Catalogs with any number of rare keys, stored as rows of VARIANT values instead of as columns.

The keys are collected in a single field with the ``sparse`` role. It is backed by a regular bridge
table, so incremental loads, corrections, withdrawals and merges keep it up to date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordtide.fields import SPARSE, Field, resolve_name_collisions
from wordtide.operators.inference import infer_common_fields
from wordtide.plans.layout import CATALOG_TABLE, stored_fields
from wordtide.plans.metadata import load_metadata, prepare_metadata
from wordtide.sources.lines import ReadResult
from wordtide.sources.store import Store

HIDDEN_KEYS = Field("hidden", SPARSE, unique=False)


def to_sparse_fields(fields: Sequence[Field]) -> list[Field]:
    """Return the public fields plus one sparse field for all other keys, declared or not."""
    public_fields = [field for field in fields if field.is_public]
    return public_fields + resolve_name_collisions(
        [HIDDEN_KEYS], *(field.name for field in public_fields)
    )


def load_sparse_catalog(
    store: Store, catalog: ReadResult, fields: Sequence[Field] | None = None
) -> None:
    """Load a JSON catalog, preserving the JSON types of hidden values regardless of declared types.

    If ``fields`` is omitted, common keys inferred as time or categorical fields become public.
    The schema and manifest do not grow with the number of other keys.
    """
    base_fields = infer_common_fields(catalog.rows) if fields is None else fields
    with store.transaction():
        prepare_metadata(store, catalog, to_sparse_fields(base_fields))
        load_metadata(store)


def read_hidden_values(store: Store, key: str | None = None) -> DataFrame:
    """Return ``(doc_id, key, value)`` for the given hidden key, or for all hidden keys if omitted.

    A JSON null produces a row, while a missing key does not. Extract values with ``variant_get``.
    """
    for entry in stored_fields(store, CATALOG_TABLE):
        if entry.field.role == SPARSE:
            values_df = store.read(entry.table).withColumnRenamed(
                entry.field.name, "value"
            )
            return values_df if key is None else values_df.where(col("key") == key)
    raise ValueError(f"The catalog of {store.folder} has no sparse field")
