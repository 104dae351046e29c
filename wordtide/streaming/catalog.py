"""Streaming upserts of new and updated records into a stored catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from wordtide.fields import named
from wordtide.operators.documents import attach_doc_ids, assign_sequential_ids
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import REGISTRY_TABLE, to_report_tables
from wordtide.plans.metadata import highest_doc_id
from wordtide.runtime import materialize
from wordtide.sources.store import Store
from wordtide.streaming.inbox import Inbox, append_to_log

LIVE_CATALOG_TABLE = "live_catalog"


def stream_catalog_upsert(store: Store, records: DataFrame) -> DataFrame:
    """Upsert all available ``(line_no, filename, ...)`` records and return the catalog.

    The latest row for a filename replaces its entire record, and ``versions`` counts its rows. A
    filename gets its ``doc_id`` from the shared registry when first seen. Rows with a null filename
    are written to a report table.
    """
    Inbox(store, "catalog", records).drain(partial(_upsert_batch, store))
    schema = f"doc_id bigint, versions bigint, {records.schema.toNullable().toDDL()}"
    return _get_latest_versions(store.read(LIVE_CATALOG_TABLE, schema))


def _upsert_batch(store: Store, rows: DataFrame) -> None:
    registry = LookupKeys(store, rows, "filename").rows_in(REGISTRY_TABLE)
    valid_rows = rows.dropna(subset="filename").withColumn("versions", lit(1))
    latest = _get_latest_versions(valid_rows, first_line_as="_first_line")
    changes = materialize(attach_doc_ids(latest, registry))

    unregistered = changes.where(col("doc_id").isNull())
    first_seen = unregistered.select("filename", col("_first_line").alias("line_no"))
    new_ids = assign_sequential_ids(first_seen, highest_doc_id(store))
    upserts = changes.where(col("doc_id").isNotNull()).unionByName(
        unregistered.drop("doc_id").join(new_ids, "filename")
    )
    null_key_rows = rows.where(col("filename").isNull())
    store.append(
        {REGISTRY_TABLE: new_ids}
        | to_report_tables(records_without_filename=null_key_rows)
    )
    append_to_log(
        store,
        LIVE_CATALOG_TABLE,
        upserts.drop("_first_line"),
        fold=_get_latest_versions,
    )


def _get_latest_versions(
    rows: DataFrame, first_line_as: str | None = None
) -> DataFrame:
    agg_exprs = [F.sum("versions").alias("versions")] + [
        max_by(named(name), "line_no").alias(name)
        for name in rows.columns
        if name not in ("filename", "versions")
    ]
    if first_line_as:
        agg_exprs.append(F.min("line_no").alias(first_line_as))
    return rows.groupBy("filename").agg(*agg_exprs)
