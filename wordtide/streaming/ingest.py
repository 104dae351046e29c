"""Streaming ingestion of texts into an index's count tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wordtide.operators.documents import (
    attach_doc_ids,
    make_batch_key_filter,
    tokenize_documents,
    filter_unprocessed_documents,
)
from wordtide.operators.pushdown import covering
from wordtide.operators.ranking import dedupe_by_key
from wordtide.plans.encoding import append_counts
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    FINISHED_KEYS_TABLE,
    REGISTRY_TABLE,
    IndexSettings,
    to_report_tables,
    exclude_withdrawn,
)
from wordtide.plans.metadata import register_documents
from wordtide.plans.totals import updating_totals
from wordtide.runtime import materialize, session_settings
from wordtide.sources.store import Store
from wordtide.streaming.inbox import Inbox, read_deliveries

TEXTS_SCHEMA = "line_no bigint, filename string, text string"

# RocksDB keeps state on executor disks; changelog checkpointing uploads only the changed keys.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_text_stream(store: Store, texts: DataFrame) -> None:
    """Encode newly arrived texts into counts using the stored vocabulary and ID registry.

    Only the first complete row per filename is processed; later rows are skipped even if they
    differ. Rows missing a filename or text, and texts without an ID, go to a report table.
    """
    if not store.has(REGISTRY_TABLE):
        raise FileNotFoundError(f"{store.folder} has no id registry to count against")
    stream = texts.select("line_no", "filename", "text")
    Inbox(store, "texts", stream).drain(partial(_encode_batch, store))


def ingest_catalogued_texts(store: Store, texts: str, records: str) -> None:
    """Encode each filename's first text once it has a catalog record, in either arrival order.

    Both paths receive Parquet files, and those in ``texts`` follow ``TEXTS_SCHEMA``. The
    stream-stream join uses Spark's state store, where keys never expire and survive restarts. Only
    a text's filename and line number are kept in state. The text is reread when its record
    arrives, so the source files must be retained. Unregistered filenames are assigned the next IDs.
    """
    spark = store.spark
    text_keys = read_deliveries(spark, texts, TEXTS_SCHEMA).dropna().drop("text")
    catalog_keys = (
        read_deliveries(spark, records, "filename string").dropna().dropDuplicates()
    )

    def process_batch(matched_keys: DataFrame) -> None:
        register_documents(store, matched_keys)
        lines = (
            spark.read.schema(TEXTS_SCHEMA)
            .parquet(texts)
            .where(covering(matched_keys, "line_no"))
        )
        _encode_batch(
            store, materialize(make_batch_key_filter(matched_keys, "line_no")(lines))
        )

    with session_settings(spark, _STATE_STORE_CONFIG):
        Inbox(store, "released_texts", text_keys.join(catalog_keys, "filename")).drain(
            process_batch
        )


def _encode_batch(store: Store, rows: DataFrame) -> None:
    is_complete = col("filename").isNotNull() & col("text").isNotNull()
    deduped = exclude_withdrawn(
        store, dedupe_by_key(rows.where(is_complete), "filename", keep="first")
    )
    batch_keys = LookupKeys(store, rows, "filename")
    unprocessed = filter_unprocessed_documents(
        deduped, batch_keys.rows_in(FINISHED_KEYS_TABLE)
    )
    pending = materialize(
        attach_doc_ids(unprocessed, batch_keys.rows_in(REGISTRY_TABLE))
    )

    is_registered = col("doc_id").isNotNull()
    mode = IndexSettings.of(store).mode
    with updating_totals(store, pending):
        append_counts(
            store, tokenize_documents(pending.where(is_registered), "doc_id", mode=mode)
        )

    incomplete = rows.where(~is_complete).withColumn("status", lit("incomplete"))
    unregistered = pending.where(~is_registered).withColumn(
        "status", lit("unregistered")
    )
    store.append(
        to_report_tables(
            streamed_texts=incomplete.unionByName(unregistered.drop("doc_id"))
        )
    )
