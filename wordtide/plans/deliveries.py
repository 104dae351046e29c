"""Incrementally merge a batch of texts and records into an index. Cost scales with batch size.

One part is appended to each of the count, catalog, bridge and waiting-text tables. Existing tables
are only looked up by the batch's keys, and already processed texts are never read. The vocabulary
and the dictionaries are updated with the batch's counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wordtide.fields import Field, expand_derived_fields
from wordtide.operators.documents import (
    attach_doc_ids,
    make_batch_key_filter,
    assign_sequential_ids,
    token_digest,
    tokenize_documents,
    filter_unprocessed_documents,
)
from wordtide.operators.ranking import dedupe_by_key
from wordtide.plans import metadata
from wordtide.plans.encoding import append_counts, with_run_number, start_run
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    CATALOG_TABLE,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    NEWER_LENGTHS,
    REGISTRY_TABLE,
    RELOADED,
    WAITING_TEXTS_TABLE,
    IndexSettings,
    encoded_table,
    read_or_empty,
    to_report_tables,
    exclude_withdrawn,
)
from wordtide.plans.totals import updating_totals
from wordtide.runtime import run_in_parallel, materialize
from wordtide.sources.store import Store

# Callback that receives the incoming tokenized documents and the waiting documents they replace.
WordListUpdate = Callable[[DataFrame, DataFrame], None]


def merge_delivery(
    store: Store,
    texts: DataFrame,
    records: DataFrame,
    fields: Sequence[Field],
    keep: str = "last",
    update_words: WordListUpdate | None = None,
) -> None:
    """Insert new records and count every unprocessed text that now has a matching record.

    Texts without a record are held in the index until one arrives. Unprocessed texts are
    deduplicated by filename, with ``keep`` selecting the ``first`` or ``last``. The merge is atomic
    and idempotent: merging the same batch again leaves every table unchanged.
    """
    with store.transaction():
        _register_or_validate_fields(store, fields)
        start_run(store)
        new_records, incoming = run_in_parallel(
            store.spark,
            [
                partial(_prepare_new_records, store, records, fields),
                partial(_get_pending_documents, store, texts, keep, update_words),
            ],
        )
        documents, states = _with_released_held_texts(store, incoming, new_records)
        affected_keys = states.select("doc_id", "filename").union(
            new_records.select("doc_id", "filename")
        )
        with updating_totals(store, affected_keys):
            _add_documents(
                store, documents, states, new_records, expand_derived_fields(fields)
            )
        store.set(RELOADED, False)


def count_or_hold(store: Store, documents: DataFrame, states: DataFrame) -> None:
    """Count documents that have a ``doc_id``; report the rest and hold them until a record arrives.

    ``states`` is a materialized ``(filename, doc_id, held)`` table covering all of the
    ``(filename, tokens)`` documents. Documents that are already ``held`` are not written again.
    """
    unmatched = exclude_withdrawn(store, states.where(col("doc_id").isNull()))
    newly_held = make_batch_key_filter(unmatched.where(~col("held")))(
        documents.select("filename", "tokens")
    )
    actions = [
        partial(
            append_counts,
            store,
            documents,
            ids=states.select("doc_id", "filename").dropna(),
        ),
        partial(
            store.append, {WAITING_TEXTS_TABLE: with_run_number(store, newly_held)}
        ),
        partial(
            store.replace,
            to_report_tables(uncatalogued_texts=unmatched.select("filename")),
        ),
    ]
    run_in_parallel(store.spark, actions)


def waiting_texts(store: Store, filenames: LookupKeys | None = None) -> DataFrame:
    """Return ``(filename, tokens, run_no)`` for texts awaiting a record, optionally by filename.

    The table is append-only between compactions: a row is stale once its filename has been
    processed or has a newer row.
    """
    read = filenames.rows_in if filenames else partial(read_or_empty, store)
    latest = dedupe_by_key(
        read(WAITING_TEXTS_TABLE), "filename", keep="last", order="run_no"
    )
    return filter_unprocessed_documents(latest, read(FINISHED_KEYS_TABLE))


def _register_or_validate_fields(store: Store, fields: Sequence[Field]) -> None:
    if not store.has(CATALOG_TABLE):
        metadata.store_field_descriptions(store, fields)
    elif metadata.load_field_descriptions(store) != list(fields):
        raise ValueError(
            "The delivery has other fields than the index; load the metadata again"
        )
    elif not store.has(encoded_table(CATALOG_TABLE)):
        metadata.load_metadata(store)


def _prepare_new_records(
    store: Store, lines: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return typed records missing from the catalog, assigning ids to unregistered filenames."""
    records = metadata.build_typed_records(lines, fields)
    batch_keys = LookupKeys(store, records, "filename")
    existing_ids = batch_keys.rows_in(REGISTRY_TABLE)
    unregistered = records.select("filename", "line_no").join(
        existing_ids, "filename", "left_anti"
    )
    new_ids = assign_sequential_ids(unregistered, metadata.highest_doc_id(store))

    new_records = records.join(
        batch_keys.rows_in(CATALOG_TABLE), "filename", "left_anti"
    )
    with_ids = exclude_withdrawn(store, new_records).join(
        existing_ids.unionByName(new_ids), "filename"
    )
    actions = [
        partial(materialize, with_ids),
        partial(store.append, {REGISTRY_TABLE: new_ids}),
        partial(
            store.replace,
            to_report_tables(
                repeated_filenames=metadata.report_duplicate_filenames(records)
            ),
        ),
    ]
    return run_in_parallel(store.spark, actions)[0]


def _get_pending_documents(
    store: Store, texts: DataFrame, keep: str, update_words: WordListUpdate | None
) -> DataFrame:
    """Return the batch's unprocessed ``(filename, tokens)``, flagging those already ``held``."""
    texts = texts.select("line_no", "filename", "text")
    batch_keys = LookupKeys(store, texts, "filename")
    skip_keys = batch_keys.rows_in(FINISHED_KEYS_TABLE)
    waiting = waiting_texts(store, batch_keys)
    if keep == "first":
        skip_keys = skip_keys.select("filename").union(waiting.select("filename"))
    unprocessed = filter_unprocessed_documents(texts.dropna(subset="text"), skip_keys)
    deduplicated = exclude_withdrawn(
        store, dedupe_by_key(unprocessed, "filename", keep)
    )
    tokenized = tokenize_documents(deduplicated, mode=IndexSettings.of(store).mode)
    with_digest = tokenized.join(
        waiting.select("filename", token_digest()), "filename", "left"
    )
    is_held = col("digest").eqNullSafe(token_digest())
    incoming = materialize(
        with_digest.select("filename", "tokens", is_held.alias("held"))
    )
    if update_words:
        update_words(incoming, waiting.join(incoming, "filename", "left_semi"))
    return incoming


def _with_released_held_texts(
    store: Store, incoming: DataFrame, added: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Union the incoming documents with the waiting texts that may now have a record.

    Return the documents and a separate table of their states, with a null ``doc_id`` if unmatched.
    """
    new_record_keys = (
        None if store.get(RELOADED) else LookupKeys(store, added, "filename")
    )
    waiting = waiting_texts(store, new_record_keys).join(
        incoming, "filename", "left_anti"
    )
    documents = incoming.union(
        materialize(waiting.select("filename", "tokens", lit(True)))
    )
    catalog_rows = LookupKeys(
        store, incoming if new_record_keys else documents, "filename"
    ).rows_in(CATALOG_TABLE)
    ids = catalog_rows.select("doc_id", "filename").union(
        added.select("doc_id", "filename")
    )
    return documents, materialize(attach_doc_ids(documents.drop("tokens"), ids))


def _add_documents(
    store: Store,
    documents: DataFrame,
    states: DataFrame,
    records: DataFrame,
    fields: Sequence[Field],
) -> None:
    flat_tables = metadata.flatten(records, fields, CATALOG_TABLE, "doc_id")
    *_, record_keys = run_in_parallel(
        store.spark,
        [
            partial(count_or_hold, store, documents, states),
            partial(metadata.adjust_dictionaries, store, flat_tables),
            partial(LookupKeys, store, records, "doc_id"),
        ],
    )
    with_lengths = records.join(
        record_keys.rows_in(DOC_LENGTHS_TABLE).select("doc_id", "nwords"),
        "doc_id",
        "left",
    )
    flat_tables = metadata.flatten(
        with_lengths, fields, CATALOG_TABLE, "doc_id", "filename", "nwords"
    )
    if not store.has(CATALOG_TABLE):
        store.set(NEWER_LENGTHS, None)
    store.append(flat_tables | metadata.encode_tables(store, flat_tables))
    store.write_document(
        metadata.OPTIONS, metadata.search_options(store, added=records)
    )
