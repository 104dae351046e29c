"""Index maintenance: verification, revision, withdrawal, backfill and compaction."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
    zeroifnull,
)

from wordtide.fields import expand_derived_fields, named
from wordtide.operators import audit
from wordtide.operators.clustering import TokenWindows
from wordtide.operators.documents import (
    doc_lengths,
    latest_texts,
    token_digest,
    tokenize_documents,
)
from wordtide.operators.lookup import lookup
from wordtide.operators.vocabulary import encode_tokens
from wordtide.plans import metadata, shards
from wordtide.plans.deliveries import waiting_texts
from wordtide.plans.encoding import append_counts, build_batch_ledgers, start_run
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    CATALOG_TABLE,
    BATCH_WORD_LIMITS,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    NEWER_LENGTHS,
    REGISTRY_TABLE,
    SHARD_TOTALS,
    WAITING_TEXTS_TABLE,
    WITHDRAWN,
    WORDS,
    IndexSettings,
    conform_to_schema,
    encoded_table,
    read_counts,
    read_or_empty,
    read_positions,
    to_report_tables,
    read_all_counts,
    stored_fields,
    exclude_withdrawn,
)
from wordtide.plans.totals import updating_totals
from wordtide.runtime import run_in_parallel, materialize
from wordtide.sources.store import Store


def verify_index(store: Store) -> DataFrame:
    """Run integrity checks on an index and return ``(rule, checked, violations)`` for each rule.

    Loaded shards and imported ids come from external sources, and files can later be lost or
    truncated. Each shard is therefore reconciled with the totals recorded at write time, and each
    document's counts with its length.
    """
    registry_df = read_or_empty(store, REGISTRY_TABLE)
    doc_sets = {
        "finished": registry_df.join(
            read_or_empty(store, FINISHED_KEYS_TABLE), "filename", "left_semi"
        )
    }
    if store.has(CATALOG_TABLE):
        doc_sets["catalogued"] = store.read(CATALOG_TABLE)
    return audit.count_index_violations(
        read_all_counts(store),
        IndexSettings.of(store).levels,
        audit.compare_shards(
            shards.compute_shard_totals(store), read_or_empty(store, SHARD_TOTALS)
        ),
        read_or_empty(store, WORDS),
        registry_df,
        read_or_empty(store, DOC_LENGTHS_TABLE),
        **doc_sets,
    )


def find_revised_documents(store: Store, texts_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, filename, tokens)`` for counted documents whose latest text has changed.

    The ``(line_no, filename, text)`` rows are compared with the stored token digest, so the old
    text is not needed and whitespace-only changes are ignored. Documents that were loaded,
    salvaged or merged in have no digest and are always treated as revised.
    """
    filename_keys = LookupKeys(store, texts_df, "filename")
    registered_df = materialize(filename_keys.rows_in(REGISTRY_TABLE))
    counted_df = registered_df.join(
        LookupKeys(store, registered_df, "doc_id").rows_in(DOC_LENGTHS_TABLE),
        "doc_id",
        "semi",
    )
    latest_df = latest_texts(texts_df.select("line_no", "filename", "text")).join(
        counted_df, "filename"
    )
    digests_df = conform_to_schema(
        FINISHED_KEYS_TABLE, filename_keys.rows_in(FINISHED_KEYS_TABLE)
    ).select("filename", "digest")
    documents = tokenize_documents(
        latest_df, "doc_id", mode=IndexSettings.of(store).mode
    )
    joined_df = documents.join(digests_df.dropna(), "filename", "left")
    return joined_df.where(~col("digest").eqNullSafe(token_digest())).drop("digest")


def revise_documents(store: Store, texts_df: DataFrame) -> None:
    """Recount the documents returned by :func:`find_revised_documents`, preserving their ids.

    Old counts are retracted rather than rewritten, and the existing vocabulary is used as is.
    Texts that are unchanged or have never been counted are skipped.
    """
    revised_df = materialize(find_revised_documents(store, texts_df))
    if revised_df.isEmpty():
        return
    doc_keys = LookupKeys(store, revised_df, "doc_id", "filename")
    with updating_totals(store, revised_df):
        start_run(store)
        shards.retract_counts(store, revised_df)
        _delete_document_rows(store, doc_keys, FINISHED_KEYS_TABLE)
        append_counts(store, revised_df)
        lengths_df = doc_keys.rows_in(DOC_LENGTHS_TABLE).select("doc_id", "nwords")
        catalog_tables = filter(
            store.has, (CATALOG_TABLE, encoded_table(CATALOG_TABLE))
        )
        doc_keys.replace_in(
            {
                t: doc_keys.rows_in(t).drop("nwords").join(lengths_df, "doc_id")
                for t in catalog_tables
            }
        )


def correct_records(store: Store, lines_df: DataFrame) -> None:
    """Update stored records that differ from the first catalog line given for their filename.

    Ids and counts are preserved. Bridge tables, dictionaries and totals are also updated, so a
    document with a corrected date moves to its new period. Lines whose filename has no stored
    record are skipped.
    """
    fields = metadata.load_field_descriptions(store)

    def flatten_records(records_df: DataFrame) -> dict[str, DataFrame]:
        expanded_fields = expand_derived_fields(fields)
        return metadata.flatten(
            records_df, expanded_fields, CATALOG_TABLE, "doc_id", "filename", "nwords"
        )

    incoming_df = metadata.build_typed_records(lines_df, fields)
    ids_df = (
        LookupKeys(store, incoming_df, "filename")
        .rows_in(CATALOG_TABLE)
        .select("doc_id", "filename", "nwords")
    )
    incoming_df = materialize(incoming_df.join(ids_df, "filename"))
    doc_keys = LookupKeys(store, incoming_df, "doc_id", "filename")
    changed_id_dfs = (
        _find_changed_doc_ids(df, doc_keys.rows_in(table))
        for table, df in flatten_records(incoming_df).items()
    )
    corrected_df = materialize(
        incoming_df.join(reduce(DataFrame.union, changed_id_dfs), "doc_id", "left_semi")
    )
    if corrected_df.isEmpty():
        return
    doc_keys, tables = LookupKeys(
        store, corrected_df, "doc_id", "filename"
    ), flatten_records(corrected_df)
    with updating_totals(store, corrected_df):
        if store.has(encoded_table(CATALOG_TABLE)):
            metadata.adjust_dictionaries(
                store, tables, {t: doc_keys.rows_in(t) for t in tables}
            )
            tables |= metadata.encode_tables(store, tables)
        doc_keys.replace_in(tables)
        store.write_document(metadata.OPTIONS, metadata.search_options(store))


def withdraw_documents(store: Store, filenames_df: DataFrame) -> None:
    """Atomically and permanently remove registered documents by filename, without their texts.

    Retracts their counts, deletes their lengths, records and bridge rows, and decrements the word
    and category totals. Only their own counts are read, and only the files containing their rows
    are rewritten. Their ids stay reserved, and later deliveries cannot re-add them. Retracted rows
    are purged from the current files by the next :func:`compact_index`.
    """
    registered_df = LookupKeys(store, filenames_df, "filename").rows_in(REGISTRY_TABLE)
    withdrawn_df = materialize(exclude_withdrawn(store, registered_df))
    if withdrawn_df.isEmpty():
        return
    doc_keys = LookupKeys(store, withdrawn_df, "doc_id", "filename")
    field_tables = {
        entry.table for entry in stored_fields(store) if entry.anchor == "doc_id"
    }
    tables = {CATALOG_TABLE, *field_tables}
    actions = [
        partial(
            metadata.adjust_dictionaries,
            store,
            {},
            {t: doc_keys.rows_in(t) for t in field_tables},
        ),
        partial(
            _delete_document_rows,
            store,
            doc_keys,
            WAITING_TEXTS_TABLE,
            *tables,
            *map(encoded_table, tables),
        ),
        partial(shards.retract_counts, store, withdrawn_df),
        partial(store.append, {WITHDRAWN: withdrawn_df.select("filename")}),
    ]
    if store.has(WORDS):
        actions.append(partial(_decrement_word_totals, store, doc_keys.word_counts()))
    with updating_totals(store, withdrawn_df):
        run_in_parallel(store.spark, actions)
        if store.has(CATALOG_TABLE):
            store.write_document(metadata.OPTIONS, metadata.search_options(store))


def backfill_new_words(store: Store, documents: DataFrame) -> None:
    """Backfill n-grams containing words added to the vocabulary after a document was counted.

    Word ids increase monotonically, and each batch records its maximum word id as a high-water
    mark. Existing counts are unchanged, and the operation is idempotent. The ``not_backfilled``
    report lists skipped documents by reason: ``no_text`` (missing from the ``(filename, tokens)``
    input), ``revised`` (the text has changed) or ``counted_elsewhere`` (counted with a different
    vocabulary). Use :func:`revise_documents` for the last two.
    """
    words_df = store.read(WORDS)
    last_word_id = col("last_word_id")
    ledger_df = conform_to_schema(
        FINISHED_KEYS_TABLE, read_or_empty(store, FINISHED_KEYS_TABLE)
    )
    skip_reason = (
        when(isnull("digest"), "counted_elsewhere")
        .when(isnull("tokens"), "no_text")
        .when(col("digest") != token_digest(), "revised")
    )
    stale_df = (
        lookup(ledger_df, read_or_empty(store, BATCH_WORD_LIMITS), "batch_id", "left")
        .where(
            last_word_id.isNull()
            | (last_word_id < words_df.agg(F.max("word_id")).scalar())
        )
        .join(store.read(REGISTRY_TABLE), "filename")
        .join(read_or_empty(store, DOC_LENGTHS_TABLE), "doc_id")
        .join(documents.select("filename", "tokens"), "filename", "left")
        .withColumn("reason", skip_reason)
    )
    encoded_df = materialize(encode_tokens(stale_df, words_df, key="doc_id"))
    eligible_df = encoded_df.where(isnull("reason"))

    with store.transaction():
        store.replace(
            to_report_tables(
                not_backfilled=encoded_df.select("filename", "reason").dropna()
            )
        )
        if eligible_df.isEmpty():
            return
        _delete_document_rows(
            store,
            LookupKeys(store, eligible_df, "doc_id", "filename"),
            FINISHED_KEYS_TABLE,
        )
        settings = IndexSettings.of(store)
        windows = TokenWindows(
            eligible_df, max(settings.levels), settings.positions, after="last_word_id"
        )
        new_counts = windows.counts(settings.levels)
        ledgers = {
            DOC_LENGTHS_TABLE: doc_lengths(eligible_df, "run_no")
        } | build_batch_ledgers(store, eligible_df)
        positions_df = windows.postings() if settings.positions else None
        shards.write_shards(
            store, new_counts, ledgers=ledgers, in_order=True, positions=positions_df
        )
        _refresh_catalog_if_exists(store)


def compact_index(store: Store) -> None:
    """Merge appended parts, and purge retracted counts and obsolete pending texts.

    After compaction, a search reads a single range of files per word instead of one per part.
    """
    counts = read_counts(store)
    positions_df = read_positions(store)
    with store.transaction():
        shards.reset_count_tables(store)
        tables = {t: store.read(t) for t in store.tables if len(store.paths(t)) > 1}
        store.replace(tables | {WAITING_TEXTS_TABLE: waiting_texts(store)})
        shards.write_shards(store, counts, positions=positions_df)
        _refresh_catalog_if_exists(store)


def _find_changed_doc_ids(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each row found in only one input. Neither may contain duplicates."""
    row_hash = md5(to_json(struct(*map(named, new_df.columns)))).alias("content")
    hashes_df = new_df.select("doc_id", row_hash).union(
        old_df.select("doc_id", row_hash)
    )
    return (
        hashes_df.groupBy("doc_id", "content")
        .count()
        .where(col("count") == 1)
        .select("doc_id")
    )


def _decrement_word_totals(store: Store, removed: DataFrame) -> None:
    """Subtract removed counts, clamping at 0 because the vocabulary may be from another corpus."""
    decrements_df = removed.groupBy(col("w1").alias("word_id")).agg(
        F.sum("uses").alias("removed")
    )
    remaining_uses = greatest(col("uses") - zeroifnull("removed"), lit(0))
    updated_df = (
        store.read(WORDS)
        .join(decrements_df, "word_id", "left")
        .withColumn("uses", remaining_uses)
    )
    store.replace({WORDS: updated_df.drop("removed")})


def _delete_document_rows(store: Store, documents: LookupKeys, *tables: str) -> None:
    """Delete the documents' rows from the document lengths table and the given tables."""
    documents.remove_from(DOC_LENGTHS_TABLE, *tables)
    # Once the lengths table is rewritten, newer rows can no longer be identified by their part.
    if store.get(NEWER_LENGTHS) and len(store.paths(DOC_LENGTHS_TABLE)) == 1:
        store.set(NEWER_LENGTHS, 0)


def _refresh_catalog_if_exists(store: Store) -> None:
    if store.has(CATALOG_TABLE):
        metadata.refresh_catalog(store)
