"""Index-level jobs: initial build, incremental append and full rebuild."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordtide.fields import Field
from wordtide.operators.documents import (
    attach_doc_ids,
    latest_texts,
    tokenize_documents,
    filter_unprocessed_documents,
)
from wordtide.plans.deliveries import count_or_hold, merge_delivery
from wordtide.plans.encoding import start_run
from wordtide.plans.layout import (
    CATALOG_TABLE,
    BATCH_WORD_LIMITS,
    FINISHED_KEYS_TABLE,
    FINISHED_STAGES,
    DOC_LENGTHS_TABLE,
    PERIOD_TOTALS,
    RELOADED,
    WAITING_TEXTS_TABLE,
    WORD_TOTALS,
    IndexSettings,
    get_bridge_table_name,
    dictionary_table,
    encoded_table,
    read_or_empty,
    to_report_tables,
    spellings_table,
    stored_fields,
)
from wordtide.plans.maintenance import correct_records
from wordtide.plans.metadata import (
    refresh_category_counts,
    prepare_metadata,
    refresh_catalog,
    load_or_infer_fields,
)
from wordtide.plans.shards import reset_count_tables
from wordtide.plans.word_list import (
    add_to_word_list,
    update_word_list,
    word_list_is_full,
)
from wordtide.runtime import run_in_parallel, materialize
from wordtide.sources import files
from wordtide.sources.catalog import read_catalog, read_field_descriptions
from wordtide.sources.lines import ReadResult
from wordtide.sources.store import Store
from wordtide.sources.texts import read_text_directory, read_text_lines

log = logging.getLogger(__name__)

# Build stages by phase. Stages within a phase run in parallel and read earlier phases' output.
PHASES = (("metadata", "word_list"), ("counts", "dictionaries"), ("catalog",))
STAGES = tuple(stage for phase in PHASES for stage in phase)


class Collection:
    """Input data for an index. Each source is read lazily on first use and then cached."""

    def __init__(
        self,
        read_texts: Callable[[], ReadResult],
        read_records: Callable[[], ReadResult],
        fields: Sequence[Field] | None,
    ):
        self.fields = fields
        self._read_texts = read_texts
        self._read_records = read_records
        self._documents: dict[str, DataFrame] = {}

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        catalog: str,
        field_descriptions: str | None = None,
        text_lines: str | None = None,
        text_directory: str | None = None,
    ) -> Collection:
        """Create a collection with texts from ``text_lines`` if it exists, else ``text_directory``.

        Without ``field_descriptions``, an existing index keeps its fields and a new one infers them.
        """

        def read_texts() -> ReadResult:
            if text_lines and files.exists(spark, text_lines):
                return read_text_lines(spark, text_lines)
            if text_directory:
                return read_text_directory(spark, text_directory)
            raise FileNotFoundError(
                f"No text lines at {text_lines} and no text directory"
            )

        fields = (
            read_field_descriptions(spark, field_descriptions)
            if field_descriptions
            else None
        )
        return cls(read_texts, lambda: read_catalog(spark, catalog), fields)

    @classmethod
    def from_tables(
        cls, texts: DataFrame, records: DataFrame, fields: Sequence[Field]
    ) -> Collection:
        """Wrap ``(line_no, filename, text)`` and ``(line_no, filename, *fields)`` DataFrames."""
        return cls(lambda: ReadResult(texts), lambda: ReadResult(records), fields)

    @cached_property
    def texts(self) -> ReadResult:
        return self._read_texts()

    @cached_property
    def catalog(self) -> ReadResult:
        return self._read_records()

    def documents(self, mode: str) -> DataFrame:
        """Return the latest text per filename as ``(filename, tokens)``, cached across stages."""
        if mode not in self._documents:
            latest = latest_texts(self.texts.rows)
            self._documents[mode] = materialize(tokenize_documents(latest, mode=mode))
        return self._documents[mode]

    def unfinished_documents(self, mode: str, processed_keys: DataFrame) -> DataFrame:
        """Return unprocessed documents, reusing cached tokens or else tokenizing only those texts."""
        if mode in self._documents:
            return filter_unprocessed_documents(self._documents[mode], processed_keys)
        latest = filter_unprocessed_documents(
            latest_texts(self.texts.rows), processed_keys
        )
        return tokenize_documents(latest, mode=mode)


def build_index(
    store: Store,
    collection: Collection,
    settings: IndexSettings | None = None,
    stage: str | None = None,
) -> None:
    """Run all build stages, or only ``stage`` and the phases that precede it.

    Each phase is committed on completion and completed stages are skipped, so an interrupted build
    resumes where it stopped and rerunning a completed build is a no-op. To ingest new input, use
    :func:`append_documents` or :func:`rebuild_index`.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    (settings or IndexSettings.of(store)).apply_to(store)
    for phase in PHASES:
        requested_stages = [stage] if stage in phase else phase
        _run_stages(
            store, collection, {*requested_stages} - {*store.get(FINISHED_STAGES, [])}
        )
        if stage in phase:
            break


def append_documents(
    store: Store, batch: Collection, whole_collection: bool = False
) -> None:
    """Atomically append a batch to an index, preserving existing data.

    New words and filenames get ids above the existing ones, and only unprocessed texts are
    tokenized and counted. Existing filenames keep their stored records. Processed documents keep
    their counts, even if the text was revised or the vocabulary has grown.

    With ``whole_collection``, the batch is treated as a full snapshot and the vocabulary totals are
    recomputed from its latest texts. A stored record is then replaced if it no longer matches the
    first line for its filename, and input that is missing a stored record is rejected.
    """
    if store.get(FINISHED_STAGES, []) not in ([], list(STAGES)):
        raise ValueError(f"Finish the stopped build of {store.folder} first")
    if whole_collection:
        stored_filenames = read_or_empty(store, CATALOG_TABLE).select("filename")
        if not stored_filenames.subtract(
            batch.catalog.rows.select("filename")
        ).isEmpty():
            raise ValueError(
                "This is not the whole collection: it lacks records of the index"
            )
    settings = IndexSettings.of(store)

    def update_words(incoming: DataFrame, replaced: DataFrame) -> None:
        if word_list_is_full(store):
            return
        if whole_collection:
            other_documents = batch.unfinished_documents(settings.mode, incoming)
            update_word_list(
                store, incoming.select("filename", "tokens").union(other_documents)
            )
        else:
            add_to_word_list(store, incoming, replaced)

    texts, catalog = batch.texts, batch.catalog
    fields = (
        load_or_infer_fields(store, catalog) if batch.fields is None else batch.fields
    )
    with store.transaction():
        settings.apply_to(store)
        if whole_collection and store.has(CATALOG_TABLE):
            correct_records(store, catalog.rows)
        merge_delivery(
            store, texts.rows, catalog.rows, fields, update_words=update_words
        )
        store.replace(
            to_report_tables(bad_texts=texts.faults, bad_catalog_lines=catalog.faults)
        )
        store.set(FINISHED_STAGES, list(STAGES))


def rebuild_index(
    store: Store, collection: Collection, settings: IndexSettings | None = None
) -> None:
    """Recount every document from its latest text, preserving word ids and document ids.

    The vocabulary is reused unchanged. Readers see the old index until the rebuild commits.
    """
    fields = [entry.field.name for entry in stored_fields(store, CATALOG_TABLE)]
    bridge_tables = [get_bridge_table_name(field) for field in fields]
    with store.transaction():
        reset_count_tables(store)
        store.forget(FINISHED_KEYS_TABLE, DOC_LENGTHS_TABLE, BATCH_WORD_LIMITS)
        store.forget(*bridge_tables, *map(encoded_table, bridge_tables))
        store.forget(*map(dictionary_table, fields), *map(spellings_table, fields))
        (settings or IndexSettings.of(store)).apply_to(store)
        store.set(FINISHED_STAGES, ["word_list"])
        _run_stages(store, collection, set(STAGES) - {"word_list"})


def _run_stages(store: Store, collection: Collection, stages: set[str]) -> None:
    mode = IndexSettings.of(store).mode
    stage_actions = {
        "metadata": lambda: prepare_metadata(
            store, collection.catalog, collection.fields
        ),
        "word_list": lambda: _update_word_list_unless_full(store, collection, mode),
        "counts": lambda: _count_new_documents(store, collection, mode),
        "dictionaries": lambda: refresh_category_counts(store, CATALOG_TABLE),
        "catalog": lambda: refresh_catalog(store),
    }
    with store.transaction():
        for phase in PHASES:
            if pending := [stage for stage in phase if stage in stages]:
                log.info("Running %s", " and ".join(pending))
                run_in_parallel(
                    store.spark, [stage_actions[stage] for stage in pending]
                )
        completed = stages.union(store.get(FINISHED_STAGES, []))
        store.set(FINISHED_STAGES, [stage for stage in STAGES if stage in completed])


def _update_word_list_unless_full(
    store: Store, collection: Collection, mode: str
) -> None:
    if not word_list_is_full(store):
        update_word_list(store, collection.documents(mode))


def _count_new_documents(store: Store, collection: Collection, mode: str) -> None:
    unprocessed = collection.unfinished_documents(
        mode, read_or_empty(store, FINISHED_KEYS_TABLE)
    )
    start_run(store)
    store.forget(WAITING_TEXTS_TABLE, WORD_TOTALS, PERIOD_TOTALS)
    store.set(RELOADED, False)
    states = unprocessed.select("filename", lit(False).alias("held"))
    states = materialize(attach_doc_ids(states, store.read(CATALOG_TABLE)))
    write_counts = partial(count_or_hold, store, unprocessed, states)
    write_report = partial(
        store.replace, to_report_tables(bad_texts=collection.texts.faults)
    )
    run_in_parallel(store.spark, [write_counts, write_report])
