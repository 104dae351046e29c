"""Incremental search indexing from streams of raw text lines and catalog lines."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame

from wordtide.fields import Field
from wordtide.plans.deliveries import merge_delivery
from wordtide.plans.layout import CATALOG_TABLE, WORDS, to_report_tables
from wordtide.sources.catalog import parse_json_lines
from wordtide.sources.lines import read_line_files
from wordtide.sources.store import Store
from wordtide.sources.texts import validate_text_lines
from wordtide.streaming.inbox import Inbox, arriving_files

# Limits the number of paths passed to the file reader in each batch.
FILES_PER_BATCH = 10_000


def stream_searchable_index(
    store: Store,
    text_lines: str,
    catalog_lines: str,
    fields: Sequence[Field],
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Index new files from the two input paths using the stored vocabulary.

    ``text_lines`` receives ``filename TAB text`` files and ``catalog_lines`` JSON Lines. Files are
    processed in arrival order, and by name within a batch. The first text and first record per
    filename are kept, and each is buffered until the other arrives. Rejected lines are reported
    with a reason. Each batch is committed atomically, so it is searchable immediately and is not
    reprocessed after a restart.
    """
    if not store.has(WORDS):
        raise FileNotFoundError(f"{store.folder} has no word list to count against")
    text_inbox, record_inbox = (
        Inbox(store, name, arriving_files(store.spark, path, files_per_batch))
        for name, path in (("text_files", text_lines), ("catalog_files", catalog_lines))
    )
    batches = list(zip_longest(text_inbox.land(), record_inbox.land()))
    if not batches and not store.has(CATALOG_TABLE):
        batches = [(None, None)]
    for text_batch, record_batch in batches:
        with text_inbox.merging(text_batch) as text_files, record_inbox.merging(
            record_batch
        ) as record_files:
            _merge_batch(
                store,
                _read_batch_lines(text_files),
                _read_batch_lines(record_files),
                fields,
            )


def _read_batch_lines(files: DataFrame) -> DataFrame:
    return read_line_files(files.sparkSession, [file.path for file in files.collect()])


def _merge_batch(
    store: Store,
    text_lines: DataFrame,
    catalog_lines: DataFrame,
    fields: Sequence[Field],
) -> None:
    texts = validate_text_lines(text_lines)
    catalog = parse_json_lines(catalog_lines)
    merge_delivery(store, texts.rows, catalog.rows, fields, keep="first")
    store.append(
        to_report_tables(
            streamed_text_lines=texts.faults, streamed_catalog_lines=catalog.faults
        )
    )
