"""Jobs that encode documents into count tables keyed by id, and load or maintain those tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wordtide.operators.clustering import TokenWindows
from wordtide.operators.documents import (
    attach_doc_ids,
    doc_lengths,
    latest_texts,
    token_digest,
    tokenize_documents,
    filter_unprocessed_documents,
)
from wordtide.operators.ngrams import ngram_counts
from wordtide.operators.positions import postings
from wordtide.operators.vocabulary import encode_tokens
from wordtide.plans.layout import (
    CATALOG_TABLE,
    BATCH_WORD_LIMITS,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    NEWER_LENGTHS,
    POSITIONS,
    REGISTRY_TABLE,
    SCHEMAS,
    WORDS,
    IndexSettings,
    conform_to_schema,
    counts_schema,
    counts_table,
    read_or_empty,
    to_report_tables,
    exclude_withdrawn,
)
from wordtide.plans.metadata import refresh_catalog
from wordtide.plans.shards import reset_count_tables, write_shards
from wordtide.plans.totals import updating_totals
from wordtide.plans.word_list import import_word_list
from wordtide.runtime import materialize, new_scratch_folder
from wordtide.sources.store import PARQUET, TSV, Store
from wordtide.sources.tsv import read_headerless_tsv


def start_run(store: Store) -> None:
    """Increment the run number. Each document length row records the run that counted it."""
    store.set("run_no", store.get("run_no", 0) + 1)


def with_run_number(store: Store, df: DataFrame) -> DataFrame:
    return df.withColumn("run_no", lit(store.get("run_no", 1)))


def append_counts(
    store: Store,
    documents: DataFrame,
    file_format: str = PARQUET,
    ids: DataFrame | None = None,
) -> None:
    """Count ``(doc_id, filename, tokens)`` documents at every n-gram level and mark them processed.

    Counts are written before the processed keys and both are committed together, so a failure in
    between leaves the index unchanged. Callers are responsible for updating any stored totals.

    ``(doc_id, filename)`` may be passed separately as ``ids``, in which case only those documents
    are counted. The join runs after encoding, so it shuffles word ids, which are a third of the
    size of the words.
    """
    keys = ["doc_id", "filename"] if ids is None else ["filename"]
    documents = documents.select(*keys, token_digest(), "tokens")
    encoded = encode_tokens(documents, store.read(WORDS), key=keys[0])
    encoded = materialize(encoded if ids is None else encoded.join(ids, "filename"))
    if encoded.isEmpty():
        return
    tokens = encoded.select("doc_id", "tokens")
    settings = IndexSettings.of(store)
    by_document = {}
    if file_format == PARQUET:
        windows = TokenWindows(tokens, max(settings.levels), settings.positions)
        counts = windows.counts(settings.levels)
        positions = windows.postings() if settings.positions else None
        by_document[counts_table(1)] = windows.counts_by_document()
        if settings.positions:
            by_document[POSITIONS] = windows.postings_by_document()
    else:
        counts = {n: ngram_counts(tokens, [n]).drop("n") for n in settings.levels}
        positions = postings(tokens) if settings.positions else None
    ledgers = {
        DOC_LENGTHS_TABLE: with_run_number(store, doc_lengths(encoded))
    } | build_batch_ledgers(store, encoded)
    with store.transaction():
        if store.get(NEWER_LENGTHS) is None:
            store.set(NEWER_LENGTHS, len(store.paths(DOC_LENGTHS_TABLE)))
        write_shards(store, counts, file_format, ledgers, True, positions, by_document)


def build_batch_ledgers(store: Store, documents: DataFrame) -> dict[str, DataFrame]:
    """Build the rows that mark documents as processed by a new batch and record its max word id."""
    batch_id = lit(uuid.uuid4().hex).alias("batch_id")
    return {
        FINISHED_KEYS_TABLE: documents.select("filename", batch_id, "digest"),
        BATCH_WORD_LIMITS: store.read(WORDS).agg(
            batch_id, F.max("word_id").alias("last_word_id")
        ),
    }


def encode_texts(
    store: Store, texts: DataFrame, batches: int = 1, file_format: str = TSV
) -> None:
    """Encode unprocessed texts using the stored vocabulary and id registry.

    Each of the ``batches`` is committed separately, so a restarted job resumes where it stopped.
    Unregistered texts are reported and left unprocessed until they have an id.
    """
    documents = latest_texts(texts.select("line_no", "filename", "text")).drop(
        "line_no"
    )
    documents = exclude_withdrawn(store, documents)
    unprocessed = filter_unprocessed_documents(
        documents, read_or_empty(store, FINISHED_KEYS_TABLE)
    )
    pending = materialize(attach_doc_ids(unprocessed, store.read(REGISTRY_TABLE)))
    is_registered = col("doc_id").isNotNull()
    with store.transaction():
        start_run(store)
        store.replace(
            to_report_tables(
                unregistered_texts=pending.where(~is_registered).select("filename")
            )
        )
    mode = IndexSettings.of(store).mode
    for batch in _split_into_batches(pending.where(is_registered), batches):
        with updating_totals(store, batch):
            append_counts(
                store, tokenize_documents(batch, "doc_id", mode=mode), file_format
            )


def store_document_lengths(store: Store, documents: DataFrame) -> None:
    """Write only the lengths of tokenized documents, for an index with externally stored counts."""
    registered = documents.join(store.read(REGISTRY_TABLE), "filename").select(
        "doc_id", "tokens"
    )
    lengths = doc_lengths(encode_tokens(registered, store.read(WORDS), key="doc_id"))
    with store.transaction():
        store.replace({DOC_LENGTHS_TABLE: with_run_number(store, lengths)})
        store.set(NEWER_LENGTHS, 0)


def load_word_counts(
    store: Store,
    vocab_path: str | list[str],
    shard_paths: Mapping[int, str | list[str]],
    escaped: bool = True,
) -> None:
    """Overwrite the vocabulary and count tables from headerless TSV files.

    ``shard_paths`` is keyed by n-gram level. Level 1 is required because document lengths are
    summed from it. A malformed line fails the job and leaves the existing tables unchanged. The
    files contain no positions, so positions are disabled for the index.
    """
    if 1 not in shard_paths:
        raise ValueError("The shards of level 1 are required")
    vocab = read_headerless_tsv(store.spark, vocab_path, SCHEMAS[WORDS], escaped)
    counts = {
        n: read_headerless_tsv(store.spark, path, counts_schema(n))
        for n, path in shard_paths.items()
    }
    with store.transaction():
        reset_count_tables(store)
        replace(
            IndexSettings.of(store), levels=tuple(shard_paths), positions=False
        ).apply_to(store)
        start_run(store)
        import_word_list(store, vocab)
        write_shards(store, counts)

        lengths = (
            store.read(counts_table(1))
            .groupBy("doc_id")
            .agg(F.sum("uses").alias("nwords"))
        )
        store.replace({DOC_LENGTHS_TABLE: with_run_number(store, lengths)})
        loaded_keys = read_or_empty(store, REGISTRY_TABLE).join(
            store.read(DOC_LENGTHS_TABLE), "doc_id", "left_semi"
        )
        loaded_keys = loaded_keys.withColumn("batch_id", lit("loaded"))
        store.replace(
            {FINISHED_KEYS_TABLE: conform_to_schema(FINISHED_KEYS_TABLE, loaded_keys)}
        )
        if store.has(CATALOG_TABLE):
            refresh_catalog(store)


def _split_into_batches(documents: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Hash-partition documents on disk once, so that each batch reads only its own partition."""
    if batches <= 1:
        yield documents
        return
    spark = documents.sparkSession
    staging_dir = new_scratch_folder(spark, "batches")
    with_batch = documents.withColumn("batch", pmod(xxhash64("doc_id"), lit(batches)))
    with_batch.write.partitionBy("batch").parquet(staging_dir)
    staged = spark.read.schema(with_batch.schema).parquet(staging_dir)
    for batch in range(batches):
        yield staged.where(col("batch") == batch).drop("batch").repartition("doc_id")
