"""Recover a consistent index from corrupt count shards when the source texts are unavailable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from wordtide.functions.expressions import total
from wordtide.operators import audit
from wordtide.operators.lookup import broadcast_if_small, lookup
from wordtide.operators.ngrams import NGRAM_LEVELS, word_columns
from wordtide.operators.ranking import dedupe_by_key
from wordtide.plans import metadata, shards
from wordtide.plans.layout import (
    CATALOG_TABLE,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    REGISTRY_TABLE,
    WORDS,
    IndexSettings,
    conform_to_schema,
    to_report_tables,
)
from wordtide.runtime import materialize, scratch_table
from wordtide.sources.store import Store

_WORD_COLUMNS = word_columns(max(NGRAM_LEVELS))
_BATCH_DOC_KEY = ["batch_id", "doc_id"]


def salvage_index(
    counts_df: DataFrame,
    totals_df: DataFrame,
    documents_df: DataFrame,
    words_df: DataFrame,
    target: Store,
) -> None:
    """Write the documents with valid counts to an empty ``target``, preserving their ids.

    A batch is valid if its distinct, well-formed rows match its recorded totals at every n-gram
    level. Each document takes its counts from the valid batch with the lowest ``batch_id`` that
    contains it. The ``salvaged_documents`` report gives each document's status: ``duplicate`` (an
    earlier id has the same filename), ``empty``, ``lost`` (non-empty, but without counts),
    ``damaged`` (a duplicate n-gram, an unknown or ambiguous word, or a length mismatch) or ``kept``.
    ``encode_again`` lists lost and damaged filenames, and ``dropped_counts`` lists every dropped row
    with the reason.

    Args:
        counts_df: Unvalidated ``(batch_id, doc_id, n, w1, ..., w6, uses)`` rows.
        totals_df: ``(batch_id, n, ngram_rows, uses)`` as recorded when the shards were written.
        documents_df: ``(line_no, doc_id, filename, nwords)``; the first line per id is used.
        words_df: ``(word_id, word)``.
    """
    if target.tables:
        raise ValueError(f"{target.folder} is not empty")
    distinct_df = counts_df.groupBy(*_BATCH_DOC_KEY, "n", *_WORD_COLUMNS, "uses").agg(
        count("*").alias("copies")
    )
    checked_df = scratch_table(
        distinct_df.withColumn("fault", audit.malformed_reason(max(NGRAM_LEVELS)))
    )
    well_formed_df = checked_df.where(col("fault").isNull())
    doc_totals_df = materialize(
        well_formed_df.groupBy(*_BATCH_DOC_KEY, "n").agg(
            count("*").alias("ngram_rows"),
            F.sum(audit.widen_count("uses")).alias("uses"),
            count_distinct(struct(*_WORD_COLUMNS)).alias("phrases"),
        )
    )
    mismatched_df = audit.compare_shards(doc_totals_df, totals_df).where(~col("agrees"))
    bad_batches_df = materialize(
        mismatched_df.select("batch_id", lit(True).alias("broken")).distinct()
    )
    spellings_df = words_df.groupBy("word_id").agg(
        F.min("word").alias("word"), F.max("word").alias("last")
    )
    vocab_df = materialize(spellings_df.where(col("word") == col("last")).drop("last"))

    valid_totals_df = lookup(doc_totals_df, bad_batches_df, "batch_id", "left_anti")
    status_df = materialize(
        _classify_documents(
            documents_df,
            _first_batch_per_document(valid_totals_df, well_formed_df, vocab_df),
        )
    )
    _store(
        target,
        _with_drop_reasons(checked_df, bad_batches_df, status_df),
        status_df,
        vocab_df,
    )


def _first_batch_per_document(
    doc_totals_df: DataFrame, counts_df: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    """Return ``(batch_id, doc_id, counted, flawed)`` for each document's lowest ``batch_id``."""
    word_ids_df = counts_df.select(
        *_BATCH_DOC_KEY,
        explode(F.slice(array(*_WORD_COLUMNS), 1, "n")).alias("word_id"),
    )
    unmatched_df = lookup(
        word_ids_df, vocab_df.select("word_id"), "word_id", "left_anti"
    )
    unmatched_df = unmatched_df.select(
        *_BATCH_DOC_KEY, lit(True).alias("unlisted")
    ).distinct()
    doc_batches_df = doc_totals_df.groupBy(*_BATCH_DOC_KEY).agg(
        total(when(col("n") == 1, col("uses"))).alias("counted"),
        bool_or(col("phrases") < col("ngram_rows")).alias("repeats"),
    )
    first_batches_df = dedupe_by_key(
        doc_batches_df, "doc_id", keep="first", order="batch_id"
    )
    is_invalid = (col("repeats") | col("unlisted").isNotNull()).alias("flawed")
    return first_batches_df.join(unmatched_df, _BATCH_DOC_KEY, "left").select(
        *_BATCH_DOC_KEY, "counted", is_invalid
    )


def _classify_documents(
    documents_df: DataFrame, first_batches_df: DataFrame
) -> DataFrame:
    deduped_df = materialize(dedupe_by_key(documents_df, "doc_id", keep="first"))
    first_lines_df = materialize(
        deduped_df.groupBy("filename").agg(F.min("line_no").alias("first_line"))
    )
    nwords = zeroifnull("nwords")
    has_no_counts = col("batch_id").isNull()
    status = (
        when(col("first_line") < col("line_no"), "duplicate")
        .when(has_no_counts & (nwords == 0), "empty")
        .when(has_no_counts, "lost")
        .when(col("flawed") | (col("counted") != nwords), "damaged")
        .otherwise("kept")
    )
    return (
        lookup(deduped_df, first_lines_df, "filename", "left")
        .join(first_batches_df, "doc_id", "left")
        .select("doc_id", "filename", "nwords", status.alias("status"), "batch_id")
        .withColumn("nwords", nullifzero("nwords"))
    )


def _with_drop_reasons(
    counts_df: DataFrame, bad_batches_df: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Add the ``reason`` for dropping each distinct row, or null if the row is kept."""
    status_lookup_df = status_df.select(
        "doc_id", "status", col("batch_id").alias("chosen")
    )
    reason = coalesce(
        "fault",
        when(col("broken"), "broken_batch")
        .when(col("status").isNull(), "unknown_document")
        .when(col("batch_id") != col("chosen"), "counted_in_another_batch")
        .when(col("status") != "kept", concat("status", lit("_document"))),
    )
    flagged_df = lookup(counts_df, bad_batches_df, "batch_id", "left")
    joined_df = flagged_df.join(broadcast_if_small(status_lookup_df), "doc_id", "left")
    return joined_df.select(*counts_df.drop("fault").columns, reason.alias("reason"))


def _store(
    target: Store, counts_df: DataFrame, status_df: DataFrame, vocab_df: DataFrame
) -> None:
    is_valid = col("reason").isNull()
    valid_counts = {
        n: counts_df.where(is_valid & (col("n") == n)).select(
            "doc_id", *word_columns(n), "uses"
        )
        for n in NGRAM_LEVELS
    }
    reason = coalesce("reason", lit("repeated_row"))
    dropped_df = counts_df.withColumns(
        {"copies": col("copies") - is_valid.cast("int"), "reason": reason}
    )
    word_counts_df = (
        valid_counts[1]
        .groupBy(col("w1").alias("word_id"))
        .agg(F.sum("uses").alias("uses"))
    )
    valid_docs_df = status_df.where(col("status").isin("kept", "empty"))
    tables = {
        WORDS: vocab_df.join(word_counts_df, "word_id", "left").fillna({"uses": 0}),
        REGISTRY_TABLE: status_df.where(col("status") != "duplicate").select(
            "doc_id", "filename"
        ),
        CATALOG_TABLE: valid_docs_df.select("doc_id", "filename", "nwords"),
        DOC_LENGTHS_TABLE: valid_docs_df.select(
            "doc_id", "nwords", lit(1).alias("run_no")
        ),
        FINISHED_KEYS_TABLE: conform_to_schema(
            FINISHED_KEYS_TABLE, valid_docs_df
        ).fillna({"batch_id": "salvaged"}),
    } | to_report_tables(
        salvaged_documents=status_df,
        encode_again=status_df.where(col("status").isin("lost", "damaged")).select(
            "filename"
        ),
        dropped_counts=dropped_df.where(col("copies") > 0),
    )
    with target.transaction():
        IndexSettings().apply_to(target)
        target.set("run_no", 1)
        metadata.store_field_descriptions(target, [])
        shards.write_shards(target, valid_counts, ledgers=tables)
        metadata.refresh_catalog(target)
