"""Deduplicate and tokenize input texts, and assign document ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    broadcast,
    col,
    nullifzero,
    posexplode,
    xxhash64,
)

from wordtide.functions.tokens import tokenize
from wordtide.operators.lookup import fits_broadcast
from wordtide.operators.ranking import dedupe_by_key, add_row_numbers


def latest_texts(texts: DataFrame, count_as: str | None = None) -> DataFrame:
    """Keep the last row with non-null text per filename; later rows supersede earlier ones."""
    return dedupe_by_key(
        texts.where(col("text").isNotNull()), "filename", keep="last", count_as=count_as
    )


def tokenize_documents(
    documents: DataFrame, *extra_cols: str, mode: str = "words"
) -> DataFrame:
    """Tokenize the ``text`` column and return ``(filename, *extra_cols, tokens)``."""
    return documents.select(
        "filename", *extra_cols, tokenize("text", mode).alias("tokens")
    )


def token_digest() -> Column:
    """Return a 64-bit hash of ``tokens``, used to detect changes to a document."""
    return xxhash64("tokens").alias("digest")


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Return ``(filename, pos, token)`` for tokenized documents, with 1-based positions."""
    exploded = documents.select("filename", posexplode("tokens").alias("pos", "token"))
    return exploded.withColumn("pos", col("pos") + 1)


def make_batch_key_filter(
    batch: DataFrame, key: str = "filename"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large stored table to the keys in ``batch``.

    The keys are broadcast if they are small enough, which avoids shuffling the table.
    """
    keys = batch.select(key)
    filter_keys = broadcast(keys) if fits_broadcast(keys) else keys.distinct()
    return lambda table: table.join(filter_keys, key, "left_semi")


def filter_unprocessed_documents(
    documents: DataFrame, processed_keys: DataFrame
) -> DataFrame:
    """Exclude filenames that were already processed, even if their text has since changed."""
    return documents.join(
        processed_keys.select("filename").distinct(), "filename", "left_anti"
    )


def attach_doc_ids(documents: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each document's ``doc_id``, which is null if its filename is not registered."""
    return documents.join(registry.select("doc_id", "filename"), "filename", "left")


def assign_doc_ids(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(doc_id, filename)`` for the filenames that are not yet registered.

    Ids continue from the maximum registered id, in order of each filename's first line. Gaps are
    never filled, because existing counts may still reference those ids.
    """
    first_seen = dedupe_by_key(
        records.select("filename", "line_no"), "filename", keep="first"
    )
    return assign_sequential_ids(
        first_seen.join(registry, "filename", "left_anti"), get_max_doc_id(registry)
    )


def get_max_doc_id(registry: DataFrame) -> int | None:
    return registry.agg(F.max("doc_id")).first()[0]


def assign_sequential_ids(new_records: DataFrame, max_doc_id: int | None) -> DataFrame:
    """Assign ids after ``max_doc_id`` to distinct, unregistered ``(filename, line_no)`` rows."""
    numbered = add_row_numbers(new_records, ["line_no"], "doc_id")
    return numbered.select(
        (col("doc_id") + (max_doc_id or 0)).alias("doc_id"), "filename"
    )


def doc_lengths(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(doc_id, nwords, *extra_cols)``: the in-vocabulary token count, or null if zero."""
    token_count = array_size(array_compact("tokens")).cast("long")
    return encoded.select(
        "doc_id", nullifzero(token_count).alias("nwords"), *extra_cols
    )
