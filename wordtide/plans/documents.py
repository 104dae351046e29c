"""Look up documents in a stored index by filename, without reading their source texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when, zeroifnull

from wordtide.fields import named
from wordtide.operators.blocks import choose_partition_count
from wordtide.operators.lookup import lookup
from wordtide.operators.positions import postings_to_sequences
from wordtide.operators.vocabulary import encode_tokens
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import (
    CATALOG_TABLE,
    FINISHED_KEYS_TABLE,
    DOC_LENGTHS_TABLE,
    REGISTRY_TABLE,
    WORDS,
    read_or_empty,
    require_positions,
)
from wordtide.runtime import materialize
from wordtide.sources.store import Store

_STATES_PER_TASK = 100_000


def get_document_states(store: Store, filenames: DataFrame, *fields: str) -> DataFrame:
    """Return ``(filename, status, doc_id, *fields, nwords)`` for each distinct non-null filename.

    ``status`` is the first match among ``unknown`` (no id), ``no_record`` (including withdrawn
    documents), ``no_text`` (not counted yet) and ``finished``. ``fields`` may name any
    single-valued catalog fields. ``nwords`` is 0 for documents without counts.
    """
    requested = materialize(filenames.select("filename").dropna().distinct())
    keys = LookupKeys(store, requested, "filename")
    record = struct(lit(True), *map(named, fields)).alias("record")
    processed = (
        keys.rows_in(FINISHED_KEYS_TABLE)
        .select("filename", lit(True).alias("done"))
        .distinct()
    )
    joined = materialize(
        requested.join(keys.rows_in(REGISTRY_TABLE), "filename", "left")
        .join(
            keys.rows_in(CATALOG_TABLE).select("filename", record), "filename", "left"
        )
        .join(processed, "filename", "left")
    )
    status = (
        when(isnull("doc_id"), "unknown")
        .when(isnull("record"), "no_record")
        .when(isnull("done"), "no_text")
        .otherwise("finished")
    )
    return joined.join(
        LookupKeys(store, joined, "doc_id").rows_in(DOC_LENGTHS_TABLE), "doc_id", "left"
    ).select(
        "filename",
        status.alias("status"),
        "doc_id",
        *(col("record")[name].alias(name) for name in fields),
        zeroifnull("nwords").alias("nwords"),
    )


def look_up_documents(store: Store, filenames: DataFrame, *fields: str) -> DataFrame:
    """Expand :func:`get_document_states` to one row per word, adding ``word_id, word, uses``.

    A filename without counts gets a single row with a null word and 0 uses. Small lookups read only
    a few files per table, regardless of index size. Large lookups use a shuffle hash join: each
    task holds a bounded partition of the states and streams the counts, unsorted and still encoded.
    """
    states = materialize(get_document_states(store, filenames, *fields))
    counts = (
        LookupKeys(store, states, "doc_id")
        .word_counts()
        .withColumnRenamed("w1", "word_id")
    )
    vocab = read_or_empty(store, WORDS).select("word_id", "word")
    num_partitions = choose_partition_count(states, states.count(), _STATES_PER_TASK)
    build_side = (
        states.dropna(subset="doc_id")
        .repartition(num_partitions, "doc_id")
        .hint("shuffle_hash")
    )
    with_counts = build_side.join(
        counts.repartition(num_partitions, "doc_id"), "doc_id", "left"
    )
    combined = with_counts.unionByName(
        states.where(isnull("doc_id")), allowMissingColumns=True
    )
    return lookup(combined, vocab, "word_id", "left").select(
        "filename",
        "word_id",
        *map(named, states.columns[1:]),
        "word",
        zeroifnull("uses").alias("uses"),
    )


def reconstruct_tokens(store: Store, filenames: DataFrame) -> DataFrame:
    """Return ``(filename, doc_id, tokens)`` for the given filenames that have word counts.

    The counted tokens are returned in their original order. Out-of-vocabulary tokens are null,
    except for trailing ones, which are dropped. Requires an index that stores positions.
    """
    require_positions(store)
    requested = materialize(filenames.select("filename").distinct())
    ids = materialize(LookupKeys(store, requested, "filename").rows_in(REGISTRY_TABLE))
    return ids.join(read_decoded_sequences(store, ids), "doc_id").select(
        "filename", "doc_id", "tokens"
    )


def read_decoded_sequences(store: Store, ids: DataFrame) -> DataFrame:
    """Read ``(doc_id, tokens)`` for a materialized ``doc_id`` table from the matching buckets."""
    encoded = postings_to_sequences(LookupKeys(store, ids, "doc_id").postings())
    id_to_word = (
        read_or_empty(store, WORDS).select("word_id", "word").toDF("word", "spelling")
    )
    return encode_tokens(encoded, id_to_word, key="doc_id", to="spelling")
