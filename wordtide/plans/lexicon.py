"""Vocabulary lookup tables for exact, case-insensitive and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, zeroifnull

from wordtide.operators.lookup import lookup
from wordtide.operators.spelling import (
    MAX_EDITS,
    find_spelling_candidates,
    rank_suggestions,
    with_deletion_variants,
)
from wordtide.operators.vocabulary import build_lexicon
from wordtide.plans.keys import LookupKeys
from wordtide.plans.layout import WORDS, to_report_tables
from wordtide.runtime import materialize
from wordtide.sources.buckets import get_num_buckets
from wordtide.sources.store import Store
from wordtide.tables import WORD_FORMS_TABLE, WORD_VARIANTS_TABLE

SUGGESTIONS = "spelling_suggestions"

# Manifest property: the length of the longest searchable word after lowercasing.
_MAX_FORM_LENGTH_KEY = "longest_searchable_form"


def index_lexicon(store: Store) -> None:
    """Index all words by lowercase form, and searchable words by their deletion variants.

    Later vocabulary changes keep both tables in sync. Case-insensitive searches use the first.
    """
    with store.transaction():
        store.forget(WORD_FORMS_TABLE, WORD_VARIANTS_TABLE)
        _add_words(store, store.read(WORDS))


def update_lexicon(store: Store) -> None:
    """Sync the lookup tables, if they exist, with the vocabulary. New words are appended."""
    if not store.has(WORD_FORMS_TABLE):
        return
    vocab_df, indexed_df = (
        store.read(table).select("word_id", "word")
        for table in (WORDS, WORD_FORMS_TABLE)
    )
    if not indexed_df.subtract(vocab_df).isEmpty():
        index_lexicon(store)
    elif not (new_words_df := materialize(vocab_df.subtract(indexed_df))).isEmpty():
        _add_words(store, new_words_df)


def suggest_spellings(
    index_store: Store, terms_df: DataFrame, output_store: Store
) -> DataFrame:
    """Write and return spelling suggestions for each non-null, out-of-vocabulary ``term``.

    Suggestions are all searchable words within an edit distance of two, as
    ``(term, word_id, word, distance, place)`` rows. Matching is case-insensitive, and transposing
    adjacent characters counts as two edits. Terms without suggestions are written to a report.
    For a small set of terms, only the buckets containing their variants are read.
    """
    if not index_store.has(WORD_VARIANTS_TABLE):
        raise FileNotFoundError(
            f"The word list of {index_store.folder} has not been indexed for lookups"
        )
    terms_df = materialize(
        terms_df.select("term", lower("term").alias("form")).dropna().distinct()
    )
    form_keys = LookupKeys(
        index_store,
        terms_df.withColumnRenamed("form", "lowercase"),
        "lowercase",
        broadcast=False,
    )
    known_df = form_keys.rows_in(WORD_FORMS_TABLE).select(col("word").alias("term"))
    unknown_df = materialize(terms_df.join(known_df, "term", "left_anti"))

    eligible_df = unknown_df.where(
        length("form") <= index_store.get(_MAX_FORM_LENGTH_KEY) + MAX_EDITS
    )
    variants_df = materialize(
        with_deletion_variants(_spread(eligible_df.select("form")).distinct(), "form")
    )
    variant_keys = LookupKeys(index_store, variants_df, "variant", broadcast=False)
    candidates_df = materialize(variant_keys.rows_in(WORD_VARIANTS_TABLE))
    words_df = index_store.read(WORDS).select("word_id", "word", "uses")
    matches_df = lookup(
        unknown_df.join(find_spelling_candidates(variants_df, candidates_df), "form"),
        words_df,
        "word_id",
    )
    suggestions_df = rank_suggestions(matches_df).select(
        "term", "word_id", "word", "distance", "place"
    )
    with output_store.transaction():
        output_store.replace({SUGGESTIONS: suggestions_df})
        unmatched_df = unknown_df.select("term").subtract(
            output_store.read(SUGGESTIONS).select("term")
        )
        output_store.replace(to_report_tables(terms_without_suggestion=unmatched_df))
    return output_store.read(SUGGESTIONS)


def build_lookup_tables(words_df: DataFrame) -> dict[str, DataFrame]:
    """Build the word form and deletion variant rows for the given words, keyed by table name."""
    forms_df = words_df.select("word_id", "word", lower("word").alias("lowercase"))
    variants_df = with_deletion_variants(
        _spread(build_lexicon(words_df).drop("word")), "lowercase"
    )
    return {WORD_FORMS_TABLE: forms_df, WORD_VARIANTS_TABLE: variants_df}


def _add_words(store: Store, words_df: DataFrame) -> None:
    [(max_length,)] = (
        build_lexicon(words_df).agg(zeroifnull(F.max(length("lowercase")))).collect()
    )
    with store.transaction():
        store.append(build_lookup_tables(words_df))
        store.set(
            _MAX_FORM_LENGTH_KEY, max(max_length, store.get(_MAX_FORM_LENGTH_KEY, 0))
        )


def _spread(df: DataFrame) -> DataFrame:
    """Repartition for full parallelism, since each word explodes into dozens of variants."""
    return df.repartition(get_num_buckets(df.sparkSession), *df.columns)
